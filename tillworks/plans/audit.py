"""Data quality audits of the customer feed and lookup tables: violations and their impact."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.sql import named
from tillworks.operators.guards import require_no_violations
from tillworks.operators.joins import join_dimension
from tillworks.operators.unions import union_all
from tillworks.plans.lookups import (
    COUNTRIES,
    IS_DISCOUNTABLE,
    DISCOUNTS,
    STORES,
    with_store_and_discount,
)
from tillworks.plans.matching import (
    CUSTOMER_KEY,
    MATCH_KEY,
    LINE_KEY,
    key_match_status,
    find_duplicate_keys,
    with_sale_counts,
)
from tillworks.sources.feeds import Feeds
from tillworks.sources.layouts import (
    IS_BAD_NUMBER,
    CUSTOMER,
    CUSTOMER_FIELDS,
    DISCOUNT,
    SALE,
)


def find_country_violations(feeds: Feeds) -> DataFrame:
    """Return country codes duplicated in the lookup, or used by a customer but missing from it."""
    lookup_counts = COUNTRIES.codes(feeds).selectExpr(
        "code AS country_code", "lines AS country_lines"
    )
    customer_counts = feeds.customers.groupBy("country_code").agg(
        *named(customers="count(*)")
    )
    return (
        lookup_counts.join(customer_counts, "country_code", "full")
        .fillna(0)
        .where("country_lines != 1")
        .selectExpr(
            "country_code",
            "if(country_lines = 0, 'missing', 'repeated') AS problem",
            "country_lines",
            "customers",
        )
    )


# Checks enforced in strict mode. Each returns the rows that violate it.
CHECKS: dict[str, Callable[[Feeds], DataFrame]] = {
    "short_customer_line": lambda feeds: feeds.rejects(CUSTOMER),
    "bad_sale_number": lambda feeds: feeds.rejects(SALE).where(IS_BAD_NUMBER),
    "bad_percent": lambda feeds: feeds.rejects(DISCOUNT).where(IS_BAD_NUMBER),
    "country_missing": lambda feeds: find_country_violations(feeds).where(
        "problem = 'missing'"
    ),
    "country_repeated": COUNTRIES.repeated_codes,
    "store_repeated": STORES.repeated_codes,
    "currency_repeated": DISCOUNTS.repeated_codes,
    "customer_key_repeated": lambda feeds: find_duplicate_keys(feeds.customers),
}


def strict_checks(feeds: Feeds, *names: str) -> dict[str, DataFrame]:
    """Return the violating rows for each named check, or for all checks if none are named."""
    return {name: CHECKS[name](feeds) for name in names or CHECKS}


def run_counters(feeds: Feeds) -> DataFrame:
    """Return a ``counter`` and ``value`` for each processing outcome of customer and sale lines."""
    return union_all(
        totals.unpivot([], None, "counter", "value")
        for totals in (_line_count(feeds), _customer_counts(feeds), _sale_counts(feeds))
    ).fillna(0)


def _line_count(feeds: Feeds) -> DataFrame:
    return feeds.lines(CUSTOMER).agg(*named(customer_lines="count(*)"))


def _customer_counts(feeds: Feeds) -> DataFrame:
    per_key = feeds.customers.groupBy(*CUSTOMER_KEY).agg(*named(lines="count(*)"))
    return per_key.agg(
        *named(
            customers_parsed="sum(lines)",
            customers_blank_country="sum(lines) FILTER (WHERE region IS NULL)",
            customers_repeated_key="sum(lines) FILTER (WHERE region IS NOT NULL AND lines > 1)",
            report_rows="count_if(region IS NOT NULL AND lines = 1)",
        )
    )


def _sale_counts(feeds: Feeds) -> DataFrame:
    per_key = (
        with_store_and_discount(SALE.parsed(feeds.lines(SALE)), feeds)
        .groupBy(*named(match_key="if(reason IS NULL, match_key, NULL)"))
        .agg(*named(lines="count(*)", unlisted=f"count_if(NOT {IS_DISCOUNTABLE})"))
    )
    match_status = key_match_status(feeds.customers).selectExpr(
        *MATCH_KEY, "size(regions) AS matches"
    )
    return (
        join_dimension(per_key, match_status, MATCH_KEY, "left")
        .fillna(0)
        .agg(
            *named(
                sale_lines="sum(lines)",
                sales_parsed="sum(lines) FILTER (WHERE match_key IS NOT NULL)",
                sales_unmatched="sum(lines) FILTER (WHERE match_key IS NOT NULL AND matches = 0)",
                sale_matches="sum(lines * matches)",
                integrity_violations="sum(unlisted * matches)",
            )
        )
    )


def report_run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a report run's input lines by outcome: parsed, dropped, matched or in violation."""
    return run_counters(Feeds.in_folder(spark, data_dir))


def country_code_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return missing or duplicate country codes with the number of customers each affects.

    In strict mode, fail if any are found.
    """
    violations = find_country_violations(Feeds.in_folder(spark, data_dir))
    return _report_violations("country_code_violations", violations, strict)


def blank_country_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with no region due to a blank country code, with their sales at risk."""
    feeds = Feeds.in_folder(spark, data_dir)
    blank_country = feeds.customers.where("region IS NULL").selectExpr(
        "line_id", *MATCH_KEY, "country_code"
    )
    with_counts = with_sale_counts(blank_country, feeds.sales, LINE_KEY)
    match_status = key_match_status(feeds.customers).selectExpr(
        *MATCH_KEY, "has_region AS has_other_line"
    )
    joined = join_dimension(with_counts, match_status, MATCH_KEY, spread_by=LINE_KEY)
    return joined.selectExpr(*with_counts.columns, "has_other_line")


def repeated_customer_keys(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return customer match keys duplicated within a region, which make matching ambiguous.

    In strict mode, fail if any are found.
    """
    feeds = Feeds.in_folder(spark, data_dir)
    duplicates = find_duplicate_keys(
        feeds.customers,
        versions=f"count(DISTINCT {', '.join(CUSTOMER_FIELDS)})",
        first_line_id="min(line_id)",
        last_line_id="max(line_id)",
    )
    return with_sale_counts(
        _report_violations("repeated_customer_keys", duplicates, strict), feeds.sales
    )


def repeated_lookup_codes(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return duplicate store and currency codes with the number of sales that reference each.

    In strict mode, fail if any are found.
    """
    feeds = Feeds.in_folder(spark, data_dir)
    lookups = (STORES, DISCOUNTS)
    duplicates = union_all(lookup.repeated_codes(feeds) for lookup in lookups)
    sale_counts = (
        feeds.sales.select(
            *named(**{lookup.layout.feed: lookup.used_as for lookup in lookups})
        )
        .unpivot([], None, "feed", "code")
        .groupBy("feed", "code")
        .agg(*named(sales="count(*)"))
    )
    violations = _report_violations("repeated_lookup_codes", duplicates, strict)
    return violations.join(sale_counts, ["feed", "code"], "left").fillna(0)


def cross_region_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match keys reported in multiple regions, whose sales the merged report overcounts."""
    feeds = Feeds.in_folder(spark, data_dir)
    multi_region_keys = key_match_status(feeds.customers).where("size(regions) > 1")
    return with_sale_counts(multi_region_keys, feeds.sales).selectExpr(
        "match_key",
        "array_join(regions, ',') AS regions",
        "sales",
        "sales * (size(regions) - 1) AS extra_matches",
    )


def _report_violations(name: str, violations: DataFrame, strict: bool) -> DataFrame:
    if strict:
        require_no_violations({name: violations})
    return violations
