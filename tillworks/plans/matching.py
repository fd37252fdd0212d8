"""Match sales to customers.

A customer is *matchable* if its country code is not blank and its match key is unique within its
region. A sale matches every matchable customer with the same key, so it has at most one match per
region.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.keys import REGIONS
from tillworks.functions.sql import comma_list, named
from tillworks.operators.joins import join_dimension
from tillworks.plans.lookups import (
    IS_DISCOUNTABLE,
    discountable_sales,
    with_store_and_discount,
)
from tillworks.sources.feeds import Feeds
from tillworks.sources.layouts import SALE_DETAILS

MATCH_KEY = ("match_key",)
CUSTOMER_KEY = ("region", "match_key")
LINE_KEY = ("line_id",)


def find_duplicate_keys(customers: DataFrame, **aggregates: str) -> DataFrame:
    """Return duplicate (region, match key) pairs with their ``lines`` count and ``aggregates``."""
    per_key = customers.where("region IS NOT NULL").groupBy(*CUSTOMER_KEY)
    return per_key.agg(*named(lines="count(*)", **aggregates)).where("lines > 1")


def matchable_customers(customers: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return ``region``, ``match_key``, ``customer_line_id`` and ``fields`` per matchable customer.

    All regions are aggregated in one group per match key, so joining on it needs no second shuffle.
    """
    record_expr = (
        f"struct(line_id AS customer_line_id, {comma_list(fields)})"
        if fields
        else "line_id"
    )
    region_aggs = comma_list(
        f"""struct('{region}' AS region, count_if(region = '{region}') AS lines,
                   min({record_expr}) FILTER (WHERE region = '{region}') AS record)"""
        for region in REGIONS
    )
    return (
        customers.groupBy(*MATCH_KEY)
        .agg(*named(regions=f"array({region_aggs})"))
        .selectExpr(*MATCH_KEY, "inline(regions)")
        .where("lines = 1")
        .selectExpr(
            *CUSTOMER_KEY, "record.*" if fields else "record AS customer_line_id"
        )
    )


def with_drop_reason(customers: DataFrame) -> DataFrame:
    """Add the ``reason`` each customer is not matchable, or null for matchable customers."""
    joined = join_dimension(
        customers, find_duplicate_keys(customers), CUSTOMER_KEY, "left", LINE_KEY
    )
    reason = "CASE WHEN region IS NULL THEN 'blank_country' WHEN lines > 1 THEN 'repeated_key' END"
    return joined.selectExpr(*customers.columns, f"{reason} AS reason")


def customer_keys(customers: DataFrame) -> DataFrame:
    """Return the distinct customer match keys, regardless of country code."""
    return customers.select(*MATCH_KEY).distinct()


def filter_known_keys(
    df: DataFrame, customers: DataFrame, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Return rows whose match key exists in ``customers``, whether matchable or not."""
    return join_dimension(df, customer_keys(customers), MATCH_KEY, "semi", spread_by)


def filter_unknown_keys(
    df: DataFrame, customers: DataFrame, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Return rows whose match key does not exist in ``customers``."""
    return join_dimension(df, customer_keys(customers), MATCH_KEY, "anti", spread_by)


def key_match_status(customers: DataFrame) -> DataFrame:
    """Return each key's matchable ``regions`` and whether any of its records ``has_region``."""
    region_exprs = (
        f"if(count_if(region = '{region}') = 1, '{region}', NULL)"
        for region in sorted(REGIONS)
    )
    return customers.groupBy(*MATCH_KEY).agg(
        *named(
            regions=f"array_compact(array({comma_list(region_exprs)}))",
            has_region="count(region) > 0",
        )
    )


def match_to_customers(
    df: DataFrame, customers: DataFrame, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Inner join ``df`` to matchable customers by key, adding ``region`` and ``customer_line_id``.

    Individual sales need ``spread_by`` to handle skew. Aggregates by key and a few low-cardinality
    dimensions cannot have hot keys.
    """
    return join_dimension(
        df, matchable_customers(customers), MATCH_KEY, "inner", spread_by
    )


def with_sale_counts(
    df: DataFrame, sales: DataFrame, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Add the number of ``sales`` for each row's match key, or zero if there are none."""
    counts = sales.groupBy(*MATCH_KEY).agg(*named(sales="count(*)"))
    with_counts = join_dimension(df, counts, MATCH_KEY, "left", spread_by)
    return with_counts.selectExpr(*df.columns, "coalesce(sales, 0) AS sales")


def discounts_per_key(feeds: Feeds) -> DataFrame:
    """Return ``max_percent`` and the discountable ``sales`` count per match key and store name."""
    return (
        discountable_sales(feeds.sales, feeds)
        .groupBy("match_key", "store_name")
        .agg(*named(max_percent="max(percent_of_discount)", sales="count(*)"))
    )


def integrity_violations(feeds: Feeds) -> DataFrame:
    """Return non-discountable matched sales and which lookup missed: store, currency or both."""
    lookup_misses = with_store_and_discount(feeds.sales, feeds).where(
        f"NOT {IS_DISCOUNTABLE}"
    )
    reason = """
        CASE WHEN percent_of_discount IS NOT NULL THEN 'store'
             WHEN store_name IS NOT NULL THEN 'currency'
             ELSE 'both' END AS reason"""
    return match_to_customers(lookup_misses, feeds.customers, LINE_KEY).selectExpr(
        "region", "line_id", "match_key", "tx_id", "store_id", "currency_code", reason
    )


def find_unmatched_sales(
    sales: DataFrame, customers: DataFrame, spread_by: Sequence[str] = LINE_KEY
) -> DataFrame:
    """Return unmatched sales with a ``reason``. Input deduplicated by buyer needs no ``spread_by``."""
    match_status = key_match_status(customers).selectExpr(
        *MATCH_KEY, "has_region", "size(regions) AS matches"
    )
    reason = """
        CASE WHEN has_region THEN 'repeated_key'
             WHEN NOT has_region THEN 'blank_country'
             ELSE 'unknown_key' END AS reason"""
    return (
        join_dimension(sales, match_status, MATCH_KEY, "left", spread_by)
        .where("coalesce(matches, 0) = 0")
        .selectExpr(*sales.columns, reason)
    )


def flat_report(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per match. Matchable customers without sales get one with null sale columns."""
    joined = join_dimension(
        sales, matchable_customers(customers), MATCH_KEY, "right", LINE_KEY
    )
    return joined.selectExpr(
        "region",
        "customer_line_id",
        "match_key",
        "line_id AS sale_line_id",
        *SALE_DETAILS,
    )


def customer_sales_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers and their sales as a flat table, for tools that cannot read nested arrays."""
    feeds = Feeds.in_folder(spark, data_dir)
    return flat_report(feeds.sales, feeds.customers)


def max_discount_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum regional discount per customer and store name."""
    feeds = Feeds.in_folder(spark, data_dir)
    matched = match_to_customers(discounts_per_key(feeds), feeds.customers)
    return matched.selectExpr(*CUSTOMER_KEY, "store_name", "max_percent", "sales")


def sale_integrity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported sales that get no discount because of a store or currency lookup miss."""
    return integrity_violations(Feeds.in_folder(spark, data_dir))


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales excluded from the report because they match no customer, with the reason."""
    feeds = Feeds.in_folder(spark, data_dir)
    orphans = find_unmatched_sales(feeds.sales, feeds.customers)
    return orphans.selectExpr("line_id", "match_key", "store_id", "tx_id", "reason")
