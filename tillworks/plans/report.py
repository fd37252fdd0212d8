"""The sales report: each customer with its sales and maximum regional discount per store name."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.keys import REGION_ARRAY
from tillworks.functions.sql import comma_list, extend, named
from tillworks.operators.guards import count_violations, require_no_violations
from tillworks.operators.hot_keys import find_hot_keys
from tillworks.operators.joins import join_dimension, prune_dimension, salted_join
from tillworks.operators.ordered import KeyOrder, row_count, row_number
from tillworks.operators.unions import union_all
from tillworks.plans.audit import strict_checks
from tillworks.plans.ingest import quarantine
from tillworks.plans.lookups import (
    IS_DISCOUNTABLE,
    LOOKUP_LISTS,
    with_store_and_discount,
)
from tillworks.plans.matching import (
    CUSTOMER_KEY,
    MATCH_KEY,
    LINE_KEY,
    integrity_violations,
    with_drop_reason,
    matchable_customers,
)
from tillworks.plans.routing import merge_regions, split_by_region, with_country_name
from tillworks.settings import MAX_SALES_PER_RECORD
from tillworks.sinks.outputs import (
    JobResult,
    Output,
    overwrite_outputs,
    run_concurrently,
)
from tillworks.sinks.workspace import materialize, materialize_with_count, new_folder
from tillworks.sources.feeds import Feeds
from tillworks.sources.layouts import CUSTOMER_RECORD, SALE_RECORD

BUYER_PAGE_SIZE = 100

DISCOUNT_MAP_COLUMN = "max_discounts_per_store_name"

_SALES_LIST_AGG = f"sort_array(collect_list(struct(line_id, struct({comma_list(SALE_RECORD)}) AS sale)))"
_DISCOUNT_ENTRY = "struct(store_name AS key, percent_of_discount AS value)"
_DISCOUNT_ENTRIES_AGG = (
    f"sort_array(collect_set({_DISCOUNT_ENTRY}) FILTER (WHERE {IS_DISCOUNTABLE}))"
)
_MAX_DISCOUNT_ENTRIES = (
    "filter(offers, (offer, i) -> NOT offer.key <=> get(offers, i + 1).key)"
)
_RECORD_COLUMNS = (
    f"struct({comma_list(CUSTOMER_RECORD)}) AS customer",
    "coalesce(listed.sale, array()) AS sales",
    f"coalesce(map_from_entries({_MAX_DISCOUNT_ENTRIES}), map()) AS {DISCOUNT_MAP_COLUMN}",
)

# Maximum number of oversized customers listed in an error message.
_MAX_KEYS_IN_ERROR = 10

# The size check first counts sales per hash bucket. This many average buckets would fill one record.
_BUCKETS_PER_RECORD = 100


class RecordTooLarge(Exception):
    """Raised when a customer has more sales than a single row may hold."""


def assemble_report(
    customers: DataFrame,
    sales: DataFrame,
    feeds: Feeds,
    require_sales: bool = False,
    on: Sequence[str] = MATCH_KEY,
    with_line_ids: bool = False,
) -> DataFrame:
    """Build one record per matchable customer from parsed inputs and the lookups in ``feeds``.

    Each record holds the ``customer``, all its ``sales`` in line order, and the maximum discount
    per store name. A sale with an unknown store or currency is included but gets no discount.
    ``on`` is the join key: the match key by default, or ``customer_line_id``.

    Each record is a single row, built by a single task. If any would be too large, nothing is
    built and ``RecordTooLarge`` lists the customers; ``paged_report`` has no such limit.
    """
    matchable = matchable_customers(
        with_country_name(customers, feeds), CUSTOMER_RECORD
    )

    def prune_and_enrich_sales() -> DataFrame:
        _, unmatched_hot_keys = find_hot_keys(sales, on, LINE_KEY).split_by_presence(
            matchable
        )
        return with_store_and_discount(
            sales.where(f"NOT {unmatched_hot_keys.is_hot}"), feeds
        )

    size_check = partial(_require_records_fit, matchable, sales, on)
    enriched_sales, _ = run_concurrently(
        sales.sparkSession, prune_and_enrich_sales, size_check
    )
    # Repartition first: map-side aggregation into lists would not reduce the shuffle size.
    grouped_sales = (
        enriched_sales.repartition(*on)
        .groupBy(*on)
        .agg(*named(listed=_SALES_LIST_AGG, offers=_DISCOUNT_ENTRIES_AGG))
    )
    records = grouped_sales.join(
        matchable, list(on), "inner" if require_sales else "right"
    )
    line_id_exprs = ["listed.line_id AS line_ids"] if with_line_ids else []
    return records.selectExpr(*CUSTOMER_KEY, *_RECORD_COLUMNS, *line_id_exprs)


def paged_report(
    customers: DataFrame,
    sales: DataFrame,
    feeds: Feeds,
    page_size: int,
    require_sales: bool = False,
) -> DataFrame:
    """Build a paginated report that supports any number of sales per customer.

    Each row is page ``page_no`` of a customer's ``pages``, and holds up to ``page_size`` sales and
    the maximum discounts among them.
    """
    matchable = matchable_customers(
        with_country_name(customers, feeds), CUSTOMER_RECORD
    )
    enriched_sales = with_store_and_discount(sales, feeds)
    pages = _join_pages(
        matchable,
        enriched_sales,
        page_size,
        require_sales,
        offers=_DISCOUNT_ENTRIES_AGG,
    )
    page_exprs = ("coalesce(page_no, 1) AS page_no", "coalesce(pages, 1) AS pages")
    return pages.selectExpr(*CUSTOMER_KEY, *page_exprs, *_RECORD_COLUMNS)


def report_output(
    feeds: Feeds, require_sales: bool = False, page_size: int | None = None
) -> Output:
    """Build the report output, partitioned by region and paginated if ``page_size`` is set."""
    if page_size is None:
        report = assemble_report(feeds.customers, feeds.sales, feeds, require_sales)
        return Output(report, ["region"], {"report_rows": "count(*)"})
    pages = paged_report(feeds.customers, feeds.sales, feeds, page_size, require_sales)
    counters = {"report_rows": "count_if(page_no = 1)", "report_pages": "count(*)"}
    return Output(pages, ["region"], counters)


def write_report(
    feeds: Feeds,
    folder: str,
    strict: bool = False,
    require_sales: bool = False,
    page_size: int | None = None,
) -> JobResult:
    """Write the ``report`` and its data quality side outputs.

    The side outputs are ``quarantine``, ``dropped_customers``, ``repeated_codes`` and
    ``integrity_violations``. Strict mode validates all five feeds first. If a check fails or a
    record is too large, the run raises and leaves any existing report unchanged.
    """
    feeds = feeds.parsed_once()
    if strict:
        require_no_violations(strict_checks(feeds))
    builders = {
        "report": partial(
            report_output, require_sales=require_sales, page_size=page_size
        ),
        "quarantine": quarantine,
        "dropped_customers": _dropped_customers_output,
        "repeated_codes": _duplicate_codes_output,
        "integrity_violations": _violations_output,
    }
    # Building an output's plan may count or sample its input, so the builders also run concurrently.
    outputs = run_concurrently(
        feeds.sales.sparkSession,
        *(partial(builder, feeds) for builder in builders.values()),
    )
    return overwrite_outputs(folder, **dict(zip(builders, outputs, strict=True)))


def describe_regions(report: DataFrame) -> DataFrame:
    """Summarize a stored report by region. Regions without customers have zero counts."""
    records = extend(
        report,
        sales="size(sales.quantity)",
        percents=f"map_values({DISCOUNT_MAP_COLUMN})",
    )
    regions = report.sparkSession.sql(f"SELECT explode({REGION_ARRAY}) AS region")
    return (
        union_all(
            [
                records.select("region", "customer.country_name", "sales", "percents"),
                regions,
            ]
        )
        .groupBy("region")
        .agg(
            *named(
                customers="count(sales)",
                without_sales="count_if(sales = 0)",
                without_country_name="count(sales) - count(country_name)",
                sales="coalesce(sum(sales), 0)",
                discount_entries="coalesce(sum(array_size(percents)), 0)",
                top_percent="max(array_max(percents))",
            )
        )
    )


def customer_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: report matchable customers' sales and maximum discounts for all regions."""
    result = write_report(Feeds.in_folder(spark, data_dir), new_folder(spark, "report"))
    return merge_regions(split_by_region(result.read("report")).values())


def regional_sales_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report partitioned by region, and summarize each of the three regions."""
    report = report_output(Feeds.in_folder(spark, data_dir).parsed_once())
    stored_report = overwrite_outputs(new_folder(spark, "regions"), report=report).read(
        "report"
    )
    return describe_regions(stored_report)


def strict_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all five feeds, publish the report only if they pass, and return the check results."""
    feeds = Feeds.in_folder(spark, data_dir).parsed_once()
    checks, failed_count = materialize_with_count(
        count_violations(strict_checks(feeds)), "NOT passed"
    )
    if not failed_count:
        write_report(feeds, new_folder(spark, "report"))
    return checks.selectExpr("*", f"{not failed_count} AS published")


def buyer_sales_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only customers with sales, paginated at 100 sales per row to bound the row size."""
    feeds = Feeds.in_folder(spark, data_dir)
    customers = matchable_customers(feeds.customers)
    pages = _join_pages(customers, feeds.sales, BUYER_PAGE_SIZE, require_sales=True)
    return pages.selectExpr(*CUSTOMER_KEY, "page_no", "pages", "listed.sale AS sales")


def _dropped_customers_output(feeds: Feeds) -> Output:
    counters = {"customers_parsed": "count(*)", "customers_dropped": "count(reason)"}
    return Output(
        with_drop_reason(feeds.customers), counters=counters, keep="reason IS NOT NULL"
    )


def _duplicate_codes_output(feeds: Feeds) -> Output:
    return Output(union_all(lookup.repeated_codes(feeds) for lookup in LOOKUP_LISTS))


def _violations_output(feeds: Feeds) -> Output:
    return Output(
        integrity_violations(feeds), counters={"integrity_violations": "count(*)"}
    )


def _require_records_fit(
    customers: DataFrame, sales: DataFrame, on: Sequence[str]
) -> None:
    limit = MAX_SALES_PER_RECORD.get(sales.sparkSession)
    if (sales_count := sales.count()) <= limit:
        return
    num_buckets = sales_count * _BUCKETS_PER_RECORD // max(limit, 1)
    bucketed = sales.selectExpr(
        *on, f"pmod(hash({comma_list(on)}), {num_buckets}) AS bucket"
    )
    oversized_buckets = (
        bucketed.groupBy("bucket").count().where(f"count > {limit}").select("bucket")
    )
    oversized_buckets, oversized_count = materialize_with_count(oversized_buckets)
    if not oversized_count:
        return
    candidates = join_dimension(bucketed, oversized_buckets, ["bucket"], "semi")
    oversized_keys = materialize(
        candidates.groupBy(*on).count().where(f"count > {limit}")
    )
    pruned_customers = prune_dimension(customers, oversized_keys, on)
    oversized_customers = join_dimension(oversized_keys, pruned_customers, on).orderBy(
        "count", ascending=False
    )
    if violations := oversized_customers.select(*CUSTOMER_KEY, "count").take(
        _MAX_KEYS_IN_ERROR
    ):
        details = comma_list(
            f"{key!r} in {region} ({count})" for region, key, count in violations
        )
        raise RecordTooLarge(
            f"over {limit} sales in a record: {details}. Ask for pages or raise {MAX_SALES_PER_RECORD.key}"
        )


def _join_pages(
    customers: DataFrame,
    sales: DataFrame,
    page_size: int,
    require_sales: bool,
    **aggregates: str,
) -> DataFrame:
    """Join matchable customers to their sales in line order, one row per ``page_size`` sales.

    Adds ``page_no``, ``pages``, ``listed`` and any extra ``aggregates`` over the page's sales.
    These are null for customers without sales, who are excluded if ``require_sales`` is set.
    """
    order = KeyOrder.of(sales, MATCH_KEY, LINE_KEY, row_id=LINE_KEY)
    order, sales = order.shed_keys_missing_from(sales, customers)
    numbered = order.scan(sales, position=row_number(), key_sales=row_count())
    pages = numbered.groupBy(
        *MATCH_KEY, *named(page_no=f"(position - 1) DIV {page_size} + 1")
    ).agg(
        *named(
            pages=f"(max(key_sales) - 1) DIV {page_size} + 1",
            listed=_SALES_LIST_AGG,
            **aggregates,
        )
    )
    how = "inner" if require_sales else "right"
    return salted_join(pages, customers, order.hot, how, spread_by=["page_no"])
