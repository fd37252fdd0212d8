"""Load raw lines into typed tables. Malformed lines are quarantined, never silently dropped."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.sql import named
from tillworks.operators.guards import require_no_violations
from tillworks.operators.joins import join_dimension
from tillworks.operators.sizes import repartition_if_small
from tillworks.operators.unions import union_all
from tillworks.plans.audit import strict_checks
from tillworks.plans.lookups import LOOKUP_LISTS
from tillworks.sinks.outputs import JobResult, Output, overwrite_outputs
from tillworks.sinks.workspace import new_folder
from tillworks.sources.feeds import Feeds
from tillworks.sources.layouts import (
    COUNTRY,
    CUSTOMER,
    DISCOUNT,
    LAYOUTS,
    SALE,
    STORE,
    Layout,
)

_QUARANTINE_COLUMNS = ("feed", "line_id", "line", "reason")


def quarantine(feeds: Feeds, layouts: Iterable[Layout] = LAYOUTS) -> Output:
    """Build an output of the given feeds' malformed lines, with raw text and rejection reason."""
    rejects = union_all(feeds.rejects(layout) for layout in layouts)
    return Output(
        rejects.select(*_QUARANTINE_COLUMNS), counters={"lines_rejected": "count(*)"}
    )


def load_customers(feeds: Feeds, folder: str, strict: bool = False) -> JobResult:
    """Write ``customers`` and ``quarantine``. In strict mode, fail if a line has too few fields."""
    if strict:
        require_no_violations(strict_checks(feeds, "short_customer_line"))
    return _load_in_one_pass(feeds, CUSTOMER, "customers", folder)


def load_sales(feeds: Feeds, folder: str, strict: bool = False) -> JobResult:
    """Write ``sales`` and ``quarantine``. In strict mode, fail on an invalid number."""
    if strict:
        require_no_violations(strict_checks(feeds, "bad_sale_number"))
    return _load_in_one_pass(feeds, SALE, "sales", folder)


def _load_in_one_pass(
    feeds: Feeds, layout: Layout, output_name: str, folder: str
) -> JobResult:
    """Write ``<feed>_lines``, partitioned by ``outcome`` into valid and quarantined records."""
    table = f"{layout.feed}_lines"
    counters = {
        f"{output_name}_parsed": "count_if(reason IS NULL)",
        "lines_rejected": "count(reason)",
    }
    classified = layout.sorted_out(repartition_if_small(feeds.lines(layout), "line_id"))
    result = overwrite_outputs(
        folder, **{table: Output(classified, ["outcome"], counters)}
    )
    readers = {
        output_name: lambda: layout.records_in(result.read(table)),
        "quarantine": lambda: layout.rejects_in(result.read(table)).select(
            *_QUARANTINE_COLUMNS
        ),
    }
    return JobResult(readers, result.counters)


def load_lookup_lists(feeds: Feeds, folder: str, strict: bool = False) -> JobResult:
    """Write ``countries``, ``stores``, ``discounts`` and ``quarantine``.

    In strict mode, fail on an invalid percentage or a duplicate code.
    """
    if strict:
        checks = (
            "bad_percent",
            "country_repeated",
            "store_repeated",
            "currency_repeated",
        )
        require_no_violations(strict_checks(feeds, *checks))
    return overwrite_outputs(
        folder,
        countries=Output(feeds.records(COUNTRY)),
        stores=Output(feeds.records(STORE)),
        discounts=Output(feeds.records(DISCOUNT)),
        quarantine=quarantine(feeds, [lookup.layout for lookup in LOOKUP_LISTS]),
    )


def load_quarantine(feeds: Feeds, folder: str) -> JobResult:
    """Write one ``quarantine`` table for all five feeds."""
    return overwrite_outputs(folder, quarantine=quarantine(feeds))


def ingest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the typed customer table, including the match key for joining to sales."""
    result = load_customers(
        Feeds.in_folder(spark, data_dir), new_folder(spark, "customers")
    )
    return result.read("customers").drop("received_at")


def ingest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return typed sales with normalised phones, validated numbers and the match key."""
    result = load_sales(Feeds.in_folder(spark, data_dir), new_folder(spark, "sales"))
    return result.read("sales").drop("gateway_id", "received_at")


def ingest_lookup_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three lookup tables and return each typed row with its code's occurrence count."""
    result = load_lookup_lists(
        Feeds.in_folder(spark, data_dir), new_folder(spark, "lookups")
    )
    entries = union_all(
        result.read(table)
        .toDF("line_id", "code", value_col)
        .selectExpr(f"'{feed}' AS feed", "*")
        for table, feed, value_col in (
            ("countries", COUNTRY.feed, "name"),
            ("stores", STORE.feed, "name"),
            ("discounts", DISCOUNT.feed, "percent_of_discount"),
        )
    )
    code_counts = entries.groupBy("feed", "code").agg(*named(listings="count(*)"))
    with_counts = join_dimension(
        entries, code_counts, ["feed", "code"], spread_by=["line_id"]
    )
    return with_counts.selectExpr(*entries.columns, "listings")


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed lines from all five feeds, each with its first rejection reason."""
    result = load_quarantine(
        Feeds.in_folder(spark, data_dir), new_folder(spark, "quarantine")
    )
    return result.read("quarantine")
