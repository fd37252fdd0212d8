"""Health metrics for the sale feed: gateway statistics, duplicates and unmatched sales."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.sql import extend, named
from tillworks.functions.times import seconds_between
from tillworks.operators.joins import join_dimension
from tillworks.operators.ranking import top_per_group
from tillworks.plans.lookups import STORES
from tillworks.plans.matching import (
    MATCH_KEY,
    LINE_KEY,
    key_match_status,
    filter_unknown_keys,
)
from tillworks.sinks.workspace import materialize
from tillworks.sources.feeds import Feeds
from tillworks.sources.layouts import RECEIPT_LINE_KEY, SALE

LATE_AFTER = timedelta(hours=1)

SAMPLE_PER_STORE = 20


def daily_gateway_stats(
    sale_lines: DataFrame, late_after: timedelta = LATE_AFTER
) -> DataFrame:
    """Count total lines, malformed lines and timestamp anomalies per gateway and arrival day."""
    with_delay = extend(
        SALE.checked(sale_lines), delay=seconds_between("sold_at", "received_at")
    )
    return with_delay.groupBy("gateway_id", *named(day="date(received_at)")).agg(
        *named(
            lines="count(*)",
            malformed="count(reason)",
            untimed="count(*) - count(delay)",
            late=f"count_if(delay > {late_after.total_seconds()}D)",
            ahead="count_if(delay < 0)",
            max_delay_seconds="max(delay)",
        )
    )


def find_duplicate_receipt_lines(sales: DataFrame) -> DataFrame:
    """Return duplicate receipt lines: ``resent`` if all copies agree, else ``conflicting``."""
    per_line = sales.groupBy(*RECEIPT_LINE_KEY).agg(
        *named(
            lines="count(*)",
            versions="count(DISTINCT match_key, quantity, price, discount, currency_code)",
            first_received_at="min(received_at)",
            last_received_at="max(received_at)",
        )
    )
    return per_line.where("lines > 1").selectExpr(
        *RECEIPT_LINE_KEY,
        "lines",
        "versions",
        "if(versions = 1, 'resent', 'conflicting') AS kind",
        "first_received_at",
        "last_received_at",
    )


def match_rates(feeds: Feeds) -> DataFrame:
    """Return each store's match rate and counts of sales, matched sales and unmatched keys."""
    per_key = feeds.sales.groupBy("store_id", *MATCH_KEY).agg(*named(lines="count(*)"))
    matchable = key_match_status(feeds.customers).where("size(regions) > 0")
    per_store = (
        join_dimension(
            per_key,
            matchable.selectExpr(*MATCH_KEY, "true AS matches"),
            MATCH_KEY,
            "left",
        )
        .groupBy("store_id")
        .agg(
            *named(
                sales="sum(lines)",
                matched="sum(if(matches, lines, 0))",
                unmatched_keys="count_if(matches IS NULL)",
            )
        )
    )
    return STORES.attach(per_store, feeds, spread_by=()).selectExpr(
        "store_id",
        "store_name",
        "sales",
        "matched",
        "matched / sales AS match_rate",
        "unmatched_keys",
    )


def sample_unknown_sales(
    feeds: Feeds, sample_size: int = SAMPLE_PER_STORE, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` sales with an unknown key from each store.

    Sales with the lowest ``line_id`` hash are selected, so the sample is deterministic for a seed.
    ``weight`` is the number of the store's unknown-key sales that each sampled row represents.
    """
    sales = feeds.sales.select("line_id", "store_id", *MATCH_KEY)
    unknown_sales = materialize(filter_unknown_keys(sales, feeds.customers, LINE_KEY))
    sampled = top_per_group(
        unknown_sales, ["store_id"], f"xxhash64(line_id, {seed}), line_id", sample_size
    )
    store_counts = unknown_sales.groupBy("store_id").agg(
        *named(store_unknown="count(*)")
    )
    return join_dimension(sampled, store_counts, ["store_id"]).selectExpr(
        *sales.columns,
        "store_unknown",
        f"store_unknown / least(store_unknown, {sample_size}) AS weight",
    )


def gateway_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of total, malformed and late sale lines for each gateway."""
    return daily_gateway_stats(Feeds.in_folder(spark, data_dir).lines(SALE))


def repeated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate receipt lines, classified as resends or conflicts."""
    return find_duplicate_receipt_lines(Feeds.in_folder(spark, data_dir).sales)


def store_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each store's sales that match a customer."""
    return match_rates(Feeds.in_folder(spark, data_dir))


def unknown_sales_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample sales with unknown keys for manual review, stratified by store."""
    return sample_unknown_sales(Feeds.in_folder(spark, data_dir))
