"""Customer shopping behaviour: purchase profiles and visit sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.sql import named
from tillworks.functions.times import (
    epoch_micros,
    from_epoch_micros,
    duration_to_micros,
)
from tillworks.operators.ordered import KeyOrder
from tillworks.operators.sessions import with_sessions
from tillworks.plans.matching import (
    CUSTOMER_KEY,
    MATCH_KEY,
    LINE_KEY,
    match_to_customers,
    matchable_customers,
)
from tillworks.sources.feeds import Feeds
from tillworks.sources.layouts import RECEIPT_KEY

VISIT_TIMEOUT = timedelta(minutes=30)


def purchase_profiles(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return counts, first and last sale time and the main store for each matchable customer.

    Sales are aggregated by receipt, then store, then key, which gives distinct counts
    without collecting all of a customer's sales in one task.
    """

    def aggregate_sales(
        df: DataFrame, group_cols: list[str], **extra_aggs: str
    ) -> DataFrame:
        return df.groupBy(*MATCH_KEY, *group_cols).agg(
            *named(
                sales="sum(sales)",
                returns="sum(returns)",
                first_sold_at="min(first_sold_at)",
                last_sold_at="max(last_sold_at)",
                **extra_aggs,
            )
        )

    lines = sales.selectExpr(
        "*",
        "1 AS sales",
        "int(quantity < 0) AS returns",
        "sold_at AS first_sold_at",
        "sold_at AS last_sold_at",
    )
    per_receipt = aggregate_sales(lines, list(RECEIPT_KEY))
    per_store = aggregate_sales(per_receipt, ["store_id"], receipts="count(*)")
    per_key = aggregate_sales(
        per_store,
        [],
        receipts="sum(receipts)",
        stores="count(*)",
        main_store_id="min(struct(-sales, store_id)).store_id",
    )
    count_cols = ["sales", "returns", "receipts", "stores"]
    return (
        matchable_customers(customers)
        .join(per_key, list(MATCH_KEY), "left")
        .fillna(0, count_cols)
        .select(
            *CUSTOMER_KEY, *count_cols, "first_sold_at", "last_sold_at", "main_store_id"
        )
    )


def sessionize_visits(
    sales: DataFrame, customers: DataFrame, timeout: timedelta = VISIT_TIMEOUT
) -> DataFrame:
    """Group each matchable customer's sales into visits, split at gaps of ``timeout`` or more."""
    events = sales.where("sold_at IS NOT NULL").selectExpr(
        *MATCH_KEY, f"{epoch_micros('sold_at')} AS at", *LINE_KEY, *RECEIPT_KEY
    )
    order = KeyOrder.of(events, MATCH_KEY, ["at", *RECEIPT_KEY], row_id=LINE_KEY)
    order, events = order.shed_keys_missing_from(events, matchable_customers(customers))
    receipts = events.groupBy(*MATCH_KEY, *order.order).agg(*named(sales="count(*)"))
    per_store = (
        with_sessions(receipts, order, max_gap=duration_to_micros(timeout) - 1)
        .groupBy(*MATCH_KEY, "session", "store_id")
        .agg(
            *named(
                first_at="min(at)",
                last_at="max(at)",
                sales="sum(sales)",
                receipts="count(DISTINCT tx_id)",
            )
        )
    )
    visit_aggs = {
        "visit_start": from_epoch_micros("min(first_at)"),
        "visit_end": from_epoch_micros("max(last_at)"),
        "sales": "sum(sales)",
        "receipts": "sum(receipts)",
        "stores": "count(*)",
    }
    per_visit = per_store.groupBy(*MATCH_KEY, "session").agg(*named(**visit_aggs))
    return match_to_customers(per_visit, customers).select(*CUSTOMER_KEY, *visit_aggs)


def customer_purchase_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reported customer's purchase profile: volume, frequency, timing and stores."""
    feeds = Feeds.in_folder(spark, data_dir)
    return purchase_profiles(feeds.sales, feeds.customers)


def customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's shopping visits, using a 30-minute inactivity timeout."""
    feeds = Feeds.in_folder(spark, data_dir)
    return sessionize_visits(feeds.sales, feeds.customers)
