"""Card payments: parse terminal messages and reconcile each payment with its receipt."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.money import add_values, line_value, sum_values, to_money
from tillworks.functions.sql import extend, named
from tillworks.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    duration_to_micros,
    parse_zoned_timestamp,
)
from tillworks.operators.pairing import pair_closest
from tillworks.sinks.outputs import JobResult, Output, overwrite_outputs
from tillworks.sinks.workspace import new_folder
from tillworks.sources.feeds import Feeds
from tillworks.sources.layouts import RECEIPT_KEY, RECEIPT_LINE_KEY
from tillworks.sources.tables import read_table

MAX_PAYMENT_GAP = timedelta(seconds=300)


def parse_card_payments(messages: DataFrame) -> DataFrame:
    """Deduplicate and parse messages, adding a UTC time, a ``deliveries`` count and a ``status``."""
    status_expr = """
        CASE WHEN paid_at IS NULL THEN 'bad_time'
             WHEN store_id IS NULL THEN 'no_store'
             WHEN amount IS NULL THEN 'no_amount'
             ELSE 'ok' END AS status"""
    return (
        messages.groupBy(*messages.columns)
        .agg(*named(deliveries="count(*)"))
        .selectExpr(
            "message_id",
            f"{parse_zoned_timestamp('tx_time_stamp')} AS paid_at",
            "store_id",
            "terminal_id",
            "amount",
            "nullif(trim(substring_index(magnet_holder_name, '/', 1)), '') AS holder_last_name",
            "deliveries",
        )
        .selectExpr("*", status_expr)
    )


def load_card_payments(messages: DataFrame, folder: str) -> JobResult:
    """Parse the messages and write the ``payments`` output."""
    counters = {
        "payments": "count(*)",
        "payments_incomplete": "count_if(status != 'ok')",
    }
    return overwrite_outputs(
        folder, payments=Output(parse_card_payments(messages), counters=counters)
    )


def receipt_totals(sales: DataFrame) -> DataFrame:
    """Compute each receipt's ``total`` and earliest ``sold_at`` from each line's latest version."""
    latest_agg = "max(struct(received_at, line_id, sold_at, quantity, price, discount))"
    lines = (
        sales.groupBy(*RECEIPT_LINE_KEY)
        .agg(*named(latest=latest_agg))
        .select(*RECEIPT_KEY, "latest.*")
    )
    return (
        extend(lines, due=add_values(line_value(), line_value("-1", "discount")))
        .groupBy(*RECEIPT_KEY)
        .agg(*named(total=to_money(sum_values("due")), sold_at="min(sold_at)"))
    )


def reconcile(
    payments: DataFrame, sales: DataFrame, max_gap: timedelta = MAX_PAYMENT_GAP
) -> DataFrame:
    """Match parsed payments to receipts, adding ``tx_id`` and ``gap_seconds`` (null if unmatched).

    A payment can match a receipt with the same store and amount if their timestamps are at most
    ``max_gap`` apart. Matching is one-to-one and takes the closest pairs first.
    """
    payment_events = payments.selectExpr(
        "store_id",
        "amount",
        f"{epoch_micros('paid_at')} AS at",
        "message_id AS left_id",
    )
    receipt_events = receipt_totals(sales).selectExpr(
        "store_id",
        "try_cast(total AS decimal(18,2)) AS amount",
        f"{epoch_micros('sold_at')} AS at",
        "tx_id AS right_id",
    )
    pairs = pair_closest(
        payment_events.dropna(),
        receipt_events.dropna(),
        ["store_id", "amount"],
        duration_to_micros(max_gap),
    )
    matches = pairs.selectExpr(
        "left_id AS message_id",
        "right_id AS tx_id",
        f"gap / {MICROS_PER_SECOND}D AS gap_seconds",
    )
    return payments.select("message_id", "store_id").join(matches, "message_id", "left")


def ingest_card_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest card payments into a typed, deduplicated table with parsed timestamps."""
    messages = read_table(spark, data_dir, "pos_transactions")
    return load_card_payments(messages, new_folder(spark, "payments")).read("payments")


def payments_matched_to_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payments one-to-one with receipts to expose double charges and unmatched payments."""
    payments = parse_card_payments(read_table(spark, data_dir, "pos_transactions"))
    return reconcile(payments, Feeds.in_folder(spark, data_dir).sales)
