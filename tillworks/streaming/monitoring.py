"""Streaming jobs that monitor sales gateways and card payment terminals."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.money import MONEY_TYPE
from tillworks.functions.sql import extend, named, evaluate_once
from tillworks.functions.times import (
    interval_literal,
    parse_zoned_timestamp,
    window_start,
)
from tillworks.operators.unions import union_all
from tillworks.operators.windows import HOUR, aggregate_per_window
from tillworks.sinks.batch_log import BatchLog
from tillworks.sinks.keyed_table import KeyedTable, aggregate_by_key, keep_latest_by_key
from tillworks.sinks.outputs import Output
from tillworks.sinks.workspace import new_folder
from tillworks.sources.layouts import SALE
from tillworks.sources.tables import stream_table
from tillworks.streaming.job import StreamJob

ALERT_SLIDE = timedelta(minutes=15)

# Alert threshold N: a window triggers an alert if more than 1 in N of its lines is malformed.
MAX_REJECT_ONE_IN = 5

MAX_IDLE_GAP = timedelta(hours=6)


class RejectRateAlerts(StreamJob):
    """Flags high malformed-line rates per gateway over one-hour sliding windows of arrival time."""

    output_mode = "update"

    def __init__(
        self, sale_lines: DataFrame, folder: str, one_in: int = MAX_REJECT_ONE_IN
    ) -> None:
        aggs = {"lines": "count(*)", "malformed": "count(reason)"}
        validated = SALE.checked(sale_lines)
        windows = aggregate_per_window(
            validated, HOUR, ["gateway_id"], "received_at", ALERT_SLIDE, **aggs
        )
        key_cols = ["gateway_id", "window_start"]
        super().__init__(windows.select(*key_cols, *aggs), folder)
        self.one_in = one_in
        self._windows = KeyedTable(
            self.spark,
            f"{folder}/windows",
            self.stream.schema,
            keep_latest_by_key(key_cols),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._windows.merge(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return the active alerts. Valid lines can still clear an alert until it ``is_final``.

        An alert becomes final once a line from any gateway arrives after its window has ended.
        """
        windows = self._windows.read()
        alerts = windows.where(f"malformed * {self.one_in} > lines")
        last_closed_start = windows.agg(
            *named(start=f"max(window_start) - {interval_literal(HOUR)}")
        ).scalar()
        return alerts.withColumn("is_final", F.col("window_start") <= last_closed_start)


class GatewaySilences(StreamJob):
    """Detects gaps longer than ``max_idle_gap`` in each gateway's activity.

    State holds only the activity sessions between gaps. Each micro-batch is pre-aggregated to one
    interval per gateway and ``max_idle_gap`` window before it is merged with the stored sessions,
    so high-volume gateways do not skew the merge.
    """

    def __init__(
        self, sale_lines: DataFrame, folder: str, max_idle_gap: timedelta = MAX_IDLE_GAP
    ) -> None:
        arrivals = sale_lines.select("gateway_id", "received_at").where(
            "gateway_id IS NOT NULL"
        )
        super().__init__(arrivals, folder)
        self.longest_pause = max_idle_gap
        self._spells = BatchLog(
            self.spark,
            f"{folder}/spells",
            "gateway_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, backlog bigint",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        arrival_counts = batch_df.groupBy(
            "gateway_id", *named(first_at="received_at")
        ).agg(*named(last_at="max(received_at)", backlog="count(*)"))
        batch_intervals = _merge_activity_intervals(
            extend(arrival_counts, spell=window_start("first_at", self.longest_pause))
        )
        intervals = union_all([batch_intervals, self._spells.read_previous(batch_id)])

        window_spec = "PARTITION BY gateway_id ORDER BY first_at"
        prev_end = f"max(last_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        flagged = extend(
            intervals,
            opens=f"first_at > {prev_end} + {interval_literal(self.longest_pause)}",
            backlog=f"sum(backlog) OVER ({window_spec} RANGE CURRENT ROW)",
        )
        sessions = _merge_activity_intervals(
            extend(flagged, spell=f"count_if(opens) OVER ({window_spec})")
        )
        self._spells.write(batch_id, Output(sessions))

    def read(self) -> DataFrame:
        """Return the inactivity gaps so far. ``backlog`` counts the lines that ended each gap."""
        return (
            self._spells.read(self._spells.batches()[-1:])
            .selectExpr(
                "gateway_id",
                "lag(last_at) OVER (PARTITION BY gateway_id ORDER BY first_at) AS silent_from",
                "first_at AS silent_to",
                "backlog",
            )
            .where("silent_from IS NOT NULL")
        )


def _merge_activity_intervals(intervals: DataFrame) -> DataFrame:
    merged = intervals.groupBy("gateway_id", "spell").agg(
        *named(
            first_at="min(first_at)",
            last_at="max(last_at)",
            backlog="min_by(backlog, first_at)",
        )
    )
    return merged.drop("spell")


class TerminalTotals(StreamJob):
    """Counts and sums card payments per terminal and window, deduplicated by ``message_id``."""

    def __init__(
        self, messages: DataFrame, folder: str, length: timedelta = HOUR
    ) -> None:
        payments = messages.drop("received_at", "magnet_holder_name")
        super().__init__(payments.dropDuplicates(["message_id"]), folder)
        self.length = length
        self._totals = KeyedTable(
            self.spark,
            f"{folder}/totals",
            "window_start timestamp_ntz, store_id string, terminal_id string, payments bigint,"
            f" amount {MONEY_TYPE}",
            aggregate_by_key(
                ["window_start", "store_id", "terminal_id"],
                payments="sum(payments)",
                amount="sum(amount)",
            ),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        aggs = {"payments": "count(*)", "amount": f"cast(sum(amount) AS {MONEY_TYPE})"}
        payments = extend(
            batch_df, paid_at=evaluate_once(parse_zoned_timestamp("tx_time_stamp"))
        )
        batch_totals = aggregate_per_window(
            payments, self.length, ["store_id", "terminal_id"], "paid_at", **aggs
        )
        self._totals.merge(batch_totals, batch_id)

    def read(self) -> DataFrame:
        """Return the running totals. Payments without a valid timestamp are excluded."""
        return self._totals.read()


def stream_reject_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-hour sliding windows where over 20% of a gateway's sale lines were malformed."""
    lines = stream_table(spark, data_dir, "sale_feed")
    return (
        RejectRateAlerts(lines, new_folder(spark, "alerts"))
        .catch_up()
        .read()
        .drop("is_final")
    )


def stream_gateway_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gateway inactivity gaps over six hours, each with the backlog sent on recovery."""
    lines = stream_table(spark, data_dir, "sale_feed")
    return GatewaySilences(lines, new_folder(spark, "silences")).catch_up().read()


def stream_terminal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and sum of deduplicated card payments per terminal and hour."""
    messages = stream_table(spark, data_dir, "pos_transactions")
    return TerminalTotals(messages, new_folder(spark, "terminals")).catch_up().read()
