"""Event-time window counts and sums that never drop late data."""

from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.numbers import parse_integer
from tillworks.functions.sql import extend, named
from tillworks.functions.times import window_start
from tillworks.operators.unions import union_all
from tillworks.operators.windows import SECOND, count_per_window, sum_per_window
from tillworks.sinks.batch_log import BatchLog
from tillworks.sinks.keyed_table import KeyedTable, aggregate_by_key
from tillworks.sinks.outputs import Output, TargetTable
from tillworks.sinks.workspace import glob_paths, materialize_with_metrics, new_folder
from tillworks.sources.schemas import WINDOW_COUNTS_SCHEMA
from tillworks.sources.sequence import TickSequence
from tillworks.sources.tables import stream_table
from tillworks.streaming.job import StreamJob

WINDOW_KEY = ("window_start", "window_end")

# The counts table is partitioned by hour, encoded as yyyyMMddHH (e.g. 2026030212).
_HOUR_COLUMN = "hour"
_HOUR_NUMBER_EXPR = """
    ((year(window_start) * 100L + month(window_start)) * 100 + day(window_start)) * 100
    + hour(window_start)"""
_COUNTS_TABLE_SCHEMA = f"{WINDOW_COUNTS_SCHEMA}, {_HOUR_COLUMN} bigint"


class WindowCounts(StreamJob):
    """Maintains per-window event counts in ``target``.

    ``folder`` identifies the run: a new folder overwrites the output of earlier runs, and reusing
    one resumes its run. The table is the only state. Each micro-batch after the first reads and
    overwrites only the hourly partitions it has events for, so its cost does not grow over time.
    """

    def __init__(
        self,
        events: DataFrame,
        folder: str,
        target: TargetTable,
        length: timedelta = SECOND,
    ) -> None:
        super().__init__(events.select("event_time"), folder)
        self.target = target
        self.length = length
        self._staged = BatchLog(self.spark, f"{folder}/staged", _COUNTS_TABLE_SCHEMA)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = extend(
            count_per_window(batch_df, self.length), **{_HOUR_COLUMN: _HOUR_NUMBER_EXPR}
        )
        if batch_id == 0:
            self.target.replace(
                batch_counts.hint("rebalance", _HOUR_COLUMN), [_HOUR_COLUMN]
            )
            return
        # Stage the new totals first so a replayed batch publishes them without double counting.
        if batch_id not in self._staged:
            batch_counts, metrics = materialize_with_metrics(
                batch_counts, hours=f"collect_set({_HOUR_COLUMN})"
            )
            existing = self.target.read(batch_df.sparkSession, _COUNTS_TABLE_SCHEMA)
            combined = union_all(
                [
                    existing.where(existing[_HOUR_COLUMN].isin(metrics["hours"])),
                    batch_counts,
                ]
            )
            totals = combined.groupBy(*WINDOW_KEY, _HOUR_COLUMN).agg(
                *named(value="sum(value)")
            )
            self._staged.write(batch_id, Output(totals.hint("rebalance", _HOUR_COLUMN)))
        self.target.replace_partitions(self._staged.read([batch_id]), [_HOUR_COLUMN])

    def catch_up(self) -> Self:
        super().catch_up()
        if not glob_paths(self.spark, f"{self.folder}/checkpoint/commits/[0-9]*"):
            self.target.replace(self._staged.read([]), [_HOUR_COLUMN])
        return self

    def read(self) -> DataFrame:
        """Return the window counts from the target table."""
        return self.target.read(self.spark, _COUNTS_TABLE_SCHEMA).drop(_HOUR_COLUMN)


class SequenceCounts(WindowCounts):
    """Counts ticks per window for a finite sequence generated at its configured rate."""

    def __init__(
        self,
        spark: SparkSession,
        sequence: TickSequence,
        started_at: datetime,
        target: TargetTable,
        length: timedelta = SECOND,
    ) -> None:
        ticks = sequence.stream(spark, started_at)
        super().__init__(ticks, new_folder(spark, "sequence"), target, length)
        self.sequence = sequence
        self._has_ended = False

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._has_ended:
            # Stopping the query may interrupt this batch, so it must not start a table overwrite.
            return
        super().store(batch_df, batch_id)
        self._has_ended = (
            batch_id + 1
        ) * self.sequence.per_second >= self.sequence.length

    def catch_up(self) -> Self:
        query = self.start(every=SECOND)
        try:
            while not (self._has_ended or query.awaitTermination(timeout=0.1)):
                continue
        finally:
            query.stop()
        return self


class WindowSums(StreamJob):
    """Sums integer lines per window. Unparsable lines and null event times go to ``set_aside``."""

    def __init__(
        self, lines: DataFrame, folder: str, length: timedelta = SECOND
    ) -> None:
        reason = """
            CASE WHEN value IS NULL THEN 'not_an_integer'
                 WHEN event_time IS NULL THEN 'no_time' END"""
        super().__init__(
            extend(extend(lines, value=parse_integer("line")), reason=reason), folder
        )
        self.length = length
        self.set_aside = BatchLog(
            self.spark, f"{folder}/set_aside", self.stream.drop("value").schema
        )
        self._sums = KeyedTable(
            self.spark,
            f"{folder}/sums",
            sum_per_window(self.stream, length).schema,
            aggregate_by_key(WINDOW_KEY, lines="sum(lines)", value="sum(value)"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        self._sums.merge(
            sum_per_window(batch_df.where("reason IS NULL"), self.length), batch_id
        )
        rejected = batch_df.where("reason IS NOT NULL").drop("value")
        return self.set_aside.write(
            batch_id, Output(rejected, counters={"set_aside": "count(*)"})
        )

    def read(self) -> DataFrame:
        """Return the line count (``lines``) and sum (``value``) per window."""
        return self._sums.read()


class DistinctWindowCounts(StreamJob):
    """Counts distinct ticks and runs per window, dropping duplicates however late they arrive."""

    def __init__(
        self, ticks: DataFrame, folder: str, length: timedelta = SECOND
    ) -> None:
        # Explode each tick into two rows: the tick and a marker that its run was active in the window.
        explode_expr = f"""
            inline(array(struct(true AS is_tick, seq_no, event_time),
                         struct(false AS is_tick, 0L AS seq_no,
                                {window_start("event_time", length)} AS event_time)))"""
        valid_ticks = ticks.where("event_time IS NOT NULL")
        super().__init__(
            valid_ticks.selectExpr("run_id", explode_expr).dropDuplicates(), folder
        )
        self.length = length
        self._counts = KeyedTable(
            self.spark,
            f"{folder}/counts",
            "window_start timestamp_ntz, value bigint, runs bigint",
            aggregate_by_key(["window_start"], value="sum(value)", runs="sum(runs)"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        windows = batch_df.groupBy(
            *named(window_start=window_start("event_time", self.length))
        )
        batch_counts = windows.agg(
            *named(value="count_if(is_tick)", runs="count_if(NOT is_tick)")
        )
        self._counts.merge(batch_counts, batch_id)

    def read(self) -> DataFrame:
        """Return the distinct tick count (``value``) and run count (``runs``) per window."""
        return self._counts.read()


def window_counts_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the second main job: count ticks per second into a table that each run overwrites."""
    folder = new_folder(spark, "window-counts")
    ticks = stream_table(spark, data_dir, "ticks")
    return (
        WindowCounts(ticks, folder, TargetTable(f"{folder}/counts")).catch_up().read()
    )


def window_sums_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-second sums of a stream with one integer per line."""
    lines = stream_table(spark, data_dir, "tally_feed")
    return WindowSums(lines, new_folder(spark, "window-sums")).catch_up().read()


def stream_deduplicated_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticks per second after deduplicating redelivered ticks."""
    ticks = stream_table(spark, data_dir, "ticks")
    return (
        DistinctWindowCounts(ticks, new_folder(spark, "distinct-counts"))
        .catch_up()
        .read()
    )
