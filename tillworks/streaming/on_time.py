"""Streaming jobs that emit one final count per window, excluding events that arrive late."""

import time
from abc import abstractmethod
from collections import Counter
from datetime import timedelta
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.sql import extend, named
from tillworks.functions.times import (
    epoch_micros,
    interval_literal,
    duration_to_micros,
    window_start,
)
from tillworks.operators.unions import union_all
from tillworks.operators.windows import SECOND
from tillworks.sinks.batch_log import BatchLog
from tillworks.sinks.outputs import Output
from tillworks.sinks.workspace import new_folder
from tillworks.sources.schemas import WINDOW_COUNTS_SCHEMA
from tillworks.sources.tables import stream_table
from tillworks.streaming.job import StreamJob
from tillworks.streaming.windows import WINDOW_KEY

# Sentinel watermarks, in epoch microseconds, that fall before and after all windows.
_DAWN, _END_OF_INPUT = -(2**62), 2**62


class _WindowFinalization(NamedTuple):
    """Marks windows ending in ``(since, until]`` as final, with counts as of ``last_batch``."""

    number: int
    last_batch: int
    since: int
    until: int


class FinalWindowCounts(StreamJob):
    """Emits each window once, when all available input is read and the watermark passes its end.

    Spark's built-in watermark advances after every micro-batch, so the rows it drops would depend
    on batch boundaries and file order. This job tracks its own watermark, the maximum of ``clock``,
    and closes windows only once it has caught up. State holds just the open windows and one row of
    running totals, from which the counters are read so that they survive a restart.
    """

    def __init__(
        self, ticks: DataFrame, folder: str, length: timedelta, clock: str
    ) -> None:
        start = window_start("event_time", length)
        windowed = extend(
            ticks,
            window_start=start,
            window_end=f"{start} + {interval_literal(length)}",
        )
        super().__init__(windowed, folder)
        self.emitted = BatchLog(self.spark, f"{folder}/counts", WINDOW_COUNTS_SCHEMA)
        self._clock = clock
        state_schema = (
            f"{WINDOW_COUNTS_SCHEMA}, late bigint, untimed bigint, clock bigint"
        )
        self._working = BatchLog(self.spark, f"{folder}/working", state_schema)
        finalization_schema = ", ".join(
            f"{name} bigint" for name in _WindowFinalization._fields
        )
        self._closings = BatchLog(self.spark, f"{folder}/closings", finalization_schema)
        last_finalization = self._closings.read(self._closings.batches()[-1:]).first()
        self._closing = _WindowFinalization(
            *last_finalization or (-1, -1, _DAWN, _DAWN)
        )

    @abstractmethod
    def _is_late(self) -> str:
        """Return the SQL predicate for late ticks, which are excluded from the counts."""

    @abstractmethod
    def _set_aside(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the micro-batch's data for already emitted windows to a side output."""

    @property
    def _is_closed(self) -> str:
        return _window_ended_expr(self._closing.until)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._closing.until == _END_OF_INPUT:
            raise RuntimeError(
                f"the stream in {self.folder} was finished and takes no more input"
            )
        is_late = self._is_late()
        increments = batch_df.selectExpr(
            *(f"if({is_late}, NULL, {bound}) AS {bound}" for bound in WINDOW_KEY),
            f"bigint(NOT ({is_late})) AS value",
            f"bigint({is_late}) AS late",
            "bigint(event_time IS NULL) AS untimed",
            f"{self._clock} AS clock",
        )
        rollup_keys = {
            bound: f"if({self._is_closed}, NULL, {bound})" for bound in WINDOW_KEY
        }
        prev_state = extend(self._working.read_previous(batch_id), **rollup_keys)
        aggs = named(
            value="sum(value)",
            late="sum(late)",
            untimed="sum(untimed)",
            clock="max(clock)",
        )
        state = union_all([increments, prev_state]).groupBy(*WINDOW_KEY).agg(*aggs)
        self._working.write(batch_id, Output(state))
        self._set_aside(batch_df, batch_id)

    def catch_up(self) -> Self:
        """Process all available input, then emit the windows that have become final."""
        super().catch_up()
        state = self._working.read(self._working.batches()[-1:])
        aggs = named(
            clock=f"nvl(max(clock), {_DAWN}L)",
            counted_ticks="nvl(sum(value), 0)",
            late_ticks="nvl(sum(late), 0)",
            untimed_ticks="nvl(sum(untimed), 0)",
        )
        self.counters = Counter(state.agg(*aggs).first().asDict())
        self._close_until(self.counters.pop("clock"))
        return self

    def follow(self, interval: timedelta) -> None:
        while True:
            self.catch_up()
            time.sleep(interval.total_seconds())

    def finish(self) -> Self:
        """Process all available input, mark the stream as ended and emit the remaining windows."""
        self.catch_up()._close_until(_END_OF_INPUT)
        return self

    def _close_until(self, watermark: int) -> None:
        # Each finalization is logged before its windows are emitted (write-ahead), so an
        # interrupted one replays with the same result.
        self._emit()
        if watermark > self._closing.until:
            last_batch_id = max(self._working.batches(), default=-1)
            finalization = _WindowFinalization(
                self._closing.number + 1, last_batch_id, self._closing.until, watermark
            )
            columns = named(
                **{name: f"{value}L" for name, value in finalization._asdict().items()}
            )
            self._closings.write(
                finalization.number,
                Output(self.spark.range(0, 1, 1, 1).select(columns)),
            )
            self._closing = finalization
            self._emit()
        self.counters["windows_emitted"] = self.emitted.read().count()

    def _emit(self) -> None:
        finalization_id, last_batch_id, prev_watermark, watermark = self._closing
        if finalization_id >= 0 and finalization_id not in self.emitted:
            state = self._working.read_previous(last_batch_id + 1)
            finalized = state.where(
                f"{_window_ended_expr(watermark)} AND NOT {_window_ended_expr(prev_watermark)}"
            )
            self.emitted.write(
                finalization_id, Output(finalized.select(*WINDOW_KEY, "value"))
            )


class OnTimeWindowCounts(FinalWindowCounts):
    """Counts ticks received before their window ended, using an arrival-time watermark.

    On-time ticks delivered after their window was emitted are counted in ``corrections``.
    """

    def __init__(
        self, ticks: DataFrame, folder: str, length: timedelta = SECOND
    ) -> None:
        timestamps = ticks.select("event_time", "received_at")
        super().__init__(timestamps, folder, length, clock=epoch_micros("received_at"))
        self.corrections = BatchLog(
            self.spark, f"{folder}/corrections", WINDOW_COUNTS_SCHEMA
        )

    def _is_late(self) -> str:
        return "received_at >= window_end"

    def _set_aside(self, batch_df: DataFrame, batch_id: int) -> None:
        corrections = self._working.read([batch_id]).where(self._is_closed)
        self.corrections.write(
            batch_id, Output(corrections.select(*WINDOW_KEY, "value"))
        )

    def catch_up(self) -> Self:
        super().catch_up()
        (corrected_count,) = (
            self.corrections.read().selectExpr("nvl(sum(value), 0)").first()
        )
        self.counters["corrected_ticks"] = corrected_count
        return self

    def read(self) -> DataFrame:
        """Return the on-time tick count (``value``) per emitted window, including corrections."""
        counts = union_all([self.emitted.read(), self.corrections.read()])
        return counts.groupBy(*WINDOW_KEY).agg(*named(value="sum(value)"))


class WatermarkedWindowCounts(FinalWindowCounts):
    """Counts events with no arrival time. The watermark is the max event time minus ``allowance``.

    Events delivered after their window was emitted are written to ``dropped``.
    """

    def __init__(
        self,
        events: DataFrame,
        folder: str,
        allowance: timedelta = timedelta(),
        length: timedelta = SECOND,
    ) -> None:
        clock = f"{epoch_micros('event_time')} - {duration_to_micros(allowance)}"
        super().__init__(events, folder, length, clock)
        self.dropped = BatchLog(self.spark, f"{folder}/dropped", events.schema)

    def _is_late(self) -> str:
        return self._is_closed

    def _set_aside(self, batch_df: DataFrame, batch_id: int) -> None:
        self.dropped.write(
            batch_id, Output(batch_df.where(self._is_closed).drop(*WINDOW_KEY))
        )

    def read(self) -> DataFrame:
        """Return the window counts emitted so far."""
        return self.emitted.read()


def _window_ended_expr(clock: int) -> str:
    return f"({epoch_micros('window_end')} <= {clock}L)"


def stream_on_time_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks in each one-second window that arrived before the window ended."""
    job = OnTimeWindowCounts(
        stream_table(spark, data_dir, "ticks"), new_folder(spark, "on-time")
    )
    return job.finish().read()


def stream_watermarked_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticks per second, emitting each window once when the event-time watermark passes it."""
    ticks = stream_table(spark, data_dir, "ticks")
    return (
        WatermarkedWindowCounts(ticks, new_folder(spark, "watermark")).finish().read()
    )
