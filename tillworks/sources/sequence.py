"""A fixed-rate sequence source for running the window jobs without input files."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
    duration_to_micros,
    timestamp_literal,
)


@dataclass(frozen=True)
class TickSequence:
    """Generates the integers in ``[first, stop)`` at a rate of ``per_second`` ticks per second.

    The sequence ends early once it has run for ``max_duration``.
    """

    first: int = 0
    stop: int = 1000
    per_second: int = 4
    max_duration: timedelta = timedelta(seconds=20)

    def __post_init__(self) -> None:
        if self.per_second <= 0:
            raise ValueError("a sequence needs a positive rate")

    @property
    def length(self) -> int:
        """The number of ticks in the sequence."""
        max_ticks = -(
            -duration_to_micros(self.max_duration)
            * self.per_second
            // MICROS_PER_SECOND
        )
        return max(0, min(self.stop - self.first, max_ticks))

    def read(self, spark: SparkSession, started_at: datetime) -> DataFrame:
        """Return all ticks as a batch DataFrame with ``seq_no`` and ``event_time`` columns."""
        return self._ticks(spark.range(self.length), started_at)

    def stream(self, spark: SparkSession, started_at: datetime) -> DataFrame:
        """Return the ticks as a streaming DataFrame with one second of data per micro-batch."""
        reader = spark.readStream.format("rate-micro-batch").option(
            "rowsPerBatch", self.per_second
        )
        ids_df = reader.load().selectExpr("value AS id").where(f"id < {self.length}")
        return self._ticks(ids_df, started_at)

    def _ticks(self, ids_df: DataFrame, started_at: datetime) -> DataFrame:
        elapsed_micros = f"id * {MICROS_PER_SECOND} DIV {self.per_second}"
        event_time = from_epoch_micros(
            f"{epoch_micros(timestamp_literal(started_at))} + {elapsed_micros}"
        )
        return ids_df.selectExpr(
            f"id + {self.first} AS seq_no", f"{event_time} AS event_time"
        )
