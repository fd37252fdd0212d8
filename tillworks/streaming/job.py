"""Base classes that manage output directories, checkpoints and triggers for streaming jobs."""

import logging
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Mapping
from datetime import timedelta
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.times import format_duration
from tillworks.session import with_defaults
from tillworks.sinks.batch_log import BatchLog
from tillworks.sinks.outputs import Output, sum_counters, run_concurrently
from tillworks.sources.tables import ORIGIN_COLUMN, assign_line_ids

logger = logging.getLogger(__name__)

# State may exceed memory, so keep it on executor disks and checkpoint only each batch's changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under ``folder``.

    A job restarted with the same folder resumes from its checkpoint. Spark replays the in-flight
    micro-batch with the same ID and rows, and jobs key their writes by batch ID, which gives
    exactly-once output.
    """

    output_mode = "append"

    def __init__(self, stream_df: DataFrame, folder: str) -> None:
        self.spark = stream_df.sparkSession
        self._source = stream_df
        self.stream = stream_df.drop(ORIGIN_COLUMN)
        self.folder = folder
        self.counters: Counter[str] = Counter()

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> Mapping[str, int] | None:
        """Write one micro-batch and return its counters, if any."""

    def start(self, every: timedelta | None = None) -> StreamingQuery:
        """Start in the background with trigger interval ``every``, or ``availableNow`` if unset."""
        trigger = (
            {"availableNow": True}
            if every is None
            else {"processingTime": format_duration(every)}
        )
        writer = (
            self._source.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._store_and_count)
            .trigger(**trigger)
        )
        with with_defaults(self.spark, ROCKSDB_STATE_SETTINGS):
            return writer.start()

    def catch_up(self) -> Self:
        """Process all available input, then stop."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self

    def follow(self, every: timedelta) -> None:
        """Run with trigger interval ``every``, blocking until the query terminates."""
        self.start(every).awaitTermination()

    def _store_and_count(self, batch_df: DataFrame, batch_id: int) -> None:
        if ORIGIN_COLUMN in batch_df.columns:
            batch_df = assign_line_ids(batch_df, batch_id)
        self.counters.update(self.store(batch_df, batch_id))
        logger.info(
            "%s stored batch %d %s", type(self).__name__, batch_id, dict(self.counters)
        )


class AppendJob(StreamJob):
    """A stateless job that appends each micro-batch to named outputs."""

    @abstractmethod
    def outputs(self, batch_df: DataFrame) -> dict[str, Output]:
        """Return the outputs to append for a micro-batch, keyed by name."""

    def store(self, batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        writes = [
            partial(self._log(name, output).write, batch_id, output)
            for name, output in self.outputs(batch_df).items()
        ]
        return sum_counters(run_concurrently(batch_df.sparkSession, *writes))

    def read(self, name: str) -> DataFrame:
        """Read all rows written to the named output."""
        return self._log(name, self.outputs(self.stream)[name]).read()

    def _log(self, name: str, output: Output) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/{name}", output.rows.schema)
