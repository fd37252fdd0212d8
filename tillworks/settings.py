"""Limits that can be tuned through the Spark session configuration."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer limit with its configuration key and default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the value configured on the session, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Broadcast join threshold, in bytes of the underlying files. The in-memory size is about five
# times as large.
BROADCAST_BYTES = Setting("spark.tillworks.broadcastBytes", 10 * 1024 * 1024)

# Minimum row count for a hot key. Keys with fewer rows are never worth splitting across tasks.
HOT_KEY_ROWS = Setting("spark.tillworks.hotKeyRows", 50_000)

# Maximum number of rows that a single task processes in memory.
TASK_ROWS = Setting("spark.tillworks.taskRows", 200_000)

# Maximum sales per report record. The default is about 400 MB; Spark rows are limited to 2 GB.
MAX_SALES_PER_RECORD = Setting("spark.tillworks.recordSales", 2_000_000)

# Number of change sets a keyed table or a day of pending sales accumulates before a full snapshot.
CHANGES_PER_SNAPSHOT = Setting("spark.tillworks.changesPerSnapshot", 30)

# Maximum input bytes per micro-batch, so that a backlog is processed in checkpointed steps.
BATCH_BYTES = Setting("spark.tillworks.batchBytes", 1024**4)
