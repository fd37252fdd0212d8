"""Size estimates and partition sizing that do not require running a Spark job."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.settings import BROADCAST_BYTES

# Enough input to justify a task, although Spark does not create file splits this small.
_TASK_BYTES = 256 * 1024


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the source files of ``df``. Unknown sizes count as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).computeStats().sizeInBytes())
        for i in range(sources.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within the broadcast threshold.

    Input size is an upper bound for any plan that does not multiply rows. Reductions from filters
    and aggregations are ignored.
    """
    return input_bytes(df) <= BROADCAST_BYTES.get(df.sparkSession)


def repartition_if_small(df: DataFrame, column: str) -> DataFrame:
    """Repartition small input across cores before expensive work. Larger input is unchanged."""
    tasks = min(
        input_bytes(df) // _TASK_BYTES, df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(tasks, column) if tasks > 1 and fits_broadcast(df) else df


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
