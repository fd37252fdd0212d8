"""Intermediate tables on shared cluster storage.

Data that must survive executor loss is written under ``spark.checkpoint.dir``. Each use gets a new
subdirectory, and cleanup is left to the cluster's retention policy.
"""

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession

from tillworks.functions.sql import named

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate the lineage."""
    path = new_folder(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute global aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, *named(**aggregates)))
    return materialized_df, observation.get


def materialize_with_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching ``condition`` in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        rows, rows=f"count_if({condition})"
    )
    return materialized_df, metrics["rows"]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern on any Hadoop-compatible file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in statuses or ()]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _local_temp_folder().name


@functools.cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillworks-", ignore_cleanup_errors=True)
