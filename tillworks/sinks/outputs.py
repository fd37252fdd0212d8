"""Batch outputs that are overwritten on each run."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from tillworks.functions.sql import named
from tillworks.sinks.workspace import glob_paths

# Override cluster defaults: always overwrite the whole output and write a _SUCCESS marker.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


@dataclass(frozen=True)
class Output:
    """A DataFrame to write and its partition columns.

    ``counters`` are aggregates observed during the write. They cover all rows, including those
    that the optional ``keep`` predicate then filters out.
    """

    rows: DataFrame
    partition_by: Sequence[str] = ()
    counters: Mapping[str, str] = field(default_factory=dict)
    keep: str | None = None


@dataclass(frozen=True)
class JobResult:
    """A job's output readers and counters."""

    readers: Mapping[str, Callable[[], DataFrame]]
    counters: Mapping[str, int]

    def read(self, name: str) -> DataFrame:
        """Read the named output from storage."""
        return self.readers[name]()


def overwrite_outputs(folder: str, **outputs: Output) -> JobResult:
    """Write each output to ``folder/<name>`` concurrently, overwriting any previous run.

    Nothing is written if any target directory contains unrelated files.
    """
    spark = next(iter(outputs.values())).rows.sparkSession
    for name, output in outputs.items():
        _require_safe_to_overwrite(spark, f"{folder}/{name}", output.partition_by)

    def read_output(name: str) -> DataFrame:
        source_df = outputs[name].rows
        stored_df = spark.read.schema(source_df.schema).parquet(f"{folder}/{name}")
        return stored_df.selectExpr(*source_df.columns)

    writes = [
        partial(replace_output, f"{folder}/{name}", out)
        for name, out in outputs.items()
    ]
    counters = sum_counters(run_concurrently(spark, *writes))
    return JobResult({name: partial(read_output, name) for name in outputs}, counters)


def replace_output(path: str, output: Output) -> dict[str, int]:
    """Overwrite ``path`` with the output and return its counters."""
    df = output.rows
    observation = Observation()
    if output.counters:
        df = df.observe(observation, *named(**output.counters))
    if output.keep:
        df = df.where(output.keep)
    writer = df.write.mode("overwrite").options(**_WRITE_OPTIONS)
    writer.partitionBy(*output.partition_by).parquet(path)
    return observation.get if output.counters else {}


def sum_counters(output_counters: Iterable[Mapping[str, int]]) -> dict[str, int]:
    """Sum counters by name across outputs."""
    totals = Counter()
    for counters in output_counters:
        totals.update(counters)
    return dict(totals)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@dataclass(frozen=True)
class TargetTable:
    """A table to overwrite, identified by a Parquet path or a catalog name."""

    location: str
    in_catalog: bool = False

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the table with ``df``, creating it if needed.

        Raises ``FileExistsError`` if the target directory contains unrelated files.
        """
        writer = df.write.mode("overwrite").partitionBy(*partition_by)
        if self.in_catalog:
            # Catalog tables persist this option, so it also applies to later inserts.
            writer.option("partitionOverwriteMode", "dynamic").saveAsTable(
                self.location
            )
            return
        _require_safe_to_overwrite(df.sparkSession, self.location, partition_by)
        writer.options(**_WRITE_OPTIONS).parquet(self.location)

    def replace_partitions(self, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        if self.in_catalog:
            writer.insertInto(self.location)
        else:
            writer.partitionBy(*partition_by).parquet(self.location)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the table's current contents, which are expected to match ``schema``."""
        if self.in_catalog:
            spark.catalog.refreshTable(self.location)
            return spark.table(self.location)
        return spark.read.schema(schema).parquet(self.location)


def _require_safe_to_overwrite(
    spark: SparkSession, folder: str, partition_by: Sequence[str]
) -> None:
    """Raise if ``folder`` contains non-Spark files that an overwrite would delete."""
    allowed_prefixes = ("part-", "_", ".", *(f"{column}=" for column in partition_by))
    for path in glob_paths(spark, f"{folder}/*"):
        if not path.rpartition("/")[2].startswith(allowed_prefixes):
            raise FileExistsError(f"{folder} is not a table: it holds {path}")
