"""An append-only table partitioned by batch number."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from tillworks.sinks.outputs import Output, replace_output
from tillworks.sinks.workspace import glob_paths

BATCH_COLUMN = "batch_no"


class BatchLog:
    """An append-only Parquet table in which writing an existing batch overwrites it.

    This makes micro-batch replays idempotent. A batch is committed only once Spark has written its
    ``_SUCCESS`` marker, so partial writes are never read.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def __contains__(self, batch_no: int) -> bool:
        return bool(glob_paths(self.spark, f"{self.folder(batch_no)}/_SUCCESS"))

    def write(self, batch_no: int, output: Output) -> dict[str, int]:
        """Write the output as batch ``batch_no`` and return its counters."""
        return replace_output(self.folder(batch_no), output)

    def batches(self, before: int | None = None) -> list[int]:
        """List committed batch numbers in ascending order, optionally only those below ``before``."""
        markers = glob_paths(self.spark, f"{self.folder('*')}/_SUCCESS")
        batch_numbers = (
            int(marker.removesuffix("/_SUCCESS").rpartition("=")[2])
            for marker in markers
        )
        return sorted(
            batch_no
            for batch_no in batch_numbers
            if before is None or batch_no < before
        )

    def read(self, batches: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self.read_numbered(batches).selectExpr(*self.schema.names)

    def read_previous(self, batch_no: int) -> DataFrame:
        """Read the micro-batch preceding ``batch_no``, or return an empty DataFrame for batch 0."""
        return self.read([batch_no - 1] if batch_no else [])

    def read_numbered(self, batches: Iterable[int] | None = None) -> DataFrame:
        """Like ``read``, but include the batch number column."""
        folders = list(map(self.folder, self.batches() if batches is None else batches))
        reader = self.spark.read.schema(
            StructType([*self.schema, StructField(BATCH_COLUMN, LongType())])
        )
        if folders:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*folders)

    def folder(self, batch_no: int | str) -> str:
        """Return the partition path for ``batch_no``."""
        return f"{self.path}/{BATCH_COLUMN}={batch_no}"
