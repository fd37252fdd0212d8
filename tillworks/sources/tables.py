"""Readers for the input tables, from Parquet or from headerless text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.functions.sql import extend, named
from tillworks.operators.joins import join_dimension
from tillworks.settings import BATCH_BYTES
from tillworks.sinks.workspace import materialize
from tillworks.sources.schemas import TABLE_SCHEMAS

FORMATS = ("text", "parquet")

# Holds a text line's source file and split offset until its line ID is assigned.
ORIGIN_COLUMN = "_origin"

# Size of the line ID range reserved for each text delivery or micro-batch.
LINES_PER_DELIVERY = 10**12

_TEXT_LINE_COLUMNS = (
    "value AS line",
    "convert_timezone('UTC', cast(_metadata.file_modification_time AS timestamp_ntz)) AS file_time",
    f"struct(_metadata.file_path, _metadata.file_block_start) AS {ORIGIN_COLUMN}",
)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return read_input(spark, table_path(data_dir, table), table)


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir`` as a stream."""
    # The file stream source rejects a single-file path, but accepts a glob matching only that file.
    return stream_input(spark, table_path(data_dir, f"{{{table}}}"), table)


def read_input(
    spark: SparkSession,
    path: str,
    table: str,
    file_format: str = "parquet",
    delivery_no: int = 0,
) -> DataFrame:
    """Read the files at ``path`` using the schema declared for ``table``.

    For text input, IDs come from ``assign_line_ids``. The file modification time is used for
    ``received_at`` and the tally feed's ``event_time``. Columns unavailable in text are null.
    """
    if file_format == "text":
        return assign_line_ids(
            _conform_to_schema(spark.read.text(path), table), delivery_no
        )
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


def stream_input(
    spark: SparkSession,
    path: str,
    table: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files arriving at ``path``; the streaming equivalent of ``read_input``.

    Text lines carry ``ORIGIN_COLUMN`` instead of an ID. Streaming jobs assign IDs per micro-batch.
    """
    if files_per_batch:
        reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES.get(spark))
    if file_format == "text":
        return _conform_to_schema(reader.text(path), table)
    return reader.schema(TABLE_SCHEMAS[table]).parquet(path)


def assign_line_ids(lines_df: DataFrame, delivery_no: int) -> DataFrame:
    """Assign each text line a 1-based ``line_id``, ordered by delivery, file name and position."""
    # Materialize first: row positions within a file split are only stable across reads if Spark
    # splits the files the same way, which is not guaranteed after executor loss.
    staged_df = materialize(
        lines_df.withColumn("line_id", F.monotonically_increasing_id())
    )
    splits_df = staged_df.groupBy(ORIGIN_COLUMN).agg(
        *named(lines="count(*)", last="max(line_id)")
    )
    offset_expr = f"{delivery_no * LINES_PER_DELIVERY}L + sum(lines) OVER (ORDER BY {ORIGIN_COLUMN}) - last"
    joined_df = join_dimension(
        staged_df,
        splits_df.selectExpr(ORIGIN_COLUMN, f"{offset_expr} AS _shift"),
        [ORIGIN_COLUMN],
    )
    return extend(joined_df, line_id="line_id + _shift").drop(ORIGIN_COLUMN, "_shift")


def _conform_to_schema(text_df: DataFrame, table: str) -> DataFrame:
    source_columns = {
        "line": "line",
        "received_at": "file_time",
        "event_time": "file_time",
    }
    columns = (
        F.expr(source_columns.get(field.name, "NULL"))
        .cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(TABLE_SCHEMAS[table])
    )
    return text_df.selectExpr(*_TEXT_LINE_COLUMNS).select(*columns, ORIGIN_COLUMN)
