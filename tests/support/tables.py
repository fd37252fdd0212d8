"""Helpers for building and writing small input tables."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.sources.feeds import Feeds
from tillworks.sources.schemas import TABLE_SCHEMAS
from tillworks.sources.tables import table_path

NOON = datetime(2026, 3, 2, 12)

# Baseline shop feeds containing only valid lines. All names and phone numbers are synthetic.
SHOP_FEED_LINES = {
    "customer": [
        "ANNA, NOWAK, POL, GDANSK, LIPOWA 1/2, +48 000 000 001",
        "BETH, MILLER, US, BOSTON, ELM 3-4/5, +100 00 000 002",
    ],
    "country": ["POL, POLAND", "US, USA", "UK, United Kingdom"],
    "sale": [
        "NOWAK, +48000000001, STORE.1, PROD.1, TX-1, 1, 10.20, 0.00, EUR",
        "MILLER, +10000000002, STORE.2, PROD.2, TX-2, 1, 50.10, 0.00, EUR",
        "NOBODY, +19999999999, STORE.4, PROD.3, TX-3, 1, 30.40, 4.00, USD",
    ],
    "store": ["STORE.1,  ALPHA", "STORE.2,  BETA", "STORE.4,  GAMMA"],
    "discount": ["EUR,  2", "USD,  5"],
}
NOWAK = "+48000000001;NOWAK"
MILLER_KEY = "+10000000002;MILLER"


def create_arrow_table(rows: Iterable[tuple | dict], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple | dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, ddl), ddl)


def add_file(data_dir: Path, table: str, rows: Iterable[tuple | dict]) -> str:
    """Append a Parquet part file to a table in ``data_dir`` and return the table path."""
    path = Path(table_path(str(data_dir), table))
    path.mkdir(parents=True, exist_ok=True)
    part_file = path / f"part-{len(list(path.iterdir()))}.parquet"
    pq.write_table(create_arrow_table(rows, TABLE_SCHEMAS[table]), part_file)
    return str(path)


def write_tables(data_dir: Path, **rows: Sequence[tuple | dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    for table in TABLE_SCHEMAS:
        add_file(data_dir, table, rows.get(table, ()))
    return str(data_dir)


def write_shop(data_dir: Path, **extra_lines: Sequence[str | None]) -> str:
    """Write the baseline shop feeds to ``data_dir``, appending any extra lines for each feed."""
    tables = {
        f"{feed}_feed": [
            {"line_id": line_id, "line": line, "received_at": NOON, "sold_at": NOON}
            for line_id, line in enumerate(
                [*lines, *extra_lines.get(feed, ())], start=1
            )
        ]
        for feed, lines in SHOP_FEED_LINES.items()
    }
    return write_tables(data_dir, **tables)


def create_shop_feeds(
    spark: SparkSession, data_dir: Path, **extra_lines: Sequence[str | None]
) -> Feeds:
    return Feeds.in_folder(spark, write_shop(data_dir, **extra_lines))
