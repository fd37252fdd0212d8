import duckdb
import pytest
from pyspark.sql import SparkSession

from tillworks.llm.decontamination import BENCHMARK_BYTES
from tillworks.llm.frequencies import BLOCK_BYTES, FAN_OUT
from tillworks.llm.jaccard_join import TILE_SHINGLES
from tillworks.llm.repeats import ANCHOR_SEGMENTS
from tillworks.settings import BROADCAST_BYTES
from tillworks.sources.tables import table_path


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """A session whose low limits force many blocks, skewed anchors and large candidate groups."""
    session = spark.newSession()
    for key, value in {
        BLOCK_BYTES.key: 5000,
        FAN_OUT.key: 3,
        ANCHOR_SEGMENTS.key: 4,
        TILE_SHINGLES.key: 600,
        BENCHMARK_BYTES.key: 1000,
        BROADCAST_BYTES.key: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        "spark.sql.shuffle.partitions": 3,
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def by_definition(small_dir):
    """Yield a function that runs reference SQL in DuckDB against the small dataset's documents."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.read_parquet(table_path(small_dir, "documents")).create_view(
            "documents"
        )
        yield lambda query: connection.sql(query).to_arrow_table().to_pylist()
