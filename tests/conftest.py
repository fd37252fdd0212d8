import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.odd_rows import odd_tables
from tests.support.tables import write_tables
from tillworks.settings import (
    BROADCAST_BYTES,
    CHANGES_PER_SNAPSHOT,
    HOT_KEY_ROWS,
    TASK_ROWS,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    # The JVM's optimising JIT compiler costs more time than it saves on tiny inputs.
    os.environ.setdefault(
        "_JAVA_OPTIONS", "-Xmx4g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
    )
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """A session that forces large-table code paths on small inputs and overrides Spark defaults."""
    session = spark.newSession()
    for key, value in {
        BROADCAST_BYTES.key: "-1",
        HOT_KEY_ROWS.key: "20",
        TASK_ROWS.key: "30",
        CHANGES_PER_SNAPSHOT.key: "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
