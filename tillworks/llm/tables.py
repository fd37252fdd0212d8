"""Corpus input tables, document keys, and materialization of intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.session import with_defaults
from tillworks.sinks.workspace import materialize
from tillworks.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

# Composite key that distinguishes documents even when ids are duplicated or null. As a struct, it
# sorts by id and makes joins null-safe.
IDENTITY_EXPR = "struct(bigint(doc_id) AS id, xxhash64(bigint(doc_id), nvl(text, '')) AS hash) AS doc"
IDENTITY_TYPE = "struct<id bigint, hash bigint>"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return spark.read.schema(CORPUS_SCHEMAS[table]).parquet(table_path(data_dir, table))


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, cleaning up its upstream shuffle files."""
    with with_defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def with_doc_identity(docs: DataFrame) -> DataFrame:
    """Return the document key as ``doc``, nesting all columns in ``row`` to avoid name clashes."""
    return docs.select(F.expr(IDENTITY_EXPR), F.struct("*").alias("row"))


def bounded_sample(df: DataFrame, size: int, *hash_cols: str) -> DataFrame:
    """Return a uniform, deterministic sample: the ``size`` rows whose ``hash_cols`` hash lowest."""
    # Filter out most rows map-side, so no task sorts more than a few times the sample size.
    fraction = min(1.0, (2 * size + 100) / max(df.count(), 1))
    scaled_hash = F.xxhash64(*hash_cols) / 2.0**64 + 0.5
    return df.where(scaled_hash <= fraction).orderBy(scaled_hash).limit(size)
