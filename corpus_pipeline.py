"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the data directory. Every stage except the last preserves the columns of ``docs``,
including any besides ``doc_id`` and ``text``. All stages accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.decontamination import drop_contaminated
from tillworks.llm.jaccard_join import JaccardJoin
from tillworks.llm.packing import pack_with_checksums
from tillworks.llm.quality_rules import filter_by_policy
from tillworks.llm.secret_scan import learn_secret_model, redact_secrets
from tillworks.llm.tables import read_corpus, store


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the standard quality policy. Null and empty texts are dropped as too short."""
    return filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles).

    Null and empty texts are kept without being clustered. Identical rows are deduplicated.
    """
    return JaccardJoin(docs, shingle_words=5, threshold=0.8).survivors()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` if present, preserving all rows and nulls."""
    redacted_df = redact_secrets(docs, learn_secret_model(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ids and pack them into 2,048-token sequences.

    A null or empty text yields only the end-of-document token.
    """
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each intermediate result."""
    docs = read_corpus(spark, sf_dir)
    *cleaning_stages, (_, last_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = store(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)
