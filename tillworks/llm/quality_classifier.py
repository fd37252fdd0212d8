"""Document quality classifier using gradient-boosted trees over text statistics.

Features are extracted once into a small table. The model is trained on a bounded sample of its
labelled rows and sent to the executors as flat arrays for vectorised batch inference.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.sql import comma_list
from tillworks.llm.boosting import BoostingParams, Forest
from tillworks.llm.measurements import measure_text
from tillworks.llm.tables import bounded_sample, read_corpus, store

# Each feature is a ratio of text metrics, given as (numerator, denominator).
STATISTICS = (
    ("n_words", "1"),
    ("n_words", "n_lines"),
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_short_words", "n_words"),
    ("n_blocked_words", "n_words"),
    ("n_stops", "n_words"),
    ("n_other_marks", "n_words"),
    ("dup_line_words", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_bullet_lines", "n_lines"),
    ("n_ellipsis_lines", "n_lines"),
)

# Hold out 20% of the documents from training for evaluation.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 <=> 0"

# Favour recall: dropping a good document costs more than keeping a poor one.
QUALITY_THRESHOLD = 0.3


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the full-text ``statistics`` vector per row (all 0 for null text)."""
    ratios = comma_list(
        f"{numerator} / greatest({denominator}, 1)"
        for numerator, denominator in STATISTICS
    )
    metrics = docs.select("doc_id", measure_text("text").alias("measures"))
    counts = metrics.select("doc_id", "measures.*")
    return counts.selectExpr("doc_id", f"array({ratios}) AS statistics")


def train_classifier(
    statistics: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    params: BoostingParams | None = None,
) -> Forest:
    """Train on up to ``max_rows`` documents to predict ``labels.quality`` (0 or 1 per ``doc_id``).

    Null labels and ids are ignored, and multiple labels for the same id are averaged. With no
    labels, the model always predicts 0.5.
    """
    mean_labels = labels.groupBy("doc_id").agg(F.avg("quality").alias("label")).dropna()
    labelled = statistics.select("doc_id", "statistics").join(mean_labels, "doc_id")
    sample = bounded_sample(labelled, max_rows, "doc_id", "statistics").toArrow()
    features = _as_matrix(sample["statistics"].combine_chunks())
    return (params or BoostingParams()).fit(features, sample["label"].to_numpy())


def score_documents(statistics: DataFrame, model: Forest) -> DataFrame:
    """Return ``doc_id`` and ``score`` (probability of good quality) per row, keeping duplicates."""

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(model.predict(_as_matrix(features)))

    return statistics.select("doc_id", score("statistics").alias("score"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier and score every document, flagging those in the holdout set."""
    statistics = store(compute_document_statistics(read_corpus(spark, data_dir)))
    labels = read_corpus(spark, data_dir, "labels").where(f"NOT {HOLDOUT_CONDITION}")
    scores = score_documents(statistics, train_classifier(statistics, labels))
    prediction_expr = f"int(score >= {QUALITY_THRESHOLD}D) AS predicted"
    return scores.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", prediction_expr
    )


def _as_matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
