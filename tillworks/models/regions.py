"""Predict a region for unrouted customers, using naive Bayes on dialling code and city."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.keys import (
    FALLBACK_REGION,
    REGIONS,
    extract_phone_digits,
    normalize_name,
)
from tillworks.functions.sql import comma_list, extend, named
from tillworks.functions.times import timestamp_literal
from tillworks.operators.joins import join_dimension
from tillworks.plans.matching import LINE_KEY
from tillworks.sinks.workspace import materialize_with_metrics
from tillworks.sources.feeds import Feeds

TRAINING_CUTOFF = datetime(2026, 3, 1)

_FEATURES = {
    "dialling_code": f"left({extract_phone_digits('phone_no')}, 3)",
    "town": normalize_name("city"),
}


def predict_regions(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Train on ``training_df`` and return ``scoring_df`` with a ``predicted_region`` column."""
    counts = (
        training_df.select("region", *named(**_FEATURES))
        .unpivot("region", None, "trait", "value")
        .groupBy("trait", "value")
        .agg(*named(**{region: f"count_if(region = '{region}')" for region in REGIONS}))
    )
    counts, totals = materialize_with_metrics(
        counts, **{name: f"sum({name})" for name in REGIONS}
    )
    priors = {
        region: count / sum(totals.values())
        for region, count in totals.items()
        if count
    }
    if not priors:
        return extend(scoring_df, predicted_region=f"'{FALLBACK_REGION}'")

    features_df = extend(scoring_df, **_FEATURES)
    for feature in _FEATURES:
        feature_counts = counts.where(f"trait = '{feature}'").selectExpr(
            f"value AS {feature}", f"struct({comma_list(REGIONS)}) AS {feature}_seen"
        )
        features_df = join_dimension(
            features_df, feature_counts, [feature], "left", LINE_KEY
        )
    scores = comma_list(
        f"struct({_region_score_expr(region, prior)} AS odds, '{region}' AS region)"
        for region, prior in priors.items()
    )
    best_region = f"array_max(array({scores})).region"
    return features_df.selectExpr(
        *scoring_df.columns, f"{best_region} AS predicted_region"
    )


def _region_score_expr(region: str, prior: float) -> str:
    # Additive smoothing: one pseudo-count per value, split by the priors, so unseen values are neutral.
    likelihoods = (
        f"(coalesce({feature}_seen.{region}, 0) / {prior}D + 1)"
        for feature in _FEATURES
    )
    return " * ".join([f"{prior}D", *likelihoods])


def predict_missing_region(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict regions for customers with a blank code, and for post-cutoff ones as a holdout set."""
    customers = Feeds.in_folder(spark, data_dir).customers
    is_training = f"region IS NOT NULL AND received_at < {timestamp_literal(cutoff)}"
    predicted = predict_regions(
        customers.where(is_training), customers.where(f"NOT ({is_training})")
    )
    return predicted.selectExpr("line_id", "region AS known_region", "predicted_region")
