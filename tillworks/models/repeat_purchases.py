"""Repeat-purchase propensity scores per customer."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.sql import named
from tillworks.functions.times import (
    micros_between,
    duration_to_micros,
    timestamp_literal,
)
from tillworks.models.logistic import fit_logistic_regression
from tillworks.plans.matching import MATCH_KEY, filter_known_keys
from tillworks.sinks.workspace import materialize
from tillworks.sources.feeds import Feeds

SCORING_CUTOFF = datetime(2026, 3, 16)

HORIZON_DAYS = 14

_FEATURES = (
    "ln(days)",
    "ln(quiet_days)",
    "ln(known_days)",
    "log1p(recent_days)",
    "log1p(quiet_days * days / known_days)",
)


def score_repeat_purchases(
    sales: DataFrame,
    customers: DataFrame,
    cutoff: datetime,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Score each known key's probability of buying again within ``horizon_days`` of ``cutoff``.

    Only keys with sales before ``cutoff`` are scored. The model trains on the last complete horizon:
    features come from purchases before it, and the label is whether the key bought during it.
    """
    elapsed = micros_between("received_at", timestamp_literal(cutoff))
    per_day = (
        sales.where(f"received_at < {timestamp_literal(cutoff)}")
        .groupBy(
            *MATCH_KEY,
            *named(
                age=f"({elapsed} - 1) DIV {duration_to_micros(timedelta(days=1))} + 1"
            ),
        )
        .agg(*named(sales="count(*)"))
    )
    per_key = per_day.groupBy(*MATCH_KEY).agg(
        *named(
            past_sales="sum(sales)",
            came_back=f"min(age) <= {horizon_days}",
            before=_purchase_days_agg(days_ago=horizon_days),
            latest=_purchase_days_agg(days_ago=0),
        )
    )
    buyers = materialize(filter_known_keys(per_key, customers))
    training_df = buyers.selectExpr("before.*", "came_back").where("days > 0")
    score = fit_logistic_regression(training_df, _FEATURES, "came_back")
    return buyers.selectExpr("*", "latest.*").selectExpr(
        *MATCH_KEY, "past_sales", f"{score} AS score"
    )


def _purchase_days_agg(days_ago: int) -> str:
    """Build the SQL aggregate for a key's purchase-day features as of ``days_ago`` days earlier."""
    age = f"(age - {days_ago})"
    as_of_filter = f"FILTER (WHERE age > {days_ago})"
    return f"""
        struct(count(*) {as_of_filter} AS days,
               min({age}) {as_of_filter} AS quiet_days,
               max({age}) {as_of_filter} AS known_days,
               round(sum(exp(-{age} / 28)) {as_of_filter}, 2) AS recent_days)"""


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = SCORING_CUTOFF
) -> DataFrame:
    """Score each buyer's probability of buying again within two weeks, to identify churn risk."""
    feeds = Feeds.in_folder(spark, data_dir)
    return score_repeat_purchases(feeds.sales, feeds.customers, cutoff)
