"""Customer segmentation by purchase frequency, number of distinct stores and recency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.sql import comma_list, named
from tillworks.plans.matching import MATCH_KEY, filter_known_keys
from tillworks.sinks.workspace import materialize_with_count, materialize_with_metrics
from tillworks.sources.feeds import Feeds

NUM_SEGMENTS = 5

_FEATURES = {
    "amount": "ln(sales)",
    "breadth": "ln(stores)",
    "recency": "unix_date(last_day)",
}

# K-means can leave a cluster empty, mostly with very few points; if so, retry with a new seed.
_NUM_RESTARTS = 20


def segment_customers(
    sales: DataFrame, customers: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return ``sales``, ``stores``, ``last_day`` and ``segment`` for each known key with sales.

    Segments are k-means clusters of the standardised features, numbered by ascending sales count.
    Most keys share a feature vector, so the model is fitted on distinct points weighted by count.
    """
    per_key = sales.groupBy(*MATCH_KEY).agg(
        *named(
            sales="count(*)",
            stores="count(DISTINCT store_id)",
            last_day="max(date(received_at))",
        )
    )
    moments = {
        name: f"array(avg({expr}), stddev_pop({expr}))"
        for name, expr in _FEATURES.items()
    }
    profiles, stats = materialize_with_metrics(
        filter_known_keys(per_key, customers), **moments
    )
    z_scores = [_z_score_expr(expr, *stats[name]) for name, expr in _FEATURES.items()]

    points, num_points = materialize_with_count(
        profiles.groupBy(*named(point=f"array({comma_list(z_scores)})")).agg(
            *named(weight="count(*)")
        )
    )
    if num_points <= num_segments:
        centroids = [row.point for row in points.collect()]
    else:
        centroids = _fit_centroids(points, num_segments)
    return profiles.selectExpr(
        "*", f"{_nearest_centroid_expr(z_scores, sorted(centroids))} AS segment"
    )


def _z_score_expr(expr: str, mean: float | None, stddev: float | None) -> str:
    return f"(({expr} - {mean}D) / {stddev}D)" if stddev else "0D"


def _fit_centroids(points: DataFrame, num_segments: int) -> list[list[float]]:
    vectors = points.select(array_to_vector(F.col("point")).alias("features"), "weight")
    for seed in range(_NUM_RESTARTS):
        model = KMeans(k=num_segments, weightCol="weight", maxIter=200, seed=seed).fit(
            vectors
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            break
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _nearest_centroid_expr(features: list[str], centroids: list[list[float]]) -> str:
    """Build a SQL expression for the 1-based index of the centroid nearest to ``features``."""
    distances = comma_list(
        " + ".join(
            f"pow({expr} - {value}D, 2)"
            for expr, value in zip(features, centroid, strict=True)
        )
        for centroid in centroids
    )
    distance_array = f"cast(array({distances}) AS array<double>)"
    return f"int(array_position({distance_array}, array_min({distance_array})))"


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers with sales into five segments by frequency, distinct stores and recency."""
    feeds = Feeds.in_folder(spark, data_dir)
    return segment_customers(feeds.sales, feeds.customers)
