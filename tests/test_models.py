"""Evaluate the models on held-out data and check that they handle edge-case and empty input."""

from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.support.odd_rows import odd_tables
from tests.support.results import area_under_roc, query_typed_views, values
from tests.support.tables import create_df, write_shop, write_tables
from tillworks import queries
from tillworks.models.forecast import forecast_week

HISTORY_SQL = "(FROM sales SEMI JOIN customers USING (match_key) WHERE received_at < '2026-03-16')"


def check_segments(session, data_dir) -> float:
    """Check customer profiles and cluster convergence. Return the unexplained variance ratio."""
    rows = values(queries.customer_segments(session, data_dir))
    assert [row[:4] for row in rows] == query_typed_views(
        data_dir,
        """SELECT match_key, count(*), count(DISTINCT store_id), max(received_at)::DATE
           FROM sales SEMI JOIN customers USING (match_key) GROUP BY 1 ORDER BY 1""",
    )
    points = np.array(
        [(np.log(row[1]), np.log(row[2]), row[3].toordinal()) for row in rows]
    )
    points = (points - points.mean(0)) / np.maximum(points.std(0), 1e-9)
    segments = np.array([row[4] for row in rows]) - 1
    assert set(segments) == set(range(5))
    centroids = np.array([points[segments == segment].mean(0) for segment in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assigned_distances = distances[np.arange(len(rows)), segments]
    assert np.mean(assigned_distances <= distances.min(1) + 1e-9) >= 0.99
    return assigned_distances.sum() / (points**2).sum()


def test_segments_explain_most_of_the_variance(spark, medium_dir):
    assert check_segments(spark, medium_dir) <= 0.3


def test_segments_converge_on_edge_case_rows(strained, odd_dir):
    check_segments(strained, odd_dir)


@pytest.mark.parametrize("distinct_points", [5, 6])
def test_no_segment_is_empty_with_few_distinct_points(spark, tmp_path, distinct_points):
    numbers = range(2, distinct_points + 1)
    customers = [f"A, B, US, C, D, +{number}" for number in numbers]
    sales = [
        f"B, +{number}, S, P, T, 1, 1, 0, EUR"
        for number in numbers
        for _ in range(number)
    ]
    check_segments(spark, write_shop(tmp_path, customer=customers, sale=sales))


def test_predicts_regions_for_held_out_customers(spark, medium_dir):
    rows = values(queries.predict_missing_region(spark, medium_dir))
    assert [row[:2] for row in rows] == query_typed_views(
        medium_dir,
        """SELECT line_id, region FROM customers
           WHERE region IS NULL OR received_at >= '2026-03-01' ORDER BY 1""",
    )
    assert {predicted for *_, predicted in rows} == {"EU", "US", "UNDEF"}
    assert (
        np.mean([label == predicted for _, label, predicted in rows if label]) >= 0.93
    )


def test_region_is_undefined_without_training_data(spark, tmp_path):
    predictions_df = queries.predict_missing_region(spark, write_shop(tmp_path))
    assert values(predictions_df) == [(1, "EU", "UNDEF"), (2, "US", "UNDEF")]


def test_repeat_purchase_scores_beat_sales_count_baseline(spark, medium_dir):
    rows = values(queries.repeat_purchase_scores(spark, medium_dir))
    past_counts = query_typed_views(
        medium_dir,
        f"SELECT match_key, count(*) FROM {HISTORY_SQL} GROUP BY 1 ORDER BY 1",
    )
    in_horizon = "received_at::DATE BETWEEN '2026-03-16' AND '2026-03-29'"
    repeat_buyers = {
        key
        for (key,) in query_typed_views(
            medium_dir, f"SELECT match_key FROM sales WHERE {in_horizon}"
        )
    }

    assert [row[:2] for row in rows] == past_counts
    assert all(0 <= score <= 1 for *_, score in rows)
    model_auc = area_under_roc((score, key in repeat_buyers) for key, _, score in rows)
    assert (
        model_auc
        > area_under_roc((count, key in repeat_buyers) for key, count in past_counts)
        + 0.01
    )


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    rows = values(queries.forecast_regional_sales(spark, medium_dir))

    def get_hourly_counts(hour_expr: str, condition: str) -> list[int]:
        query = f"SELECT region, {hour_expr}, count(*) FROM matches WHERE {condition} GROUP BY ALL"
        counts = {
            (region, start): count
            for region, start, count in query_typed_views(medium_dir, query)
        }
        return [counts.get(row[:2], 0) for row in rows]

    hour_expr = "date_trunc('hour', sold_at)"
    baseline, forecast = np.array([row[2:] for row in rows]).T
    assert len({row[:2] for row in rows}) == len(rows) == 3 * 168
    assert list(baseline) == get_hourly_counts(
        f"{hour_expr} + INTERVAL 7 DAY", "received_at < '2026-03-23'"
    )
    actual = get_hourly_counts(hour_expr, "true")
    assert forecast.min() >= 0
    assert abs(forecast - actual).sum() < 0.9 * abs(baseline - actual).sum()


def test_forecast_uses_full_history_and_tolerates_outlier_timestamps(spark):
    start = datetime(2026, 3, 23)
    customers_df = create_df(
        spark, "line_id bigint, match_key string, region string", [(1, "k", "EU")]
    )

    def forecast_total(hours_ago):
        rows = [
            ("k", start - timedelta(hours=hours), start - timedelta(hours=1))
            for hours in hours_ago
        ]
        sales_df = create_df(
            spark,
            "match_key string, sold_at timestamp_ntz, received_at timestamp_ntz",
            rows,
        )
        return values(forecast_week(sales_df, customers_df, start), "sum(forecast)")[0][
            0
        ]

    four_weeks = range(1, 4 * 168 + 1)
    assert forecast_total([*four_weeks, 25 * 168, 26 * 52 * 168]) == pytest.approx(
        168, rel=0.001
    )
    assert forecast_total(hours + 40 * 168 for hours in four_weeks) == pytest.approx(
        168
    )


def check_recommendations(session, data_dir) -> tuple[set, set]:
    """Check that each buyer gets unpurchased products. Return them and the popularity baseline."""
    purchases = dict(
        query_typed_views(
            data_dir,
            f"SELECT match_key, list(product_code) FROM {HISTORY_SQL} GROUP BY 1",
        )
    )
    popularity_sql = f"""
        SELECT product_code FROM {HISTORY_SQL} GROUP BY 1 ORDER BY count(DISTINCT match_key) DESC, 1"""
    products = [product for (product,) in query_typed_views(data_dir, popularity_sql)]
    recommended = defaultdict(list)
    for key, position, product in values(queries.recommend_products(session, data_dir)):
        recommended[key].append(product)
        assert position == len(recommended[key])

    assert set(recommended) <= set(purchases)
    baseline = set()
    for key, purchased in purchases.items():
        purchased = set(purchased)
        eligible = [product for product in products if product not in purchased]
        valid_recommendations = set(recommended[key]).intersection(eligible)
        assert len(recommended[key]) == len(valid_recommendations) == len(eligible[:5])
        baseline |= {(key, product) for product in eligible[:5]}
    return {
        (key, product) for key in recommended for product in recommended[key]
    }, baseline


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    recommended, baseline = check_recommendations(spark, medium_dir)
    held_out_sql = (
        "SELECT match_key, product_code FROM sales WHERE received_at >= '2026-03-16'"
    )
    purchased = set(query_typed_views(medium_dir, held_out_sql))
    assert len(recommended & purchased) >= 2 * len(baseline & purchased) > 0


def test_recommends_remaining_products_when_few_are_eligible(strained, odd_dir):
    check_recommendations(strained, odd_dir)


@pytest.mark.parametrize(
    ("query", "cutoff"),
    [
        (queries.repeat_purchase_scores, datetime(2026, 3, 16)),
        (queries.recommend_products, datetime(2026, 3, 16)),
        (queries.forecast_regional_sales, datetime(2026, 3, 23)),
    ],
)
def test_no_leakage_from_sales_after_cutoff(spark, odd_dir, tmp_path, query, cutoff):
    pre_cutoff_sales = [row for row in odd_tables()["sale_feed"] if row[3] < cutoff]
    pre_cutoff_dir = write_tables(
        tmp_path, **{**odd_tables(), "sale_feed": pre_cutoff_sales}
    )
    assert values(query(spark, pre_cutoff_dir)) == values(query(spark, odd_dir)) != []


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (queries.customer_segments, 0),
        (queries.predict_missing_region, 0),
        (queries.repeat_purchase_scores, 0),
        (queries.recommend_products, 0),
        (queries.learned_match_scores, 0),
        (queries.forecast_regional_sales, 3 * 168),
    ],
)
def test_models_handle_empty_tables(spark, empty_dir, query, rows):
    result = values(query(spark, empty_dir))
    assert len(result) == rows and all(None not in row for row in result)
