"""Tests that sketches and samples stay within their error bounds relative to exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product

import pytest

from tests.support.results import query_typed_views, values
from tests.support.tables import write_shop
from tillworks import queries


@pytest.fixture(scope="module")
def many_keys_dir(spark, tmp_path_factory) -> str:
    """Write a dataset whose key and price cardinality is too high for any sketch to be exact."""
    rng = random.Random(9)
    phones = [int(rng.paretovariate(0.5)) if i % 2 else i for i in range(120_000)]
    sales = [
        f"NOWAK, +48{phone:09}, S, P, T, 1, {rng.uniform(0, 99)}, 0, EUR"
        for phone in phones
    ]
    return write_shop(tmp_path_factory.mktemp("many"), sale=sales)


@pytest.fixture(params=["medium_dir", "many_keys_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_buyer_estimates_are_within_five_percent(spark, data_dir):
    expected = query_typed_views(
        data_dir,
        """SELECT store_id, date_trunc('week', received_at)::DATE AS week, count(*),
               count(DISTINCT match_key)
           FROM sales GROUP BY CUBE (store_id, week) HAVING count(*) > 0
           ORDER BY ALL NULLS FIRST""",
    )
    actual = values(
        queries.approx_buyers_per_store(spark, data_dir), "* EXCEPT (level)", "level"
    )

    levels = {(1, 1): "store_week", (1, 0): "store", (0, 1): "week", (0, 0): "all"}
    for (store, week, sale_count, approx_buyers, level), (*group, exact_buyers) in zip(
        actual, expected, strict=True
    ):
        assert [store, week, sale_count] == group
        assert level == levels[store is not None, week is not None]
        assert abs(approx_buyers - exact_buyers) <= max(2, 0.05 * exact_buyers)


def test_percentiles_are_observed_prices_within_rank_error_bound(spark, data_dir):
    sorted_prices_sql = (
        "SELECT currency_code, list(price ORDER BY price) FROM sales GROUP BY 1"
    )
    prices_by_currency = dict(query_typed_views(data_dir, sorted_prices_sql))
    actual = values(queries.approx_price_percentiles(spark, data_dir))

    assert [row[:2] for row in actual] == list(
        product(sorted(prices_by_currency), (1, 25, 50, 75, 99))
    )
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for currency, percentile, sale_count, price in actual:
        prices = prices_by_currency[currency]
        min_rank = bisect_left(prices, price) + 1
        max_rank = bisect_right(prices, price)
        tolerance = sale_count / 1000 + 1
        assert sale_count == len(prices) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= sale_count * percentile / 100
            <= max_rank + tolerance
        )


def test_heavy_hitters_include_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    exact_counts = dict(
        query_typed_views(data_dir, "SELECT match_key, count(*) FROM sales GROUP BY 1")
    )
    customer_keys = {
        key for (key,) in query_typed_views(data_dir, "SELECT match_key FROM customers")
    }
    total = sum(exact_counts.values())
    actual = values(queries.approx_heavy_match_keys(spark, data_dir))

    assert {key for key, _, _ in actual} >= {
        key for key in exact_counts if exact_counts[key] > total / 2000
    }
    for key, approx_count, has_customer in actual:
        assert (
            exact_counts[key] >= total / 4000
            and abs(approx_count - exact_counts[key]) <= total / 4000
        )
        assert has_customer == (key in customer_keys)


def test_stratified_sample_is_complete_unbiased_and_deterministic(spark, data_dir):
    unmatched_ids = dict(
        query_typed_views(
            data_dir,
            """SELECT store_id, list(line_id ORDER BY line_id)
               FROM sales ANTI JOIN customers USING (match_key) GROUP BY 1""",
        )
    )
    sample = values(queries.unknown_sales_review_sample(spark, data_dir))

    sample_sizes = Counter(store for _, store, *_ in set(sample))
    assert sample_sizes == {
        store: min(len(ids), 20) for store, ids in unmatched_ids.items()
    }
    bias = 0
    for line_id, store, _, stratum_size, weight in sample:
        assert (stratum_size, weight) == (
            len(unmatched_ids[store]),
            stratum_size / sample_sizes[store],
        )
        bias += (unmatched_ids[store].index(line_id) + 0.5) / stratum_size - 0.5
    assert abs(bias) <= 4 * math.sqrt(len(sample) / 12)
    assert values(queries.unknown_sales_review_sample(spark, data_dir)) == sample
