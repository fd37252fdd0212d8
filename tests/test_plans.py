"""Test the scans, shuffles and broadcasts in physical query plans."""

import re

import pytest

from tillworks import queries
from tillworks.operators.sizes import fits_broadcast
from tillworks.plans.report import assemble_report
from tillworks.settings import BROADCAST_BYTES
from tillworks.sources.feeds import Feeds


@pytest.fixture(scope="module")
def large_customers(spark):
    """Return a session where lookup tables fit the broadcast threshold but customers exceed it."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, "20000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the hash partitioning keys of each shuffle, from the top of the plan down."""
    matches = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return [re.sub(r"#\w+", "", keys) for keys in matches]


def test_broadcast_requires_known_size_within_threshold(large_customers, medium_dir):
    feeds = Feeds.in_folder(large_customers, medium_dir)
    assert fits_broadcast(large_customers.range(10))
    assert not fits_broadcast(feeds.customers.select("region").distinct())
    assert not fits_broadcast(
        large_customers.createDataFrame([(1,)], "of_unknown_size int")
    )


def test_lookup_joins_do_not_shuffle(large_customers, medium_dir, plan_of):
    plan = plan_of(queries.sales_with_lookups(large_customers, medium_dir))
    assert plan.count("BroadcastHashJoin") == 2
    assert get_shuffle_keys(plan) == []


def test_report_scans_each_feed_once_and_shuffles_twice(
    large_customers, medium_dir, plan_of
):
    feeds = Feeds.in_folder(large_customers, medium_dir)
    plan = plan_of(assemble_report(feeds.customers, feeds.sales, feeds))
    assert plan.count("FileScan") == 5
    assert plan.count("SortMergeJoin") == 1
    assert get_shuffle_keys(plan) == ["match_key", "match_key"]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, medium_dir, plan_of):
    totals_plan = plan_of(queries.vendor_sales_by_region(spark, medium_dir))
    assert "received_at" not in totals_plan and "sold_at" not in totals_plan
    forecast_plan = plan_of(queries.forecast_regional_sales(spark, medium_dir))
    assert re.search(r"PushedFilters: \[[^]]*LessThan\(received_at", forecast_plan)


def test_top_n_applies_partial_limit_before_shuffle(
    large_customers, medium_dir, plan_of
):
    plan = plan_of(queries.top_customers_per_vendor(large_customers, medium_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        queries.buyer_sales_pages,
        queries.customer_history,
        queries.customer_sales_flat,
        queries.customer_visits,
        queries.lateness_allowance_profile,
        queries.report_run_counters,
        queries.sales_region_at_sale_time,
    ],
)
def test_plans_avoid_python_udfs_and_use_only_equi_joins(
    strained, odd_dir, plan_of, query
):
    assert not re.search(
        "Python|Cartesian|NestedLoop", plan_of(query(strained, odd_dir))
    )
