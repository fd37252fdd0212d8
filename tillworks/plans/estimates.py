"""Approximate aggregates from bounded-size sketches, built per task and merged by a few tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.numbers import to_shortest_decimal
from tillworks.functions.sql import comma_list, named
from tillworks.functions.times import week_start
from tillworks.operators.joins import join_dimension
from tillworks.plans.matching import MATCH_KEY, customer_keys
from tillworks.sinks.outputs import JobResult, Output, overwrite_outputs
from tillworks.sinks.workspace import materialize, new_folder
from tillworks.sources.feeds import Feeds

# 2^13 registers estimate a distinct count with a standard error of about 1.2%.
HLL_LOG_REGISTERS = 13

PERCENTILES = (1, 25, 50, 75, 99)

# The sketch and its quantile summary each add a relative rank error of at most 1 / accuracy.
PERCENTILE_ACCURACY = 4000

# A key is a heavy hitter if its share of sales exceeds 1 / HEAVY_HITTER_ONE_IN.
HEAVY_HITTER_ONE_IN = 2000

# Number of intermediate groups that per-task sketches are merged into before the final merge.
_MERGE_GROUPS = 256


def store_buyer_sketches(sales: DataFrame, folder: str) -> JobResult:
    """Write ``sketches``: the sale count and an HLL sketch of buyers per store and arrival week."""
    weekly = sales.groupBy("store_id", *named(week=week_start("received_at"))).agg(
        *named(
            sales="count(*)", sketch=f"hll_sketch_agg(match_key, {HLL_LOG_REGISTERS})"
        )
    )
    return overwrite_outputs(folder, sketches=Output(weekly))


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Count sales and estimate buyers per store and week, per store, per week and overall."""
    totals = sketches.cube("store_id", "week").agg(
        *named(
            level="decode(grouping_id(), 0, 'store_week', 1, 'store', 2, 'week', 'all')",
            sales="sum(sales)",
            buyers="hll_sketch_estimate(hll_union_agg(sketch))",
        )
    )
    return totals.select("level", "store_id", "week", "sales", "buyers")


def price_percentiles(
    sales: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate unit price percentiles per currency. Each is an observed price."""
    # Merge each currency's sketches in groups, then summarise each group as evenly spaced quantiles.
    num_quantiles = PERCENTILE_ACCURACY // 2
    probabilities = comma_list(
        f"{(i + 0.5) / num_quantiles}D" for i in range(num_quantiles)
    )
    quantiles = f"percentile_approx(double(price), array({probabilities}), {PERCENTILE_ACCURACY})"
    weighted_prices = (
        sales.selectExpr("*", f"spark_partition_id() % {_MERGE_GROUPS} AS part")
        .groupBy("currency_code", "part")
        .agg(*named(sales="count(*)", prices=quantiles))
        .selectExpr("currency_code", "sales", "explode(prices) AS price")
        .groupBy("currency_code", "price")
        .agg(*named(weight="sum(sales)"))
    )
    return (
        weighted_prices.selectExpr(
            "*",
            "sum(weight) OVER (PARTITION BY currency_code ORDER BY price) AS reached",
            f"sum(weight) OVER (PARTITION BY currency_code) DIV {num_quantiles} AS sales",
        )
        .selectExpr("*", f"explode(array({comma_list(percentiles)})) AS percentile")
        .where(f"reached * 100 >= sales * percentile * {num_quantiles}")
        .groupBy("currency_code", "percentile", "sales")
        .agg(*named(price=to_shortest_decimal("min(price)")))
    )


def find_heavy_hitters(
    sales: DataFrame, customers: DataFrame, one_in: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Return keys with over ``1 / one_in`` of sales, their estimated count and ``has_customer``.

    The sketch never undercounts, so there are no false negatives. It tracks enough keys to
    overcount by at most a quarter of the threshold.
    """
    max_items_tracked = 12 * one_in
    merged_sketch = (
        sales.selectExpr(
            *MATCH_KEY, f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
        )
        .groupBy("merge_group")
        .agg(
            *named(
                total="count(*)",
                sketch=f"approx_top_k_accumulate(match_key, {max_items_tracked})",
            )
        )
        # Group by a constant: Spark's ungrouped combine fails on a task that has no sketches.
        .groupBy(*named(everything="true"))
        .agg(
            *named(
                total="sum(total)",
                sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
            )
        )
    )
    heavy_hitters = materialize(
        merged_sketch.selectExpr(
            "total", f"inline(approx_top_k_estimate(sketch, {2 * one_in}))"
        )
        .where(f"count * {one_in} > total")
        .selectExpr("item AS match_key", "count AS sales")
    )
    known_keys = join_dimension(
        customer_keys(customers), heavy_hitters, MATCH_KEY, "semi"
    )
    flagged = heavy_hitters.join(
        known_keys.selectExpr(*MATCH_KEY, "true AS has_customer"),
        list(MATCH_KEY),
        "left",
    )
    return flagged.fillna(False)


def approx_buyers_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per store and week, merging stored weekly sketches for totals."""
    result = store_buyer_sketches(
        Feeds.in_folder(spark, data_dir).sales, new_folder(spark, "hll")
    )
    return estimate_buyers(result.read("sketches"))


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the unit price distribution per currency, to spot pricing or parsing errors."""
    return price_percentiles(Feeds.in_folder(spark, data_dir).sales)


def approx_heavy_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys (placeholders and trade accounts) that would produce oversized report rows."""
    feeds = Feeds.in_folder(spark, data_dir)
    return find_heavy_hitters(feeds.sales, feeds.customers)
