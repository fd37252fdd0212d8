"""Forecast next week's matched sales per region and hour.

The forecast is a region's weekly level, distributed by its day-of-week and hour-of-day seasonality.
The two are estimated separately, which needs far less history than 168 independent averages.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.keys import REGION_ARRAY
from tillworks.functions.sql import extend, named
from tillworks.functions.times import (
    micros_between,
    duration_to_micros,
    timestamp_literal,
)
from tillworks.operators.unions import union_all
from tillworks.operators.windows import HOUR
from tillworks.plans.matching import MATCH_KEY, match_to_customers
from tillworks.sources.feeds import Feeds

FORECAST_START = datetime(2026, 3, 23)

# Exponential decay factor: each week's weight relative to the following week.
WEEKLY_DECAY = 0.9

# A week below this fraction of a typical week's sales is a non-trading week. Its sales come from
# tills with incorrect clocks, so it must not lower the weekly level.
TRADING_SHARE = 0.2

_HOURS_PER_WEEK = 7 * 24


def forecast_week(sales: DataFrame, customers: DataFrame, start: datetime) -> DataFrame:
    """Return ``week_before`` and ``forecast`` per region and hour of the week from ``start``."""
    history = sales.where(
        f"received_at < {timestamp_literal(start)} AND sold_at < {timestamp_literal(start)}"
    )
    hours_ago = f"({micros_between('sold_at', timestamp_literal(start))} - 1) DIV {duration_to_micros(HOUR)}"
    per_key = history.groupBy(*MATCH_KEY, *named(hours_ago=hours_ago)).agg(
        *named(sales="count(*)")
    )
    per_hour = (
        match_to_customers(per_key, customers)
        .groupBy("region", "hours_ago")
        .agg(*named(sales="sum(sales)"))
    )
    week_window = f"OVER (PARTITION BY region, hours_ago DIV {_HOURS_PER_WEEK})"
    observed = per_hour.repartition("region").selectExpr(
        "*",
        f"{_HOURS_PER_WEEK - 1} - hours_ago % {_HOURS_PER_WEEK} AS hour",
        f"pow({WEEKLY_DECAY}, hours_ago DIV {_HOURS_PER_WEEK}) AS weight",
        f"sum(sales) {week_window} AS week_sales",
    )
    typical_week_sales = """
        try_divide(sum(weight * sales * week_sales) OVER (PARTITION BY region),
                   sum(weight * sales) OVER (PARTITION BY region))"""
    observed = extend(
        observed, trading=f"week_sales >= {TRADING_SHARE} * {typical_week_sales}"
    )
    hour_spine = sales.sparkSession.range(_HOURS_PER_WEEK, numPartitions=1).selectExpr(
        f"explode({REGION_ARRAY}) AS region", "id AS hour"
    )
    by_region_hour = union_all([observed, hour_spine]).groupBy("region", "hour")
    weighted = by_region_hour.agg(
        *named(
            week_before=f"sum(if(hours_ago < {_HOURS_PER_WEEK}, sales, 0))",
            mass="coalesce(sum(weight * sales), 0)",
            weeks="sum(weight * sales / week_sales) FILTER (WHERE trading)",
        )
    )

    daily_level = """
        try_divide(sum(mass) OVER (PARTITION BY region, hour DIV 24),
                   sum(weeks) OVER (PARTITION BY region))"""
    hour_share = """
        try_divide(sum(mass) OVER (PARTITION BY region, hour % 24),
                   sum(mass) OVER (PARTITION BY region))"""
    return weighted.repartition("region").selectExpr(
        "region",
        f"{timestamp_literal(start)} + INTERVAL '1' HOUR * hour AS window_start",
        "week_before",
        f"round(coalesce({daily_level} * {hour_share}, 0), 4) AS forecast",
    )


def forecast_regional_sales(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Forecast the number of matched sales for each region and hour of the coming week."""
    feeds = Feeds.in_folder(spark, data_dir)
    return forecast_week(feeds.sales, feeds.customers, start)
