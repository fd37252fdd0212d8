"""Event-time window aggregations for both batch and streaming DataFrames."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.sql import named
from tillworks.functions.times import format_duration

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)


def aggregate_per_window(
    events: DataFrame,
    length: timedelta,
    by: Sequence[str] = (),
    time: str = "event_time",
    slide: timedelta | None = None,
    **aggregates: str,
) -> DataFrame:
    """Return ``window_start``, ``window_end``, the ``by`` columns and the aggregates per window.

    Windows are epoch-aligned, with an inclusive start and an exclusive end. They are tumbling by
    default and overlap if ``slide`` is shorter than ``length``. Events with a null time are
    dropped, and empty windows produce no rows.
    """
    window = F.window(time, format_duration(length), format_duration(slide or length))
    aggregated = events.groupBy(window, *by).agg(*named(**aggregates))
    bounds = ("window.start AS window_start", "window.end AS window_end")
    return aggregated.selectExpr(*bounds, *by, *aggregates)


def count_per_window(
    events: DataFrame, length: timedelta = SECOND, by: Sequence[str] = ()
) -> DataFrame:
    """Return the event count for each window as ``value``."""
    return aggregate_per_window(events, length, by, value="count(*)")


def sum_per_window(events: DataFrame, length: timedelta = SECOND) -> DataFrame:
    """Return the row count (``lines``) and the sum of ``value`` for each window."""
    return aggregate_per_window(events, length, lines="count(*)", value="sum(value)")


def map_to_ones(events: DataFrame) -> DataFrame:
    """Map each event to its ``event_time`` and a ``value`` of 1, so that summing gives a count."""
    return events.selectExpr("event_time", "1L AS value")


def count_all(events: DataFrame) -> DataFrame:
    """Return the total event count as ``value``, or no rows if the input is empty."""
    return events.agg(*named(value="count(*)")).where("value > 0")
