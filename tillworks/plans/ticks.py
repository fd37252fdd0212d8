"""Batch jobs over ticks from rate-limited counters: totals, rates, sequence gaps and lateness."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.sql import comma_list, named
from tillworks.functions.times import MICROS_PER_SECOND, epoch_micros, window_start
from tillworks.operators.ordered import KeyOrder, preceding_max, previous_non_null
from tillworks.operators.windows import (
    map_to_ones,
    count_all,
    count_per_window,
    sum_per_window,
)
from tillworks.sources.sequence import TickSequence
from tillworks.sources.tables import read_table

GRAINS = {
    "minute": timedelta(minutes=1),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
}

# Allowed deviation from the configured rate, in ticks per second.
RATE_TOLERANCE = 2

ALLOWED_LATENESS_SECONDS = (0, 1, 2, 5, 10, 30, 60, 600, 3600)


def roll_up_counts(ticks: DataFrame) -> DataFrame:
    """Roll up one-second counts to each grain, including each period's earliest peak second."""
    period_structs = comma_list(
        f"struct('{grain}' AS grain, {window_start('window_start', duration)} AS window_start)"
        for grain, duration in GRAINS.items()
    )
    return (
        count_per_window(ticks)
        .selectExpr(
            "value AS ticks", "window_start AS at", f"inline(array({period_structs}))"
        )
        .groupBy("grain", "window_start")
        .agg(
            *named(
                value="sum(ticks)",
                active_seconds="count(*)",
                peak="max(ticks)",
                peak_at="min(struct(-ticks, at)).at",
            )
        )
    )


def check_rates(
    ticks: DataFrame,
    expected_rate: int = TickSequence.per_second,
    tolerance: int = RATE_TOLERANCE,
) -> DataFrame:
    """Count each run's one-second windows, and how many have too few or too many ticks."""
    return (
        count_per_window(ticks, by=["run_id"])
        .groupBy("run_id")
        .agg(
            *named(
                windows="count(*)",
                too_few=f"count_if(value < {expected_rate - tolerance})",
                too_many=f"count_if(value > {expected_rate + tolerance})",
                fewest="min(value)",
                most="max(value)",
            )
        )
        .selectExpr("*", "too_few + too_many = 0 AS steady")
    )


def find_gaps(ticks: DataFrame) -> DataFrame:
    """Find the ranges of missing sequence numbers between 0 and each run's maximum.

    Numbers are packed into 64-bit bitmaps before the shuffle; only bitmaps with a gap are unpacked.
    """
    seq_numbers = ticks.where("seq_no >= 0").selectExpr(
        "run_id", "seq_no", "seq_no DIV 64 AS word"
    )
    bitmaps = seq_numbers.groupBy("run_id", "word").agg(
        *named(bits="bit_or(shiftleft(1L, int(seq_no % 64)))", highest="max(seq_no)")
    )
    order = KeyOrder.of(seq_numbers, ["run_id"], ["word"], row_id=["run_id", "seq_no"])
    unpack_expr = "filter(sequence(word * 64, highest), number -> getbit(bits, int(number % 64)) = 1)"
    adjacent_pairs = """
        transform(present, (number, i) ->
            struct(coalesce(get(present, i - 1), earlier, -1) AS below, number AS above))"""
    return (
        order.scan(bitmaps, earlier=previous_non_null("highest"))
        .where("highest - bit_count(bits) != coalesce(earlier, -1)")
        .selectExpr("run_id", "earlier", f"{unpack_expr} AS present")
        .selectExpr("run_id", f"inline({adjacent_pairs})")
        .where("above - 1 > below")
        .selectExpr("run_id", "below + 1 AS gap_from", "above - 1 AS gap_to")
        .selectExpr("*", "gap_to - gap_from + 1 AS missing")
    )


def count_watermark_drops(
    ticks: DataFrame, allowed_lateness_seconds: Sequence[int] = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Count the ticks a watermark would drop, and the windows affected, per allowed lateness.

    A tick is dropped if an earlier arrival had an event time at least the allowed lateness past
    the end of the tick's one-second window. Ticks with the same arrival time are processed in
    event-time order, so none of them can close another's window.
    """
    events = ticks.where("event_time IS NOT NULL").selectExpr(
        "0 AS stream",
        f"{epoch_micros('received_at')} AS arrival",
        f"{epoch_micros('event_time')} AS event",
    )
    order = KeyOrder.of(events, ["stream"], ["arrival", "event"])
    event_counts = events.groupBy(*events.columns).agg(*named(ticks="count(*)"))
    window_end = f"(event - pmod(event, {MICROS_PER_SECOND}) + {MICROS_PER_SECOND})"
    drop_aggregates = {
        f"lost_{seconds}": f"sum(if(overdue >= {seconds * MICROS_PER_SECOND}L, ticks, 0))"
        for seconds in allowed_lateness_seconds
    }
    window_counts = (
        order.scan(event_counts, high_mark=preceding_max("event"))
        .selectExpr(
            "ticks",
            f"{window_end} AS window_end",
            f"high_mark - {window_end} AS overdue",
        )
        .groupBy("window_end")
        .agg(*named(window_ticks="sum(ticks)", **drop_aggregates))
    )
    summary_structs = comma_list(
        f"""struct({seconds} AS allowance_seconds,
                   coalesce(sum(window_ticks), 0) AS ticks,
                   coalesce(sum(lost_{seconds}), 0) AS lost,
                   count_if(lost_{seconds} > 0) AS windows_hit)"""
        for seconds in allowed_lateness_seconds
    )
    return window_counts.selectExpr(f"inline(array({summary_structs}))")


def total_tick_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all ticks, returning an empty DataFrame if there are none."""
    return count_all(read_table(spark, data_dir, "ticks"))


def tick_sums_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the windowed counts in batch by mapping each tick to 1 and summing per second."""
    return sum_per_window(map_to_ones(read_table(spark, data_dir, "ticks"))).drop(
        "lines"
    )


def window_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticks per minute, hour and day, including each period's peak second."""
    return roll_up_counts(read_table(spark, data_dir, "ticks"))


def window_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run sustained four ticks per second, within a tolerance of two."""
    return check_rates(read_table(spark, data_dir, "ticks"))


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing sequence numbers for each run."""
    return find_gaps(read_table(spark, data_dir, "ticks"))


def lateness_allowance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the windowed count would drop per allowed lateness, to help tune the watermark."""
    return count_watermark_drops(read_table(spark, data_dir, "ticks"))
