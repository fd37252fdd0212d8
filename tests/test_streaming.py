"""Tests for streaming jobs with out-of-order input, restarts and crashes."""

import random
import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tests.support.odd_rows import odd_tables
from tests.support.results import (
    query_typed_views,
    assert_same_records,
    records,
    run_sql,
    values,
)
from tests.support.tables import (
    NOON,
    NOWAK,
    SHOP_FEED_LINES,
    add_file,
    create_shop_feeds,
)
from tillworks.definitions import load_definition
from tillworks.settings import BATCH_BYTES, BROADCAST_BYTES, CHANGES_PER_SNAPSHOT
from tillworks.sinks.outputs import TargetTable
from tillworks.sources.feeds import Feeds
from tillworks.sources.sequence import TickSequence
from tillworks.sources.tables import LINES_PER_DELIVERY, stream_input, table_path
from tillworks.streaming.intake import CustomerRouting, SalesIntake
from tillworks.streaming.job import ROCKSDB_STATE_SETTINGS, StreamJob
from tillworks.streaming.late_registration import LateRegistrationMatching
from tillworks.streaming.matching import BestDiscounts, SalesMatching
from tillworks.streaming.monitoring import (
    GatewaySilences,
    RejectRateAlerts,
    TerminalTotals,
)
from tillworks.streaming.on_time import OnTimeWindowCounts, WatermarkedWindowCounts
from tillworks.streaming.windows import (
    DistinctWindowCounts,
    SequenceCounts,
    WindowCounts,
    WindowSums,
)


@dataclass(frozen=True)
class StreamingCase:
    """A streaming job factory, its input tables, and a function that reads the query result."""

    job: Callable[..., StreamJob]
    tables: tuple[str, ...]
    result: Callable[..., DataFrame] = lambda job: job.read()
    takes_feeds: bool = False


def window_counts(ticks: DataFrame, folder: str) -> WindowCounts:
    return WindowCounts(ticks, folder, TargetTable(f"{folder}/counts"))


CASES = {
    "window_counts_to_table": StreamingCase(window_counts, ("ticks",)),
    "window_sums_from_lines": StreamingCase(WindowSums, ("tally_feed",)),
    "stream_deduplicated_window_counts": StreamingCase(
        DistinctWindowCounts, ("ticks",)
    ),
    "stream_on_time_window_counts": StreamingCase(
        OnTimeWindowCounts, ("ticks",), lambda job: job.finish().read()
    ),
    "stream_sales_ingest": StreamingCase(
        SalesIntake, ("sale_feed",), SalesIntake.per_day
    ),
    "stream_customer_routing": StreamingCase(
        CustomerRouting,
        ("customer_feed",),
        CustomerRouting.per_country,
        takes_feeds=True,
    ),
    "stream_sales_matching": StreamingCase(
        SalesMatching, ("sale_feed",), SalesMatching.matches, takes_feeds=True
    ),
    "stream_best_discounts": StreamingCase(
        BestDiscounts, ("sale_feed",), takes_feeds=True
    ),
    "stream_late_registration_matches": StreamingCase(
        LateRegistrationMatching, ("customer_feed", "sale_feed")
    ),
    "stream_reject_rate_alerts": StreamingCase(
        RejectRateAlerts, ("sale_feed",), lambda job: job.read().drop("is_final")
    ),
    "stream_gateway_silences": StreamingCase(GatewaySilences, ("sale_feed",)),
    "stream_terminal_totals": StreamingCase(TerminalTotals, ("pos_transactions",)),
}


@pytest.fixture(scope="module")
def session(spark) -> SparkSession:
    """Create a session with few state store partitions and a table snapshot after every change."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(CHANGES_PER_SNAPSHOT.key, "1")
    return session


def read_table_stream(session: SparkSession, folder: Path, table: str) -> DataFrame:
    return stream_input(session, table_path(str(folder), table), table)


def crash_before_commit(job: StreamJob) -> None:
    """Run the job and make it fail after it writes a batch but before Spark commits it."""
    original_store = job.store

    def store_and_crash(batch_df: DataFrame, batch_no: int) -> None:
        original_store(batch_df, batch_no)
        raise RuntimeError("power cut")

    job.store = store_and_crash
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up()


def at(seconds: float):
    return NOON + timedelta(seconds=seconds)


def add_ticks(folder: Path, *times: tuple[float, float]) -> None:
    """Write a file of ticks from (event time, arrival time) pairs, in seconds after noon."""
    add_file(
        folder, "ticks", [(1, 0, at(event), at(arrival)) for event, arrival in times]
    )


def test_new_run_overwrites_counts_even_with_empty_input(session, tmp_path):
    target = TargetTable("tick_counts", in_catalog=True)
    for run_no, times in enumerate([[0, 0.5, 1], [7], []]):
        folder = tmp_path / str(run_no)
        Path(table_path(str(folder), "ticks")).mkdir(parents=True)
        for time in times:
            add_ticks(folder, (time, time))
        job = WindowCounts(
            read_table_stream(session, folder, "ticks"), str(folder), target
        ).catch_up()
        assert values(job.read(), "coalesce(sum(value), 0)") == [(len(times),)]
    assert job.read().columns == ["window_start", "window_end", "value"]


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES.key, "1")
    for line_id in range(3):
        add_file(tmp_path, "tally_feed", [(line_id, NOON, "2")])
    job = WindowSums(
        read_table_stream(session, tmp_path, "tally_feed"), str(tmp_path / "job")
    ).catch_up()
    assert job.set_aside.batches() == [0, 1, 2]
    assert values(job.read(), "lines", "value") == [(3, 6)]


def test_uses_rocksdb_state_store_without_changing_session_config(session, tmp_path):
    add_ticks(tmp_path, (0, 0))
    ticks = read_table_stream(session, tmp_path, "ticks")
    query = DistinctWindowCounts(ticks, str(tmp_path / "job")).start()
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)
    assert all(session.conf.get(key, None) is None for key in ROCKSDB_STATE_SETTINGS)


def test_counts_all_ticks_in_generated_sequence(session, tmp_path):
    target = TargetTable(str(tmp_path / "counts"))
    job = SequenceCounts(session, TickSequence(stop=10), NOON, target).catch_up()
    counts = values(job.read(), "window_start", "value")
    assert counts == [(at(0), 4), (at(1), 4), (at(2), 2)]


def test_on_time_windows_are_emitted_once_when_arrival_time_passes_window_end(
    session, tmp_path
):
    def create_job():
        return OnTimeWindowCounts(
            read_table_stream(session, tmp_path, "ticks"), str(tmp_path / "job")
        )

    def read_emitted(job):
        return values(job.emitted.read_numbered(), "batch_no", "window_start", "value")

    add_ticks(tmp_path, (0.1, 0.2), (0.9, 1), (1.1, 1.2), (5, 1.3))
    first_run = create_job().catch_up()
    assert read_emitted(first_run) == [(0, at(0), 1)]
    assert first_run.counters["late_ticks"] == 1

    add_ticks(tmp_path, (1.5, 1.6), (2, 2), (0.3, 0.4))
    final_run = create_job().finish()
    assert read_emitted(final_run) == [
        (0, at(0), 1),
        (1, at(1), 2),
        (2, at(2), 1),
        (2, at(5), 1),
    ]
    assert values(final_run.corrections.read(), "window_start", "value") == [(at(0), 1)]
    expected = {
        "counted_ticks": 6,
        "corrected_ticks": 1,
        "late_ticks": 1,
        "untimed_ticks": 0,
    }
    assert final_run.counters == expected | {"windows_emitted": 4}

    add_ticks(tmp_path, (9, 9))
    with pytest.raises(StreamingQueryException, match="takes no more input"):
        create_job().catch_up()


def test_watermark_emits_only_closed_windows_and_drops_late_ticks(session, tmp_path):
    def run_job():
        ticks = read_table_stream(session, tmp_path, "ticks")
        delay = timedelta(seconds=2)
        return WatermarkedWindowCounts(ticks, str(tmp_path / "job"), delay).catch_up()

    add_ticks(tmp_path, (0, 0), (2, 2), (3, 3))
    assert values(run_job().read(), "window_start", "value") == [(at(0), 1)]

    add_ticks(tmp_path, (0.5, 4), (0.6, 4), (2.5, 4), (5, 5))
    assert values(run_job().read(), "window_start", "value") == [(at(0), 1), (at(2), 2)]

    restarted_job = run_job()
    expected = {
        "counted_ticks": 5,
        "late_ticks": 2,
        "untimed_ticks": 0,
        "windows_emitted": 2,
    }
    assert restarted_job.counters == expected
    assert values(restarted_job.dropped.read(), "event_time") == [
        (at(0.5),),
        (at(0.6),),
    ]


@pytest.mark.parametrize(
    ("job_type", "query"),
    [
        (OnTimeWindowCounts, "stream_on_time_window_counts"),
        (WatermarkedWindowCounts, "stream_watermarked_window_counts"),
    ],
)
def test_out_of_order_backlog_emits_each_window_once_across_batches(
    session, odd_dir, tmp_path, job_type, query
):
    ticks = odd_tables()["ticks"]
    for part in range(3):
        source = add_file(
            tmp_path, "ticks", random.Random(8).sample(ticks, len(ticks))[part::3]
        )

    def create_job():
        return job_type(
            stream_input(session, source, "ticks", files_per_batch=1),
            str(tmp_path / "job"),
        )

    crash_before_commit(create_job())
    finished_job = create_job().finish()

    assert_same_records(
        records(finished_job.emitted.read()), run_sql(odd_dir, load_definition(query))
    )
    counter_names = ("counted_ticks", "late_ticks", "untimed_ticks")
    assert sum(finished_job.counters[name] for name in counter_names) == len(ticks)


@pytest.mark.parametrize(
    "name", ["stream_deduplicated_window_counts", "stream_terminal_totals"]
)
def test_deduplicates_after_restart_with_clock_rollback(
    session, odd_dir, tmp_path, name
):
    (table,) = CASES[name].tables

    def ingest_all_rows():
        add_file(tmp_path, table, odd_tables()[table])
        return (
            CASES[name]
            .job(read_table_stream(session, tmp_path, table), str(tmp_path / "job"))
            .catch_up()
        )

    ingest_all_rows()
    offsets = tmp_path / "job" / "checkpoint" / "offsets"
    (offsets / "0").write_text(
        re.sub(r'(TimestampMs":)\d', r"\g<1>4", (offsets / "0").read_text())
    )
    (offsets / ".0.crc").unlink()

    assert_same_records(
        records(ingest_all_rows().read()), run_sql(odd_dir, load_definition(name))
    )


@pytest.mark.parametrize("in_catalog", [False, True])
def test_later_batch_rewrites_only_affected_hour_partitions(
    session, tmp_path, in_catalog
):
    target = TargetTable(
        "hourly" if in_catalog else str(tmp_path / "counts"), in_catalog
    )

    def ingest_and_count(*times):
        add_ticks(tmp_path, *((time, time) for time in times))
        ticks = read_table_stream(session, tmp_path, "ticks")
        return WindowCounts(ticks, str(tmp_path / "job"), target).catch_up().read()

    initial_files = set(ingest_and_count(0, 3600, 3601).inputFiles())
    counts_df = ingest_and_count(3600)

    assert values(counts_df, "window_start", "value") == [
        (at(0), 1),
        (at(3600), 2),
        (at(3601), 1),
    ]
    (unchanged_file,) = initial_files & set(counts_df.inputFiles())
    assert "/hour=2026030212/" in unchanged_file


def test_registration_reads_only_pending_sales_within_lookback_window(
    session, tmp_path
):
    def run_job():
        streams = (
            read_table_stream(session, tmp_path, table)
            for table in ("customer_feed", "sale_feed")
        )
        return LateRegistrationMatching(*streams, str(tmp_path / "job")).catch_up()

    old_timestamp = NOON - timedelta(days=30)
    add_file(tmp_path, "customer_feed", [])
    add_file(
        tmp_path,
        "sale_feed",
        [
            (n, 1, None, t, SHOP_FEED_LINES["sale"][0])
            for n, t in enumerate([old_timestamp, NOON])
        ],
    )
    run_job()
    # Corrupt the old day's partition so that any attempt to read it fails.
    (old_file,) = tmp_path.glob(f"job/waiting/day={old_timestamp.date()}/*/*.parquet")
    old_file.write_text("unreadable")

    add_file(tmp_path, "customer_feed", [(7, at(60), SHOP_FEED_LINES["customer"][0])])
    assert values(run_job().read()) == [(1, NOWAK, 7, "EU", 60.0)]


def test_pending_sales_partition_is_compacted_and_survives_replay(session, tmp_path):
    def create_job():
        streams = (
            read_table_stream(session, tmp_path, table)
            for table in ("customer_feed", "sale_feed")
        )
        return LateRegistrationMatching(*streams, str(tmp_path / "job"))

    def add_sale(line_id):
        add_file(
            tmp_path,
            "sale_feed",
            [(line_id, 1, None, NOON, SHOP_FEED_LINES["sale"][0])],
        )

    add_file(tmp_path, "customer_feed", [])
    for line_id in (1, 2):
        add_sale(line_id)
        create_job().catch_up()
    small_files = list(tmp_path.glob("job/waiting/*/*/*.parquet"))

    add_sale(3)
    add_file(tmp_path, "customer_feed", [(7, at(60), SHOP_FEED_LINES["customer"][0])])
    crash_before_commit(create_job())
    # Corrupt the pre-compaction files so that any attempt to reread them fails.
    for file in small_files:
        file.write_text("unreadable")
    assert values(create_job().catch_up().read()) == [
        (n, NOWAK, 7, "EU", 60.0) for n in (1, 2, 3)
    ]

    add_file(tmp_path, "customer_feed", [(8, at(30), SHOP_FEED_LINES["customer"][0])])
    assert values(create_job().catch_up().read()) == [
        (n, NOWAK, 8, "EU", 30.0) for n in (1, 2, 3)
    ]


def test_alert_is_final_once_a_line_arrives_after_window_end(session, tmp_path):
    add_file(
        tmp_path,
        "sale_feed",
        [(1, 1, None, NOON, "CUT"), (2, 2, None, at(1800), SHOP_FEED_LINES["sale"][0])],
    )
    job = RejectRateAlerts(
        read_table_stream(session, tmp_path, "sale_feed"), str(tmp_path / "job")
    )
    assert values(job.catch_up().read(), "window_start", "is_final") == [
        (at(-2700), True),
        (at(-1800), True),
        (at(-900), False),
        (at(0), False),
    ]


def test_streamed_text_lines_get_unique_ids(session, tmp_path):
    (tmp_path / "source").mkdir()
    for name in "ab":
        (tmp_path / "source" / name).write_text("\n".join(SHOP_FEED_LINES["sale"]))
    lines = stream_input(
        session, str(tmp_path / "source"), "sale_feed", "text", files_per_batch=1
    )
    job = SalesMatching(
        lines, str(tmp_path / "job"), create_shop_feeds(session, tmp_path)
    ).catch_up()
    expected = [
        (batch * LINES_PER_DELIVERY + line,) for batch in (0, 1) for line in (1, 2, 3)
    ]
    assert values(job.read("sales"), "line_id") == expected


def test_invalid_tally_lines_are_quarantined_with_reason(session, tmp_path):
    add_file(tmp_path, "tally_feed", [(1, NOON, "1"), (2, NOON, "one"), (3, None, "1")])
    job = WindowSums(
        read_table_stream(session, tmp_path, "tally_feed"), str(tmp_path / "job")
    ).catch_up()
    rejected = values(job.set_aside.read(), "line", "reason")
    assert rejected == [("1", "no_time"), ("one", "not_an_integer")]
    assert job.counters == {"set_aside": 2}


def test_unmatched_sales_go_to_a_side_output(session, odd_dir, tmp_path):
    lines = read_table_stream(session, Path(odd_dir), "sale_feed")
    job = SalesMatching(
        lines, str(tmp_path), Feeds.in_folder(session, odd_dir)
    ).catch_up()
    unmatched_ids = query_typed_views(
        odd_dir, "SELECT line_id FROM sales ANTI JOIN matchable USING (match_key)"
    )
    assert values(job.unmatched(), "line_id") == sorted(unmatched_ids)
    assert job.counters["sales_unmatched"] == len(unmatched_ids)


def test_small_batch_prefilters_customers_with_broadcast_semi_join(
    spark, tmp_path, capsys
):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, "10000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    extra_customers = [f"A, B, US, C, D, +{number}" for number in range(5000)]
    feeds = create_shop_feeds(session, tmp_path, customer=extra_customers)

    class ExplainedMatching(SalesMatching):
        def store(self, batch_df, batch_no):
            self.outputs(batch_df)["sales"].rows.explain()
            return super().store(batch_df, batch_no)

    job = ExplainedMatching(
        read_table_stream(session, tmp_path, "sale_feed"), str(tmp_path / "job"), feeds
    )
    assert values(job.catch_up().matches(), "tx_id", "region") == [
        ("TX-1", "EU"),
        ("TX-2", "US"),
    ]
    assert re.search("BroadcastHashJoin .*LeftSemi", capsys.readouterr().out)


def test_every_customer_line_is_routed_skipped_or_quarantined(
    session, odd_dir, tmp_path
):
    lines = read_table_stream(session, Path(odd_dir), "customer_feed")
    job = CustomerRouting(
        lines, str(tmp_path), Feeds.in_folder(session, odd_dir)
    ).catch_up()
    routed, skipped, rejected = (
        values(job.read(name), "line_id")
        for name in ("customers", "skipped", "quarantine")
    )
    assert skipped and rejected
    assert sorted(routed + skipped + rejected) == [
        row[:1] for row in odd_tables()["customer_feed"]
    ]
    assert job.counters["customers_parsed"] == len(routed + skipped)
