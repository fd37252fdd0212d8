"""Tests for stored tables: merges, incremental refreshes and restatements."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support.results import assert_same_records, records, run_sql, values
from tests.support.tables import NOWAK, SHOP_FEED_LINES, create_df
from tillworks.definitions import load_definition
from tillworks.plans.master_tables import CorrectedSales, CustomerMaster
from tillworks.plans.refresh import StoredReport
from tillworks.plans.report import assemble_report
from tillworks.plans.restatement import (
    DailyTotalsTable,
    daily_totals,
    restate_late_sales,
)
from tillworks.sinks.keyed_table import KeyedTable, aggregate_by_key, keep_latest_by_key
from tillworks.sinks.outputs import Output, TargetTable, overwrite_outputs
from tillworks.sinks.workspace import CHECKPOINT_SETTING, materialize, new_folder
from tillworks.sources.feeds import Feeds

KEY_VALUE_SCHEMA = "key string, value bigint"


def test_upserts_and_deletes_persist_across_snapshots(strained, tmp_path):
    table = KeyedTable(
        strained,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        keep_latest_by_key(["key"], "value IS NULL"),
    )
    assert not table.exists() and values(table.read()) == []

    expected = {}
    for changes in [
        {"a": 1, "b": 1},
        {"a": 2, "c": 2},
        {"b": None, "c": 3},
        {"a": None, "b": 4},
    ]:
        table.merge(create_df(strained, KEY_VALUE_SCHEMA, changes.items()))
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert values(table.read()) == sorted(expected.items())

    assert len(list(tmp_path.glob("snapshots/batch_no=*"))) == 2
    assert values(table.read(before=2)) == [("a", 2), ("b", 1), ("c", 2)]


def test_replaying_a_version_is_idempotent(strained, tmp_path):
    table = KeyedTable(
        strained,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        aggregate_by_key(["key"], value="sum(value)"),
    )
    for version in (0, 0, 1, 1, 2, 2):
        table.merge(
            create_df(strained, KEY_VALUE_SCHEMA, [("a", 10**version)]), version
        )
    assert values(table.read()) == [("a", 111)]


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, keep_latest_by_key(["key"])
    )
    table.merge(create_df(spark, KEY_VALUE_SCHEMA, [("0", 7)]))
    failing_df = spark.range(100).selectExpr(
        "string(id) AS key", "if(id < 99, id, raise_error('lost')) AS value"
    )

    with pytest.raises(PySparkException):
        table.merge(failing_df)
    assert values(table.read()) == [("0", 7)]

    table.merge(create_df(spark, KEY_VALUE_SCHEMA, [("1", 8)]))
    assert values(table.read()) == [("0", 7), ("1", 8)]


def test_replace_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        TargetTable(str(tmp_path)).replace(spark.range(1))
    assert (tmp_path / "notes.txt").exists()


def test_no_output_is_written_if_any_would_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "report").mkdir()
    (tmp_path / "report" / "notes.txt").write_text("keep me")
    output = Output(spark.range(1))
    with pytest.raises(FileExistsError):
        overwrite_outputs(str(tmp_path), quarantine=output, report=output)
    assert sorted(path.name for path in tmp_path.rglob("*")) == ["notes.txt", "report"]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_folder(SimpleNamespace(sparkContext=context, conf={}), "table")


@pytest.mark.parametrize(
    ("table_type", "rows", "query"),
    [
        (CustomerMaster, "customers", "customer_master_upsert"),
        (CorrectedSales, "sales", "sale_corrections_upsert"),
    ],
)
def test_merge_is_idempotent_and_order_independent(
    strained, odd_dir, tmp_path, table_type, rows, query
):
    typed_df = getattr(Feeds.in_folder(strained, odd_dir), rows)
    for day_buckets in ("2", "0", "1, 2", "0"):
        deliveries_df = typed_df.where(f"dayofyear(received_at) % 3 IN ({day_buckets})")
        table_type(strained, str(tmp_path)).merge(deliveries_df)

    merged = records(table_type(strained, str(tmp_path)).read())
    assert_same_records(merged, run_sql(odd_dir, load_definition(query)))


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    feeds = Feeds.in_folder(spark, odd_dir)
    report = StoredReport(spark, str(tmp_path), buckets=3)
    report.apply(feeds.arrivals("line_id % 2 = 0"), delivery_no=1)
    second_delivery = feeds.arrivals("line_id % 2 != 0")

    changes_df = report.apply(second_delivery, delivery_no=2)
    assert set(values(changes_df, "change")) == {("insert",), ("update",), ("delete",)}
    assert values(report.apply(second_delivery, delivery_no=2)) == []

    rebuilt_df = assemble_report(feeds.customers, feeds.sales, feeds)
    assert_same_records(records(report.read()), records(rebuilt_df))


def test_text_deliveries_preserve_order_without_rereading_earlier_sales(
    strained, tmp_path
):
    def create_delivery(
        delivery_no: int, customers: list[str], tx_ids: list[str]
    ) -> Feeds:
        sales = [
            f"NOWAK, +48000000001, STORE.1, P, {tx_id}, 1, 1, 0, EUR"
            for tx_id in tx_ids
        ]
        paths = {
            feed: str(tmp_path / f"{feed}-{delivery_no}.csv")
            for feed in SHOP_FEED_LINES
        }
        for feed, lines in (
            SHOP_FEED_LINES | {"customer": customers, "sale": sales}
        ).items():
            Path(paths[feed]).write_text("\n".join(lines))
        return Feeds.at_paths(strained, paths, delivery_no=delivery_no)

    report = StoredReport(strained, str(tmp_path / "stored"))
    report.apply(create_delivery(0, SHOP_FEED_LINES["customer"], ["A1", "A2", "A3"]), 0)
    # Corrupt the first delivery's sales files so that any attempt to read them fails.
    for file in tmp_path.glob("stored/sales/*/*/*.parquet"):
        file.write_text("unreadable")

    changes_df = report.apply(create_delivery(1, [], ["B1", "B2"]), 1)

    assert values(changes_df) == [("EU", NOWAK, "update", 3, 5, False)]
    assert values(report.read(), "sales.tx_id") == [
        ([],),
        (["A1", "A2", "A3", "B1", "B2"],),
    ]
    assert len(list(tmp_path.glob("stored/report/changes/*/*/*.parquet"))) == 1


def test_days_are_published_once_and_only_stale_partitions_are_rewritten(
    spark, odd_dir, tmp_path
):
    sales_df = Feeds.in_folder(spark, odd_dir).sales
    totals_df = materialize(daily_totals(sales_df))
    table = DailyTotalsTable(spark, str(tmp_path / "totals"))
    group_cols = ("day", "store_id", "currency_code")

    def read_totals():
        return values(table.read(), *group_cols, "sales", "amount")

    def list_files():
        return set(tmp_path.glob("totals/day=*/*.parquet"))

    table.publish(totals_df)
    published_df = totals_df.where("published_sales > 0")
    assert read_totals() == values(
        published_df, *group_cols, "published_sales", "published_amount"
    )

    initial_files = list_files()
    late_days = {
        day for (day,) in values(restate_late_sales(sales_df, table.path), "day")
    }
    assert read_totals() == values(
        totals_df, *group_cols, "final_sales", "final_amount"
    )
    rewritten = {
        file.parent.name.removeprefix("day=") for file in list_files() ^ initial_files
    }
    assert set(map(date.fromisoformat, rewritten)) == late_days
    assert list_files() & initial_files

    restated_files = list_files()
    restate_late_sales(sales_df, table.path)
    assert list_files() == restated_files
