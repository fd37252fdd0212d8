"""End-to-end tests for the CLI commands, from input files to output files."""

import json
from pathlib import Path

import pytest

from tests.support.results import values
from tests.support.tables import MILLER_KEY, NOWAK, SHOP_FEED_LINES, write_shop
from tillworks import cli
from tillworks.sources.tables import read_input, table_path


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a command, asserts success and returns the printed counters."""

    def run_command(*arguments):
        assert cli.main([str(argument) for argument in arguments], spark) == 0
        return json.loads(capsys.readouterr().out)

    return run_command


def write_text_feeds(data_dir: Path, **extra_lines: list[str]) -> list[str]:
    """Write the five shop feeds as text files and return the CLI options that point to them."""
    options = []
    for feed, option in cli.FEED_OPTIONS.items():
        (data_dir / f"{option}.csv").write_text(
            "\n".join(SHOP_FEED_LINES[feed] + extra_lines.get(feed, []))
        )
        options += [f"--{option}", str(data_dir / f"{option}.csv")]
    return options


def test_builds_report_from_text_feeds(spark, run, tmp_path):
    counters = run(
        "report", *write_text_feeds(tmp_path), "--output", tmp_path / "out", "--strict"
    )
    report_df = spark.read.parquet(str(tmp_path / "out" / "report"))
    assert values(report_df, "region", "match_key", "sales.tx_id") == [
        ("EU", NOWAK, ["TX-1"]),
        ("US", MILLER_KEY, ["TX-2"]),
    ]
    assert (counters["customers_parsed"], counters["report_rows"]) == (2, 2)


def test_strict_mode_exits_with_error_listing_failed_checks(spark, tmp_path, capsys):
    feed_options = write_text_feeds(
        tmp_path, customer=["TOO, SHORT"], discount=["EUR, 3"]
    )
    assert (
        cli.main(
            ["report", *feed_options, "--output", str(tmp_path / "out"), "--strict"],
            spark,
        )
        == 1
    )
    assert "currency_repeated (1), short_customer_line (1)" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_output_is_required_and_feed_paths_have_defaults(capsys):
    with pytest.raises(SystemExit):
        cli.main(["report"])
    assert "--output" in capsys.readouterr().err
    args = cli.build_parser().parse_args(["route", "--output", "out"])
    assert (args.customers, args.countries) == (
        "data/customers.csv",
        "data/countries.csv",
    )


def test_sum_windows_aggregates_text_file_stream(spark, run, tmp_path):
    (tmp_path / "source").mkdir()
    (tmp_path / "source" / "ones.txt").write_text("1\n" * 23)
    run(
        "sum-windows",
        *(f"--{name}={tmp_path / name}" for name in ("source", "output", "export")),
    )
    sums_df = spark.read.parquet(str(tmp_path / "export"))
    assert values(sums_df, "lines", "value") == [(23, 23)]


def test_count_windows_writes_catalog_table_with_custom_window(spark, run, small_dir):
    source = Path(small_dir, "{ticks}.parquet")
    run(
        "count-windows",
        "--source",
        source,
        "--target=per_minute",
        "--in-catalog",
        "--window=60",
    )
    ticks_df = read_input(spark, table_path(small_dir, "ticks"), "ticks")
    assert values(spark.table("per_minute"), "sum(value)", "count(*)") == values(
        ticks_df,
        "count(event_time)",
        "count(DISTINCT date_trunc('minute', event_time))",
    )


def test_query_command_writes_result_to_target(spark, run, tmp_path):
    target = str(tmp_path / "orphans")
    run(
        "query",
        "--name",
        "orphan_sales",
        "--data-dir",
        write_shop(tmp_path),
        "--target",
        target,
    )
    assert values(spark.read.parquet(target), "tx_id", "reason") == [
        ("TX-3", "unknown_key")
    ]


@pytest.mark.parametrize(
    ("command", "source", "counters"),
    [
        ("refresh-report", None, {"insert": 2}),
        ("route", None, {"customers_parsed": 2}),
        ("ingest-customers", None, {"customers_parsed": 2}),
        ("ingest-sales", None, {"sales_parsed": 3, "lines_rejected": 1}),
        ("ingest-lookups", None, {"lines_rejected": 0}),
        ("ingest-payments", "pos_transactions", {"payments": 0}),
        ("quarantine", None, {"lines_rejected": 1}),
        ("merge-customers", None, {}),
        ("merge-sales", None, {}),
        ("restate", "sale_feed", {"corrections": 0}),
        ("count-distinct", "ticks", {}),
        ("count-on-time", "ticks", {"late_ticks": 0}),
        ("count-watermarked", "ticks", {"windows_emitted": 0}),
        ("stream-sales", "sale_feed", {"sales_parsed": 3, "lines_rejected": 1}),
        ("stream-customers", "customer_feed", {"customers_parsed": 2}),
        ("stream-matches", "sale_feed", {"sale_matches": 2, "sales_unmatched": 1}),
        ("stream-discounts", "sale_feed", {}),
        ("stream-late-registrations", None, {}),
        ("watch-rejects", "sale_feed", {}),
        ("watch-silences", "sale_feed", {}),
        ("watch-terminals", "pos_transactions", {}),
    ],
)
def test_remaining_commands_run_on_parquet_input(
    run, tmp_path, command, source, counters
):
    data_dir = write_shop(tmp_path, sale=["CUT"])
    option_values = {
        **{
            name: table_path(data_dir, f"{feed}_feed")
            for feed, name in cli.FEED_OPTIONS.items()
        },
        "source": table_path(data_dir, source),
        "format": "parquet",
        "delivery-no": 1,
        "output": tmp_path / "out",
        "export": tmp_path / "export",
    }
    _, options = cli.COMMANDS[command]
    actual_counters = run(
        command,
        *(
            f"--{name}={option_values[name]}"
            for name in options
            if name in option_values
        ),
    )
    assert actual_counters.items() >= counters.items()
    assert (tmp_path / "out").is_dir()
    assert (tmp_path / "export").is_dir() == ("export" in options)


def test_text_line_ids_are_sequential_across_files_and_splits(spark, tmp_path):
    lines = [f"line {number}" for number in range(1, 601)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:100]))
    (tmp_path / "b.txt").write_text("\r\n".join(lines[100:]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    lines_df = read_input(session, str(tmp_path), "store_feed", "text")
    assert values(lines_df) == list(enumerate(lines, start=1))
