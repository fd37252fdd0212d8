"""Test the sales report and related jobs on a small dataset that can be verified by hand."""

from decimal import Decimal
from pathlib import Path

import pytest

from tests.support.results import records, values
from tests.support.tables import (
    MILLER_KEY,
    NOWAK,
    SHOP_FEED_LINES,
    create_shop_feeds,
    write_shop,
)
from tillworks import queries
from tillworks.operators.guards import ChecksFailed
from tillworks.plans.ingest import load_customers, load_lookup_lists, load_sales
from tillworks.plans.report import (
    DISCOUNT_MAP_COLUMN,
    RecordTooLarge,
    assemble_report,
    describe_regions,
    write_report,
)
from tillworks.plans.routing import merge_regions, route_customers, split_by_region
from tillworks.settings import MAX_SALES_PER_RECORD
from tillworks.sources.layouts import CUSTOMER, SALE

# One synthetic example of each kind of data quality issue.
BAD_FEED_LINES = {
    "customer": [
        "TOO, SHORT",
        "CARL, BLANK, \t, HEL, PIER 1, +3",
        "BETH, MILLER, US, SALEM, OAK 9, +10000000002",
        "ANNA, NOWAK, XX, ELSEWHERE, MAIN 1, +48000000001",
        "IDA, IDLE, UK, YORK, WALL 2, +44",
    ],
    "country": ["UK, Britain", "POL, "],
    "sale": [
        "NOWAK, +48000000001, STORE.5, PROD.1, TX-4, 1, 1.00, 0.00, USD",
        "NOWAK, +48000000001, STORE.4, PROD.1, TX-5, 1, 1.00, 0.00, USD",
        "NOWAK, +48000000001, STORE.1, PROD.1, TX-6, 1, 1.00, 0.00, GBP",
        "NOWAK, +48000000001, STORE.1, PROD.1, TX-7, 1.5, 1.00, 0.00, EUR",
        "NOWAK, +48000000001, STORE.1",
    ],
    "store": ["STORE.4, GAMMA", "STORE.5, ALPHA"],
    "discount": ["GBP, 9", "GBP, 9", "PLN, 4%"],
}


@pytest.fixture(scope="module")
def clean(spark, tmp_path_factory):
    return create_shop_feeds(spark, tmp_path_factory.mktemp("clean"))


@pytest.fixture(scope="module")
def faulty(spark, tmp_path_factory):
    return create_shop_feeds(spark, tmp_path_factory.mktemp("faulty"), **BAD_FEED_LINES)


@pytest.fixture(scope="module")
def faulty_run(faulty, tmp_path_factory):
    return write_report(faulty, str(tmp_path_factory.mktemp("report")))


def summarize_report(report_df):
    return values(report_df, "region", "match_key", "sales.tx_id", DISCOUNT_MAP_COLUMN)


def test_record_contains_enriched_customer_sales_and_best_discounts(clean):
    report_df = assemble_report(clean.customers, clean.sales, clean)
    assert summarize_report(report_df) == [
        ("EU", NOWAK, ["TX-1"], [("ALPHA", 2.0)]),
        ("US", MILLER_KEY, ["TX-2"], [("BETA", 2.0)]),
    ]
    (record,) = records(report_df.where("region = 'EU'"))
    assert list(record["customer"].values()) == [
        None,
        *SHOP_FEED_LINES["customer"][0].split(", "),
        "POLAND",
    ]
    assert list(record["sales"][0].values()) == [
        *("NOWAK", "+48000000001", "STORE.1", "PROD.1", "TX-1"),
        *(1, Decimal("10.2"), 0, "EUR"),
    ]


def test_drops_duplicate_keys_per_region_and_keeps_sales_without_lookup_match(
    faulty_run,
):
    tx_ids = ["TX-1", "TX-4", "TX-5", "TX-6"]
    best_discounts = [("ALPHA", 5.0)]
    assert summarize_report(faulty_run.read("report")) == [
        ("EU", "+44;IDLE", [], []),
        ("EU", NOWAK, tx_ids, best_discounts),
        ("UNDEF", NOWAK, tx_ids, best_discounts),
    ]


def test_side_outputs_and_counters_account_for_excluded_rows(faulty_run):
    assert values(faulty_run.read("quarantine"), "feed", "line_id", "reason") == [
        ("country", 5, "too_few_fields"),
        ("customer", 3, "too_few_fields"),
        ("discount", 5, "bad_percent"),
        ("sale", 7, "bad_quantity"),
        ("sale", 8, "too_few_fields"),
    ]
    dropped = values(faulty_run.read("dropped_customers"), "line_id", "reason")
    assert dropped == [(2, "repeated_key"), (4, "blank_country"), (5, "repeated_key")]
    assert values(faulty_run.read("repeated_codes"), "code") == [
        ("GBP",),
        ("STORE.4",),
        ("UK",),
    ]
    violations_df = faulty_run.read("integrity_violations").where("region = 'EU'")
    assert values(violations_df, "tx_id", "reason") == [
        ("TX-5", "store"),
        ("TX-6", "currency"),
    ]
    assert faulty_run.counters == {
        "customers_parsed": 6,
        "customers_dropped": 3,
        "report_rows": 3,
        "lines_rejected": 5,
        "integrity_violations": 4,
    }


def test_region_is_read_from_its_partition_and_merge_keeps_all_rows(faulty_run):
    region_dfs = split_by_region(faulty_run.read("report"))
    assert {name: df.count() for name, df in region_dfs.items()} == {
        "EU": 2,
        "US": 0,
        "UNDEF": 1,
    }
    assert all(
        "/region=EU/" in file
        for (file,) in values(region_dfs["EU"], "input_file_name()")
    )
    assert merge_regions([*region_dfs.values(), region_dfs["EU"]]).count() == 5


def test_require_sales_excludes_customers_without_sales(faulty):
    report_df = assemble_report(
        faulty.customers, faulty.sales, faulty, require_sales=True
    )
    assert values(report_df, "match_key") == [(NOWAK,), (NOWAK,)]


def create_skewed_shop(session, data_dir, num_sales: int):
    """Return feeds and transaction ids for ``num_sales`` NOWAK sales, one at a higher discount."""
    tx_ids = [f"R{i}" for i in range(num_sales - 1)]
    lines = [
        f"NOWAK, +48000000001, STORE.1, P, {tx_id}, 1, 1, 0, EUR" for tx_id in tx_ids
    ]
    lines[120] = lines[120].replace("EUR", "USD")
    return create_shop_feeds(session, data_dir, sale=lines), ["TX-1", *tx_ids]


def test_hot_key_is_written_as_one_record_with_all_sales_in_order(strained, tmp_path):
    feeds, tx_ids = create_skewed_shop(strained, tmp_path, 12_000)

    result = write_report(feeds, str(tmp_path / "out"))

    report_df = strained.read.parquet(str(tmp_path / "out" / "report"))
    assert summarize_report(report_df) == [
        ("EU", NOWAK, tx_ids, [("ALPHA", 5.0)]),
        ("US", MILLER_KEY, ["TX-2"], [("BETA", 2.0)]),
    ]
    assert result.counters["report_rows"] == 2
    assert values(describe_regions(report_df)) == [
        ("EU", 1, 0, 0, 12_000, 1, 5.0),
        ("UNDEF", 0, 0, 0, 0, 0, None),
        ("US", 1, 0, 0, 1, 1, 2.0),
    ]


def test_oversized_record_raises_before_writing_unless_paginated(strained, tmp_path):
    feeds, tx_ids = create_skewed_shop(strained, tmp_path, 250)
    strained.conf.set(MAX_SALES_PER_RECORD.key, "249")
    try:
        with pytest.raises(RecordTooLarge, match=r";NOWAK' in EU \(250\)"):
            write_report(feeds, str(tmp_path / "out"))
        assert not (tmp_path / "out").exists()
        result = write_report(feeds, str(tmp_path / "out"), page_size=100)
    finally:
        strained.conf.unset(MAX_SALES_PER_RECORD.key)

    assert values(result.read("report"), "region", "page_no", "sales.tx_id") == [
        ("EU", 1, tx_ids[:100]),
        ("EU", 2, tx_ids[100:200]),
        ("EU", 3, tx_ids[200:]),
        ("US", 1, ["TX-2"]),
    ]
    assert (result.counters["report_rows"], result.counters["report_pages"]) == (2, 4)


@pytest.mark.parametrize(("job", "lines"), [(write_report, 252 + 2), (load_sales, 252)])
def test_large_input_code_paths_read_each_raw_line_once(strained, tmp_path, job, lines):
    feeds, _ = create_skewed_shop(strained, tmp_path, 250)
    lines_read = strained.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            lines_read.add(batch.num_rows)
            yield batch

    for layout in (CUSTOMER, SALE):
        raw_df = feeds.lines(layout)
        feeds = feeds.replacing(layout, raw_df.mapInArrow(count_rows, raw_df.schema))
    job(feeds, str(tmp_path / "out"))
    assert lines_read.value == lines


def test_failed_strict_run_lists_all_violations_and_keeps_previous_report(
    clean, faulty, tmp_path
):
    previous_run = write_report(clean, str(tmp_path), strict=True)
    files = sorted(tmp_path.rglob("*"))

    with pytest.raises(ChecksFailed) as exc_info:
        write_report(faulty, str(tmp_path), strict=True)

    assert exc_info.value.offenders == {
        "short_customer_line": 1,
        "bad_sale_number": 1,
        "bad_percent": 1,
        "country_missing": 2,
        "country_repeated": 1,
        "store_repeated": 1,
        "currency_repeated": 1,
        "customer_key_repeated": 1,
    }
    assert sorted(tmp_path.rglob("*")) == files
    assert previous_run.read("report").count() == 2


@pytest.mark.parametrize(
    ("job", "checks"),
    [
        (load_customers, {"short_customer_line"}),
        (load_sales, {"bad_sale_number"}),
        (route_customers, {"country_missing", "country_repeated"}),
        (
            load_lookup_lists,
            {"bad_percent", "country_repeated", "store_repeated", "currency_repeated"},
        ),
    ],
)
def test_strict_job_fails_on_its_own_checks_before_writing(
    faulty, tmp_path, job, checks
):
    with pytest.raises(ChecksFailed) as exc_info:
        job(faulty, str(tmp_path / "out"), strict=True)
    assert set(exc_info.value.offenders) == checks
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "audit",
    [
        queries.country_code_violations,
        queries.repeated_customer_keys,
        queries.repeated_lookup_codes,
    ],
)
def test_strict_audit_raises_only_on_violations(spark, tmp_path, audit):
    audit(spark, write_shop(tmp_path / "clean"), strict=True)
    with pytest.raises(ChecksFailed, match=audit.__name__):
        audit(spark, write_shop(tmp_path / "faulty", **BAD_FEED_LINES), strict=True)


def test_rerun_overwrites_all_outputs_and_removes_stale_partitions(
    clean, faulty, tmp_path
):
    first_run = route_customers(faulty, str(tmp_path))
    assert first_run.counters == {
        "customers_parsed": 6,
        "customers_skipped": 1,
        "lines_rejected": 2,
    }
    assert values(first_run.read("skipped"), "last_name") == [("BLANK",)]

    second_run = route_customers(clean, str(tmp_path), strict=True)

    routed = values(second_run.read("customers"), "region", "country_name")
    assert routed == [("EU", "POLAND"), ("US", "USA")]
    assert (
        second_run.read("skipped").isEmpty() and second_run.read("quarantine").isEmpty()
    )
    assert not Path(tmp_path, "customers", "region=UNDEF").exists()
