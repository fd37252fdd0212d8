"""Tests for analytical queries on a small synthetic dataset with hand-calculated results."""

from datetime import timedelta
from decimal import Decimal

import pytest

from tests.support.results import values
from tests.support.tables import MILLER_KEY, NOON, NOWAK, add_file, write_shop
from tillworks import queries


def after(seconds: float):
    return NOON + timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write the sample shop dataset plus extra sales and ticks.

    In the base dataset, NOWAK spends 10.20 EUR and MILLER spends 50.10 EUR at noon.
    """
    folder = tmp_path_factory.mktemp("examples")
    sales = [
        (after(1799), "STORE.2, P, TX-1, 3, 0.335, 0.50, EUR"),
        (after(3599), "STORE.1, P, TX-5, -1, 4.00, 0.00, EUR"),
        (None, "STORE.9, P, TX-6, 2, 1.00, 0.00, USD"),
    ]
    lines = [
        (line_id, 1, sold_at, NOON, f"NOWAK, +48000000001, {sale_fields}")
        for line_id, (sold_at, sale_fields) in enumerate(sales, start=10)
    ]
    add_file(folder, "sale_feed", lines)
    ticks = [
        (1, 2, 0.5, 1),
        (1, 3, 6, 6),
        (1, 7, 0.7, 7),
        (1, 7, 4.5, 7),
        (2, 0, 3.5, 6),
    ]
    add_file(
        folder,
        "ticks",
        [(*ids, after(event), after(arrival)) for *ids, event, arrival in ticks],
    )
    return write_shop(folder)


def test_vendor_totals_are_rounded_once_at_each_level(spark, data_dir):
    assert values(queries.vendor_sales_by_region(spark, data_dir)) == [
        ("currency", "EUR", None, None, 4, 2, 4, Decimal("57.31")),
        ("currency", "USD", None, None, 1, 1, 2, Decimal("2.00")),
        ("region", "EUR", "EU", None, 3, 1, 3, Decimal("7.21")),
        ("region", "EUR", "US", None, 1, 1, 1, Decimal("50.10")),
        ("region", "USD", "EU", None, 1, 1, 2, Decimal("2.00")),
        ("vendor", "EUR", "EU", "ALPHA", 2, 1, 0, Decimal("6.20")),
        ("vendor", "EUR", "EU", "BETA", 1, 1, 3, Decimal("1.01")),
        ("vendor", "EUR", "US", "BETA", 1, 1, 1, Decimal("50.10")),
        ("vendor", "USD", "EU", None, 1, 1, 2, Decimal("2.00")),
    ]


def test_discount_cost_excludes_unknown_store(spark, data_dir):
    assert values(queries.discount_cost_by_region(spark, data_dir)) == [
        (
            "EU",
            "EUR",
            2.0,
            3,
            2,
            Decimal("7.21"),
            Decimal("0.50"),
            pytest.approx(0.1442),
        ),
        (
            "US",
            "EUR",
            2.0,
            1,
            1,
            Decimal("50.10"),
            Decimal("0.00"),
            pytest.approx(1.002),
        ),
    ]


def test_visit_ends_after_exactly_30_minutes_of_inactivity(spark, data_dir):
    assert values(queries.customer_visits(spark, data_dir)) == [
        ("EU", NOWAK, NOON, after(1799), 2, 2, 2),
        ("EU", NOWAK, after(3599), after(3599), 1, 1, 1),
        ("US", MILLER_KEY, NOON, NOON, 1, 1, 1),
    ]


def test_sequence_gaps_include_leading_gap_from_zero(spark, data_dir):
    assert values(queries.sequence_gaps(spark, data_dir)) == [
        (1, 0, 1, 2),
        (1, 4, 6, 3),
    ]


def test_lateness_depends_only_on_strictly_earlier_arrivals(spark, data_dir):
    # The last two arrivals see a maximum event time of 6, and their windows end at 1 and 5.
    dropped_by_allowance = {
        0: 2,
        1: 2,
        2: 1,
        5: 1,
        10: 0,
        30: 0,
        60: 0,
        600: 0,
        3600: 0,
    }
    expected = [
        (allowance, 5, count, count)
        for allowance, count in dropped_by_allowance.items()
    ]
    assert values(queries.lateness_allowance_profile(spark, data_dir)) == expected
