import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

from tests.support.results import values
from tests.support.tables import create_df
from tillworks.functions.keys import is_valid_phone, match_key, country_to_region
from tillworks.functions.money import line_value, sum_values, to_money
from tillworks.functions.sql import extend, named, quoted
from tillworks.functions.text import is_blank, trigrams
from tillworks.functions.times import parse_zoned_timestamp, week_start, window_start
from tillworks.session import with_defaults


def assert_maps(spark, expression, cases, input_type="string"):
    """Assert that an expression over column ``x`` maps each key in ``cases`` to its value."""
    input_df = create_df(spark, f"x {input_type}", [(case,) for case in cases])
    assert dict(values(input_df, "x", f"{expression} AS y")) == cases


def test_is_blank_matches_whitespace_except_non_breaking_spaces(spark):
    blank = dict.fromkeys([None, "", " \t\r", "\x1c", "\u2003\u2028"], True)
    non_blank = dict.fromkeys(["a", " a ", "\u00a0", "\u2007", "\u202f", "\x85"], False)
    assert_maps(spark, is_blank("x"), blank | non_blank)


def test_region_mapping_requires_exact_country_code(spark):
    cases = {
        "POL": "EU",
        "UK": "EU",
        "US": "US",
        "us": "UNDEF",
        " US": "UNDEF",
        " ": None,
    }
    assert_maps(spark, country_to_region("x"), cases)


def test_region_mapping_can_be_overridden(spark):
    assert_maps(
        spark, country_to_region("x", {"EU": ["D'E"]}), {"D'E": "EU", "POL": "UNDEF"}
    )


def test_match_key_treats_null_as_empty_string(spark):
    assert_maps(spark, match_key("x", "'N'"), {None: ";N", "+1 2": "+12;N"})


def test_valid_phone_requires_plus_and_digits_not_all_zero(spark):
    cases = {
        "+001": True,
        "+000": False,
        "+": False,
        "12": False,
        "+1-2": False,
        "+1\n": False,
    }
    assert_maps(spark, is_valid_phone("x"), cases)


def test_trigrams_are_deduplicated_and_use_code_points(spark):
    assert_maps(
        spark, trigrams("x"), {"aaaa": ["aaa"], "𝒜b\nc": ["𝒜b\n", "b\nc"], "ab": []}
    )


def test_quoted_preserves_special_characters(spark):
    text = "it's a \\ and a \\' in ${braces}"
    assert_maps(spark, quoted(text), {"": text})


def test_zoned_timestamps_parse_to_utc_regardless_of_session_timezone(strained):
    valid = {
        "2026-03-08T02:30:00Z": datetime(2026, 3, 8, 2, 30),
        "2026-01-01T00:00:00+14:00": datetime(2025, 12, 31, 10),
        "2024-02-29T23:59:59-00:30": datetime(2024, 3, 1, 0, 29, 59),
    }
    invalid = [
        *("2026-02-29T00:00:00Z", "1899-12-31T00:00:00Z", "2026-01-01T24:00:00Z", None),
        *("2026-01-01T00:00:00+14:01", "2026-01-01T00:00:00", "2026-01-01T00:00:00Z\n"),
    ]
    assert_maps(strained, parse_zoned_timestamp("x"), valid | dict.fromkeys(invalid))


def test_windows_are_epoch_aligned_including_pre_epoch_timestamps(strained):
    cases = {
        datetime(2026, 3, 8, 5, 59, 59, 999_999): datetime(2026, 3, 8),
        datetime(2026, 3, 8, 6): datetime(2026, 3, 8, 6),
        datetime(1969, 12, 31, 23): datetime(1969, 12, 31, 18),
        None: None,
    }
    assert_maps(strained, window_start("x", timedelta(hours=6)), cases, "timestamp_ntz")


def test_week_starts_on_monday(strained):
    cases = {
        datetime(2026, 3, 8, 23, 59): date(2026, 3, 2),
        datetime(2026, 3, 9): date(2026, 3, 9),
    }
    assert_maps(strained, week_start("x"), cases, "timestamp_ntz")


def test_amounts_are_summed_exactly_and_rounded_once(spark):
    rng = random.Random(2)
    edge_case_prices = [
        "0.005",
        "-0.005",
        "0.004999999999999999",
        "1e-18",
        "-1e-18",
        "0.0025",
        "9e19",
    ]
    rows = [
        (
            rng.randrange(1500),
            rng.choice([1, 1, -1, 2, 3, 2**31 - 1]),
            Decimal(
                rng.choice([*edge_case_prices, f"{rng.uniform(-99, 99):.18f}", "10.20"])
            ),
        )
        for _ in range(3000)
    ]
    with localcontext(prec=60):
        exact_totals = defaultdict(Decimal)
        for group, quantity, price in rows:
            exact_totals[group] += quantity * price
        cent = Decimal("0.01")
        expected = {
            group: total.quantize(cent, ROUND_HALF_UP)
            for group, total in exact_totals.items()
        }

    sales_df = create_df(spark, "group int, quantity int, price decimal(38,18)", rows)
    grouped = extend(sales_df, value=line_value()).groupBy("group")
    assert (
        dict(values(grouped.agg(*named(amount=to_money(sum_values("value"))))))
        == expected
    )


def test_with_defaults_keeps_config_until_last_context_exits(spark):
    key = "spark.tillworks.example"
    first_context, second_context = (
        with_defaults(spark, {key: "on"}) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(key) == "on"
    assert spark.conf.get(key, None) is None
