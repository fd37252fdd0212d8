"""Tests for the feed layouts against a reference line parser. Malformed lines are synthetic."""

import random
import re
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from tests.support.results import records, values
from tests.support.tables import create_df
from tillworks.sources.layouts import COUNTRY, CUSTOMER, DISCOUNT, SALE, SALE_RECORD

WHITESPACE_PATTERN = "[\t-\r ]*"


def create_lines_df(spark, lines):
    return create_df(spark, "line_id bigint, line string", enumerate(lines))


def split(line):
    return (
        re.sub(f"{WHITESPACE_PATTERN},{WHITESPACE_PATTERN}", ",", line)
        .rstrip(",")
        .split(",")
    )


def reference_parse_int(text):
    if (
        re.fullmatch(f"{WHITESPACE_PATTERN}[+-]?[0-9]+{WHITESPACE_PATTERN}", text)
        and -(2**31) <= int(text) < 2**31
    ):
        return int(text)
    return None


def number(text):
    pattern = rf"{WHITESPACE_PATTERN}[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{WHITESPACE_PATTERN}"
    if re.fullmatch(pattern, text) and abs(float(text)) < 1e20:
        return Decimal(repr(float(text))).quantize(
            Decimal("1e-18"), ROUND_HALF_UP, Context(38)
        )
    return None


def reference_parse_sale(line):
    """Parse a sale line into a record, or return the rejection reason if it is invalid."""
    fields = split(line)
    if len(fields) < 9:
        return "too_few_fields"
    numbers = [reference_parse_int(fields[5]), number(fields[6]), number(fields[7])]
    if None in numbers:
        return ["bad_quantity", "bad_price", "bad_discount"][numbers.index(None)]
    return (fields[0], fields[1].replace(" ", ""), *fields[2:5], *numbers, fields[8])


def random_sale_line(rng):
    def random_text():
        alphabet = "aż𝒜  \t\n\x0b\x1c  "
        return "".join(rng.choices(alphabet, [30, *[1] * 10], k=rng.randrange(4)))

    def random_number():
        scrambled = "".join(rng.choices("0159..e+- d\x01", k=rng.randrange(5)))
        scientific = (
            f"{rng.uniform(-10, 10):.{rng.randrange(20)}f}e{rng.randrange(-22, 22)}"
        )
        return rng.choice(
            [scrambled, scientific, scientific, *[f"{rng.uniform(0, 1e13):.2f}"] * 3]
        )

    quantity = rng.choice(
        ["1", "-2", "007", "+1", "999999999", "2147483648", "-2147483648", "1."]
    )
    fields = [
        *(random_text() for _ in range(5)),
        quantity,
        random_number(),
        random_number(),
        random_text(),
        random_text(),
        random_text(),
    ]
    return rng.choice([",", ", ", " , "]).join(
        fields[: rng.choice([8, 9, 9, 9, 10, 11])]
    )


def test_sale_layout_matches_reference_parser_on_random_lines(spark):
    rng = random.Random(1)
    lines = [random_sale_line(rng) for _ in range(20_000)]
    lines_df = create_lines_df(spark, lines)

    actual = dict(values(SALE.rejected(lines_df), "line_id", "reason"))
    for line_id, *record in values(SALE.accepted(lines_df), "line_id", *SALE_RECORD):
        assert line_id not in actual
        actual[line_id] = tuple(record)

    mismatches = [
        (line, actual[i])
        for i, line in enumerate(lines)
        if actual[i] != reference_parse_sale(line)
    ]
    assert mismatches[:3] == []


@pytest.mark.parametrize(
    ("line", "record"),
    [
        ("POL, POLAND", ("POL", "POLAND")),
        ("POL\t,\x0bPOLAND", ("POL", "POLAND")),
        (" POL, POLAND ", (" POL", "POLAND ")),
        ("POL, POLAND , x", ("POL", "POLAND")),
        (", POLAND", ("", "POLAND")),
        ("POL,,x", ("POL", "")),
        ("POL, ", None),
        ("POL, , ,", None),
        ("", None),
        (None, None),
    ],
)
def test_strips_only_whitespace_around_commas_and_trailing_empty_fields(
    spark, line, record
):
    countries_df = COUNTRY.accepted(create_lines_df(spark, [line]))
    assert values(countries_df, *COUNTRY.fields) == ([record] if record else [])


def test_match_key_strips_phone_spaces_but_preserves_tabs_and_case(spark):
    (customer,) = records(
        CUSTOMER.accepted(create_lines_df(spark, ["A, Nowak, POL, C, L, +4 8\t1-2"]))
    )
    assert customer["match_key"] == "+48\t1-2;Nowak"
    assert customer["phone_no"] == "+4 8\t1-2"
    assert customer["unique_identity"] is None and customer["country_name"] is None


def test_rejected_line_has_raw_text_and_first_failure_reason(spark):
    lines = [None, "EUR", "EUR, NaN", "EUR, 1e20", "EUR, 1.25e1"]
    assert values(DISCOUNT.rejected(create_lines_df(spark, lines))) == [
        ("discount", 0, None, "null_line"),
        ("discount", 1, "EUR", "too_few_fields"),
        ("discount", 2, "EUR, NaN", "bad_percent"),
        ("discount", 3, "EUR, 1e20", "bad_percent"),
    ]


def test_parses_long_fields_and_whitespace_runs_without_truncation(spark):
    long_field = "x" + " " * 200_000 + "y"
    line = f"{long_field}, 1, S, P, T, {' ' * 200_000}1, 1.00, 0.00, {long_field}"
    sales_df = SALE.accepted(create_lines_df(spark, [line, f"{line}\t,"]))
    assert (
        values(sales_df, "last_customer_name", "quantity", "currency_code")
        == [(long_field, 1, long_field)] * 2
    )
