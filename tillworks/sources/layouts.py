"""Positional layouts that parse raw lines into typed records and rejects.

A layout accepts any batch or streaming DataFrame with a ``line`` column and passes other columns
through. Nearly all lines are *plain* and take a fast path: one short regex validates all their
numeric fields, which are then cast only if a query uses them. On other lines, each numeric field
is validated individually.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillworks.functions.keys import match_key, normalize_phone
from tillworks.functions.numbers import (
    DECIMAL_TYPE,
    parse_integer,
    parse_number,
    to_shortest_decimal,
)
from tillworks.functions.sql import comma_list, extend, evaluate_once
from tillworks.functions.text import field_at, has_fields, split_line

NULL_LINE = "null_line"
TOO_FEW_FIELDS = "too_few_fields"

# Matches lines that have all their fields but contain an unparseable number.
IS_BAD_NUMBER = f"reason NOT IN ('{NULL_LINE}', '{TOO_FEW_FIELDS}')"

# Fast-path numeric patterns. With at most 15 digits, a number is already in its shortest form.
_PLAIN_INTEGER_PATTERN = r" *-?[0-9]{1,9} *"
_PLAIN_DECIMAL_PATTERN = r" *[0-9]{1,13}\.[0-9][0-9] *"


@dataclass(frozen=True)
class NumericField:
    """A numeric field's SQL type and the rejection reason used when parsing fails."""

    reason: str
    sql_type: str
    parse: Callable[[str], str] = parse_number
    plain_pattern: str = _PLAIN_DECIMAL_PATTERN

    def value(self, raw_expr: str, parsed_expr: str) -> str:
        """Build SQL that casts ``raw_expr`` on the fast path and otherwise uses ``parsed_expr``."""
        fallback_expr = (
            to_shortest_decimal(parsed_expr)
            if self.sql_type == DECIMAL_TYPE
            else parsed_expr
        )
        return f"if(_plain, try_cast({raw_expr} AS {self.sql_type}), {fallback_expr})"


@dataclass(frozen=True)
class Layout:
    """The record layout of one feed.

    ``fields`` lists the input fields in order and ``numbers`` defines the numeric ones. ``columns``
    lists the output columns, each either an input field or a SQL expression from ``derived``.
    """

    feed: str
    fields: tuple[str, ...]
    columns: tuple[str, ...]
    numbers: Mapping[str, NumericField] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)

    def parsed(self, lines_df: DataFrame) -> DataFrame:
        """Add the parsed columns and a rejection ``reason``, which is null for valid lines."""
        return self._with_fields(lines_df).selectExpr(
            *lines_df.columns, *self._record(), "reason"
        )

    def accepted(self, lines_df: DataFrame) -> DataFrame:
        """Return typed records for the valid lines."""
        passthrough_columns = [name for name in lines_df.columns if name != "line"]
        valid_df = self._with_fields(lines_df).where("reason IS NULL")
        return valid_df.selectExpr(*passthrough_columns, *self._record())

    def checked(self, lines_df: DataFrame) -> DataFrame:
        """Validate each line, adding only the ``reason`` column."""
        return self._split(lines_df).selectExpr(
            *lines_df.columns, f"{self._reason()} AS reason"
        )

    def rejected(self, lines_df: DataFrame) -> DataFrame:
        """Return malformed lines unchanged, with the feed name and first rejection reason."""
        malformed_df = self.checked(lines_df).where("reason IS NOT NULL")
        return malformed_df.selectExpr(f"'{self.feed}' AS feed", "*")

    def sorted_out(self, lines_df: DataFrame) -> DataFrame:
        """Parse lines and tag each with an ``outcome``. Only rejects retain the raw line."""
        outcome_expr = "if(reason IS NULL, 'accepted', 'rejected')"
        return extend(
            self.parsed(lines_df),
            line="if(reason IS NULL, NULL, line)",
            outcome=outcome_expr,
        )

    def records_in(self, tagged_df: DataFrame) -> DataFrame:
        """Extract the same records as ``accepted`` from the output of ``sorted_out``."""
        return tagged_df.where("outcome = 'accepted'").drop("line", "reason", "outcome")

    def rejects_in(self, tagged_df: DataFrame) -> DataFrame:
        """Extract the same lines as ``rejected`` from the output of ``sorted_out``."""
        malformed_df = tagged_df.where("outcome = 'rejected'").drop(
            *self.columns, "outcome"
        )
        return malformed_df.selectExpr(f"'{self.feed}' AS feed", "*")

    def _split(self, lines_df: DataFrame) -> DataFrame:
        split_df = lines_df.selectExpr(
            "*", f"{evaluate_once(split_line('line', len(self.fields)))} AS _parts"
        )
        if not self.numbers:
            return split_df
        numeric_parts = comma_list(map(self._part, self.numbers))
        pattern = ",".join(
            numeric_field.plain_pattern for numeric_field in self.numbers.values()
        )
        is_plain = rf"concat_ws(',', {numeric_parts}) RLIKE r'^{pattern}\z'"
        fallback_exprs = (
            f"if(_plain, NULL, {numeric_field.parse(self._part(name))}) AS _{name}"
            for name, numeric_field in self.numbers.items()
        )
        return split_df.selectExpr(
            "*", f"{evaluate_once(is_plain)} AS _plain"
        ).selectExpr("*", *fallback_exprs)

    def _with_fields(self, lines_df: DataFrame) -> DataFrame:
        field_exprs = (f"{self._value(name)} AS {name}" for name in self.fields)
        return self._split(lines_df).selectExpr(
            "*", *field_exprs, f"{self._reason()} AS reason"
        )

    def _part(self, name: str) -> str:
        return f"get(_parts, {self.fields.index(name)})"

    def _value(self, name: str) -> str:
        if name in self.numbers:
            return self.numbers[name].value(self._part(name), f"_{name}")
        return field_at("_parts", self.fields.index(name), len(self.fields))

    def _reason(self) -> str:
        reject_conditions = {
            NULL_LINE: "_parts IS NULL",
            TOO_FEW_FIELDS: f"NOT {has_fields('_parts', len(self.fields))}",
        }
        for name, numeric_field in self.numbers.items():
            reject_conditions[numeric_field.reason] = f"NOT _plain AND _{name} IS NULL"
        branches = " ".join(
            f"WHEN {condition} THEN '{reason}'"
            for reason, condition in reject_conditions.items()
        )
        return f"CASE {branches} END"

    def _record(self) -> list[str]:
        return [f"{self.derived.get(name, name)} AS {name}" for name in self.columns]


CUSTOMER_FIELDS = (
    "first_name",
    "last_name",
    "country_code",
    "city",
    "line_address",
    "phone_no",
)
CUSTOMER_RECORD = ("unique_identity", *CUSTOMER_FIELDS, "country_name")
NAME_AND_ADDRESS = ("first_name", "last_name", "city", "line_address")

CUSTOMER = Layout(
    feed="customer",
    fields=CUSTOMER_FIELDS,
    columns=("match_key", *CUSTOMER_RECORD),
    derived={
        "match_key": match_key("phone_no", "last_name"),
        "unique_identity": "string(NULL)",
        "country_name": "string(NULL)",
    },
)

SALE_DETAILS = (
    "store_id",
    "product_code",
    "tx_id",
    "quantity",
    "price",
    "discount",
    "currency_code",
)
SALE_RECORD = ("last_customer_name", "normalized_phone_number", *SALE_DETAILS)

RECEIPT_KEY = ("store_id", "tx_id")
RECEIPT_LINE_KEY = (*RECEIPT_KEY, "product_code")

SALE = Layout(
    feed="sale",
    fields=("last_customer_name", "phone", *SALE_DETAILS),
    columns=("match_key", *SALE_RECORD),
    numbers={
        "quantity": NumericField(
            "bad_quantity", "int", parse_integer, _PLAIN_INTEGER_PATTERN
        ),
        "price": NumericField("bad_price", DECIMAL_TYPE),
        "discount": NumericField("bad_discount", DECIMAL_TYPE),
    },
    derived={
        "match_key": match_key("phone", "last_customer_name"),
        "normalized_phone_number": normalize_phone("phone"),
    },
)

COUNTRY = Layout(
    feed="country",
    fields=("country_code", "country_name"),
    columns=("country_code", "country_name"),
)

STORE = Layout(
    feed="store",
    fields=("store_code", "store_name"),
    columns=("store_code", "store_name"),
)

DISCOUNT = Layout(
    feed="discount",
    fields=("currency_code", "percent_of_discount"),
    columns=("currency_code", "percent_of_discount"),
    numbers={"percent_of_discount": NumericField("bad_percent", "double")},
)

LAYOUTS = (CUSTOMER, COUNTRY, SALE, STORE, DISCOUNT)
