"""Exact sums of quantity times price.

A price has a scale of 18, so multiplying it by a quantity exceeds Spark's maximum decimal precision
of 38 and would reduce the scale to 7 before summing. A *value* is therefore a struct of two exact
fields: ``cents``, computed from the price floored to whole cents, and ``dust``, computed from the
sub-cent remainder. The fields are summed separately, over any number of aggregation steps, and the
result is rounded once at the end.
"""

from tillworks.functions.numbers import DECIMAL_TYPE

MONEY_TYPE = "decimal(38,2)"


def line_value(quantity: str = "quantity", price: str = "price") -> str:
    """Compute ``quantity * price`` exactly, as a value struct."""
    floored_price = f"cast(floor({price}, 2) AS decimal(22,2))"
    has_remainder = f"{price} != cast({floored_price} AS {DECIMAL_TYPE})"
    remainder = f"if({has_remainder}, pmod({price}, 0.01) * {quantity}, NULL)"
    return f"named_struct('cents', {floored_price} * {quantity}, 'dust', {remainder})"


def add_values(left: str, right: str) -> str:
    """Add two value structs field by field."""
    remainder = f"coalesce({left}.dust + {right}.dust, {left}.dust, {right}.dust)"
    return f"named_struct('cents', {left}.cents + {right}.cents, 'dust', {remainder})"


def sum_values(value: str, where: str | None = None) -> str:
    """Build an aggregate that sums value structs, optionally filtered by ``where``."""
    filter_clause = f"FILTER (WHERE {where})" if where else ""
    return f"named_struct('cents', sum({value}.cents) {filter_clause}, 'dust', sum({value}.dust) {filter_clause})"


def to_money(value: str) -> str:
    """Round a value struct to cents, with ties away from zero. An empty sum yields zero."""
    carry = f"coalesce(floor({value}.dust, 2), 0)"
    floored = f"(coalesce({value}.cents, 0) + {carry})"
    remainder = f"pmod({value}.dust, 0.01)"
    should_round_up = f"{remainder} > 0.005 OR ({remainder} = 0.005 AND {floored} >= 0)"
    return f"cast({floored} + if({should_round_up}, 0.01, 0.00) AS {MONEY_TYPE})"
