"""Glue between SQL expression text and the DataFrame API."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(**expressions: str) -> list[Column]:
    """One column per keyword, for ``select``, ``groupBy`` and ``agg``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def extend(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """``rows`` with one column added or replaced per keyword."""
    return rows.withColumns({name: F.expr(text) for name, text in expressions.items()})


def evaluate_once(expression: str) -> str:
    """The expression as a column that is computed once per row.

    Catalyst copies an ordinary column's expression into every filter on it, but not a generator's.
    """
    return f"explode(array({expression}))"


def comma_list(items: Iterable[object]) -> str:
    """The items as an argument list."""
    return ", ".join(str(item) for item in items)


def quoted(text: str) -> str:
    """``text`` as a string literal, safe from the session's variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"
