"""Skew-aware ordered window functions that spread each hot key across multiple tasks.

A hot key is range-partitioned into slices, using sampled rows as boundaries. The window is
evaluated on each slice independently, then combined with a small table of per-slice aggregates
that accounts for the other slices. Without hot keys, this is a single regular window.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.sql import comma_list, named, quoted
from tillworks.operators.hot_keys import HotKeys, find_hot_keys

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_FULL_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed per slice, defined by four SQL templates.

    ``inside`` computes the value within a slice, ``summary`` aggregates a slice, ``outside``
    derives the other slices' contribution from the summaries, and ``merge`` combines ``inside``
    and ``outside``.
    """

    value: str
    inside: str
    summary: str
    outside: str
    merge: str


def row_number() -> SlicedWindowFunction:
    """Number the rows within each key, starting at 1."""
    offset = f"sum({{value}}) OVER ({{window}} {_PRECEDING_FRAME})"
    inside = "bigint(row_number() OVER ({window}))"
    return SlicedWindowFunction(
        "1", inside, "count(*)", offset, "{inside} + coalesce({outside}, 0)"
    )


def row_count() -> SlicedWindowFunction:
    """Count the rows for each key."""
    total = f"sum({{value}}) OVER ({{window}} {_FULL_FRAME})"
    return SlicedWindowFunction(
        "1", total, "count(*)", total, "coalesce({outside}, {inside})"
    )


def previous_non_null(expr: str) -> SlicedWindowFunction:
    """Find the last non-null value of ``expr`` in the key's preceding rows."""
    return _nearest_non_null(expr, "lag", "max_by")


def next_non_null(expr: str) -> SlicedWindowFunction:
    """Find the first non-null value of ``expr`` in the key's following rows."""
    return _nearest_non_null(expr, "lead", "min_by")


def preceding_max(expr: str) -> SlicedWindowFunction:
    """Compute the maximum of ``expr`` over the key's preceding rows."""
    max_expr = f"max({{value}}) OVER ({{window}} {_PRECEDING_FRAME})"
    return SlicedWindowFunction(
        expr, max_expr, "max({value})", max_expr, "greatest({inside}, {outside})"
    )


def _nearest_non_null(
    expr: str, offset_func: str, agg_func: str
) -> SlicedWindowFunction:
    nearest = f"{offset_func}({{value}}) IGNORE NULLS OVER ({{window}})"
    summary = f"{agg_func}({{value}}, {{order}}) FILTER (WHERE {{value}} IS NOT NULL)"
    return SlicedWindowFunction(
        expr, nearest, summary, nearest, "coalesce({inside}, {outside})"
    )


@dataclass(frozen=True)
class KeyOrder:
    """The sort order within each key, and the slice boundaries for hot keys.

    Key and order columns must not be null. The order columns must be integers or strings, and
    together must uniquely identify a row within its key.
    """

    order: tuple[str, ...]
    hot: HotKeys

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_id: Sequence[str] | None = None,
    ) -> Self:
        """Detect hot keys in ``rows``. The result is also valid for any subset of those rows."""
        return cls(
            tuple(order),
            find_hot_keys(rows, keys, row_id or [*keys, *order], keep=order),
        )

    def shed_keys_missing_from(
        self, rows: DataFrame, other: DataFrame
    ) -> tuple[Self, DataFrame]:
        """Drop hot keys that are absent from ``other`` from both this ordering and ``rows``.

        This avoids shuffling unmatched rows when the caller later joins to ``other``.
        """
        present, absent = self.hot.split_by_presence(other)
        return replace(self, hot=present), rows.where(f"NOT {absent.is_hot}")

    @property
    def last_slice(self) -> int:
        """An inclusive upper bound on the slice number across all keys."""
        return sum(map(len, self.hot.draws.values()))

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add a ``_slice`` number that increases in sort order for hot keys and is 0 otherwise."""
        return rows.selectExpr("*", f"{self._slice(rows) if self.hot else 0} AS _slice")

    def scan(self, rows: DataFrame, /, **funcs: SlicedWindowFunction) -> DataFrame:
        """Add one column to ``rows`` per window function, named after its keyword."""
        if not self.hot:
            return self._fold_inside(rows, self.hot.keys, funcs)

        slice_keys = [*self.hot.keys, "_slice"]
        sliced = self.sliced(rows)
        within_slice = self._fold_inside(sliced, slice_keys, funcs)
        # Safe to broadcast: at most one row per sampled row and one per hot key, both capped by
        # MAX_SAMPLE_ROWS.
        cross_slice = F.broadcast(self._fold_outside(sliced, funcs))
        merged = [
            f"{func.merge.format(inside=name, outside=f'_outside_{name}')} AS {name}"
            for name, func in funcs.items()
        ]
        return within_slice.join(cross_slice, slice_keys, "left").selectExpr(
            *rows.columns, *merged
        )

    def _fold_inside(
        self,
        rows: DataFrame,
        partition_by: Sequence[str],
        funcs: dict[str, SlicedWindowFunction],
    ) -> DataFrame:
        window = (
            f"PARTITION BY {comma_list(partition_by)} ORDER BY {comma_list(self.order)}"
        )
        exprs = (
            f"{func.inside.format(value=func.value, window=window)} AS {name}"
            for name, func in funcs.items()
        )
        return rows.selectExpr("*", *exprs)

    def _fold_outside(
        self, sliced: DataFrame, funcs: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        order = f"struct({comma_list(self.order)})"
        summaries = {
            name: func.summary.format(value=func.value, order=order)
            for name, func in funcs.items()
        }
        slices = sliced.where(self.hot.is_hot).groupBy(*self.hot.keys, "_slice")
        window = f"PARTITION BY {comma_list(self.hot.keys)} ORDER BY _slice"
        exprs = (
            f"{func.outside.format(value=name, window=window)} AS _outside_{name}"
            for name, func in funcs.items()
        )
        return slices.agg(*named(**summaries)).selectExpr(
            *self.hot.keys, "_slice", *exprs
        )

    def _slice(self, rows: DataFrame) -> str:
        """Build the SQL expression for a row's slice number.

        For hot keys, a binary search counts the boundaries at or before the row. Other keys get 0.
        """
        bounds = sorted(
            {(key, *row) for key, sample in self.hot.draws.items() for row in sample}
        )
        sort_key = f"struct({self.hot.fingerprint} AS _key, {comma_list(self.order)})"
        sort_key_type = rows.selectExpr(sort_key).schema[0].dataType
        bounds_json = json.dumps(
            [dict(zip(sort_key_type.names, b, strict=True)) for b in bounds]
        )
        bounds_expr = (
            f"from_json({quoted(bounds_json)}, 'array<{sort_key_type.simpleString()}>')"
        )

        steps = comma_list(2**bit for bit in reversed(range(len(bounds).bit_length())))
        advance = f"if(get({bounds_expr}, passed + step - 1) <= {sort_key}, passed + step, passed)"
        search = f"aggregate(array({steps}), 0, (passed, step) -> {advance})"
        return f"if({self.hot.is_hot}, {search}, 0)"
