"""Gap-based sessionization of each key's rows."""

from pyspark.sql import DataFrame

from tillworks.operators.ordered import (
    KeyOrder,
    next_non_null,
    previous_non_null,
    row_count,
    row_number,
)


def with_sessions(df: DataFrame, order: KeyOrder, max_gap: int) -> DataFrame:
    """Add a ``session`` number, unique within the key, and the session's size as ``session_rows``.

    The first order column must be the time. A row belongs to the same session as the previous row
    if it occurs at most ``max_gap`` later.
    """
    time_col = order.order[0]
    numbered = order.scan(
        df,
        _before=previous_non_null(time_col),
        _position=row_number(),
        _rows=row_count(),
    )
    session_start = f"if({time_col} - _before <= {max_gap}, NULL, _position)"
    flagged = numbered.selectExpr("*", f"{session_start} AS _opens")
    with_bounds = order.scan(
        flagged, _opened=previous_non_null("_opens"), _next=next_non_null("_opens")
    )
    session_id = "coalesce(_opens, _opened)"
    return with_bounds.selectExpr(
        *df.columns,
        f"{session_id} AS session",
        f"coalesce(_next, _rows + 1) - {session_id} AS session_rows",
    )
