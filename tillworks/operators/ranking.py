"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillworks.functions.sql import comma_list


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group by the SQL ``order_by``, ranked in ``position``.

    Spark applies the rank limit in every map task before the shuffle, so each task shuffles at
    most ``limit`` rows per group, regardless of group size.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {comma_list(keys)} ORDER BY {order_by})"
    )
    return df.selectExpr("*", f"{rank_expr} AS position").where(f"position <= {limit}")
