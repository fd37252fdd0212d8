"""Helpers for collecting and comparing Spark and DuckDB results."""

from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from tillworks.definitions import with_typed_inputs
from tillworks.sources.schemas import TABLE_SCHEMAS
from tillworks.sources.tables import table_path


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *expressions: str) -> list[tuple]:
    """Collect the given expressions (default: all columns) as sorted tuples, nulls first."""
    collected = records(df.selectExpr(*expressions) if expressions else df)
    tuples = (tuple(record.values()) for record in collected)
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run a SQL statement in DuckDB against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in TABLE_SCHEMAS:
            path = table_path(data_dir, table)
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{path}')")
        return connection.sql(statement).to_arrow_table().to_pylist()


def query_typed_views(data_dir: str, query: str) -> list[tuple]:
    """Query the typed views shared by the SQL definitions and return the rows as tuples."""
    return [tuple(row.values()) for row in run_sql(data_dir, with_typed_inputs(query))]


def assert_same_records(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert multiset equality, including column names and column order.

    Doubles are compared to 12 significant digits.
    """
    actual_counts = Counter(map(_to_hashable, actual))
    expected_counts = Counter(map(_to_hashable, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (unexpected[:3], missing[:3]) == ([], [])


def area_under_roc(scores_and_labels: Iterable[tuple[float, bool]]) -> float:
    """Compute ROC AUC: the probability that a positive example outscores a negative one."""
    scores_and_labels = list(scores_and_labels)
    positives, negatives = (
        [s for s, label in scores_and_labels if label == target] for target in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def _to_hashable(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, dict):
        return _to_hashable(list(value.items()))
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return value
