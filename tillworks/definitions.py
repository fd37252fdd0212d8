"""Reference SQL definitions of the expected query results.

Each definition is stored in the ``sql`` directory of its query's package and is written in DuckDB
SQL against the input tables. It is a short, independent implementation that the tests compare the
Spark job's output with; the jobs themselves never run it.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_VIEWS_PATH = _PACKAGE_DIR / "sources" / "sql" / "typed_inputs.sql"


def list_defined_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    return sorted(
        path.stem
        for path in _PACKAGE_DIR.glob("*/sql/*.sql")
        if path != _SHARED_VIEWS_PATH
    )


def load_definition(query_name: str) -> str:
    """Load a query's definition as a self-contained SQL statement."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{query_name}.sql")
    return with_typed_inputs(path.read_text())


def with_typed_inputs(statement: str) -> str:
    """Prepend the typed views of the input tables so that the statement can reference them."""
    return f"{_SHARED_VIEWS_PATH.read_text()}\nSELECT * FROM (\n{statement})"
