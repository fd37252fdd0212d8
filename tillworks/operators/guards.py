"""Data quality checks that fail a strict run before it writes any output.

A check is a DataFrame of violating rows. Checks run as a separate job, because the optimizer
prunes an assertion embedded in a plan when its column is unused.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillworks.operators.unions import union_all


class ChecksFailed(Exception):
    """Raised on invalid input in a strict run. ``offenders`` maps check names to violation counts."""

    def __init__(self, violation_counts: Mapping[str, int]) -> None:
        self.offenders = dict(sorted(violation_counts.items()))
        summary = ", ".join(
            f"{name} ({count})" for name, count in self.offenders.items()
        )
        super().__init__(f"failed checks: {summary}")


def count_violations(checks: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per check: ``check_name``, ``offenders`` (violation count) and ``passed``."""
    counts = union_all(
        violations.selectExpr(f"'{name}' AS check_name", "count(*) AS offenders")
        for name, violations in checks.items()
    )
    return counts.selectExpr("*", "offenders = 0 AS passed")


def require_no_violations(checks: Mapping[str, DataFrame]) -> None:
    """Raise ``ChecksFailed`` unless every given DataFrame is empty."""
    failed = count_violations(checks).where("NOT passed").collect()
    if failed:
        raise ChecksFailed({row.check_name: row.offenders for row in failed})
