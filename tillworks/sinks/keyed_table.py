"""Upserts on plain Parquet."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.functions.sql import comma_list, named
from tillworks.settings import CHANGES_PER_SNAPSHOT
from tillworks.sinks.batch_log import BATCH_COLUMN, BatchLog
from tillworks.sinks.outputs import Output

Transform = Callable[[DataFrame], DataFrame]


def keep_latest_by_key(keys: Sequence[str], deleted: str = "false") -> Transform:
    """Return a transform that keeps the latest row per key, unless that row matches ``deleted``."""
    rank_expr = f"row_number() OVER (PARTITION BY {comma_list(keys)} ORDER BY {BATCH_COLUMN} DESC) AS _age"
    return lambda df: df.selectExpr("*", rank_expr).where(
        f"_age = 1 AND NOT ({deleted})"
    )


def aggregate_by_key(keys: Sequence[str], **aggregates: str) -> Transform:
    """Return a transform that groups by ``keys`` and applies one aggregate per column."""
    return lambda df: df.groupBy(*keys).agg(*named(**aggregates))


class KeyedTable:
    """A merge-on-read table with one current row per key, stored as a snapshot plus a changelog.

    Each merge writes a new version without modifying earlier ones, so its cost scales with the
    size of the change and an interrupted merge leaves the table unchanged. Reads apply ``combine``
    to reduce each key to one row. Once enough changes accumulate, a merge compacts them into a new
    snapshot, after which older versions are no longer read and may be expired. Each key has at
    most one row per version, which prevents key skew.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: Transform,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._snapshots = BatchLog(spark, f"{path}/snapshots", schema)
        self._changes = BatchLog(spark, f"{path}/changes", schema)
        self._combine = combine
        self._partition_by = partition_by
        self._columns = self._snapshots.schema.names

    def exists(self, before: int | None = None) -> bool:
        """Return whether any version exists, considering only those below ``before`` if given."""
        return bool(self._snapshots.batches(before))

    def merge(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df``, which must have at most one row per key, creating the table if needed.

        Streaming jobs pass their batch ID as ``version`` so that replays are idempotent.
        """
        snapshot_versions, change_versions = self._versions(version)
        if version is None:
            version = max([*snapshot_versions, *change_versions], default=-1) + 1
        df = df.select(self._columns)
        if not snapshot_versions:
            self._snapshots.write(version, Output(df, self._partition_by))
        elif len(change_versions) < CHANGES_PER_SNAPSHOT.get(df.sparkSession):
            self._changes.write(version, Output(df, self._partition_by))
        else:
            versioned_df = df.selectExpr("*", f"{version}L AS {BATCH_COLUMN}")
            merged_df = self._combine(
                versioned_df.unionByName(
                    self._stored(snapshot_versions, change_versions)
                )
            )
            self._snapshots.write(
                version, Output(merged_df.select(self._columns), self._partition_by)
            )

    def read(
        self, before: int | None = None, narrow: Transform | None = None
    ) -> DataFrame:
        """Read the current rows, or the table state just before version ``before``.

        ``narrow`` is an optional key filter. It runs first, so excluded keys are never combined.
        """
        snapshot_versions, change_versions = self._versions(before)
        df = self._stored(snapshot_versions, change_versions)
        if narrow:
            df = narrow(df)
        return (self._combine(df) if change_versions else df).select(self._columns)

    def _versions(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version, if any, and the changelog versions after it."""
        snapshot_versions = self._snapshots.batches(before)[-1:]
        base_version = max(snapshot_versions, default=-1)
        return snapshot_versions, [
            version
            for version in self._changes.batches(before)
            if version > base_version
        ]

    def _stored(
        self, snapshot_versions: list[int], change_versions: list[int]
    ) -> DataFrame:
        df = self._snapshots.read_numbered(snapshot_versions)
        return (
            df.unionByName(self._changes.read_numbered(change_versions))
            if change_versions
            else df
        )
