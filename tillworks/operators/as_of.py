"""As-of (point-in-time) join of facts to versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillworks.functions.sql import comma_list, named
from tillworks.operators.ordered import KeyOrder
from tillworks.operators.unions import union_all

_ORDER_COLUMNS = ("at", "_is_fact", "id")


def join_as_of(facts: DataFrame, versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each fact to the latest ``version`` of its key at or before the fact's time.

    Both sides need the join keys, an integer time ``at`` and an ``id``, all non-null. Ties go to
    the version with the highest id; a fact that precedes all versions gets null. The sides are
    unioned into one sorted timeline, which avoids a many-to-many row explosion. A hot key's
    timeline is split into slices, each starting with a copy of the version in effect at that point.
    """
    tagged_facts = facts.selectExpr("*", "1 AS _is_fact")
    tagged_versions = versions.selectExpr(*keys, "at", "0 AS _is_fact", "id", "version")
    timeline = union_all([tagged_facts, tagged_versions])
    order = KeyOrder.of(timeline, keys, _ORDER_COLUMNS, row_id=["id", "_is_fact"])

    sliced = order.sliced(timeline)
    if order.hot:
        sliced = union_all([sliced, _forward_fill_versions(tagged_versions, order)])
    current_version = f"""
        last(version, true) OVER (PARTITION BY {comma_list(keys)}, _slice
                                  ORDER BY {comma_list(_ORDER_COLUMNS)} ROWS UNBOUNDED PRECEDING)"""
    joined = sliced.selectExpr(
        *facts.columns, "_is_fact", f"{current_version} AS version"
    )
    return joined.where("_is_fact = 1").drop("_is_fact")


def _forward_fill_versions(versions: DataFrame, order: KeyOrder) -> DataFrame:
    """Forward-fill each slice's last version, up to and including the next slice with a version."""
    keys = order.hot.keys
    next_slice = f"""
        lead(_slice, 1, {order.last_slice + 1}) OVER (PARTITION BY {comma_list(keys)}
                                                      ORDER BY _slice)"""
    return (
        order.sliced(versions.where(order.hot.is_hot))
        .groupBy(*keys, "_slice")
        .agg(*named(latest=f"max(struct({comma_list(_ORDER_COLUMNS)}, version))"))
        .selectExpr("*", f"{next_slice} AS next_slice")
        .selectExpr(
            *keys, "latest.*", "explode(sequence(_slice + 1, next_slice)) AS _slice"
        )
    )
