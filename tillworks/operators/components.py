"""Connected components by randomised contraction.

Each iteration merges every node into its lowest-hash neighbour. This shrinks any graph, including
long chains, by a constant factor and drops fully contracted components (Bögeholz,
Brand and Todor, "In-database connected component analysis", 2020). Once the remaining edge count is
within the per-task row limit, the rest of the graph is labelled in memory.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from tillworks.functions.sql import named
from tillworks.operators.joins import join_dimension
from tillworks.operators.kernels import label_components
from tillworks.settings import TASK_ROWS
from tillworks.sinks.workspace import materialize, materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node that has an edge to another node.

    ``edges`` has the bigint columns ``source`` and ``target``. A component's id is one of its
    node ids, not necessarily the lowest.
    """
    max_task_rows = TASK_ROWS.get(edges.sparkSession)
    contractions = []
    edges, edge_count = materialize_with_count(_to_undirected(edges))
    while edge_count > max_task_rows:
        contractions.append(
            materialize(_label_by_min_hash_neighbour(edges, seed=len(contractions)))
        )
        for endpoint in ("source", "target"):
            edges = relabel(
                edges, endpoint, contractions[-1], spread_by=["source", "target"]
            )
        edges, edge_count = materialize_with_count(_to_undirected(edges))

    labels = materialize(_label_in_memory(edges))
    for contraction in reversed(contractions):
        labels = materialize(
            relabel(contraction, "component", labels, spread_by=["node"])
        )
    return labels


def relabel(
    df: DataFrame, column: str, labels: DataFrame, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Replace each node in ``column`` with its component id, leaving unlabelled nodes unchanged."""
    lookup = labels.selectExpr(f"node AS {column}", "component AS _label")
    joined = join_dimension(df, lookup, [column], "left", spread_by)
    other_cols = [name for name in df.columns if name != column]
    return joined.selectExpr(*other_cols, f"coalesce(_label, {column}) AS {column}")


def _to_undirected(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.where("source != target")
    endpoints = (
        "least(source, target) AS source",
        "greatest(source, target) AS target",
    )
    return without_self_loops.selectExpr(*endpoints).distinct()


def _label_by_min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node = (
        f"if(xxhash64(source, {seed}) < xxhash64(target, {seed}), source, target)"
    )
    candidates = edges.selectExpr(
        "explode(array(source, target)) AS node", f"{min_hash_node} AS offer"
    )
    return candidates.groupBy("node").agg(
        *named(component=f"min_by(offer, xxhash64(offer, {seed}))")
    )


def _label_in_memory(edges: DataFrame) -> DataFrame:
    def label_nodes(table: pa.Table) -> pa.Table:
        nodes, components = label_components(
            table["source"].to_numpy(), table["target"].to_numpy()
        )
        return pa.table({"node": nodes, "component": components})

    return edges.groupBy().applyInArrow(label_nodes, "node bigint, component bigint")
