"""Exact Jaccard similarity self-join of documents over word shingles.

1. Count shingle frequencies across the corpus and build signatures from each set's extended prefix:
   rare shingles individually, frequent ones in combinations (see ``shingles``).
2. Deduplicate identical sets into one *node*, and prune nodes that share no signature.
3. Link each remaining node to the lowest node it shares a signature with, grouping related texts
   into blocks (``team``). Pair up blocks that share a signature: the one with more shingles is the
   ``host`` side and the other is the ``guest`` side.
4. Split the block pairs into *tiles* of bounded size. Each task joins a tile's nodes on their
   signatures and verifies the candidates locally, so candidate pairs are never shuffled.

When only the groups are needed, large blocks are first linked tile by tile. The resulting large
components need no further internal comparisons, however many near-duplicates they contain.
"""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.sql import named
from tillworks.llm.arrays import (
    list_sums,
    make_list_array,
    mix64,
    list_parent_indices,
    make_struct_array,
)
from tillworks.llm.frequencies import map_with_frequencies
from tillworks.llm.shingles import (
    max_missing_shingles,
    shingle_sets,
    signatures,
    find_similar_pairs,
)
from tillworks.llm.tables import (
    IDENTITY_EXPR,
    IDENTITY_TYPE,
    with_doc_identity,
    read_corpus,
    store,
)
from tillworks.operators.components import connected_components, relabel
from tillworks.operators.joins import join_dimension
from tillworks.settings import Setting

# Average number of shingles on each side of a tile.
TILE_SHINGLES = Setting("spark.tillworks.llm.tileShingles", 100_000)

_SETS_SCHEMA = (
    f"doc {IDENTITY_TYPE}, size bigint, digest struct<high bigint, low bigint>,"
    " signed boolean, shingles array<bigint>, signatures array<bigint>"
)
_LINKS_SCHEMA = "source bigint, target bigint, similarity double"


class JaccardJoin:
    """Find documents whose sets of ``shingle_words``-word shingles meet a Jaccard ``threshold``.

    Words are split on ASCII whitespace and ASCII-lowercased. A text with too few words forms a
    single shingle. Null or empty text has an empty set and matches nothing. The threshold is
    inclusive. Duplicate rows are treated as one document.
    """

    def __init__(
        self, docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
    ) -> None:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )
        self._docs = docs
        self._threshold = Fraction(threshold).limit_denominator()
        self._tile = TILE_SHINGLES.get(docs.sparkSession)
        self._sets = store(
            _build_sets_with_signatures(docs, shingle_words, self._threshold)
        )
        classes = (
            self._sets.where("size > 0")
            .groupBy("digest")
            .agg(
                *named(
                    first="min(doc)",
                    node="min(if(signed, node, NULL))",
                    copies="count(*)",
                )
            )
        )
        # Most sets have neither a duplicate nor a signature, so they can be pruned here.
        self._classes = store(
            classes.where("copies > 1 OR node IS NOT NULL").drop("copies")
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` for each input row.

        ``component_id`` is the lowest id in the document's connected component, and ``class_id`` is
        the lowest id with an identical shingle set.
        """
        labelled_docs = self._docs.selectExpr(IDENTITY_EXPR, "doc_id").join(
            self._labels(), "doc"
        )
        id_exprs = ("lowest.id AS component_id", "first.id AS class_id")
        return labelled_docs.selectExpr("doc_id", "size AS n_shingles", *id_exprs)

    def links(self) -> DataFrame:
        """Return similar pairs of distinct sets: ``class_id``, ``other_class_id``, ``similarity``."""
        postings = self._postings()
        edges = self._verify(
            self._seats(postings, self._teams(postings)), spanning=False
        )
        for endpoint in ("source", "target"):
            node_docs = self._classes.selectExpr(
                f"node AS {endpoint}", f"first AS {endpoint}_doc"
            )
            edges = join_dimension(
                edges, node_docs, [endpoint], spread_by=["source", "target"]
            )
        return edges.selectExpr(
            "least(source_doc, target_doc).id AS class_id",
            "greatest(source_doc, target_doc).id AS other_class_id",
            "similarity",
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the documents, keeping the full row with the lowest id in each group."""
        representatives = self._labels().where("doc = lowest").select("doc")
        retained_docs = with_doc_identity(self._docs).join(
            representatives, "doc", "semi"
        )
        return retained_docs.dropDuplicates(["doc"]).select("row.*")

    def _labels(self) -> DataFrame:
        postings = self._postings()
        blocks, initial_edges = self._settle(self._teams(postings))
        edges = self._verify(self._seats(postings, blocks), spanning=True)
        components = connected_components(edges.unionByName(initial_edges))

        class_components = join_dimension(self._classes, components, ["node"], "left")
        by_component = class_components.where("component IS NOT NULL").groupBy(
            "component"
        )
        representatives = by_component.agg(*named(lowest="min(first)"))
        classes = join_dimension(
            class_components,
            representatives,
            ["component"],
            "left",
            spread_by=["digest"],
        )
        sets = self._sets.select("doc", "size", "digest")
        labels = join_dimension(sets, classes, ["digest"], "left", spread_by=["doc"])
        return labels.selectExpr(
            "doc",
            "size",
            "coalesce(lowest, first, doc) AS lowest",
            "nvl(first, doc) AS first",
        )

    def _postings(self) -> DataFrame:
        """Build an inverted index of shared signatures, with each one's lowest node as ``leader``."""
        representatives = self._classes.where("node IS NOT NULL").select("node")
        nodes = join_dimension(
            self._sets.where("signed"), representatives, ["node"], "semi"
        )
        postings = nodes.selectExpr("node", "size", "explode(signatures) AS signature")
        node_ranges = postings.groupBy("signature").agg(
            *named(leader="min(node)", last="max(node)")
        )
        shared_signatures = node_ranges.where("leader < last").drop("last")
        return store(
            join_dimension(
                postings,
                shared_signatures,
                ["signature"],
                spread_by=["node", "signature"],
            )
        )

    def _teams(self, postings: DataFrame) -> DataFrame:
        node_parents = store(
            postings.groupBy("node", "size").agg(*named(id="min(leader)"))
        )
        components = connected_components(
            node_parents.selectExpr("node AS source", "id AS target")
        )
        members = relabel(node_parents, "id", components, spread_by=["node"])
        return store(_with_group_weights(members, settled=False))

    def _settle(self, blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Move large connected components of oversized blocks into their own ``settled`` blocks.

        Returns the updated block assignments and the edges found.
        """
        oversized_blocks = blocks.where(f"team.weight > {self._tile}")
        if oversized_blocks.isEmpty():
            return blocks, blocks.sparkSession.createDataFrame([], _LINKS_SCHEMA)
        # Assign each node to two adjacent tiles so that components connect across tiles.
        tile_assignments = oversized_blocks.selectExpr(
            "*", "explode(array(0, 1)) AS step"
        ).selectExpr(
            "node",
            f"struct(team, {self._part('team.weight', 'hash(node) + bigint(step)')}) AS tile",
            *(f"true AS {role}" for role in ("host", "guest", "at_home")),
        )
        edges = self._verify(tile_assignments, spanning=True)
        members = oversized_blocks.selectExpr("node", "size", "node AS id")
        components = _with_group_weights(
            relabel(members, "id", connected_components(edges)), settled=True
        )
        large_components = components.where(f"team.weight > {self._tile}").selectExpr(
            "node", "team AS large"
        )
        reassigned = join_dimension(blocks, large_components, ["node"], "left")
        return (
            store(reassigned.selectExpr("node", "size", "nvl(large, team) AS team")),
            edges,
        )

    def _seats(self, postings: DataFrame, blocks: DataFrame) -> DataFrame:
        """Assign nodes to tiles, flagging whether each is on the ``host`` or ``guest`` side."""
        block_signatures = join_dimension(postings, blocks.drop("size"), ["node"])
        block_signatures = block_signatures.select("signature", "team").distinct()
        cross_pairs = block_signatures.join(
            block_signatures.withColumnRenamed("team", "guests"), "signature"
        )
        cross_pairs = cross_pairs.where("guests < team").select("team", "guests")
        self_pairs = blocks.where("NOT team.settled").selectExpr(
            "team", "team AS guests"
        )
        block_pairs = store(cross_pairs.unionByName(self_pairs).distinct())
        guest_weights = block_pairs.groupBy("team").agg(
            *named(crowd="sum(guests.weight)")
        )

        host_assignments = join_dimension(
            blocks, guest_weights, ["team"], spread_by=["node"]
        ).selectExpr(
            "node",
            "team",
            f"{self._part('team.weight')} AS host_part",
            f"explode(sequence(0, (crowd - 1) DIV {self._tile})) AS guest_part",
        )
        weighted_pairs = join_dimension(
            block_pairs, guest_weights, ["team"], spread_by=["guests"]
        )
        guest_nodes = blocks.selectExpr("node", "team AS guests")
        guest_assignments = join_dimension(
            guest_nodes, weighted_pairs, ["guests"], spread_by=["node"]
        ).selectExpr(
            "node",
            "team",
            f"explode(sequence(0, (team.weight - 1) DIV {self._tile})) AS host_part",
            f"{self._part('crowd')} AS guest_part",
            "guests = team AS at_home",
        )
        role_flags = named(
            host="any(at_home IS NULL)",
            guest="any(at_home IS NOT NULL)",
            at_home="any(at_home IS TRUE)",
        )
        tile_assignments = host_assignments.unionByName(
            guest_assignments, allowMissingColumns=True
        )
        return tile_assignments.groupBy(
            "node", *named(tile="struct(team, host_part, guest_part)")
        ).agg(*role_flags)

    def _part(self, weight_expr: str, hash_expr: str = "hash(node)") -> str:
        return f"pmod({hash_expr}, ({weight_expr} - 1) DIV {self._tile} + 1)"

    def _verify(self, tile_assignments: DataFrame, spanning: bool) -> DataFrame:
        threshold = self._threshold

        def verify_tile(tile: pa.Table) -> pa.Table:
            return find_similar_pairs(tile, threshold, spanning)

        sets = self._sets.where("signed").select(
            "node", "size", "shingles", "signatures"
        )
        return store(
            tile_assignments.join(sets, "node")
            .groupBy("tile")
            .applyInArrow(verify_tile, _LINKS_SCHEMA)
        )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 3-word shingles and a Jaccard threshold of 0.9."""
    return JaccardJoin(
        read_corpus(spark, data_dir), shingle_words=3, threshold=0.9
    ).groups()


def _build_sets_with_signatures(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Build each document's shingle set, with signatures and shared shingles for match candidates."""

    def extract_shingles(texts):
        shingles, offsets = shingle_sets(texts, shingle_words)
        return (shingles, offsets), shingles

    def build_signatures(identities, shingle_data, frequencies):
        shingles, offsets = shingle_data
        sizes = np.diff(offsets)
        n_shared = list_sums(frequencies > 1, offsets)
        high, low = (
            list_sums(hashes.view(np.int64), offsets)
            for hashes in (shingles, mix64(shingles))
        )
        is_first_copy = ~pd.MultiIndex.from_arrays([high, low]).duplicated()
        is_candidate = (
            is_first_copy
            & (n_shared > 0)
            & (sizes - n_shared <= max_missing_shingles(sizes, threshold))
        )

        signature_lists = [[] for _ in sizes]
        for row in np.flatnonzero(is_candidate):
            row_slice = slice(offsets[row], offsets[row + 1])
            signature_lists[row] = signatures(
                shingles[row_slice], frequencies[row_slice], threshold
            )
        shared_shingles = shingles[
            is_candidate[list_parent_indices(offsets)] & (frequencies > 1)
        ]
        return pa.table(
            {
                "doc": identities,
                "size": sizes,
                "digest": make_struct_array(high=high, low=low),
                "signed": is_candidate,
                "shingles": make_list_array(
                    shared_shingles.view(np.int64), n_shared * is_candidate
                ),
                "signatures": pa.array(signature_lists, pa.list_(pa.int64())),
            }
        )

    sets = map_with_frequencies(docs, extract_shingles, build_signatures, _SETS_SCHEMA)
    return sets.selectExpr("*", "monotonically_increasing_id() AS node")


def _with_group_weights(members: DataFrame, settled: bool) -> DataFrame:
    """Attach each node's block as ``team``: total shingles, id, and whether it is known to be connected."""
    weights = members.groupBy("id").agg(*named(weight="sum(size)"))
    weighted_members = join_dimension(members, weights, ["id"], spread_by=["node"])
    return weighted_members.selectExpr(
        "node", "size", f"struct(weight, id, {settled} AS settled) AS team"
    )
