"""Near-duplicate text detection using MinHash LSH over trigram sets.

Identical texts are deduplicated before the search. Texts are compared only within an LSH bucket, in
bounded-size chunks distributed across the cluster, and a bitmask prefilter removes nearly all false
candidates before they are shuffled. The rest are verified exactly, so there are no false positives.
"""

import math
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.sql import extend, named, evaluate_once
from tillworks.functions.text import trigrams
from tillworks.operators.components import connected_components
from tillworks.operators.hot_keys import find_hot_keys
from tillworks.operators.joins import join_dimension, salted_join
from tillworks.operators.kernels import sketch_trigrams
from tillworks.operators.sizes import shuffle_partitions
from tillworks.sinks.workspace import materialize, materialize_with_count

CHUNK_SIZE = 500

# A bucket with more than CROWD texts is oversized. When grouping, its texts are first compared with
# up to LEADERS representatives, one per iteration.
CROWD = 32
LEADERS = 4

# False negative rate for a pair exactly at the threshold. It drops quickly at higher similarity.
MISS_RATE = 0.002

# Approximate similarity of two unrelated texts.
BACKGROUND_SIMILARITY = 0.15


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters: the number of bands and the number of MinHash values per band key."""

    bands: int
    hashes_per_band: int

    @classmethod
    def for_size(cls, texts: int, threshold: float) -> Self:
        """Size band keys so a text collides with about one unrelated text per band at any scale."""
        hashes = max(4, math.ceil(math.log(max(texts, 1), 1 / BACKGROUND_SIMILARITY)))
        return cls(math.ceil(math.log(MISS_RATE, 1 - threshold**hashes)), hashes)


class TextSimilaritySearch:
    """A similarity search over ``rows``, which have a unique bigint ``id`` and a ``text``.

    ``threshold`` is the minimum Jaccard similarity and must be below 1. ``size`` is the approximate
    row count. Texts too short to contain a trigram are excluded.
    """

    def __init__(self, rows: DataFrame, threshold: float, size: int) -> None:
        self.rows = rows.where("length(text) >= 3")
        self.threshold = threshold
        distinct = self.rows.groupBy("text").agg(
            *named(text_id="min(id)", copies="count(*)")
        )
        self.texts = materialize(
            _with_sketch(distinct, LshBanding.for_size(size, threshold))
        )

    def copies(self) -> DataFrame:
        """Return exact duplicates as ``id``, ``text_id`` (the text's lowest id) and ``copies``."""
        duplicates = self.texts.where("copies > 1").select("text", "text_id", "copies")
        return join_dimension(self.rows, duplicates, ["text"], spread_by=["id"]).drop(
            "text"
        )

    def text_pairs(self) -> DataFrame:
        """Return similar distinct texts as ``text_id_a`` < ``text_id_b`` with ``similarity``."""
        return self._verified(
            self._candidates(extend(self._bucket_members(), team="bigint(NULL)"))
        )

    def row_pairs(self) -> DataFrame:
        """Return similar rows, including duplicates, as ``id_a`` < ``id_b`` with ``similarity``."""
        identical = self.texts.where("copies > 1").selectExpr(
            "text_id AS text_id_a", "text_id AS text_id_b", "1D AS similarity"
        )
        pairs = self.text_pairs().unionByName(identical)
        chunks = self.copies().groupBy(
            "text_id", *named(chunk=_chunk_index_expr("id", "copies"))
        )
        chunks = materialize(chunks.agg(*named(members="collect_list(id)")))
        for side in "ab":
            id_col = f"text_id_{side}"
            chunk_col = f"chunk_{side}"
            counts = self.texts.where("copies > 1").selectExpr(
                f"text_id AS {id_col}", "copies"
            )
            with_counts = join_dimension(pairs, counts, [id_col], "left")
            chunk_expr = (
                f"explode(sequence(0, nvl(copies, 1) DIV {CHUNK_SIZE})) AS {chunk_col}"
            )
            members = chunks.toDF(id_col, chunk_col, f"members_{side}")
            pairs = with_counts.selectExpr(*pairs.columns, chunk_expr).join(
                members, [id_col, chunk_col], "left"
            )
        return (
            _repartition_chunk_pairs(
                pairs, "text_id_a", "text_id_b", "chunk_a", "chunk_b"
            )
            .selectExpr("*", "explode(coalesce(members_a, array(text_id_a))) AS a")
            .selectExpr("*", "explode(coalesce(members_b, array(text_id_b))) AS b")
            .where("text_id_a != text_id_b OR a < b")
            .selectExpr("least(a, b) AS id_a", "greatest(a, b) AS id_b", "similarity")
        )

    def groups(self) -> DataFrame:
        """Return connected components of similar rows: ``id``, ``group`` (lowest id) and ``size``.

        This avoids all-pairs comparison of exact and near duplicates. Texts in an oversized bucket
        are first compared with a representative, and those it connects need not be compared with
        each other.
        """
        members = self._bucket_members()
        clusters = self._teams(members.where(f"texts > {CROWD}"))
        clustered = join_dimension(members, clusters, ["text_id"], "left")
        pairs = self._verified(self._candidates(clustered)).select(
            "text_id_a", "text_id_b"
        )
        similar_edges = pairs.union(clusters).toDF("source", "target")
        duplicate_edges = self.copies().selectExpr("id AS source", "text_id AS target")
        labels = connected_components(similar_edges.unionByName(duplicate_edges))
        group_stats = labels.groupBy("component").agg(
            *named(group="min(node)", size="count(*)")
        )
        grouped = join_dimension(labels, group_stats, ["component"], spread_by=["node"])
        return grouped.selectExpr("node AS id", "group", "size")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        for side in "ab":
            texts = self.texts.selectExpr(
                f"text_id AS text_id_{side}", f"text AS text_{side}"
            )
            pairs = pairs.join(texts, f"text_id_{side}")
        trigram_sets = (
            f"array(struct({trigrams('text_a')} AS a, {trigrams('text_b')} AS b))"
        )
        jaccard = "shared / (size(a) + size(b) - shared)"
        return (
            pairs.selectExpr("text_id_a", "text_id_b", f"inline({trigram_sets})")
            .selectExpr(
                "*", f"{evaluate_once('size(array_intersect(a, b))')} AS shared"
            )
            .selectExpr("text_id_a", "text_id_b", f"{jaccard} AS similarity")
            .where(f"similarity >= {self.threshold}D")
        )

    def _bucket_members(self) -> DataFrame:
        """Return one row per text and non-singleton bucket, with the bucket size in ``texts``."""
        banded = self.texts.selectExpr(
            "explode(sketch.buckets) AS bucket",
            "text_id",
            "sketch.grams",
            "sketch.low_mask",
            "sketch.high_mask",
        )
        sizes = (
            banded.groupBy("bucket").agg(*named(texts="count(*)")).where("texts > 1")
        )
        hot_keys = find_hot_keys(banded, ["bucket"], ["bucket", "text_id"])
        # Prevent an automatic broadcast, since the size estimate does not account for the bands.
        members = salted_join(
            banded, sizes.hint("shuffle_hash"), hot_keys, "inner", ["text_id"]
        )
        member_expr = "struct(text_id, grams, low_mask, high_mask) AS member"
        return materialize(
            members.selectExpr("bucket", "texts", "text_id", member_expr)
        )

    def _teams(self, crowded: DataFrame) -> DataFrame:
        """Return ``text_id`` and cluster (``team``) for texts linked via bucket representatives."""
        clusters = crowded.selectExpr("text_id", "text_id AS team").limit(0)
        for seed in range(LEADERS):
            aggs = named(
                texts="count(*)", a=f"min_by(member, xxhash64(text_id, bucket, {seed}))"
            )
            oversized = (
                crowded.groupBy("bucket")
                .agg(*aggs)
                .where(f"texts > {CROWD}")
                .drop("texts")
            )
            leaders, bucket_count = materialize_with_count(oversized)
            if not bucket_count:
                break
            pairs = join_dimension(
                crowded, leaders, ["bucket"], spread_by=["bucket", "text_id"]
            )
            links = self._verified(self._plausible(extend(pairs, b="member"), "a != b"))
            edges = (
                links.select("text_id_a", "text_id_b")
                .union(clusters)
                .toDF("source", "target")
            )
            clusters = connected_components(edges).selectExpr(
                "node AS text_id", "component AS team"
            )
            crowded = join_dimension(crowded, clusters, ["text_id"], "anti")
        return clusters

    def _candidates(self, members: DataFrame) -> DataFrame:
        """Generate prefiltered pairs per bucket, skipping those within one cluster (``team``)."""
        chunks = materialize(_bucket_chunks(members))
        join_keys = ("bucket", "chunk_a", "chunk_b")
        left = chunks.where("first_partner <= last_chunk").selectExpr(
            "bucket",
            "chunk AS chunk_a",
            "explode(sequence(first_partner, last_chunk)) AS chunk_b",
            "members AS members_a",
        )
        right = chunks.where("last_partner >= 0").selectExpr(
            "bucket",
            "explode(sequence(0, last_partner)) AS chunk_a",
            "chunk AS chunk_b",
            "members AS members_b",
        )
        chunk_pairs = _repartition_chunk_pairs(left, *join_keys).join(
            _repartition_chunk_pairs(right, *join_keys).hint("merge"), list(join_keys)
        )
        pairs = extend(
            extend(chunk_pairs, a="explode(members_a)"), b="explode(members_b)"
        )
        return self._plausible(pairs, "chunk_a < chunk_b OR a.text_id < b.text_id")

    def _plausible(self, pairs: DataFrame, condition: str) -> DataFrame:
        """Return the distinct pairs of members ``a`` and ``b`` that pass the bitmask prefilter."""
        # Each differing mask bit implies at least one trigram that appears in only one text.
        hamming = (
            "bit_count(a.low_mask ^ b.low_mask) + bit_count(a.high_mask ^ b.high_mask)"
        )
        max_distance = f"(a.grams + b.grams) * {(1 - self.threshold) / (1 + self.threshold)}D + 1e-6"
        ids = named(
            text_id_a="least(a.text_id, b.text_id)",
            text_id_b="greatest(a.text_id, b.text_id)",
        )
        return (
            pairs.where(f"({condition}) AND {hamming} <= {max_distance}")
            .select(ids)
            .distinct()
        )


def _with_sketch(texts: DataFrame, banding: LshBanding) -> DataFrame:
    bands = banding.bands
    hashes_per_band = banding.hashes_per_band

    @F.arrow_udf(
        "buckets array<bigint>, grams bigint, low_mask bigint, high_mask bigint"
    )
    def sketch(batch: pa.Array) -> pa.Array:
        keys, counts, masks = sketch_trigrams(batch.to_pylist(), bands, hashes_per_band)
        buckets = pa.FixedSizeListArray.from_arrays(keys.ravel(), bands).cast(
            pa.list_(pa.int64())
        )
        columns = [buckets, *map(pa.array, (counts, *masks))]
        return pa.StructArray.from_arrays(
            columns, ["buckets", "grams", "low_mask", "high_mask"]
        )

    return texts.withColumn("sketch", sketch("text"))


def _bucket_chunks(members: DataFrame) -> DataFrame:
    """Split each bucket into numbered chunks, ordered by cluster with unclustered members first.

    A chunk is the left side for chunks from ``first_partner`` onwards, and the right side for
    chunks up to ``last_partner``.
    """
    members_agg = named(members="collect_list(member)")
    chunk_cols = ("chunk", "last_chunk", "first_partner", "last_partner")
    small_buckets = (
        members.where(f"texts <= {CROWD}").groupBy("bucket").agg(*members_agg)
    )

    # Wrap ``team`` in a struct to make the join null-safe, so unclustered members form one group.
    oversized = extend(members.where(f"texts > {CROWD}"), team="struct(team AS id)")
    sizes = oversized.groupBy("bucket", "team").agg(*named(size="count(*)"))
    offsets = extend(sizes, chunks=f"size DIV {CHUNK_SIZE} + 1").selectExpr(
        "*",
        "sum(chunks) OVER (PARTITION BY bucket ORDER BY team) - chunks AS first_chunk",
        "sum(chunks) OVER (PARTITION BY bucket) - 1 AS last_chunk",
    )
    joined = join_dimension(
        oversized, offsets, ["bucket", "team"], spread_by=["bucket", "text_id"]
    )
    numbered = extend(
        extend(joined, chunk=f"first_chunk + {_chunk_index_expr('text_id', 'size')}"),
        first_partner="if(team.id IS NULL, chunk, first_chunk + chunks)",
        last_partner="if(team.id IS NULL, chunk, first_chunk - 1)",
    )
    large_buckets = numbered.groupBy("bucket", *chunk_cols).agg(*members_agg)
    return large_buckets.unionByName(
        extend(small_buckets, **dict.fromkeys(chunk_cols, "0L"))
    )


def _chunk_index_expr(id_col: str, size: str) -> str:
    """Build SQL that hashes a group's members into chunks of up to roughly ``CHUNK_SIZE``."""
    return f"pmod(hash({id_col}), {size} DIV {CHUNK_SIZE} + 1)"


def _repartition_chunk_pairs(chunk_pairs: DataFrame, *columns: str) -> DataFrame:
    """Repartition chunk pairs evenly.

    The partition count is explicit because this data is small but expensive to process.
    """
    return chunk_pairs.repartition(
        shuffle_partitions(chunk_pairs.sparkSession), *columns
    )
