"""An exact edit-distance join with blocking that avoids all-pairs comparison in large blocks.

Small blocks are compared pairwise. In an oversized block, two texts are a candidate pair only if
they share a signature. Any pair within the distance does: short texts share a deletion variant
(symmetric delete), and a long text split into more segments than there are edits keeps at least
one segment unchanged (pigeonhole principle).
"""

from pyspark.sql import DataFrame

from tillworks.functions.sql import named
from tillworks.operators.hot_keys import find_hot_keys
from tillworks.operators.joins import join_dimension, salted_join
from tillworks.operators.unions import union_all
from tillworks.sinks.workspace import materialize

MAX_DIRECT_BLOCK_SIZE = 32

# Above this length, segments are selective enough and there would be too many deletion variants.
MAX_SHORT_TEXT_LENGTH = 32


def join_within_distance(
    probes: DataFrame, known: DataFrame, max_distance: int
) -> DataFrame:
    """Join each probe to every known row in the same block within ``max_distance`` edits.

    Both sides need a ``block`` column. The text is in ``probe_text`` for probes and ``known_text``
    for known rows. Rows must be distinct. Other columns are preserved, and ``distance`` is added.
    """
    oversized_blocks = find_oversized_blocks(probes, known)

    def explode_signatures(df: DataFrame, text_col: str, signatures: str) -> DataFrame:
        flagged = join_dimension(
            df, oversized_blocks, ["block"], "left", spread_by=["block", text_col]
        )
        signature = f"explode(if(crowded, array_distinct({signatures}), array(0L))) AS signature"
        return flagged.selectExpr(*df.columns, signature)

    probe_df = explode_signatures(
        probes, "probe_text", _probe_signatures("probe_text", max_distance)
    )
    index_df = explode_signatures(
        known, "known_text", _known_signatures("known_text", max_distance)
    )
    hot_keys = find_hot_keys(
        probe_df, ["block", "signature"], ["block", "signature", "probe_text"]
    )
    candidates = salted_join(
        probe_df, index_df, hot_keys, "inner", spread_by=["probe_text"]
    )
    distance = f"levenshtein(probe_text, known_text, {max_distance}) AS distance"
    return (
        candidates.drop("signature")
        .selectExpr("*", distance)
        .where("distance >= 0")
        .distinct()
    )


def find_oversized_blocks(*dfs: DataFrame) -> DataFrame:
    """Return each ``block`` that is too large for pairwise comparison, flagged as ``crowded``.

    The result is materialized so that its actual size decides between a broadcast and a shuffle join.
    """
    blocks = union_all(df.select("block") for df in dfs).groupBy("block")
    flagged = blocks.agg(*named(crowded=f"count(*) > {MAX_DIRECT_BLOCK_SIZE}"))
    return materialize(flagged.where("crowded"))


def _known_signatures(text: str, max_edits: int) -> str:
    segments = _segment_hashes(text, f"length({text})", "0", max_edits)
    return f"if(length({text}) <= {MAX_SHORT_TEXT_LENGTH}, {_deletion_hashes(text, max_edits)}, {segments})"


def _probe_signatures(text: str, max_edits: int) -> str:
    offsets = f"sequence(-{max_edits}, {max_edits})"
    shifted_segments = _segment_hashes(
        text, f"(length({text}) + growth)", "shift", max_edits
    )
    all_shifts = f"flatten(transform({offsets}, shift -> {shifted_segments}))"
    all_lengths = f"flatten(transform({offsets}, growth -> {all_shifts}))"
    return f"""
        concat(if(length({text}) <= {MAX_SHORT_TEXT_LENGTH + max_edits}, {_deletion_hashes(text, max_edits)}, array()),
               if(length({text}) > {MAX_SHORT_TEXT_LENGTH - max_edits}, {all_lengths}, array()))"""


def _deletion_hashes(text: str, max_edits: int) -> str:
    """Build SQL to hash each variant with up to ``max_edits`` code points deleted, left to right."""
    variants = f"array(struct({text} AS text, 1 AS cut))"
    for _ in range(max_edits):
        deletions = """
            transform(sequence(variant.cut, length(variant.text) + 1),
                      cut -> struct(overlay(variant.text, '', cut, 1) AS text, cut AS cut))"""
        variants = f"flatten(transform({variants}, variant -> {deletions}))"
    return f"transform({variants}, variant -> xxhash64(variant.text))"


def _segment_hashes(text: str, length: str, shift: str, max_edits: int) -> str:
    """Build SQL to hash each segment of a text of the given ``length``, offset by ``shift``."""
    width = f"int({length} DIV {max_edits + 1})"
    segment = f"substr({text}, greatest(piece * {width} + {shift}, 0) + 1, {width})"
    return f"transform(sequence(0, {max_edits}), piece -> xxhash64({length}, piece, {segment}))"
