"""Token counts per document field or section, consistent with full-document tokenization.

Encoding sections separately gives incorrect counts because tokens can cross section boundaries.
Instead, each document is encoded once, each token is mapped to its character span, and those spans
are interval-joined to the sections. Tokens that cross a boundary are allocated by a configurable rule.
"""

from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    flatten_lists,
    make_list_array,
    lengths_to_offsets,
    list_parent_indices,
    expand_ranges,
    make_struct_array,
)
from tillworks.llm.encoders import BYTE_PATTERN, SpanEncoder, vocabulary_path
from tillworks.llm.tables import read_corpus
from tillworks.llm.tasks import cache_per_worker, make_text_udf

# Each rule maps a boundary-crossing token's character overlap per section to allocation weights.
ALLOCATION_RULES: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "first": lambda overlaps: np.arange(len(overlaps)) == 0,
    "last": lambda overlaps: np.arange(len(overlaps)) == len(overlaps) - 1,
    "majority": lambda overlaps: np.arange(len(overlaps)) == overlaps.argmax(),
    "proportional": lambda overlaps: overlaps / overlaps.sum(),
}

_SECTION_SCHEMA = (
    "name string, start bigint, end bigint, n_tokens double, n_crossing bigint"
)
_RESULT_SCHEMA = f"struct<doc_tokens bigint, sections array<struct<section bigint, {_SECTION_SCHEMA}>>>"


def count_tokens(
    docs: DataFrame,
    sections: Column,
    ranks_path: str,
    rule: str = "majority",
    pattern: str = BYTE_PATTERN,
) -> DataFrame:
    """Count the tokens in each section of each row, using the byte-level BPE ranks at ``ranks_path``.

    ``sections`` is an array of (``name``, ``text``) structs, as built by ``lines`` or ``fields``;
    the document is the concatenation of those texts. ``rule`` allocates a boundary-crossing token
    to its ``first`` or ``last`` section, to the one with the largest overlap (``majority``, earliest
    on ties), or to all by overlap (``proportional``). Section counts always sum to ``doc_tokens``.

    Returns ``doc_id``, ``section`` (0-based), ``name``, ``start`` and ``end`` (code points),
    ``n_tokens``, ``n_crossing`` (boundary-crossing tokens overlapping the section) and
    ``doc_tokens``. A null or empty section has no tokens. Rows are counted independently, including
    duplicates.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"the rule must be one of {sorted(ALLOCATION_RULES)}")
    encoder_factory = partial(SpanEncoder, Path(ranks_path).read_bytes(), pattern)
    get_encoder = cache_per_worker(docs.sparkSession, encoder_factory)
    allocate = ALLOCATION_RULES[rule]
    count_udf = make_text_udf(
        lambda *columns: _allocate_tokens(*columns, get_encoder(), allocate),
        _RESULT_SCHEMA,
    )

    doc_sections = docs.select("doc_id", sections.alias("parts"))
    layout_expr = (
        "transform(parts, p -> struct(p.name AS name, nvl(length(p.text), 0) AS size))"
    )
    result = count_udf(F.array_join("parts.text", ""), F.expr(layout_expr)).alias(
        "result"
    )
    token_counts = doc_sections.select("doc_id", result).select("doc_id", "result.*")
    return token_counts.selectExpr("doc_id", "inline(sections)", "doc_tokens")


def lines(column: str = "text") -> Column:
    """Build one section per line, keeping newlines. The first is ``lead`` and the rest ``body``."""
    return F.transform(
        F.split(F.coalesce(column, F.lit("")), "(?<=\n)(?!\\z)"),
        lambda line, index: _section_struct(
            F.when(index == 0, "lead").otherwise("body"), line
        ),
    )


def fields(columns: Sequence[str], separator: str = "\n") -> Column:
    """Build one section per column, named after it. Separators belong to the preceding field."""
    suffixes = [*[separator] * (len(columns) - 1), ""]
    return F.array(
        *(
            _section_struct(F.lit(column), F.concat(column, F.lit(suffix)))
            for column, suffix in zip(columns, suffixes, strict=True)
        )
    )


def tokens_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-line and total token counts for every document."""
    ranks_path = vocabulary_path("byte_bpe_50k.tiktoken")
    counts = count_tokens(read_corpus(spark, data_dir), lines(), ranks_path)
    return counts.withColumn("n_tokens", F.col("n_tokens").cast("bigint"))


def _section_struct(name: Column, text: Column) -> Column:
    return F.struct(name.alias("name"), text.alias("text"))


def _allocate_tokens(
    texts: pa.Array, layouts: pa.ListArray, encoder: SpanEncoder, allocate: Callable
) -> pa.StructArray:
    # Use batch-wide character offsets so a single interval join covers all documents.
    sections, section_offsets = flatten_lists(layouts)
    names, sizes = sections.flatten()
    boundaries = lengths_to_offsets(sizes.to_numpy())
    doc_starts = boundaries[section_offsets[:-1]]
    spans = [encoder.spans(text or "") for text in texts.to_pylist()]
    doc_tokens = np.array([len(starts) for starts, _ in spans], np.int64)
    starts, ends = np.concatenate(spans, axis=1) + np.repeat(doc_starts, doc_tokens)

    # Spans and sections are both sorted, so each section maps to a contiguous range of tokens.
    first_section = list_parent_indices(np.searchsorted(starts, boundaries))
    crosses_boundary = ends > boundaries[first_section + 1]
    n_tokens = np.bincount(
        first_section[~crosses_boundary], minlength=len(sections)
    ).astype(float)
    n_crossing = np.zeros(len(sections), np.int64)
    for token in np.flatnonzero(crosses_boundary):
        low = first_section[token]
        high = np.searchsorted(boundaries, ends[token])
        overlaps = np.diff(boundaries[low : high + 1].clip(starts[token], ends[token]))
        n_tokens[low:high] += allocate(overlaps)
        n_crossing[low:high] += overlaps > 0

    section_counts = np.diff(section_offsets)
    base_offsets = doc_starts[list_parent_indices(section_offsets)]
    section_stats = make_struct_array(
        section=expand_ranges(np.zeros_like(section_counts), section_counts),
        name=names,
        start=boundaries[:-1] - base_offsets,
        end=boundaries[1:] - base_offsets,
        n_tokens=n_tokens,
        n_crossing=n_crossing,
    )
    return make_struct_array(
        doc_tokens=doc_tokens, sections=make_list_array(section_stats, section_counts)
    )
