"""Passage-level deduplication using seed-and-extend matching.

Documents are joined on short word n-gram anchors selected by winnowing. Seeds that share an anchor
are extended left and right while their words match, and matches that reach the length threshold
are merged into maximal repeats. All seeds of an anchor are extended together by partition
refinement, splitting groups wherever their words differ, which avoids pairwise comparisons.
"""

from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillworks.llm.arrays import make_struct_array
from tillworks.llm.repeats import SPANS_TYPE, RepeatSearch, remove_spans, with_repeats
from tillworks.llm.tables import read_corpus
from tillworks.llm.tasks import make_text_udf
from tillworks.llm.texts import Words, encode_utf8
from tillworks.llm.winnowing import Winnowing

_RESULT_TYPE = (
    f"struct<n_words bigint, n_removed bigint, repeats {SPANS_TYPE}, kept_text string>"
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Keep only the first occurrence of every passage of ``min_words`` or more words.

    Words are split on ASCII whitespace and compared without normalisation. Occurrences are ordered
    by document id, then by start position; ties between documents with the same id are broken
    deterministically. ``anchor_words`` only affects performance.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` (the merged removed spans as word
    offsets, end exclusive) and ``kept_text`` (the remaining words, joined by spaces) for each row.
    Null or empty text has no words. Duplicate rows count as one document, not as repeats of it.
    """
    if min_words < 2:
        raise ValueError("a passage has at least two words")
    search = RepeatSearch(Words.of, Winnowing(min_words, anchor_words), _extend_seeds)
    result = make_text_udf(_remove_repeats, _RESULT_TYPE)("text", "spans").alias(
        "result"
    )
    return (
        with_repeats(docs, search).select("doc_id", result).select("doc_id", "result.*")
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words and return per-document removal statistics."""
    deduplicated = remove_repeated_passages(read_corpus(spark, data_dir))
    digest = "sha2(kept_text, 256) AS kept_sha256"
    return deduplicated.selectExpr("doc_id", "n_words", "n_removed", digest)


def _extend_seeds(
    words: Words, _anchors: np.ndarray, _copies: np.ndarray, winnowing: Winnowing
) -> np.ndarray:
    """Extend seeds to full windows and return the starts of those matching an earlier window."""
    seeds = winnowing.seeds(words)
    word_ids, vocabulary = pd.factorize(words.values)

    def refine_groups(group_ids: np.ndarray, offset: int) -> np.ndarray:
        """Split each group of matching seeds by the word at ``offset`` from the seed."""
        next_words = word_ids.take(seeds.position + offset, mode="clip")
        return pd.factorize(group_ids * len(vocabulary) + next_words)[0]

    anchor_groups = np.zeros(len(seeds.position), np.int64)
    for offset in range(winnowing.gram):
        anchor_groups = refine_groups(anchor_groups, offset)

    left_groups = [anchor_groups]
    right_groups = [anchor_groups]
    for step in range(1, winnowing.choices):
        left_groups.append(refine_groups(left_groups[-1], -step))
        right_groups.append(refine_groups(right_groups[-1], winnowing.gram - 1 + step))

    repeated_starts = []
    for left_length, (left, right) in enumerate(
        zip(left_groups, reversed(right_groups), strict=True)
    ):
        starts = seeds.position - left_length
        in_range = (seeds.first_window <= starts) & (
            starts < seeds.first_window + seeds.windows
        )
        is_duplicate = pd.Index(
            left[in_range] * len(starts) + right[in_range]
        ).duplicated()
        repeated_starts.append(starts[in_range][is_duplicate])
    return np.concatenate(repeated_starts)


def _remove_repeats(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = [text.split() for text in encode_utf8(texts)]
    fragments, repeats = remove_spans(words, spans)
    kept_words = [
        list(chain.from_iterable(doc_fragments)) for doc_fragments in fragments
    ]
    n_words, n_kept = (
        np.fromiter(map(len, rows), np.int64) for rows in (words, kept_words)
    )
    return make_struct_array(
        n_words=n_words,
        n_removed=n_words - n_kept,
        repeats=repeats,
        kept_text=pa.array(map(b" ".join, kept_words), pa.string()),
    )
