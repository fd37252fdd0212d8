"""Exact deduplication of long byte strings using a depth-limited suffix array.

Two windows are equal if and only if their suffixes match up to the window length, so suffixes are
only sorted to that depth, using an MSD radix sort. The first pass is a shuffle that uses the
window's anchor as the digit. This co-locates equal windows, packs adjacent suffixes into a single
string, and prunes most suffixes without shuffling their bytes. The remaining passes run within each
task on the raw bytes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillworks.llm.arrays import expand_ranges, run_start_mask, make_struct_array
from tillworks.llm.repeats import SPANS_TYPE, RepeatSearch, remove_spans, with_repeats
from tillworks.llm.tables import read_corpus
from tillworks.llm.tasks import make_text_udf
from tillworks.llm.texts import TextBuffer, encode_utf8
from tillworks.llm.winnowing import Winnowing

_RESULT_TYPE = (
    f"struct<n_bytes bigint, n_removed bigint, repeats {SPANS_TYPE}, kept_bytes binary>"
)

_DIGIT_BYTES = 8


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every repeated string of ``min_bytes`` or more, including its first occurrence.

    Texts are compared as UTF-8 bytes. Occurrences may overlap or be in the same document, but never
    cross document boundaries.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``repeats`` (the merged removed spans, end
    exclusive) and ``kept_bytes`` (binary, because a removal may split a character) for each row.
    Null or empty text has no bytes. Duplicate rows count as one document, not as repeats of it.
    """
    search = RepeatSearch(
        TextBuffer.of,
        Winnowing(min_bytes, (min_bytes + 1) // 2),
        _find_repeated_windows,
    )
    result = make_text_udf(_remove_repeats, _RESULT_TYPE)("text", "spans").alias(
        "result"
    )
    return (
        with_repeats(docs, search).select("doc_id", result).select("doc_id", "result.*")
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated strings of 400 or more bytes and return per-document removal statistics."""
    return remove_repeated_bytes(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(repeats)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def sort_suffixes(
    texts: TextBuffer, suffixes: np.ndarray, is_bucket_start: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each bucket's suffixes by their first ``depth`` bytes and keep the duplicate groups.

    ``is_bucket_start`` marks the first suffix of each input bucket, and the returned mask marks the
    first suffix of each group. Singleton buckets are pruned after every pass.
    """
    suffixes = suffixes.copy()
    uint64_view = texts.eight_bytes
    for offset in range(0, depth, _DIGIT_BYTES):
        digits = uint64_view[suffixes + offset].byteswap() >> 8 * max(
            offset + _DIGIT_BYTES - depth, 0
        )
        buckets = np.cumsum(is_bucket_start)
        needs_sort = np.zeros(len(suffixes) + 1, bool)
        needs_sort[buckets[run_start_mask(digits) & ~is_bucket_start]] = True

        unsorted = np.flatnonzero(needs_sort[buckets])
        order = unsorted[np.lexsort((digits[unsorted], buckets[unsorted]))]
        suffixes[unsorted], digits[unsorted] = suffixes[order], digits[order]

        is_bucket_start = is_bucket_start | run_start_mask(digits)
        has_match = ~(is_bucket_start & np.roll(is_bucket_start, -1))
        suffixes = suffixes[has_match]
        is_bucket_start = is_bucket_start[has_match]
    return suffixes, is_bucket_start


def _find_repeated_windows(
    segments: TextBuffer, anchors: np.ndarray, copies: np.ndarray, winnowing: Winnowing
) -> np.ndarray:
    """Return the starts of windows that occur more than once, counting every copy of a segment."""
    window_counts = segments.counts - winnowing.window + 1
    suffixes = expand_ranges(segments.offsets[:-1], window_counts)
    is_bucket_start = run_start_mask(np.repeat(anchors, window_counts))
    matched_suffixes, _ = sort_suffixes(
        segments, suffixes, is_bucket_start, winnowing.window
    )
    return np.concatenate(
        [matched_suffixes, suffixes[np.repeat(copies > 1, window_counts)]]
    )


def _remove_repeats(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    encoded = encode_utf8(texts)
    fragments, repeats = remove_spans(encoded, spans)
    kept_bytes = list(map(b"".join, fragments))
    n_bytes, n_kept = (
        np.fromiter(map(len, rows), np.int64) for rows in (encoded, kept_bytes)
    )
    return make_struct_array(
        n_bytes=n_bytes,
        n_removed=n_bytes - n_kept,
        repeats=repeats,
        kept_bytes=pa.array(kept_bytes, pa.binary()),
    )
