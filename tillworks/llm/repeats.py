"""Co-locate candidate duplicate windows, for both substring and suffix-array deduplication.

1. Assign each window an anchor by winnowing. A window with a unique anchor cannot be a duplicate.
2. Extract the other windows as *segments*: strings of consecutive windows that share an anchor.
3. Pre-aggregate identical segments, so heavily duplicated text shuffles only a few rows.
4. Partition the distinct segments by anchor and run a kernel to find the repeated windows.

Hot anchors with too many distinct segments, such as boilerplate phrases, are handled separately to
avoid skew. Their segments are split recursively using longer anchors, up to the full window length,
where only identical windows share an anchor.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillworks.functions.sql import named
from tillworks.llm.arrays import (
    flatten_lists,
    make_list_array,
    merge_spans,
    list_parent_indices,
    run_start_mask,
    slices_by_size,
    make_struct_array,
)
from tillworks.llm.frequencies import map_with_frequencies
from tillworks.llm.tables import IDENTITY_EXPR, IDENTITY_TYPE, store
from tillworks.llm.tasks import rebatch_by_key
from tillworks.llm.texts import TextBuffer, Words
from tillworks.llm.winnowing import Seeds, Winnowing
from tillworks.operators.joins import join_dimension
from tillworks.settings import Setting

# Maximum number of distinct segments per anchor to compare in a single task.
ANCHOR_SEGMENTS = Setting("spark.tillworks.llm.anchorSegments", 1024)

SPANS_TYPE = "array<struct<start bigint, end bigint>>"

_POSITION_SCHEMA = f"doc {IDENTITY_TYPE}, start bigint"
_SEGMENTS_SCHEMA = f"{_POSITION_SCHEMA}, end bigint, anchor bigint, content binary"

# Approximate number of tokens per kernel call and per segment batch.
_KERNEL_TOKENS = 200_000


@dataclass(frozen=True)
class RepeatSearch:
    """The tokenizer, winnowing parameters and comparison kernel for a repeated-text search.

    ``kernel`` receives the tokens of distinct segments, sorted by anchor and first occurrence in
    the corpus, along with their anchors and occurrence counts. It returns the start positions of
    the repeated windows in each first occurrence. All windows in later occurrences are repeats.
    """

    tokenize: Callable[[pa.Array], TextBuffer | Words]
    winnowing: Winnowing
    kernel: Callable[
        [TextBuffer | Words, np.ndarray, np.ndarray, Winnowing], np.ndarray
    ]


def with_repeats(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return ``doc_id``, ``text`` and the unordered ``spans`` of repeated windows for each row."""

    def extract_seeds(texts):
        tokens = search.tokenize(texts)
        seeds = search.winnowing.seeds(tokens)
        return (tokens, seeds), seeds.anchor

    def extract_candidate_segments(doc_keys, analysis, frequencies):
        tokens, seeds = analysis
        base_offsets = np.zeros(len(doc_keys), np.int64)
        shared_seeds = seeds.where(frequencies > 1)
        return pa.Table.from_batches(
            _iter_segment_batches(tokens, shared_seeds, search, doc_keys, base_offsets)
        )

    matches = _search_segments(
        map_with_frequencies(
            docs, extract_seeds, extract_candidate_segments, _SEGMENTS_SCHEMA
        ),
        search,
    )
    repeats = store(
        matches.groupBy("doc").agg(*named(spans="flatten(collect_list(spans))"))
    )
    keyed_docs = docs.selectExpr(IDENTITY_EXPR, "doc_id", "text")
    return keyed_docs.join(repeats, "doc", "left").drop("doc")


def remove_spans[Tokens: Sequence](
    texts: list[Tokens], spans: pa.ListArray
) -> tuple[list[list[Tokens]], pa.ListArray]:
    """Remove the spans from each text, returning the remaining fragments and the merged spans."""
    flat_spans, offsets = flatten_lists(spans)
    merged = merge_spans(
        list_parent_indices(offsets),
        *(field.to_numpy() for field in flat_spans.flatten()),
    )
    fragments = [[] for _ in texts]
    cursors = [0] * len(texts)
    for row, start, end in zip(*(column.tolist() for column in merged), strict=True):
        fragments[row].append(texts[row][cursors[row] : start])
        cursors[row] = end
    for row, text in enumerate(texts):
        fragments[row].append(text[cursors[row] :])
    return fragments, _build_span_lists(*merged, len(texts))


def _build_span_lists(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group spans into ``n_rows`` lists, one per row. The spans must be sorted by row."""
    return make_list_array(
        make_struct_array(start=starts, end=ends), np.bincount(rows, minlength=n_rows)
    )


def _search_segments(segments: DataFrame, search: RepeatSearch) -> DataFrame:
    segments = store(segments.selectExpr("*", "hash(content) AS variant"))
    distinct_counts = (
        segments.select("anchor", "variant").distinct().groupBy("anchor").count()
    )
    limit = ANCHOR_SEGMENTS.get(segments.sparkSession)
    hot_anchors = store(distinct_counts.where(f"count > {limit}").select("anchor"))
    if search.winnowing.choices == 1 or hot_anchors.isEmpty():
        return _compare_segments(segments, search)

    refined_search = replace(search, winnowing=search.winnowing.refined())

    def resegment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = refined_search.tokenize(batch["content"])
            seeds = refined_search.winnowing.seeds(tokens)
            base_offsets = batch["start"].to_numpy()
            yield from _iter_segment_batches(
                tokens, seeds, refined_search, batch["doc"], base_offsets
            )

    non_skewed, skewed = (
        join_dimension(
            segments, hot_anchors, ["anchor"], how, spread_by=["doc", "start"]
        )
        for how in ("anti", "semi")
    )
    return _compare_segments(non_skewed, search).unionByName(
        _search_segments(skewed.mapInArrow(resegment, _SEGMENTS_SCHEMA), refined_search)
    )


def _compare_segments(segments: DataFrame, search: RepeatSearch) -> DataFrame:
    window = search.winnowing.window

    def find_repeated_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "anchor", _KERNEL_TOKENS // window + 1):
            tokens = search.tokenize(batch["content"])
            anchors = batch["anchor"].to_numpy()
            copies = batch["copies"].to_numpy()
            is_repeated = np.zeros(len(tokens.values) + 2, bool)
            is_repeated[
                search.kernel(tokens, anchors, copies, search.winnowing) + 1
            ] = True
            starts, stops = (
                np.flatnonzero(is_repeated[1:] != is_repeated[:-1]).reshape(-1, 2).T
            )
            rows = np.searchsorted(tokens.offsets, starts, "right") - 1
            shift = batch["start"].to_numpy()[rows] - tokens.offsets[rows]
            spans = _build_span_lists(
                rows, starts + shift, stops + shift + window - 1, len(batch)
            )
            yield batch.select(["doc", "start"]).append_column("spans", spans)

    first_occurrences = (
        segments.groupBy("anchor", "content")
        .agg(*named(copies="count(*)", place="min(struct(doc, start))"))
        .select("anchor", "content", "copies", "place.*")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc", "start")
        .mapInArrow(find_repeated_spans, f"{_POSITION_SCHEMA}, spans {SPANS_TYPE}")
    )
    joined = segments.join(first_occurrences, ["start", "doc"], "left")
    spans = joined.selectExpr("doc", "nvl(spans, array(struct(start, `end`))) AS spans")
    return spans.where("size(spans) > 0")


def _iter_segment_batches(
    tokens: TextBuffer | Words,
    seeds: Seeds,
    search: RepeatSearch,
    doc_keys: pa.Array,
    base_offsets: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds' windows as segments. ``base_offsets`` locates each text in its document.

    Segments overlap and can be many times larger than the input, so they are yielded in small
    batches. At least one batch is always yielded.
    """
    # Periodic text produces one seed per period. Merge these seeds, up to a bounded length.
    stops = seeds.first_window + seeds.windows
    is_run_start = run_start_mask(seeds.anchor, seeds.text) | (
        seeds.first_window != np.roll(stops, 1)
    )
    run_start = np.maximum.accumulate(seeds.first_window * is_run_start)
    is_segment_start = is_run_start | run_start_mask(
        (seeds.first_window - run_start) // search.winnowing.choices
    )

    text_indices = seeds.text[is_segment_start]
    starts = seeds.first_window[is_segment_start]
    ends = stops[np.roll(is_segment_start, -1)] + search.winnowing.window - 1
    shift = base_offsets[text_indices] - tokens.offsets[text_indices]
    anchors = seeds.anchor[is_segment_start].view(np.int64)
    for chunk in slices_by_size(ends - starts, _KERNEL_TOKENS):
        yield pa.record_batch(
            {
                "doc": doc_keys.take(text_indices[chunk]),
                "start": starts[chunk] + shift[chunk],
                "end": ends[chunk] + shift[chunk],
                "anchor": anchors[chunk],
                "content": pa.array(
                    tokens.excerpts(starts[chunk], ends[chunk]), pa.binary()
                ),
            }
        )
