"""Benchmark decontamination: detect exact, edited or reworded benchmark items in training data.

Uses a seed-and-extend search. The rare n-grams of each item are indexed as seeds, every document
n-gram is looked up in that index, and each hit yields a candidate passage roughly as long as its
item. Word-level Smith-Waterman alignment then scores how much of the item the passage contains,
allowing for substitutions, insertions and deletions.

N-gram rarity is estimated from corpus-wide word frequencies rather than the n-gram's own count, so
an item that has leaked into many documents is still detected. The number of items that contain an
n-gram is also ignored: a passage shared by several items counts as a leak of each one.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.sql import named
from tillworks.llm.arrays import (
    flatten_lists,
    make_list_array,
    merge_spans,
    lengths_to_offsets,
    expand_ranges,
    slices_by_size,
    make_struct_array,
    window_hashes,
)
from tillworks.llm.tables import IDENTITY_EXPR, with_doc_identity, read_corpus, store
from tillworks.llm.tasks import cache_per_worker, make_text_udf, text_slices
from tillworks.llm.texts import TextBuffer, Words
from tillworks.operators.joins import join_dimension, semi_join
from tillworks.settings import Setting

# Size limit for the benchmark text in one in-memory index. Larger benchmarks are matched by joins.
BENCHMARK_BYTES = Setting("spark.tillworks.llm.benchmarkBytes", 16 * 1024 * 1024)

# Per-word alignment scoring: match reward, mismatch penalty and gap (insertion/deletion) penalty.
MATCH, MISMATCH, GAP = 2, 1, 1

# A seed occurs by chance less than once per 2**RARE_BITS words. If an item, or a window within it,
# has too few such n-grams, its rarest ones are used instead.
RARE_BITS = 22

# Memory limits that do not affect results: the number of (hit, item) pairs materialized per batch,
# and the size of the per-passage cache of alignment rows.
_PAIRS_PER_BATCH = 2**18
_CACHE_BYTES = 4 * 1024 * 1024

# Passage bounds are rounded outward to this word grid so similar-length items can share an aligner.
_GRID_WORDS = 32

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_LEAKS_TYPE = "array<struct<item_id bigint, score double, start bigint, end bigint>>"
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "score": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SEEDED_SCHEMA = (
    "item bigint, item_id bigint, words array<bigint>,"
    " seeds array<struct<place bigint, gram bigint>>"
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for classifying an aligned passage as a leak.

    A passage must reach either the ``min_score`` fraction of an exact copy's score or the score of
    ``enough_words`` consecutive matches. Half of a short item can appear in clean text by chance,
    so it must also reach the score of ``least_words`` consecutive matches. Items of at most
    ``least_words`` words must match in full.
    """

    seed_words: int = 3
    min_score: float = 0.5
    enough_words: int = 20
    least_words: int = 8

    def needed(self, item_length: int) -> float:
        """Return the minimum alignment score for a leak of an item of ``item_length`` words."""
        required_words = min(self.min_score * item_length, self.enough_words)
        return MATCH * min(max(required_words, self.least_words), item_length)


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, criteria: LeakCriteria | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and ``leaks``, its matched benchmark items by descending score.

    ``benchmark_df`` must have ``item_id`` and ``text`` columns. Words are case-insensitive runs of
    letters and digits. Each leak has an ``item_id``, a ``score`` (at most 1, for an exact copy),
    and the ``start`` and ``end`` word offsets of the best-aligned passage. Null and empty texts
    have no leaks, items shorter than a seed are never matched, and duplicate rows or items do not
    produce additional leaks.
    """
    leak_expr = "struct(item_id, score, start, `end`)"
    ranked_expr = (
        f"array_sort(collect_set(struct(-score AS rank, {leak_expr} AS leak))).leak"
    )
    leaks_df = (
        _compute_leaks(docs_df, benchmark_df, criteria or LeakCriteria())
        .groupBy("doc")
        .agg(*named(leaks=ranked_expr))
    )
    joined_df = docs_df.selectExpr(IDENTITY_EXPR, "doc_id").join(
        leaks_df, "doc", "left"
    )
    return joined_df.selectExpr("doc_id", "nvl(leaks, array()) AS leaks")


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, criteria: LeakCriteria | None = None
) -> DataFrame:
    """Return the rows for which ``find_leaks`` reports no leaks, preserving all columns."""
    leaks_df = _compute_leaks(docs_df, benchmark_df, criteria or LeakCriteria()).select(
        "doc"
    )
    return join_dimension(with_doc_identity(docs_df), leaks_df, ["doc"], "anti").select(
        "row.*"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, leaked item count, best match and all leaks.

    ``leaks`` is a comma-separated list of ``item_id:score:start:end`` entries, ordered by
    descending score. A null item id is rendered as an empty string in that list.
    """
    leak_expr = "concat_ws(':', nvl(string(l.item_id), ''), l.score, l.start, l.`end`)"
    leaks_df = find_leaks(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return leaks_df.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "get(leaks, 0).item_id AS item_id",
        "nvl(get(leaks, 0).score, 0D) AS score",
        f"array_join(transform(leaks, l -> {leak_expr}), ',') AS leaks",
    )


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its end offsets in the item and the passage."""
    return _make_aligner(passage)(item)


def _make_aligner(passage: np.ndarray) -> Callable[[np.ndarray], tuple[int, int, int]]:
    """Build an ``align`` function for one passage that caches score matrix rows across items."""
    gap_penalties = GAP * np.arange(len(passage) + 1)

    @lru_cache(_CACHE_BYTES // gap_penalties.nbytes)
    def compute_next_row(prev_row: bytes, word: int) -> tuple[bytes, int, int]:
        row = np.frombuffer(prev_row, np.int64).copy()
        diagonal = row[:-1] + np.where(passage == word, MATCH, -MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] - GAP), 0)
        # The gap penalty is linear, so one cumulative maximum applies all horizontal gaps.
        row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
        end = int(row.argmax())
        return row.tobytes(), int(row[end]), end

    def align_item(item: np.ndarray) -> tuple[int, int, int]:
        row, best = bytes(gap_penalties.nbytes), (0, 0, 0)
        for item_end, word in enumerate(item.tolist(), start=1):
            row, score, passage_end = compute_next_row(row, word)
            if score > best[0]:
                best = (score, item_end, passage_end)
        return best

    return align_item


def _select_seed_positions(surprisal: np.ndarray, criteria: LeakCriteria) -> np.ndarray:
    """Return the start positions of an item's seeds, given the surprisal of each word."""
    ngram_size = criteria.seed_words
    if len(surprisal) < ngram_size:
        return np.zeros(0, np.int64)
    ngram_bits = np.convolve(surprisal, np.ones(ngram_size), "valid")
    is_seed = ngram_bits >= min(RARE_BITS, np.median(ngram_bits))
    # Ensure every excerpt long enough to be a leak contains a seed, even if its words are common.
    min_leak_words = max(math.ceil(criteria.needed(len(surprisal)) / MATCH), ngram_size)
    windows = sliding_window_view(ngram_bits, min_leak_words - ngram_size + 1)
    is_seed[windows.argmax(axis=1) + np.arange(len(windows))] = True
    return np.flatnonzero(is_seed)


class _SeedIndex:
    """Inverted index of seed n-grams, built from benchmark items' words and seed positions."""

    def __init__(
        self,
        ids: list,
        words: list[np.ndarray],
        positions: list[np.ndarray],
        criteria: LeakCriteria,
    ) -> None:
        self.ids, self.criteria = ids, criteria
        self.words = np.concatenate(words)
        self.offsets = lengths_to_offsets(list(map(len, words)))
        starts = np.concatenate(positions) + np.repeat(
            self.offsets[:-1], list(map(len, positions))
        )
        ngrams = window_hashes(self.words, criteria.seed_words)[starts]
        self.places = starts[np.argsort(ngrams)]
        seeds, counts = np.unique(ngrams, return_counts=True)
        self.seeds = pd.Index(seeds)
        self.seed_offsets = lengths_to_offsets(counts)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the leaks in each text, keeping the highest-scoring match per item."""
        words = _normalize_words(texts)
        get_aligner = lru_cache(8)(
            lambda start, end, step: _make_aligner(words.values[start:end][::step])
        )
        leaks = [{} for _ in range(len(texts))]
        for text_idx, item_idx, start, end in self._passages(words):
            if not self._has_enough_words(item_idx, words.values[start:end]):
                continue
            text_start, text_end = words.offsets[text_idx : text_idx + 2]
            start -= (start - text_start) % _GRID_WORDS
            end = min(end + (text_start - end) % _GRID_WORDS, text_end)
            if new_leak := self._judge(item_idx, get_aligner, start, end, text_start):
                leaks[text_idx][item_idx] = max(
                    leaks[text_idx].get(item_idx, new_leak),
                    new_leak,
                    key=lambda leak: leak[1],
                )
        return pa.array(
            [list(by_item.values()) for by_item in leaks], pa.list_(_LEAK_ARROW_TYPE)
        )

    def _passages(self, words: Words) -> Iterator[list[int]]:
        """Yield ``[text_idx, item_idx, start, end]`` for the candidate passages around seed hits."""
        ngram_size = self.criteria.seed_words
        seed_indices = self.seeds.get_indexer(window_hashes(words.values, ngram_size))
        hits = np.flatnonzero(seed_indices >= 0)
        text_indices = np.searchsorted(words.offsets, hits, "right") - 1
        within_text = hits + ngram_size <= words.offsets[text_indices + 1]
        hits = hits[within_text]
        text_indices = np.append(text_indices[within_text], len(words.offsets))
        posting_starts = self.seed_offsets[seed_indices[hits]]
        counts = self.seed_offsets[seed_indices[hits] + 1] - posting_starts

        pending_spans = np.zeros((3, 0), np.int64)
        for batch in slices_by_size(counts, _PAIRS_PER_BATCH):
            hit_pos = np.repeat(hits[batch], counts[batch])
            text_idx = np.repeat(text_indices[batch], counts[batch])
            seed_pos = self.places[expand_ranges(posting_starts[batch], counts[batch])]
            item_idx = np.searchsorted(self.offsets, seed_pos, "right") - 1

            # Extend each side of the hit by twice the item's remaining length on that side.
            starts = np.maximum(
                hit_pos - 2 * (seed_pos - self.offsets[item_idx]),
                words.offsets[text_idx],
            )
            ends = np.minimum(
                hit_pos + 2 * (self.offsets[item_idx + 1] - seed_pos),
                words.offsets[text_idx + 1],
            )
            spans = np.hstack(
                [pending_spans, [text_idx * len(self.ids) + item_idx, starts, ends]]
            )
            spans = np.stack(merge_spans(*spans))

            # Carry over spans in the next hit's text, since a later batch may still extend them.
            is_complete = spans[0] // len(self.ids) < text_indices[batch.stop]
            pending_spans, (pair_keys, starts, ends) = (
                spans[:, ~is_complete],
                spans[:, is_complete],
            )
            passages = np.column_stack(
                [*np.divmod(pair_keys, len(self.ids)), starts, ends]
            )
            yield from passages[np.lexsort((ends, starts))].tolist()

    def _has_enough_words(self, item_idx: int, passage: np.ndarray) -> bool:
        words = self.words[self.offsets[item_idx] : self.offsets[item_idx + 1]].tolist()
        passage_words = set(passage.tolist())
        return MATCH * sum(
            word in passage_words for word in words
        ) >= self.criteria.needed(len(words))

    def _judge(
        self,
        item_idx: int,
        get_aligner: Callable,
        start: int,
        end: int,
        text_start: int,
    ) -> tuple | None:
        words = self.words[self.offsets[item_idx] : self.offsets[item_idx + 1]]
        score, item_end, passage_end = get_aligner(start, end, 1)(words)
        if score < self.criteria.needed(len(words)):
            return None
        end = start + passage_end
        _, _, length = get_aligner(start, end, -1)(words[:item_end][::-1])
        return (
            self.ids[item_idx],
            score / (MATCH * len(words)),
            end - length - text_start,
            end - text_start,
        )


def _compute_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    spark = docs_df.sparkSession
    items = benchmark_df.selectExpr("bigint(item_id) AS item_id", "text").distinct()
    (text_bytes,) = items.selectExpr("nvl(sum(octet_length(text)), 0)").first()
    num_shards = text_bytes // BENCHMARK_BYTES.get(spark) + 1

    texts = docs_df.selectExpr(IDENTITY_EXPR, "text")
    if num_shards == 1:
        leaks_col = make_text_udf(
            _make_searcher(docs_df, items.toArrow(), criteria), _LEAKS_TYPE
        )("text")
    else:
        texts = _with_candidate_items(
            texts, _build_seeded_table(docs_df, items, criteria), num_shards, criteria
        )
        leaks_col = make_text_udf(
            partial(_search_candidate_items, criteria), _LEAKS_TYPE
        )("text", "items")
    return store(
        texts.select("doc", leaks_col.alias("leaks")).selectExpr("doc", "inline(leaks)")
    )


def _make_searcher(
    docs_df: DataFrame, items: pa.Table, criteria: LeakCriteria
) -> Callable:
    words = _normalize_words(items["text"].combine_chunks())
    if len(words.values) < criteria.seed_words:
        return lambda texts: pa.nulls(len(texts), pa.list_(_LEAK_ARROW_TYPE))
    surprisal = _compute_surprisal(docs_df, words)
    spans = [slice(*span) for span in pairwise(words.offsets)]
    seed_index = _SeedIndex(
        items["item_id"].to_pylist(),
        [words.values[span] for span in spans],
        [_select_seed_positions(surprisal[span], criteria) for span in spans],
        criteria,
    )
    get_index = cache_per_worker(docs_df.sparkSession, lambda: seed_index)
    return lambda texts: get_index().search(texts)


def _compute_surprisal(docs_df: DataFrame, words: Words) -> np.ndarray:
    """Return each word's surprisal in bits, based on its corpus-wide frequency."""
    word_codes, vocabulary = pd.factorize(words.values)
    get_vocab_index = cache_per_worker(
        docs_df.sparkSession, lambda: pd.Index(vocabulary)
    )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Index 0 counts all out-of-vocabulary words.
        counts = np.zeros(len(get_vocab_index()) + 1, np.int64)
        for (texts,) in (batch.columns for batch in batches):
            for chunk in text_slices(texts):
                np.add.at(
                    counts,
                    get_vocab_index().get_indexer(_normalize_words(texts[chunk]).values)
                    + 1,
                    1,
                )
        yield pa.record_batch(
            {"word": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = docs_df.select("text").mapInArrow(
        count_words, "word bigint, count bigint"
    )
    word_indices, totals = (
        partial_counts_df.groupBy("word").sum("count").toArrow().columns
    )
    counts = np.ones(len(vocabulary) + 1)
    counts[word_indices.to_numpy()] += totals.to_numpy()
    return np.log2(counts.sum() / counts)[word_codes + 1]


def _build_seeded_table(
    docs_df: DataFrame, items: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    """Return one row per item with its surrogate key ``item``, ``item_id``, ``words`` and ``seeds``."""
    keyed_df = items.withColumn("item", F.monotonically_increasing_id())
    words_df = store(
        keyed_df.select(
            "item", "item_id", F.posexplode(_ngram_hashes(1)).alias("at", "word")
        )
    )
    counts_df = store(
        docs_df.select(F.explode(_ngram_hashes(1)).alias("word"))
        .groupBy("word")
        .count()
    )
    # Add-one smoothing as in _compute_surprisal: one per benchmark word, one for all other words.
    (total,) = counts_df.selectExpr("nvl(sum(count), 0)").first()
    total += words_df.select("word").distinct().count() + 1

    def select_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            word_counts, offsets = flatten_lists(batch["counted"])
            hashes = word_counts.field("word").to_numpy()
            surprisal = np.log2(
                total / (word_counts.field("count").fill_null(0).to_numpy() + 1)
            )
            positions_by_item = [
                _select_seed_positions(surprisal[slice(*span)], criteria)
                for span in pairwise(offsets)
            ]
            positions = np.concatenate(positions_by_item)
            seed_counts = list(map(len, positions_by_item))
            ngrams = window_hashes(hashes.view(np.uint64), criteria.seed_words).view(
                np.int64
            )
            seeds = make_struct_array(
                place=positions,
                gram=ngrams[positions + np.repeat(offsets[:-1], seed_counts)],
            )
            yield (
                batch.drop_columns("counted")
                .append_column("words", make_list_array(hashes, np.diff(offsets)))
                .append_column("seeds", make_list_array(seeds, seed_counts))
            )

    joined_df = join_dimension(
        words_df, counts_df, ["word"], "left", spread_by=["item", "at"]
    )
    agg_exprs = named(counted="sort_array(collect_list(struct(at, word, count)))")
    return store(
        joined_df.groupBy("item", "item_id")
        .agg(*agg_exprs)
        .mapInArrow(select_seeds, _SEEDED_SCHEMA)
    )


def _with_candidate_items(
    texts: DataFrame, seeded_df: DataFrame, num_shards: int, criteria: LeakCriteria
) -> DataFrame:
    """Join texts that contain seeds to their candidate ``items``, one row per text and item shard."""
    seeds_df = store(
        seeded_df.selectExpr("item", "explode(array_distinct(seeds.gram)) AS gram")
    )
    ngram_col = F.explode(F.array_distinct(_ngram_hashes(criteria.seed_words))).alias(
        "gram"
    )
    hits_df = store(
        semi_join(texts.select("doc", ngram_col), seeds_df, ["gram"], spread_by=["doc"])
    )
    pairs_df = join_dimension(hits_df, seeds_df, ["gram"], spread_by=["doc"]).select(
        "doc", "item"
    )
    candidates_df = (
        join_dimension(pairs_df.distinct(), seeded_df, ["item"], spread_by=["doc"])
        .groupBy("doc", *named(share=f"pmod(xxhash64(item), {num_shards})"))
        .agg(
            *named(items="collect_list(struct(item_id, words, seeds.place AS places))")
        )
    )
    return semi_join(texts, hits_df, ["doc"]).join(candidates_df, "doc")


def _search_candidate_items(
    criteria: LeakCriteria, texts: pa.Array, items: pa.ListArray
) -> pa.Array:
    """Return the leaks in each text, searching only that row's candidate items."""
    leaks = [pa.array([], pa.list_(_LEAK_ARROW_TYPE))]
    for row_idx in range(len(texts)):
        ids, words, positions_by_item = items[row_idx].values.flatten()
        seed_index = _SeedIndex(
            ids.to_pylist(),
            [hashes.values.to_numpy().view(np.uint64) for hashes in words],
            [positions.values.to_numpy() for positions in positions_by_item],
            criteria,
        )
        leaks.append(seed_index.search(texts[row_idx : row_idx + 1]))
    return pa.concat_arrays(leaks)


def _ngram_hashes(ngram_size: int) -> Column:
    """Return an array column with the hash of each word n-gram in the ``text`` column."""

    def hash_ngrams(texts: pa.Array) -> pa.Array:
        words = _normalize_words(texts)
        counts = np.maximum(words.counts - ngram_size + 1, 0)
        ngrams = window_hashes(words.values, ngram_size)[
            expand_ranges(words.offsets[:-1], counts)
        ]
        return make_list_array(ngrams.view(np.int64), counts)

    return make_text_udf(hash_ngrams, "array<bigint>")("text")


def _normalize_words(texts: pa.Array) -> Words:
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return TextBuffer.of(pc.utf8_lower(cleaned)).words(_SEPARATORS)
