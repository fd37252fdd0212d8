"""Tests for the array helpers, word tokenization, winnowing and corpus-wide frequencies."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, generate_text, with_edge_case_rows, split_words
from tests.support.results import values
from tillworks.llm.arrays import merge_spans, slices_by_size
from tillworks.llm.frequencies import map_with_frequencies
from tillworks.llm.tables import bounded_sample
from tillworks.llm.tasks import rebatch_by_key
from tillworks.llm.texts import TextBuffer, Words
from tillworks.llm.winnowing import Winnowing

no_deadline = settings(deadline=None)
texts = st.lists(st.none() | st.text("ab \n\0é😀 ", max_size=90), max_size=6)


@no_deadline
@given(texts)
def test_word_hashes_are_equal_iff_words_are_equal(batch):
    words = Words.of(pa.array(batch, pa.string()))
    expected = [word for text in batch for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in batch]
    word_hash_pairs = set(zip(expected, words.values, strict=True))
    assert len(word_hash_pairs) == len(set(expected)) == len(set(words.values))


@no_deadline
@given(texts, st.integers(1, 6))
def test_each_window_has_one_content_defined_seed(batch, gram_size):
    tokens = TextBuffer.of(pa.array(batch, pa.string()))
    seed_by_window = {}
    window_starts = []
    for anchor, position, first, count, _ in zip(
        *Winnowing(6, gram_size).seeds(tokens), strict=True
    ):
        for start in range(first, first + count):
            seed = (anchor, position - start)
            assert (
                seed_by_window.setdefault(tokens.raw[start : start + 6], seed) == seed
            )
            window_starts.append(start)
    spans = zip(tokens.offsets, tokens.counts, strict=False)
    assert window_starts == [
        pos for start, size in spans for pos in range(start, start + size - 5)
    ]


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 5))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    groups, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    merged = list(zip(*merge_spans(groups, starts, starts + lengths), strict=True))
    covered = {
        (group, pos)
        for group, start, size in spans
        for pos in range(start, start + size)
    }
    positions = [
        (group, pos) for group, start, end in merged for pos in range(start, end)
    ]
    assert positions == sorted(covered)
    assert not any((group, end) in covered for group, _, end in merged)


def test_slices_cover_all_items_including_oversized():
    assert slices_by_size(np.array([4, 4, 50, 0, 1]), 10) == [slice(0, 3), slice(3, 5)]
    assert slices_by_size(np.array([], np.int64), 10) == [slice(0, 0)]


def test_rebatching_keeps_each_key_in_one_batch():
    keys = [1, 1, 2, 3, 3, 3, 3, 3, 3, 4, 5, 5]
    batches = pa.table({"key": keys}).to_batches(max_chunksize=4)
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", 3)
    ]
    assert sum(rebatched, []) == keys
    assert len(rebatched) > 1 and sum(len(set(batch)) for batch in rebatched) == len(
        set(keys)
    )


def test_frequencies_span_all_blocks_and_count_duplicate_rows_once(cramped, capsys):
    rows = with_edge_case_rows(
        [generate_text(seed, 200, vocabulary=300) for seed in range(45)]
    )

    def tokenize(column):
        words = Words.of(column)
        return words, words.values

    def build_frequency_table(_, words, frequencies):
        word_strings = pa.array(
            words.texts.excerpts(words.starts, words.ends), pa.string()
        )
        return pa.table(
            {"word": word_strings, "frequency": frequencies.astype(np.int64)}
        )

    schema = "word string, frequency bigint"
    result_df = map_with_frequencies(
        documents(cramped, rows), tokenize, build_frequency_table, schema
    )
    expected = Counter(word for _, text in set(rows) for word in split_words(text))
    assert values(result_df) == sorted(
        (word, expected[word]) for word in expected.elements()
    )
    result_df.toArrow()
    result_df.explain()
    assert (
        capsys.readouterr().out.count("ReusedExchange") == 3
    ), "one for each of the three hops"


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    expected, actual = (
        values(bounded_sample(spark.range(0, 5000, 1, n), 40, "id")) for n in (1, 7)
    )
    assert len(expected) == 40 and expected == actual
