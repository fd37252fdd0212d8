"""Tests for passage-level and byte-level deduplication, checked against brute force."""

from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    apply_random_edits,
    sort_rows,
    generate_text,
    read_table_rows,
    with_edge_case_rows,
    split_words,
)
from tests.support.results import assert_same_records, records, values
from tillworks.llm import repeats
from tillworks.llm.definitions import REPEATED_PASSAGE_REMOVAL_SQL
from tillworks.llm.substring_dedup import (
    remove_repeated_passages,
    repeated_passage_removal,
)
from tillworks.llm.suffix_dedup import (
    remove_repeated_bytes,
    repeated_byte_removal,
    sort_suffixes,
)
from tillworks.llm.texts import TextBuffer
from tillworks.llm.winnowing import Winnowing

STORY = generate_text(0, 300)
PHRASE = generate_text(1, 24)
ROWS = with_edge_case_rows(
    [
        generate_text(2, 80),
        *[STORY] * 3,
        STORY.replace(" ", " \n\t"),
        *(apply_random_edits(STORY, seed, 4) for seed in range(6)),
        *(
            f"{generate_text(seed, 30, 3)} {PHRASE} {generate_text(-seed, 30, 3)}"
            for seed in range(10, 40)
        ),
        *(generate_text(seed, 400, vocabulary=2) for seed in range(40, 44)),
        f"{generate_text(3, 40)} then again {generate_text(3, 40)}",
        "tick tock tack " * 50,
    ]
)


def brute_force_passage_dedup(rows, size):
    seen, results = set(), {}
    for row in sort_rows(set(rows)):
        words, removed = split_words(row[1]), set()
        for start in range(len(words) - size + 1):
            if (window := " ".join(words[start : start + size])) in seen:
                removed.update(range(start, start + size))
            seen.add(window)
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results[row] = (row[0], len(words), len(removed), kept_text)
    return sort_rows(map(results.get, rows))


def brute_force_byte_dedup(rows, size):
    texts = {row: (row[1] or "").encode() for row in rows}
    removed = {row: np.zeros(len(text), bool) for row, text in texts.items()}
    first_occurrences = {}
    for row, text in texts.items():
        for start in range(len(text) - size + 1):
            first_row, first_start = first_occurrences.setdefault(
                hash(text[start : start + size]), (row, start)
            )
            if first_row is not row or first_start != start:
                removed[row][start : start + size] = removed[first_row][
                    first_start : first_start + size
                ] = True

    def build_result(row):
        n_spans = sum(is_removed for is_removed, _ in groupby(removed[row].tolist()))
        kept_bytes = np.frombuffer(texts[row], np.uint8)[~removed[row]].tobytes()
        return (
            row[0],
            len(texts[row]),
            len(texts[row]) - len(kept_bytes),
            n_spans,
            kept_bytes,
        )

    return sort_rows(map(build_result, rows))


@pytest.mark.parametrize(
    ("session", "size", "anchor"), [("spark", 20, 8), ("cramped", 9, 3)]
)
def test_passage_dedup_keeps_only_first_occurrence(request, session, size, anchor):
    docs = documents(request.getfixturevalue(session), ROWS)
    deduplicated_df = remove_repeated_passages(docs, size, anchor)
    assert values(deduplicated_df.drop("repeats")) == brute_force_passage_dedup(
        ROWS, size
    )


@pytest.mark.parametrize(("session", "size"), [("spark", 400), ("cramped", 45)])
def test_byte_dedup_removes_all_occurrences(request, session, size):
    deduplicated_df = remove_repeated_bytes(
        documents(request.getfixturevalue(session), ROWS), size
    )
    actual = values(
        deduplicated_df, "doc_id", "n_bytes", "n_removed", "size(repeats)", "kept_bytes"
    )
    assert actual == brute_force_byte_dedup(ROWS, size)


def test_detects_maximal_repeats_at_end_of_long_text(spark):
    passage = generate_text(5, 70)
    short_passage = generate_text(6, 19)
    long_text = f"{generate_text(7, 200_000)} {passage} {short_passage}"
    docs = documents(spark, [(1, f"{short_passage} 1 {passage} 2"), (2, long_text)])
    passage_repeats = values(
        remove_repeated_passages(docs), "doc_id", "inline(repeats)"
    )
    assert passage_repeats == [(2, 200_000, 200_070)]
    byte_repeats = values(remove_repeated_bytes(docs), "n_removed", "size(repeats)")
    assert byte_repeats == [(len(f" {passage} ".encode()), 1)] * 2


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert values(remove(documents(spark, []))) == []


def test_long_text_segment_batches_are_bounded_and_cover_each_window_once():
    text = generate_text(9, 200_000).encode()
    search = repeats.RepeatSearch(TextBuffer.of, Winnowing(400, 200), kernel=None)
    tokens = search.tokenize(pa.array([text]))
    seeds = search.winnowing.seeds(tokens)
    origins = np.zeros(1, np.int64)
    batches = list(
        repeats._iter_segment_batches(tokens, seeds, search, pa.array([1]), origins)
    )
    assert max(batch.nbytes for batch in batches) < 250_000 < len(text)
    segments = pa.Table.from_batches(batches).to_pylist()
    assert all(row["content"] == text[row["start"] : row["end"]] for row in segments)
    window_starts = [
        pos for row in segments for pos in range(row["start"], row["end"] - 399)
    ]
    assert window_starts == list(range(len(text) - 399))


def test_radix_sort_orders_suffixes_to_max_depth_and_keeps_only_ties():
    text = generate_text(8, 600, vocabulary=2).encode()
    starts = np.arange(len(text) - 18)
    suffixes, is_group_start = sort_suffixes(
        TextBuffer.of(pa.array([text])), starts, starts == 0, 19
    )
    groups = [
        list(group)
        for _, group in groupby(sorted(text[pos : pos + 19] for pos in starts))
    ]
    actual_groups = np.split(suffixes, np.flatnonzero(is_group_start)[1:])
    assert [[text[pos : pos + 19] for pos in group] for group in actual_groups] == [
        group for group in groups if len(group) > 1
    ]


def test_passage_query_matches_reference_sql(spark, small_dir, by_definition):
    actual = records(repeated_passage_removal(spark, small_dir))
    assert_same_records(actual, by_definition(REPEATED_PASSAGE_REMOVAL_SQL))


def test_byte_query_matches_brute_force(spark, small_dir):
    reference_rows = brute_force_byte_dedup(
        read_table_rows(small_dir, "documents", "doc_id", "text"), 400
    )
    expected = [
        (*counts, sha256(kept_bytes).hexdigest())
        for *counts, kept_bytes in reference_rows
    ]
    assert values(repeated_byte_removal(spark, small_dir)) == expected
