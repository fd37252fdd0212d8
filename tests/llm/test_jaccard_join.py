"""Tests for the Jaccard self-join, checked against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    apply_random_edits,
    sort_rows,
    generate_text,
    with_edge_case_rows,
)
from tests.support.results import assert_same_records, records, values
from tillworks.llm.definitions import SIMILAR_DOCUMENT_GROUPS_SQL
from tillworks.llm.jaccard_join import JaccardJoin, similar_document_groups
from tillworks.llm.shingles import max_missing_shingles, signatures

STORY = generate_text(0, 120)
TEMPLATE = generate_text(1, 100)
CHAIN_WORDS = generate_text(2, 200).split()
ROWS = with_edge_case_rows(
    [
        *[generate_text(3, 70)] * 3,
        *(apply_random_edits(STORY, seed, seed % 5) for seed in range(70)),
        *(
            f"{TEMPLATE} {generate_text(seed, 5 + seed % 20)}"
            for seed in range(100, 140)
        ),
        *(" ".join(CHAIN_WORDS[start : start + 100]) for start in range(96, -1, -4)),
        *("Short One", "short  ONE", "one short", "É", "é", "ha ha ha ha ha"),
    ]
)


def brute_force_jaccard_join(rows, width, threshold):
    """Return the expected groups, links and deduplicated rows by comparing all pairs.

    Group rows hold the id, shingle count, connected component and equivalence class (documents
    with identical non-empty shingle sets). Links connect similar classes.
    """
    unique_rows = sort_rows(set(rows))
    shingle_sets = []
    for _, text in unique_rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    classes = [
        shingle_sets.index(shingles) if shingles else i
        for i, shingles in enumerate(shingle_sets)
    ]
    components, links = list(classes), []
    for i, j in combinations(sorted(set(classes)), 2):
        n_common = len(shingle_sets[i] & shingle_sets[j])
        n_union = len(shingle_sets[i] | shingle_sets[j])
        if n_common and n_common >= Fraction(str(threshold)) * n_union:
            links.append((unique_rows[i][0], unique_rows[j][0], n_common / n_union))
            low, high = sorted((components[i], components[j]))
            components = [
                low if component == high else component for component in components
            ]
    groups = (
        (
            unique_rows[i][0],
            len(shingle_sets[i]),
            unique_rows[components[i]][0],
            unique_rows[classes[i]][0],
        )
        for i in map(unique_rows.index, rows)
    )
    return (
        sort_rows(groups),
        sort_rows(links),
        [unique_rows[i] for i in sorted(set(components))],
    )


@pytest.mark.parametrize(
    ("session", "width", "threshold"), [("spark", 3, 0.9), ("cramped", 5, 0.8)]
)
def test_groups_and_links_match_brute_force(request, session, width, threshold):
    join = JaccardJoin(
        documents(request.getfixturevalue(session), ROWS), width, threshold
    )
    expected_groups, expected_links, _ = brute_force_jaccard_join(
        ROWS, width, threshold
    )
    assert values(join.groups()) == expected_groups
    assert values(join.links()) == expected_links


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = generate_text(4, 50_000)
    nine_words = generate_text(5, 9)
    boundary_text = nine_words.rpartition(" ")[0]
    rows = with_edge_case_rows(
        [long_text, apply_random_edits(long_text, 0, 300), nine_words, boundary_text]
    )
    docs = documents(spark, rows)
    deduplicated_df = JaccardJoin(docs).survivors()
    assert deduplicated_df.columns == docs.columns
    actual = values(deduplicated_df, "doc_id", "text")
    assert actual == brute_force_jaccard_join(rows, 5, 0.8)[2]
    assert [row in actual for row in rows[:4]] == [True, False, True, False]


def test_empty_input_returns_no_groups(spark):
    assert values(JaccardJoin(documents(spark, [])).groups()) == []


def test_query_matches_reference_sql(spark, small_dir, by_definition):
    actual = records(similar_document_groups(spark, small_dir))
    assert_same_records(actual, by_definition(SIMILAR_DOCUMENT_GROUPS_SQL))


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 400),
    st.sampled_from([Fraction(tenths, 10) for tenths in (2, 5, 8, 9, 10)]),
    st.lists(st.sampled_from([2, 20, 100, 5000]), min_size=1, max_size=4),
    st.integers(0, 2**32),
)
def test_similar_sets_share_signature_when_rarest_shingles_differ(
    n_union, threshold, frequencies, seed
):
    rng = np.random.default_rng(seed)
    shingles = np.sort(rng.integers(0, 2**64, n_union, np.uint64))
    counts = rng.choice(frequencies, n_union)
    rarest_indices = np.argsort(counts, kind="stable")[
        : max_missing_shingles(n_union, threshold)
    ]
    drop_from_left = rng.random(len(rarest_indices)) < rng.choice([0, 0.5])
    left, right = (
        signatures(np.delete(shingles, missing), np.delete(counts, missing), threshold)
        for missing in (rarest_indices[drop_from_left], rarest_indices[~drop_from_left])
    )
    assert set(left) & set(right)


def test_single_shared_frequent_shingle_yields_no_candidate_pair():
    rng = np.random.default_rng(0)
    shingle_sets = [
        np.append(np.uint64(0), np.sort(rng.integers(1, 2**64, 99, np.uint64)))
        for _ in "ab"
    ]
    for frequency, is_candidate in ((5, True), (500, False), (5000, False)):
        left, right = (
            signatures(shingles, np.full(100, frequency), Fraction(9, 10))
            for shingles in shingle_sets
        )
        assert bool(set(left) & set(right)) == is_candidate
