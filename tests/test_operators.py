"""Test skew-resistant operators against brute force, with limits that force slicing and salting."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.brute_force import (
    components,
    edit_distance,
    greedy_pairs,
    jaccard,
    trigram_set,
)
from tests.support.results import values
from tests.support.tables import NOON, create_df
from tillworks.operators import pairing, similar_texts
from tillworks.operators.as_of import join_as_of
from tillworks.operators.components import connected_components
from tillworks.operators.edit_distance import join_within_distance
from tillworks.operators.hot_keys import find_hot_keys
from tillworks.operators.joins import join_dimension, semi_join
from tillworks.operators.kernels import (
    find_confirmed_pairs,
    closest_pairs,
    label_components,
    sketch_trigrams,
)
from tillworks.operators.ordered import (
    KeyOrder,
    next_non_null,
    preceding_max,
    previous_non_null,
    row_count,
    row_number,
)
from tillworks.operators.pairing import pair_closest
from tillworks.operators.sessions import with_sessions
from tillworks.operators.similar_texts import LshBanding, TextSimilaritySearch
from tillworks.operators.windows import (
    map_to_ones,
    count_all,
    count_per_window,
    sum_per_window,
)
from tillworks.settings import TASK_ROWS
from tillworks.sources.sequence import TickSequence


@pytest.fixture(scope="module")
def skewed(strained):
    """Return a DataFrame of 900 rows, a third of which have the key ``hot``."""
    rng = random.Random(3)
    rows = [
        (
            f"k{rng.randrange(200)}" if row_id % 3 else "hot",
            rng.randrange(400),
            row_id,
            rng.choice([None, None, None, rng.randrange(1000)]),
        )
        for row_id in range(900)
    ]
    return create_df(strained, "key string, at bigint, id bigint, value int", rows)


def test_detects_only_skewed_key_as_hot(skewed):
    hot_keys = find_hot_keys(skewed, ["key"], ["id"])
    key_counts = Counter(key for (key,) in values(skewed.where(hot_keys.is_hot), "key"))
    assert key_counts["hot"] == 300 and key_counts.total() < 350


def test_hot_key_is_split_into_small_contiguous_slices(skewed):
    order = KeyOrder.of(skewed, ["key"], ["at", "id"])
    hot_df = order.sliced(skewed).where("key = 'hot'")
    slice_ids = [slice_id for *_, slice_id in values(hot_df, "at", "id", "_slice")]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < 300 / 4


@pytest.mark.parametrize("how", ["inner", "left", "right", "semi", "anti"])
def test_salted_join_matches_unsalted_join(strained, skewed, how):
    labels = [("hot", 1), ("hot", 2), ("k1", 3), ("unused", 4), (None, 5)]
    dimension_df = create_df(strained, "key string, label int", labels)
    salted_df = join_dimension(skewed, dimension_df, ["key"], how, spread_by=["id"])
    assert values(salted_df) == values(skewed.join(dimension_df, "key", how))


def test_sliced_window_functions_match_native_windows(skewed):
    actual_df = KeyOrder.of(skewed, ["key"], ["at", "id"]).scan(
        skewed,
        position=row_number(),
        rows=row_count(),
        before=previous_non_null("value"),
        after=next_non_null("value"),
        highest=preceding_max("value"),
    )
    window = "PARTITION BY key ORDER BY at, id"
    assert values(actual_df) == values(
        skewed,
        "*",
        f"row_number() OVER ({window})",
        "count(*) OVER (PARTITION BY key)",
        f"lag(value) IGNORE NULLS OVER ({window})",
        f"lead(value) IGNORE NULLS OVER ({window})",
        f"max(value) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    )


def test_sessions_split_exactly_when_max_gap_is_exceeded(skewed):
    sessions_df = with_sessions(
        skewed, KeyOrder.of(skewed, ["key"], ["at", "id"]), max_gap=4
    )
    rows = values(sessions_df, "key", "at", "id", "session", "session_rows")
    for previous, current in pairwise(rows):
        if previous[0] == current[0]:
            assert (previous[3] == current[3]) == (current[1] - previous[1] <= 4)
    sizes = Counter((key, session) for key, _, _, session, _ in rows)
    assert all(size == sizes[key, session] for key, _, _, session, size in rows)


@pytest.mark.parametrize("share_of_versions", [2, 100])
def test_as_of_join_finds_latest_version_across_slices(skewed, share_of_versions):
    fact_df = skewed.drop("value")
    versions_df = fact_df.where(f"id % {share_of_versions} = 0").selectExpr(
        "*", "-id AS version"
    )
    versions = values(versions_df)

    def get_version_as_of(key, at):
        candidates = [
            version for version in versions if version[0] == key and version[1] <= at
        ]
        return max(candidates)[3] if candidates else None

    expected = [
        (key, at, row_id, get_version_as_of(key, at))
        for key, at, row_id in values(fact_df)
    ]
    assert values(join_as_of(fact_df, versions_df, ["key"])) == expected


def test_connected_components_handle_long_chains_and_large_stars(strained):
    rng = random.Random(4)
    chain = list(pairwise(rng.sample(range(-50, 100), 150)))
    star = [(1000, leaf) for leaf in range(1001, 1100)]
    random_edges = [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(80)
    ]
    edges = [
        edge for edge in chain + star + random_edges + chain[:5] if edge[0] != edge[1]
    ]

    labels_df = connected_components(
        create_df(strained, "source bigint, target bigint", edges)
    )

    groups = defaultdict(set)
    for node, component in values(labels_df, "node", "component"):
        groups[component].add(node)
    assert sorted(map(sorted, groups.values())) == components(edges)


@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20)), min_size=1))
@settings(database=None, deadline=None)
def test_in_memory_components_are_labeled_by_min_node(edges):
    labels = dict(zip(*label_components(*np.array(edges).T), strict=True))
    assert labels == {node: group[0] for group in components(edges) for node in group}


@given(st.lists(st.integers(0, 12)), st.lists(st.integers(0, 12)), st.integers(0, 6))
@settings(database=None, deadline=None, max_examples=500)
def test_in_memory_pairing_is_greedy(left_times, right_times, max_gap):
    left_rows, right_rows = (
        [(at, n) for n, at in enumerate(times)] for times in (left_times, right_times)
    )
    assert sorted(closest_pairs(left_rows, right_rows, max_gap)) == greedy_pairs(
        left_rows, right_rows, max_gap
    )


def test_pairing_is_greedy_when_session_exceeds_task_limit(strained):
    rng = random.Random(5)
    spans = {"burst": 3, "dense": 60, "sparse": 900}
    left_rows, right_rows = (
        [
            (key, rng.randrange(span), n)
            for key, span in spans.items()
            for n in range(size)
        ]
        for size in (60, 50)
    )

    pairs_df = pair_closest(
        create_df(strained, "key string, at bigint, left_id bigint", left_rows),
        create_df(strained, "key string, at bigint, right_id bigint", right_rows),
        ["key"],
        max_gap=5,
    )

    def get_events(key, rows):
        return [(at, n) for row_key, at, n in rows if row_key == key]

    expected = [
        (key, *pair)
        for key in spans
        for pair in greedy_pairs(
            get_events(key, left_rows), get_events(key, right_rows), 5
        )
    ]
    assert values(pairs_df, "key", "left_id", "right_id", "gap") == expected


@given(
    st.lists(st.tuples(st.integers(0, 30), st.booleans()), max_size=25),
    st.integers(0, 6),
    st.integers(0, 10),
    st.integers(0, 25),
)
@settings(database=None, deadline=None, max_examples=1000)
def test_confirmed_slice_pairs_are_subset_of_global_pairs(events, max_gap, start, size):
    def split_by_side(rows):
        return [
            [(at, n) for at, n, is_left in rows if is_left == side]
            for side in (True, False)
        ]

    timeline = sorted((at, n, is_left) for n, (at, is_left) in enumerate(events))
    prev_time = max((at for at, *_ in timeline[:start]), default=None)
    next_time = min((at for at, *_ in timeline[start + size :]), default=None)
    confirmed = find_confirmed_pairs(
        *split_by_side(timeline[start : start + size]), max_gap, prev_time, next_time
    )
    assert set(confirmed) <= set(greedy_pairs(*split_by_side(timeline), max_gap))


def test_long_chains_are_paired_within_task_limit_in_few_iterations(
    strained, monkeypatch
):
    limit = TASK_ROWS.get(strained)

    def enforce_row_limit(kernel):
        def wrapper(*args):
            if sum(len(rows) for rows in args if isinstance(rows, list)) > limit:
                raise MemoryError("more events than the limit")
            return kernel(*args)

        return wrapper

    for name in ("closest_pairs", "solve_slice"):
        monkeypatch.setattr(pairing, name, enforce_row_limit(getattr(pairing, name)))
    # Each pair depends on the pair with the next lower ids. The dependency chain runs forward in
    # time for one key and backward for the other.
    left_rows, right_rows = (
        [(sign, sign * (2 * n + offset), n) for sign in (-1, 1) for n in range(100)]
        for offset in (0, 1)
    )

    pairs_df = pair_closest(
        create_df(strained, "key int, at bigint, left_id bigint", left_rows),
        create_df(strained, "key int, at bigint, right_id bigint", right_rows),
        ["key"],
        max_gap=5,
    )

    assert values(pairs_df) == [
        (sign, n, n, -sign) for sign in (-1, 1) for n in range(100)
    ]
    assert len({file.rpartition("/")[0] for file in pairs_df.inputFiles()}) < 12


def test_semi_join_with_many_keys_keeps_all_matching_rows(strained):
    df = strained.range(5000).selectExpr("id", "string(id % 1000) AS key")
    keys_df = strained.range(0, 2000, 7).selectExpr("string(id) AS key")
    expected = [(n,) for n in range(5000) if n % 1000 % 7 == 0]
    assert values(semi_join(df, keys_df, ["key"], ["id"]), "id") == expected


def test_near_duplicates_are_grouped_without_verifying_all_pairs(spark, monkeypatch):
    # Two synthetic records with 300 near-duplicate variants each.
    base_texts = [
        "anna nowak gdansk lipowa street by the old harbour",
        "beth miller boston elm avenue north of the park",
    ]
    rows = [
        (2 * n + i, f"{text} {n}")
        for n in range(300)
        for i, text in enumerate(base_texts)
    ]
    verify = TextSimilaritySearch._verified
    candidate_dfs = []
    monkeypatch.setattr(
        TextSimilaritySearch,
        "_verified",
        lambda self, pairs: candidate_dfs.append(pairs) or verify(self, pairs),
    )
    monkeypatch.setattr(similar_texts, "CHUNK_SIZE", 40)

    groups_df = TextSimilaritySearch(
        create_df(spark, "id bigint, text string", rows), 0.8, len(rows)
    ).groups()

    assert values(groups_df) == [(n, n % 2, 300) for n in range(600)]
    assert candidate_dfs[-1].count() < 300 * 299 / 4


def test_large_bucket_yields_all_pairs_across_chunks(spark, monkeypatch):
    rows = [
        (n, f"anna nowak gdansk lipowa street by the old harbour {n % 50 * (n < 50)}")
        for n in range(70)
    ]
    monkeypatch.setattr(similar_texts, "CHUNK_SIZE", 8)
    pairs_df = TextSimilaritySearch(
        create_df(spark, "id bigint, text string", rows), 0.8, len(rows)
    ).row_pairs()
    assert values(pairs_df, "id_a", "id_b") == [
        (a, b) for a in range(70) for b in range(a + 1, 70)
    ]


@pytest.mark.parametrize("edits", [1, 2])
def test_edit_distance_join_matches_brute_force_for_small_and_large_blocks(
    strained, edits
):
    rng = random.Random(edits)
    base_texts = [
        "".join(rng.choices("abż𝒜", k=length)) for length in (0, 2, 5, 31, 33, 45)
    ]

    def random_variant():
        letters = list(rng.choice(base_texts))
        for _ in range(rng.randrange(3)):
            i = rng.randrange(len(letters) + 1)
            letters[i : i + rng.randrange(2)] = rng.choices("abż𝒜", k=rng.randrange(2))
        return "".join(letters)

    probe_rows, known_rows = (
        sorted(
            {(block, random_variant()) for block in ["crowded"] * 130 + ["small"] * 15}
        )
        for _ in "pk"
    )

    joined_df = join_within_distance(
        create_df(strained, "block string, probe_text string", probe_rows),
        create_df(strained, "block string, known_text string", known_rows),
        edits,
    )

    assert values(joined_df, "block", "probe_text", "known_text", "distance") == [
        (block, probe, text, distance)
        for block, probe in probe_rows
        for known_block, text in known_rows
        if known_block == block and (distance := edit_distance(probe, text)) <= edits
    ]


def test_similarity_search_finds_each_pair_once_with_chunked_buckets(
    strained, monkeypatch
):
    monkeypatch.setattr(similar_texts, "CHUNK_SIZE", 7)
    rng = random.Random(6)
    base_texts = ["".join(rng.choices("abcdefgż𝒜 ", k=40)) for _ in range(6)]
    texts = [f"{rng.choice(base_texts)} {rng.randrange(400)}" for _ in range(120)] + [
        base_texts[0]
    ] * 40

    search = TextSimilaritySearch(
        create_df(strained, "id bigint, text string", enumerate(texts)), 0.8, 160
    )
    actual = values(search.row_pairs())

    true_pairs = {
        (a, b, similarity)
        for a, b in combinations(range(len(texts)), 2)
        if (similarity := jaccard(texts[a], texts[b])) >= 0.8
    }
    assert len(actual) == len(set(actual)) and set(actual) <= true_pairs
    assert len(actual) >= 0.99 * len(true_pairs)
    assert {pair for pair in true_pairs if texts[pair[0]] == texts[pair[1]]} <= set(
        actual
    )


@given(st.lists(st.text("abc𝒜 ", min_size=3), min_size=2, max_size=2))
@settings(database=None, deadline=None)
def test_mask_hamming_distance_is_bounded_by_trigram_difference(texts):
    _, counts, masks = sketch_trigrams(texts, bands=2, hashes_per_band=2)
    trigrams_a, trigrams_b = map(trigram_set, texts)
    assert list(counts) == [len(trigrams_a), len(trigrams_b)]
    hamming_distance = np.bitwise_count(
        (masks[:, 0] ^ masks[:, 1]).view(np.uint64)
    ).sum()
    assert hamming_distance <= len(trigrams_a ^ trigrams_b)


@pytest.mark.parametrize("texts", [0, 10**4, 10**10])
def test_lsh_banding_meets_target_miss_rate_at_any_size(texts):
    banding = LshBanding.for_size(texts, 0.8)
    assert (
        1 - 0.8**banding.hashes_per_band
    ) ** banding.bands <= similar_texts.MISS_RATE


def test_default_sequence_yields_twenty_windows_of_four_ticks(spark):
    ticks_df = TickSequence().read(spark, NOON)
    boundaries = [NOON + timedelta(seconds=second) for second in range(21)]
    assert values(ticks_df, "seq_no") == [(seq_no,) for seq_no in range(80)]
    assert values(count_per_window(ticks_df)) == [
        (*bounds, 4) for bounds in pairwise(boundaries)
    ]
    assert values(count_all(ticks_df)) == [(80,)]


def test_summing_ones_counts_events_per_window(spark):
    sequence = TickSequence(stop=100, per_second=3, max_duration=timedelta(seconds=5))
    ticks_df = sequence.read(spark, datetime(2026, 3, 2, 12, 0, 0, 500_000))
    sums = values(sum_per_window(map_to_ones(ticks_df)), "window_start", "value")
    assert [value for _, value in sums] == [2, 3, 3, 3, 3, 1]


def test_sequence_ends_at_stop_if_reached_before_max_duration(spark):
    assert values(TickSequence(first=5, stop=8).read(spark, NOON), "seq_no") == [
        (5,),
        (6,),
        (7,),
    ]
