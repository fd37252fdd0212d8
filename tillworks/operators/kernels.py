"""Python kernels that run inside Spark tasks, each on input whose size is bounded upstream.

This module is pickled by value and shipped with the tasks, so executors do not need the package
installed. It therefore must not import any other module from the package.
"""

import heapq
import math
import sys
from collections import defaultdict, deque
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_components(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the graph's nodes and, for each, the lowest node in its connected component."""
    nodes, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while True:
        src_roots, dst_roots = np.split(roots[endpoints], 2)
        if np.array_equal(src_roots, dst_roots):
            return nodes, nodes[roots]
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]


def closest_pairs(
    lefts: Iterable[tuple], rights: Iterable[tuple], max_gap: int
) -> list[tuple]:
    """Greedily pair ``(time, id)`` events, smallest gap first, then lowest left and right id.

    Returns ``(left id, right id, left time - right time)`` tuples. The closest unpaired events are
    always at adjacent timestamps, so only those candidates are pushed onto the heap.
    """
    by_time = defaultdict(lambda: (deque(), deque()))
    for side, events in enumerate((lefts, rights)):
        for time, event_id in sorted(events):
            by_time[time][side].append(event_id)

    pairs = []
    for left_ids, right_ids in by_time.values():
        while left_ids and right_ids:
            pairs.append((left_ids.popleft(), right_ids.popleft(), 0))

    times = [None, *sorted(time for time, sides in by_time.items() if any(sides)), None]
    succ = dict(zip(times, times[1:], strict=False))
    pred = dict(zip(times[1:], times, strict=False))
    heap = []

    def push_candidates(earlier: int | None, later: int | None) -> None:
        if earlier is None or later is None or later - earlier > max_gap:
            return
        for left_at, right_at in ((earlier, later), (later, earlier)):
            left_ids = by_time[left_at][0]
            right_ids = by_time[right_at][1]
            if left_ids and right_ids:
                entry = (later - earlier, left_ids[0], right_ids[0], left_at, right_at)
                heapq.heappush(heap, entry)

    for earlier, later in succ.items():
        push_candidates(earlier, later)
    while heap:
        _, left_id, right_id, left_at, right_at = heapq.heappop(heap)
        left_ids, right_ids = by_time[left_at][0], by_time[right_at][1]
        if (
            left_ids
            and right_ids
            and (left_ids[0], right_ids[0]) == (left_id, right_id)
        ):
            pairs.append((left_ids.popleft(), right_ids.popleft(), left_at - right_at))
            for time in (left_at, right_at):
                if not any(by_time[time]):
                    succ[pred[time]], pred[succ[time]] = succ[time], pred[time]
                    push_candidates(pred[time], succ[time])
        push_candidates(min(left_at, right_at), max(left_at, right_at))
    return pairs


def find_confirmed_pairs(
    lefts: Sequence[tuple],
    rights: Sequence[tuple],
    max_gap: int,
    before: int | None,
    after: int | None,
) -> list[tuple]:
    """Return the ``closest_pairs`` that events outside the slice cannot change.

    Unseen events may exist at times up to ``before`` and from ``after`` onwards. A pair is
    unconfirmed if an unseen event could be as close to it as its two events are to each other.
    Its events are then also treated as unseen when checking subsequent pairs.
    """
    low = -math.inf if before is None else before
    high = math.inf if after is None else after
    left_times = {event_id: time for time, event_id in lefts}
    confirmed = []
    for left_id, right_id, gap in closest_pairs(lefts, rights, max_gap):
        start, end = sorted((left_times[left_id], left_times[left_id] - gap))
        near_low = start - low <= abs(gap)
        near_high = high - end <= abs(gap)
        if near_low:
            low = max(low, end)
        if near_high:
            high = min(high, start)
        if not (near_low or near_high):
            confirmed.append((left_id, right_id, gap))
    return confirmed


def solve_slice(rows: Sequence[dict], max_gap: int, carry: int) -> list[dict]:
    """Return a slice's confirmed pairs, which have a ``gap``, and its unpaired events.

    Events have ``at`` and a ``left_id`` or ``right_id``. Any row may set ``before`` or ``after`` to
    the time of an event outside the slice. The latest ``carry`` unpaired events are flagged as
    ``carried``, along with a boundary row that holds the latest event time preceding them.
    """
    before_times = [row["before"] for row in rows if row["before"] is not None]
    after_times = [row["after"] for row in rows if row["after"] is not None]
    lefts, rights = (
        [(row["at"], row[id_col]) for row in rows if row[id_col] is not None]
        for id_col in ("left_id", "right_id")
    )
    pairs = find_confirmed_pairs(
        lefts,
        rights,
        max_gap,
        max(before_times, default=None),
        min(after_times, default=None),
    )
    paired_lefts = {pair[0] for pair in pairs}
    paired_rights = {pair[1] for pair in pairs}
    unpaired = [
        {"at": at, "left_id": id_} for at, id_ in lefts if id_ not in paired_lefts
    ]
    unpaired += [
        {"at": at, "right_id": id_} for at, id_ in rights if id_ not in paired_rights
    ]
    unpaired.sort(key=lambda event: event["at"], reverse=True)

    boundary = {
        "before": max(
            [*before_times, *(e["at"] for e in unpaired[carry:])], default=None
        )
    }
    return [
        *(
            {"left_id": left, "right_id": right, "gap": gap}
            for left, right, gap in pairs
        ),
        *unpaired[carry:],
        *(row | {"carried": True} for row in [*unpaired[:carry], boundary]),
    ]


def sketch_trigrams(
    texts: Sequence[str], bands: int, hashes_per_band: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each text's MinHash band keys, distinct trigram count and bitmask.

    Texts must have at least three code points. The mask is returned as two 64-bit words, and each
    distinct trigram flips one of its 128 bits.
    """
    hashes, counts = _distinct_trigrams(texts)
    offsets = np.cumsum(counts) - counts

    multipliers = _mix_hash(np.arange(bands * hashes_per_band, dtype=np.uint64)) | 1
    band_keys = np.zeros((bands, len(texts)), np.uint64)
    for key, band_multipliers in zip(
        band_keys, multipliers.reshape(bands, -1), strict=True
    ):
        for multiplier in band_multipliers:
            key[:] = _mix_hash(key ^ np.minimum.reduceat(hashes * multiplier, offsets))

    bits = np.uint64(1) << (hashes & 63)
    word_index = hashes >> 63
    masks = [np.bitwise_xor.reduceat(bits * (word_index == i), offsets) for i in (0, 1)]
    return band_keys.view(np.int64).T, counts, np.array(masks).view(np.int64)


def _distinct_trigrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct trigram hashes, concatenated in order, and the count per text."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths)
    chars = np.frombuffer(("".join(texts) + "  ").encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    packed = chars[:-2] << 42 | chars[1:-1] << 21 | chars[2:]
    trigrams = pd.DataFrame(
        {
            "text": np.repeat(np.arange(len(texts)), lengths - 2),
            "gram": _mix_hash(np.delete(packed, np.concatenate([ends - 2, ends - 1]))),
        }
    ).drop_duplicates()
    return trigrams["gram"].to_numpy(), np.bincount(trigrams["text"])


def _mix_hash(values: np.ndarray) -> np.ndarray:
    # The published constants of the SplitMix64 generator.
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
