"""Shingling, prefix-filter signatures for candidate generation, and exact Jaccard verification.

Signatures follow Wang, Xiao, Qin, Wang, Zhang and Ishikawa, "Local similarity search for
unstructured text" (2016). A set's shingles are sorted by ascending frequency and grouped into
frequency classes. A rare shingle is a signature by itself; more frequent classes use combinations
of two or three shingles, which are far more selective. A class with n shingles in the prefix and
combinations of size k yields a shared signature unless the other set is missing n - k + 1 of them.
The prefix is therefore extended until the sum of those counts exceeds the number of shingles that
a similar set can be missing.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import replace
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from tillworks.llm.arrays import (
    flatten_lists,
    list_sums,
    mix64,
    lengths_to_offsets,
    list_parent_indices,
    expand_ranges,
    run_start_mask,
    window_hashes,
)
from tillworks.llm.texts import TextBuffer

# Maximum document frequency for shingles indexed individually and in pairs, respectively.
# More frequent shingles are indexed in triples.
CLASS_LIMITS = (32, 1024)


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles, as flat values and offsets.

    ASCII letters are lowercased. A text with fewer than ``width`` words forms a single shingle.
    """
    texts = TextBuffer.of(column)
    words = replace(texts, raw=texts.raw.lower()).words()
    counts, starts = words.counts, words.offsets[:-1]
    ngram_hashes = window_hashes(
        np.append(words.values, np.zeros(width - 1, np.uint64)), width
    )
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        padded = np.pad(
            words.values[starts[row] :][: counts[row]], (0, width - counts[row])
        )
        ngram_hashes[starts[row]] = window_hashes(padded, width)[0]

    sizes = np.maximum(counts - width + 1, counts > 0)
    shingles = mix64(ngram_hashes[expand_ranges(starts, sizes)])
    offsets = lengths_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_distinct = run_start_mask(shingles)
    is_distinct[offsets[:-1][sizes > 0]] = True
    return shingles[is_distinct], lengths_to_offsets(list_sums(is_distinct, offsets))


def max_missing_shingles(
    sizes: np.ndarray | int, threshold: Fraction
) -> np.ndarray | int:
    """Return how many of a set's shingles another set can lack and still meet ``threshold``."""
    return (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )


def signatures(
    shingles: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> list[int]:
    """Return the signatures of a sorted shingle set. Any two similar sets share at least one."""
    order = np.argsort(frequencies, kind="stable")
    min_match_size = math.ceil(threshold * len(shingles))
    # Two sets match at the smaller set's size level, where both partition their classes identically.
    levels = range(min_match_size.bit_length(), len(shingles).bit_length() + 1)
    return [
        (level + sum(combination)) % 2**63
        for level in levels
        for combination in _prefix_combinations(
            shingles[order], frequencies[order], level, threshold
        )
    ]


def find_similar_pairs(
    tile: pa.Table, threshold: Fraction, skip_connected: bool
) -> pa.Table:
    """Return edges for the pairs in a tile that share a signature and meet the Jaccard threshold.

    Each ``host`` row probes an index of the ``guest`` rows. An indexed row marked ``at_home`` is
    only compared with probes that have a lower node id, so each pair is checked once. With
    ``skip_connected``, pairs already in the same connected component of the tile are not compared.
    """
    nodes = tile["node"].to_numpy()
    sizes = tile["size"].to_numpy()
    is_probe, is_indexed, is_self_join = (
        tile[role].to_numpy() for role in ("host", "guest", "at_home")
    )
    shingles, offsets = flatten_lists(tile["shingles"].combine_chunks())
    shingles, vocabulary = pd.factorize(shingles.to_numpy())
    shared_counts = np.diff(offsets)
    numerator, denominator = threshold.as_integer_ratio()

    components, in_probe, edges = (
        np.arange(len(nodes)),
        np.zeros(len(vocabulary), bool),
        [],
    )
    for probe, is_candidate in _iter_candidates(
        tile["signatures"].combine_chunks(), is_probe, is_indexed
    ):
        min_overlap = -(
            -numerator * (sizes + sizes[probe]) // (numerator + denominator)
        )
        is_candidate &= (~is_self_join | (nodes > nodes[probe])) & (
            components != components[probe]
        )
        candidates = np.flatnonzero(
            is_candidate
            & (np.minimum(shared_counts, shared_counts[probe]) >= min_overlap)
        )

        probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_shingles] = True
        hits = in_probe[
            shingles[expand_ranges(offsets[candidates], shared_counts[candidates])]
        ]
        in_probe[probe_shingles] = False
        overlaps = list_sums(hits, lengths_to_offsets(shared_counts[candidates]))

        matches = np.flatnonzero(overlaps >= min_overlap[candidates])
        if skip_connected and len(matches):
            matched_components, first_indices = np.unique(
                components[candidates[matches]], return_index=True
            )
            components[np.isin(components, matched_components)] = components[probe]
            matches = matches[first_indices]
        for candidate, overlap in zip(
            candidates[matches], overlaps[matches], strict=True
        ):
            edges.append(
                (
                    nodes[probe],
                    nodes[candidate],
                    overlap / (sizes[probe] + sizes[candidate] - overlap),
                )
            )

    edges = np.array(edges, [("source", "i8"), ("target", "i8"), ("similarity", "f8")])
    return pa.table({name: edges[name].copy() for name in edges.dtype.names})


def _prefix_combinations(
    shingles: np.ndarray, frequencies: np.ndarray, level: int, threshold: Fraction
) -> Iterator[tuple[int, ...]]:
    # Hash each class into buckets of a few prefix shingles to keep the number of combinations linear
    # in the prefix length. Each bucket can leave three shingles uncounted, so tiny sets use none.
    min_size = 2 ** (level - 1)
    missing_at_min_size = max_missing_shingles(min_size, threshold)
    n_buckets = min(
        missing_at_min_size // 3 + 1, (min_size - missing_at_min_size - 1) // 3
    )
    extra_shingle_counts = np.searchsorted(
        CLASS_LIMITS if n_buckets else (), frequencies
    )

    # Shingles unique to this set always count as missing and produce no signature.
    n_unique = np.searchsorted(frequencies, 1, "right")
    remaining_coverage = (
        max_missing_shingles(len(shingles), threshold) + 1 - int(n_unique)
    )
    prefix = defaultdict(list)
    for shingle, n_extra in zip(
        shingles[n_unique:].tolist(),
        extra_shingle_counts[n_unique:].tolist(),
        strict=True,
    ):
        if remaining_coverage <= 0:
            return
        bucket = prefix[n_extra, shingle % (n_buckets or 1)]
        for combination in combinations(bucket, n_extra):
            yield shingle, *combination
        remaining_coverage -= len(bucket) >= n_extra
        bucket.append(shingle)


def _iter_candidates(
    signature_lists: pa.ListArray, is_probe: np.ndarray, is_indexed: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe row's position and a mask of the indexed rows sharing a signature with it."""
    values, offsets = flatten_lists(signature_lists)
    values, parent_rows = values.to_numpy(), list_parent_indices(offsets)
    index = np.flatnonzero(is_indexed[parent_rows])
    index = index[np.argsort(values[index])]
    lows, highs = (
        np.searchsorted(values[index], values, side) for side in ("left", "right")
    )
    indexed_rows = parent_rows[index]
    for probe in np.flatnonzero(is_probe):
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        is_candidate = np.zeros(len(is_indexed), bool)
        is_candidate[
            indexed_rows[
                expand_ranges(lows[probe_slice], highs[probe_slice] - lows[probe_slice])
            ]
        ] = True
        yield probe, is_candidate
