"""Brute-force reference implementations used to verify the operators."""

from collections.abc import Iterable, Sequence


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def trigram_set(text: str) -> set[str]:
    return {text[i : i + 3] for i in range(len(text) - 2)}


def jaccard(first: str, second: str) -> float:
    a, b = trigram_set(first), trigram_set(second)
    return len(a & b) / len(a | b)


def components(edges: Iterable[tuple[int, int]]) -> list[list[int]]:
    groups: list[set[int]] = []
    for edge in map(set, edges):
        merged = edge.union(*(group for group in groups if group & edge))
        groups = [*(group for group in groups if not group & edge), merged]
    return sorted(map(sorted, groups))


def greedy_pairs(
    left_events: Sequence[tuple], right_events: Sequence[tuple], max_gap: int
) -> list[tuple]:
    """Match ``(time, id)`` events one-to-one, closest first, as ``(left id, right id, gap)``."""
    candidates = [
        (abs(a - b), left, right, a - b)
        for a, left in left_events
        for b, right in right_events
    ]
    pairs = []
    for distance, left, right, gap in sorted(candidates):
        if distance <= max_gap and all(
            left != pair[0] and right != pair[1] for pair in pairs
        ):
            pairs.append((left, right, gap))
    return sorted(pairs)
