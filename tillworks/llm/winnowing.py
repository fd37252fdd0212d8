"""Winnowing: select one anchor n-gram for each sliding window of a text.

A window's anchor is its n-gram with the lowest hash (Schleimer, Wilkerson and Aiken, "Winnowing",
2003). Selection depends only on the window's content, so identical windows have the same anchor at
the same offset, and adjacent windows usually share an anchor.
"""

from dataclasses import dataclass
from math import isqrt
from typing import NamedTuple

import numpy as np

from tillworks.llm.arrays import run_start_mask, window_hashes, window_minima
from tillworks.llm.texts import TextBuffer, Words

# Number of windows processed per chunk, small enough to fit in the CPU cache.
_CHUNK_SIZE = 16_384


class Seeds(NamedTuple):
    """Anchor occurrences in text order, each with the run of windows that selected it."""

    anchor: np.ndarray
    position: np.ndarray
    first_window: np.ndarray
    windows: np.ndarray
    text: np.ndarray

    def where(self, mask: np.ndarray) -> "Seeds":
        """Return the seeds selected by ``mask``."""
        return Seeds(*(column[mask] for column in self))


@dataclass(frozen=True)
class Winnowing:
    """Winnowing over windows of ``window`` tokens, with anchor n-grams of ``gram`` tokens."""

    window: int
    gram: int

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.window:
            raise ValueError(
                "an anchor needs at least one token, and at most a window's"
            )

    @property
    def choices(self) -> int:
        """The number of n-grams per window, and also the maximum number of windows per seed."""
        return self.window - self.gram + 1

    def refined(self) -> "Winnowing":
        """Return a copy with the same window size and longer, more selective anchors."""
        return Winnowing(self.window, self.window - isqrt(self.choices) + 1)

    def seeds(self, tokens: TextBuffer | Words) -> Seeds:
        """Return the seeds of all windows that do not cross a text boundary."""
        starts = tokens.offsets[:-1]
        stops = starts + np.maximum(tokens.counts - self.window + 1, 0)
        values = tokens.values[: tokens.offsets[-1]]
        num_windows = max(len(values) - self.window + 1, 0)
        boundaries = np.zeros(len(values) + 1, bool)
        boundaries[starts] = boundaries[stops] = True

        chunk_runs = [
            self._runs(values, boundaries, offset)
            for offset in range(0, num_windows + 1, _CHUNK_SIZE)
        ]
        anchor, position, first_window = map(
            np.concatenate, zip(*chunk_runs, strict=True)
        )
        is_start = run_start_mask(position) | boundaries[first_window]
        anchor = anchor[is_start]
        position = position[is_start]
        first_window = first_window[is_start]
        text_index = np.searchsorted(starts, first_window, "right") - 1
        seeds = Seeds(
            anchor,
            position,
            first_window,
            np.diff(first_window, append=num_windows),
            text_index,
        )
        return seeds.where(first_window < stops[text_index])

    def _runs(
        self, values: np.ndarray, boundaries: np.ndarray, offset: int
    ) -> tuple[np.ndarray, ...]:
        """Return the anchor hash, anchor position and first window of each run in one chunk."""
        chunk = values[offset : offset + _CHUNK_SIZE + self.window - 1].astype(
            np.uint64, copy=False
        )
        ngram_hashes = window_hashes(chunk, self.gram)
        # Pack the position into the low bits so the minimum carries its index; ties go leftmost.
        packed = ngram_hashes & 0xFFFFFFFF00000000 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        minima = window_minima(packed, self.choices)
        run_starts = np.flatnonzero(
            run_start_mask(minima) | boundaries[offset : offset + len(minima)]
        )
        positions = (minima[run_starts] & 0xFFFFFFFF).astype(np.int64)
        return ngram_hashes[positions], positions + offset, run_starts + offset
