"""Batches of texts as flat arrays of bytes and of words, for vectorised work inside tasks."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

from tillworks.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets

WHITESPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# Longer spans are hashed faster one by one than eight bytes at a time.
_SHORT_SPAN = 32


def encode_utf8(column: pa.Array) -> list[bytes]:
    """Each text of an Arrow array as UTF-8. Null is the empty text."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


@dataclass(frozen=True)
class TextBuffer:
    """The UTF-8 bytes of some texts, each followed by a line break that is not part of it."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """From an Arrow array of strings or bytes."""
        texts = encode_utf8(column)
        lengths = np.fromiter(map(len, texts), np.int64)
        # The padding lets eight bytes be loaded from any position.
        return cls(b"\n".join([*texts, b" " * 8]), lengths_to_offsets(lengths + 1))

    @property
    def values(self) -> np.ndarray:
        """The bytes."""
        return np.frombuffer(self.raw, np.uint8)

    @property
    def counts(self) -> np.ndarray:
        """The number of bytes of each text."""
        return np.diff(self.offsets) - 1

    @property
    def eight_bytes(self) -> np.ndarray:
        """For each position, the eight bytes from there as a little-endian number."""
        return np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The bytes of some spans."""
        raw = self.raw
        return [
            raw[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span."""
        lengths, loads = ends - starts, self.eight_bytes
        first = loads[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = mix64(first + lengths.astype(np.uint64) * GOLDEN_GAMMA)
        rest = np.flatnonzero(lengths > 8)
        for at in range(8, _SHORT_SPAN, 8):
            left = lengths[rest] - at
            piece = loads[starts[rest] + at] & _LOW_BYTE_MASKS.take(left, mode="clip")
            hashes[rest] = mix64(hashes[rest] ^ piece)
            rest = rest[left > 8]
        long_spans = self.excerpts(starts[rest], ends[rest])
        hashes[rest] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, long_spans), np.uint64, len(rest)
        )
        return hashes

    def words(self, separators: bytes = WHITESPACE) -> "Words":
        """The maximal runs of other bytes than ``separators``, which include all white space."""
        table = bytes(byte not in separators for byte in range(256))
        inside = np.frombuffer(b"\0" + self.raw.translate(table), bool)
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """The words of some texts: their byte spans, and the number of each text's first word."""

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(column: pa.Array) -> "Words":
        """The words between ASCII white space."""
        return TextBuffer.of(column).words()

    @cached_property
    def values(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.texts.hashes(self.starts, self.ends)

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.offsets)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The bytes of some runs of words, with the white space between them."""
        return self.texts.excerpts(self.starts[starts], self.ends[ends - 1])
