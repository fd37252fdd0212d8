"""Text statistics used by the quality rules and the quality classifier.

Words are split on ASCII whitespace and lines on U+000A. Lines with no words are not counted.
"""

import string
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column

from tillworks.llm.arrays import (
    GOLDEN_GAMMA,
    list_sums,
    list_parent_indices,
    make_struct_array,
    window_hashes,
)
from tillworks.llm.tasks import make_text_udf
from tillworks.llm.texts import TextBuffer, Words

MEASUREMENTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines that equal an earlier line",
    "n_repeat_words": "words in a 3-word window that the text has more than once",
    "n_distinct_words": "different words",
    "n_short_words": "words of up to three bytes, which in prose are the function words",
    "n_blocked_words": "words of the block list, in any ASCII case and before one closing mark",
    "n_capitals": "letters from A to Z",
    "n_digits": "digits from 0 to 9",
    "n_stops": "full stops and commas",
    "n_other_marks": "other ASCII punctuation",
    "n_lines": "lines",
    "dup_line_words": "words in the lines that equal an earlier line",
    "n_bullet_lines": "lines whose first word is a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}

# Default blocklist of common English insults.
DEFAULT_BLOCKLIST = (
    "asshole bastard bitch clown cretin disgusting dumbass fool idiot idiots imbecile jerk loser"
    " losers moron morons pathetic scum scumbag stupid trash worthless"
).split()

_SYMBOLS = "#*$%&|<>"
_CHARACTER_CLASSES = {
    "n_symbols": _SYMBOLS.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".,",
    "n_other_marks": string.punctuation.encode().translate(
        None, f"{_SYMBOLS}.,".encode()
    ),
    "continuation_bytes": bytes(range(0x80, 0xC0)),
}
_CHARACTER_CLASS_MASKS = {
    name: bytes(byte in members for byte in range(256))
    for name, members in _CHARACTER_CLASSES.items()
}
_BULLETS = ("-", "*", "•", "·", "–", "▪")
_ELLIPSES = [int.from_bytes(ellipsis.encode(), "little") for ellipsis in ("...", "…")]
_IS_CLOSING_MARK = np.isin(np.arange(256), list(b".,:;!?"))
_PHRASE_WORDS = 3


def measure_text(
    text: Column | str, blocked_words: Sequence[str] = DEFAULT_BLOCKLIST
) -> Column:
    """Compute all ``MEASUREMENTS`` over the full text as a struct. Null text yields all zeros."""
    fields = ", ".join(f"{name} bigint" for name in MEASUREMENTS)
    blocked_hashes = _hash_words([word.lower() for word in blocked_words])
    return make_text_udf(
        partial(_measure_batch, blocked=blocked_hashes), f"struct<{fields}>"
    )(text)


def _measure_batch(column: pa.Array, blocked: np.ndarray) -> pa.StructArray:
    texts = TextBuffer.of(column)
    words = texts.words()
    counts = {
        name: list_sums(
            np.frombuffer(texts.raw.translate(table), np.uint8), texts.offsets, np.int32
        )
        for name, table in _CHARACTER_CLASS_MASKS.items()
    }
    counts |= _word_counts(words, blocked) | _line_counts(words)
    counts["word_chars"] = counts["word_bytes"] - counts["continuation_bytes"]
    return make_struct_array(
        **{name: counts[name].astype(np.int64) for name in MEASUREMENTS}
    )


def _word_counts(words: Words, blocked: np.ndarray) -> dict[str, np.ndarray]:
    text_indices = list_parent_indices(words.offsets)
    lengths = words.ends - words.starts
    ngram_hashes = window_hashes(words.values, _PHRASE_WORDS)
    starts = np.flatnonzero(
        text_indices[: len(ngram_hashes)] == text_indices[_PHRASE_WORDS - 1 :]
    )
    starts = starts[
        _per_text_keys(ngram_hashes[starts], text_indices[starts]).duplicated(
            keep=False
        )
    ]
    in_repeated_ngram = np.zeros(len(text_indices), bool)
    for offset in range(_PHRASE_WORDS):
        in_repeated_ngram[starts + offset] = True

    trimmed_ends = words.ends - _IS_CLOSING_MARK[words.texts.values[words.ends - 1]]
    normalized_hashes = replace(words.texts, raw=words.texts.raw.lower()).hashes(
        words.starts, trimmed_ends
    )
    per_word = {
        "word_bytes": lengths,
        "n_repeat_words": in_repeated_ngram,
        "n_distinct_words": ~_per_text_keys(words.values, text_indices).duplicated(),
        "n_short_words": lengths <= 3,
        "n_blocked_words": pd.Index(normalized_hashes).isin(blocked),
    }
    sums = {name: list_sums(values, words.offsets) for name, values in per_word.items()}
    return sums | {"n_words": words.counts}


def _line_counts(words: Words) -> dict[str, np.ndarray]:
    texts = words.texts
    boundaries = np.append(0, np.flatnonzero(texts.values == ord("\n")) + 1)
    word_offsets = np.searchsorted(words.starts, boundaries)
    lines = np.flatnonzero(np.diff(word_offsets))
    line_starts = boundaries[lines]
    word_start = word_offsets[lines]
    word_end = word_offsets[lines + 1]
    offsets = np.searchsorted(line_starts, texts.offsets)

    line_hashes = texts.hashes(line_starts, boundaries[lines + 1] - 1)
    is_duplicate = _per_text_keys(
        line_hashes, list_parent_indices(offsets)
    ).duplicated()
    last_bytes = (
        texts.eight_bytes[np.maximum(words.ends[word_end - 1] - 3, 0)] & 0xFFFFFF
    )
    per_line = {
        "n_dup_lines": is_duplicate,
        "dup_line_words": is_duplicate * (word_end - word_start),
        "n_bullet_lines": np.isin(words.values[word_start], _hash_words(_BULLETS)),
        "n_ellipsis_lines": np.isin(last_bytes, _ELLIPSES),
    }
    sums = {name: list_sums(values, offsets) for name, values in per_line.items()}
    return sums | {"n_lines": np.diff(offsets)}


def _per_text_keys(hashes: np.ndarray, text_indices: np.ndarray) -> pd.Index:
    """Combine each hash with its text index into a key for finding duplicates within a text."""
    return pd.Index(hashes + text_indices.astype(np.uint64) * GOLDEN_GAMMA)


def _hash_words(words: Sequence[str]) -> np.ndarray:
    return Words.of(pa.array(words, pa.string())).values
