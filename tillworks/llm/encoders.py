"""Batch text encoding with pretrained tokenizers."""

import base64
import json
import os
import re
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tillworks.llm.arrays import list_sums, lengths_to_offsets, expand_ranges
from tillworks.llm.texts import Words

# Published BPE pre-tokenization patterns. WORD_PATTERN drops whitespace; BYTE_PATTERN keeps it.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BYTE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Normalizer and pre-tokenizer configs for which a word's token ids are independent of context.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f'([{_LATIN_LETTERS}]+)([-.,:;!?)"#$%&*]*)')

_CACHE_SLOTS = 2**22
_CACHE_IDS = 2**23
_CACHE_ENTRY = np.dtype(
    [("word", np.uint64), ("start", np.uint32), ("count", np.uint32)]
)

# The pre-tokenization regex engine fails on roughly a million consecutive whitespace characters.
_WHITESPACE_RUN = re.compile(r"(\s{65536})|\s+")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder, name))


class TextEncoder:
    """Encoder for any Hugging Face ``tokenizers`` tokenizer, loaded from its JSON string."""

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism by default: Spark allocates the other cores to other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and the token count of each text."""
        return _flatten_ids([self._ids(text or "") for text in texts.to_pylist()])

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class WordCachingEncoder(TextEncoder):
    """A much faster equivalent of ``TextEncoder`` for tokenizers that encode words independently.

    Token ids are stored per word in a fixed-size cache, and only cache misses are tokenized.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._model = self._tokenizer.model
        normalized = map(self._tokenizer.normalizer.normalize_str, _LATIN_LETTERS)
        pre_tokens = map(self._tokenizer.pre_tokenizer.pre_tokenize_str, normalized)
        self._spelling = {
            ord(letter): pre_token
            for letter, [(pre_token, _)] in zip(_LATIN_LETTERS, pre_tokens, strict=True)
        }
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._used >= _CACHE_IDS:
            self._forget()
        words = Words.of(texts)
        entries = self._entries.take(words.values.view(np.int64) & _CACHE_SLOTS - 1)
        cache_misses = np.flatnonzero(entries["word"] != words.values)
        hashes, first_indices, inverse_indices = np.unique(
            words.values[cache_misses], return_index=True, return_inverse=True
        )
        new_words = words.excerpts(
            cache_misses[first_indices], cache_misses[first_indices] + 1
        )
        entries[cache_misses] = self._learn(hashes, new_words)[inverse_indices]
        counts = entries["count"].astype(np.int64)
        return self._pool[expand_ranges(entries["start"], counts)], list_sums(
            counts, words.offsets
        )

    def _forget(self) -> None:
        self._entries = np.zeros(_CACHE_SLOTS, _CACHE_ENTRY)
        self._pool, self._used = np.empty(_CACHE_IDS, np.uint32), 0

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> np.ndarray:
        ids, counts = _flatten_ids(
            [self._word_ids(word.decode(errors="replace")) for word in words]
        )
        offsets = self._used + lengths_to_offsets(counts)
        if offsets[-1] > len(self._pool):
            self._pool = np.resize(self._pool, offsets[-1])
        self._pool[self._used : offsets[-1]], self._used = ids, offsets[-1]
        entries = np.rec.fromarrays([hashes, offsets[:-1], counts], _CACHE_ENTRY)
        self._entries[hashes & _CACHE_SLOTS - 1] = entries
        return entries

    def _word_ids(self, word: str) -> list[int]:
        # Fast path: plain words skip normalization and pre-tokenization, which dominate the runtime.
        if plain_match := _PLAIN_WORD.fullmatch(word):
            letters, punctuation = plain_match.groups()
            tokens = self._model.tokenize(letters.translate(self._spelling))
            return [
                token.id
                for token in (
                    tokens + self._model.tokenize(punctuation)
                    if punctuation
                    else tokens
                )
            ]
        return self._ids(word)


def text_encoder(definition: str) -> TextEncoder:
    """Return the fastest encoder that produces exact token ids for a tokenizer's JSON definition."""
    config = json.loads(definition)
    supports_word_cache = (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORDWISE_SPLITTERS
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    )
    return (WordCachingEncoder if supports_word_cache else TextEncoder)(definition)


class SpanEncoder:
    """Byte-level BPE encoder, loaded from the contents of a ``tiktoken`` rank file."""

    def __init__(self, rank_file: bytes, pattern: str = BYTE_PATTERN) -> None:
        lines = map(bytes.split, rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._lengths[list(ranks.values())] = list(map(len, ranks))

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and exclusive end offset in code points.

        A token that covers only part of a code point is treated as covering all of it.
        """
        byte_offsets = lengths_to_offsets(self._lengths[self._ids(text)])
        if text.isascii():
            return byte_offsets[:-1], byte_offsets[1:]
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return (
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
        )

    def _ids(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            split_points = [
                match.end() for match in _WHITESPACE_RUN.finditer(text) if match[1]
            ]
            chunks = map(slice, [0, *split_points], [*split_points, None])
            return _flatten_ids(
                [self._encoding.encode_ordinary(text[chunk]) for chunk in chunks]
            )[0]


def _flatten_ids(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, id_lists), np.int64)
    return np.fromiter(chain.from_iterable(id_lists), np.uint32), counts
