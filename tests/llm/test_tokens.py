"""Tests for sequence packing and token counting against reference tokenizers."""

import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    read_table_rows,
    with_edge_case_rows,
)
from tests.support.results import records, values
from tests.support.tables import create_df
from tillworks.llm import encoders
from tillworks.llm.encoders import (
    SpanEncoder,
    WordCachingEncoder,
    text_encoder,
    vocabulary_path,
)
from tillworks.llm.packing import assemble_sequences, pack_documents, packed_pieces
from tillworks.llm.token_counts import count_tokens, fields, lines, tokens_per_line

WORD_BPE, BYTE_BPE, RANKS = map(
    vocabulary_path, ("word_bpe_49k.json", "byte_bpe_50k.json", "byte_bpe_50k.tiktoken")
)
ROWS = with_edge_case_rows(
    [
        generate_text(0, 40),
        generate_text(1, 20_000),
        "It's 42<|endoftext|>!\n\n\n  End.\n",
    ]
)


def reference_encode(path: str, texts: list[str | None]) -> list:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = path == BYTE_BPE
    return [tokenizer.encode(text or "", add_special_tokens=False) for text in texts]


@pytest.fixture(scope="module")
def both_encoders():
    encoder = text_encoder(Path(WORD_BPE).read_text())
    assert isinstance(encoder, WordCachingEncoder)
    return encoder, Tokenizer.from_file(WORD_BPE)


fragments = st.sampled_from(
    ["<|endoftext|>", "<|ENDOFTEXT|>", "'s", "'", " ", "́", "Éa", "!.", "Σ"]
)
tricky_texts = st.lists(fragments | st.text(max_size=4), max_size=12).map("".join)


@settings(deadline=None, max_examples=400)
@given(st.lists(tricky_texts, max_size=4))
def test_caching_encoder_matches_reference_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_cache_reset_when_full_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(encoders, "_CACHE_SLOTS", 8)
    monkeypatch.setattr(encoders, "_CACHE_IDS", 100)
    encoder = text_encoder(Path(WORD_BPE).read_text())
    texts = [generate_text(n, 30, 50) for n in range(9)]
    actual = [encoder.encode(pa.array([text]))[0].tolist() for text in texts]
    assert actual == [encoding.ids for encoding in reference_encode(WORD_BPE, texts)]


@pytest.mark.parametrize(
    ("session", "path"), [("spark", BYTE_BPE), ("cramped", WORD_BPE)], ids="bw"
)
def test_sequences_contain_each_full_document_exactly_once(request, session, path):
    docs_df = documents(request.getfixturevalue(session), ROWS).repartition(5)
    pieces_df = pack_documents(docs_df, path, sequence_length=100, end_id=70_000)
    sequences = records(
        assemble_sequences(pieces_df, 100, pad_id=70_001).orderBy("sequence_id")
    )
    assert [sequence["sequence_id"] for sequence in sequences] == list(
        range(len(sequences))
    )
    assert {sequence["n_tokens"] for sequence in sequences[:-1]} == {100}

    unpacked = []
    for sequence in sequences:
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        for offset, doc_id, start, length in map(dict.values, sequence["boundaries"]):
            unpacked += [(doc_id, [])] * (start == 0)
            assert (unpacked[-1][0], len(unpacked[-1][1])) == (doc_id, start)
            unpacked[-1][1].extend(ids[offset : offset + length])
    encode = Tokenizer.from_file(path).encode
    expected = [
        (n, [*encode(text or "", add_special_tokens=False).ids, 70_000])
        for n, text in ROWS
    ]
    assert sort_rows(unpacked) == sort_rows(expected)


@pytest.mark.parametrize(
    ("rows", "ids"), [(0, None), (3, [1, 1, 1, 9, 9, 9]), (4, [1, 1, 1, 1])]
)
def test_pads_short_sequence_unless_length_is_power_of_two(spark, rows, ids):
    pieces_df = pack_documents(
        documents(spark, [(1, None)] * rows), WORD_BPE, sequence_length=6
    )
    actual = values(assemble_sequences(pieces_df, 6, pad_id=9), "ids")
    assert actual == ([(np.array(ids, "<u4").tobytes(),)] if ids else [])


def test_packed_pieces_are_contiguous_with_correct_checksums(spark, small_dir):
    doc_ids, texts = zip(
        *read_table_rows(small_dir, "documents", "doc_id", "text"), strict=True
    )
    ids_by_doc = {
        doc_id: [*encoding.ids, 1]
        for doc_id, encoding in zip(
            doc_ids, reference_encode(WORD_BPE, texts), strict=True
        )
    }
    position = 0
    for piece in (
        packed_pieces(spark, small_dir).orderBy("sequence_id", "offset").collect()
    ):
        token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert (piece.sequence_id, piece.offset) == divmod(position, 2048)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start :][: piece.length].tobytes()
        )
        assert piece.doc_tokens == len(token_ids)
        position += piece.length
    assert position == sum(map(len, ids_by_doc.values()))


def test_assigns_tokens_to_lines_by_majority_overlap(cramped):
    expected = []
    for (doc_id, text), encoding in zip(
        ROWS, reference_encode(BYTE_BPE, [t for _, t in ROWS]), strict=True
    ):
        char_to_line = np.cumsum(
            [0, *(character == "\n" for character in (text or "")[:-1])]
        )
        token_lines = [
            np.bincount(char_to_line[start:end]).argmax()
            for start, end in encoding.offsets
        ]
        counts = np.bincount(np.array(token_lines, int), minlength=char_to_line[-1] + 1)
        expected += [
            (doc_id, line, count, len(token_lines)) for line, count in enumerate(counts)
        ]
    counts_df = count_tokens(documents(cramped, ROWS), lines(), RANKS)
    assert values(
        counts_df, "doc_id", "section", "n_tokens", "doc_tokens"
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("rule", "shares"),
    [
        ("first", (1, 0)),
        ("last", (0, 1)),
        ("majority", (0, 1)),
        ("proportional", (0.25, 0.75)),
    ],
)
def test_token_spanning_fields_follows_allocation_rule(spark, rule, shares):
    # The second token is " information", with three of its twelve characters in the first field.
    row = (1, "The in", None, "formation age")
    docs_df = create_df(spark, "doc_id bigint, a string, b string, c string", [row])
    counts_df = count_tokens(docs_df, fields("abc", separator=""), RANKS, rule)
    assert values(counts_df, "name", "start", "`end`", "n_tokens", "n_crossing") == [
        ("a", 0, 6, 1 + shares[0], 1),
        ("b", 6, 6, 0, 0),
        ("c", 6, 19, 1 + shares[1], 1),
    ]


def test_spans_fully_cover_very_long_whitespace_run():
    starts, ends = SpanEncoder(Path(RANKS).read_bytes()).spans("\n" * 1_200_000 + "x")
    assert (starts[0], ends[-1]) == (0, 1_200_001) and (starts[1:] == ends[:-1]).all()


def test_count_tokens_returns_no_rows_for_empty_input(spark):
    assert values(count_tokens(documents(spark, []), lines(), RANKS)) == []


def test_tokens_per_line_sum_to_document_totals(spark, small_dir):
    doc_ids, texts = zip(
        *read_table_rows(small_dir, "documents", "doc_id", "text"), strict=True
    )
    totals = defaultdict(int)
    for doc_id, token_count in values(
        tokens_per_line(spark, small_dir), "doc_id", "n_tokens"
    ):
        totals[doc_id] += token_count
    assert totals == dict(
        zip(doc_ids, map(len, reference_encode(BYTE_BPE, texts)), strict=True)
    )
