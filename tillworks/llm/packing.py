"""Pack documents into fixed-length training sequences by concatenating and chunking.

The first pass tokenizes and assigns token offsets within each partition. Its output is materialized
so the offsets stay valid if later stages are recomputed. Prefix sums over the partition totals
convert them to global offsets, and the second pass splits the token stream into fixed windows.
Tokens are only shuffled if the sequences are assembled.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.sql import named
from tillworks.llm.arrays import lengths_to_offsets
from tillworks.llm.encoders import text_encoder, vocabulary_path
from tillworks.llm.tables import read_corpus, store
from tillworks.llm.tasks import cache_per_worker, text_slices
from tillworks.operators.joins import join_dimension

ID_BYTES = 4

_TOKENIZED_SCHEMA = "doc_id bigint, local_offset bigint, doc_tokens bigint, ids binary"


def pack_documents(
    docs: DataFrame, tokenizer_path: str, sequence_length: int = 2048, end_id: int = 1
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into fixed-length sequences.

    Returns one row per document piece: ``doc_id``, ``start`` (token offset within the document),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (within that sequence) and ``ids``
    (little-endian uint32). Only the last sequence can be shorter than ``sequence_length``.

    Rows are packed in the order Spark reads them; sort first to control the order. All rows are
    packed, including duplicates and rows with a null id. Null or empty text yields only ``end_id``,
    and long documents span as many sequences as needed.
    """
    if sequence_length < 1:
        raise ValueError("a sequence has at least one token")
    tokenized = store(_tokenize(docs, tokenizer_path, end_id))
    partition_totals = tokenized.groupBy("part").agg(*named(tokens="sum(doc_tokens)"))
    # One row per input partition.
    base_offsets = store(
        partition_totals.selectExpr(
            "part", "sum(tokens) OVER (ORDER BY part) - tokens AS base"
        )
    )

    with_offsets = join_dimension(tokenized, base_offsets, ["part"]).selectExpr(
        "*", "base + local_offset AS at"
    )
    sequence_ids_expr = f"sequence(at DIV {sequence_length}, (at + doc_tokens - 1) DIV {sequence_length})"
    window_start_expr = f"sequence_id * {sequence_length} - at"
    return with_offsets.selectExpr(
        "*", f"explode({sequence_ids_expr}) AS sequence_id"
    ).selectExpr(
        "doc_id",
        f"greatest({window_start_expr}, 0) AS start",
        f"least({window_start_expr} + {sequence_length}, doc_tokens) - start AS length",
        "doc_tokens",
        "sequence_id",
        f"(at + start) % {sequence_length} AS offset",
        f"substring(ids, int(start * {ID_BYTES} + 1), int(length * {ID_BYTES})) AS ids",
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``boundaries`` and padded ``ids``.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """
    sorted_pieces_expr = (
        "array_sort(collect_list(struct(offset, doc_id, start, length, ids)))"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        *named(n_tokens="sum(length)", pieces=sorted_pieces_expr)
    )
    boundary_fields = ", ".join(
        f"p.{name} AS {name}" for name in ("offset", "doc_id", "start", "length")
    )
    concat_ids_expr = "aggregate(pieces, X'', (ids, p) -> concat(ids, p.ids))"
    pad_hex = pad_id.to_bytes(ID_BYTES, "little").hex()
    padded_length_expr = (
        f"if(bit_count(n_tokens) = 1, n_tokens, {sequence_length}) * {ID_BYTES}"
    )
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        f"transform(pieces, p -> struct({boundary_fields})) AS boundaries",
        f"rpad({concat_ids_expr}, int({padded_length_expr}), X'{pad_hex}') AS ids",
    )


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents with the word BPE vocabulary and add an ``ids_crc32`` checksum per piece."""
    pieces = pack_documents(docs, vocabulary_path("word_bpe_49k.json"))
    position_cols = ("doc_tokens", "sequence_id", "offset")
    return pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", *position_cols, "ids"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token sequences."""
    return pack_with_checksums(read_corpus(spark, data_dir)).drop("ids")


def _tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        docs.sparkSession, partial(text_encoder, tokenizer_json)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_offset = 0
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            ids, token_counts = get_encoder().encode(rows["text"])
            ids = np.insert(ids, np.cumsum(token_counts), end_id).astype(
                "<u4", copy=False
            )
            offsets = lengths_to_offsets(token_counts + 1)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "local_offset": local_offset + offsets[:-1],
                    "doc_tokens": token_counts + 1,
                    "ids": pa.array(
                        map(bytes, np.split(ids, offsets[1:])[:-1]), pa.binary()
                    ),
                }
            )
            local_offset += offsets[-1]

    tokenized = docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        tokenize_batches, _TOKENIZED_SCHEMA
    )
    return tokenized.selectExpr("spark_partition_id() AS part", "*")
