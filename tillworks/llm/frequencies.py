"""Compute the corpus-wide frequency of each document's hashes.

A corpus has about as many n-gram hashes as words, far too many to shuffle as individual rows.
Instead, documents are hash-partitioned into blocks, and hashes into the same number of buckets.
Each block sends each bucket one packed request row of distinct hashes and partial counts, and
receives the totals in the same order. This costs about five bytes per hash, and a hash that occurs
in every document costs only one entry per block.

With very many blocks, each block would have almost no data for any one bucket. The counts are then
summed by tree aggregation: each hop routes on one digit of the bucket id, which avoids tiny rows.

A hash is identified by its address: its bucket id plus a 32-bit fingerprint. About one hash in
several thousand therefore collides with another, so a frequency may be overestimated, but it is
never underestimated and is consistent across documents.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillworks.functions.sql import named
from tillworks.llm.arrays import mix64, lengths_to_offsets, run_start_mask
from tillworks.llm.tables import IDENTITY_EXPR
from tillworks.operators.sizes import shuffle_partitions
from tillworks.settings import Setting

# Target average text size per block. Each task holds one block in memory at a time.
BLOCK_BYTES = Setting("spark.tillworks.llm.blockBytes", 4 * 1024 * 1024)

# Maximum request rows per block. With the defaults, one hop handles 64 GB and two handle 1 PB.
FAN_OUT = Setting("spark.tillworks.llm.fanOut", 16_384)

_IDENTITY_ARROW_TYPE = pa.struct({"id": pa.int64(), "hash": pa.int64()})
_REQUEST_SCHEMA = "sender bigint, receiver bigint, addresses binary, counts binary"
_RESPONSE_SCHEMA = "sender bigint, receiver bigint, totals binary"
_COUNT_DTYPE = np.dtype("<u4")


def map_with_frequencies[Analysis](
    docs_df: DataFrame,
    analyze_fn: Callable[[pa.Array], tuple[Analysis, np.ndarray]],
    finalize_fn: Callable[[pa.Array, Analysis, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Deduplicate the documents and return the rows that ``finalize_fn`` produces for each block.

    ``analyze_fn`` maps a block's texts to an arbitrary analysis result and a flat array of hashes.
    ``finalize_fn`` receives the block's document identities, that result, and the corpus-wide
    frequency of each hash.
    """
    docs_df, text_bytes = _deduplicate_documents(docs_df)
    spark = docs_df.sparkSession
    min_blocks = max(text_bytes // BLOCK_BYTES.get(spark), shuffle_partitions(spark))
    hop = _Hop.first(min_blocks, FAN_OUT.get(spark))
    num_blocks = hop.stride * hop.fan_out

    def build_requests(block: pa.Table) -> pa.Table:
        _, hashes = analyze_fn(block["text"].combine_chunks())
        addresses, counts = np.unique(
            _hashes_to_addresses(hashes, num_blocks), return_counts=True
        )
        return hop.send(block["block"][0].as_py(), addresses, counts)

    def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        analysis, hashes = analyze_fn(block["text"].combine_chunks())
        _, inverse_indices = np.unique(
            _hashes_to_addresses(hashes, num_blocks), return_inverse=True
        )
        identities = block["doc"].combine_chunks().cast(_IDENTITY_ARROW_TYPE)
        return finalize_fn(
            identities, analysis, _extract_totals(responses)[inverse_indices]
        )

    # Both passes over the blocks reuse the same shuffle output.
    docs_by_block = docs_df.selectExpr(
        f"pmod(doc.hash, {num_blocks}) AS block", "doc", "text"
    ).groupBy("block")
    responses_df = _compute_responses(
        docs_by_block.applyInArrow(build_requests, _REQUEST_SCHEMA), hop
    )
    return docs_by_block.cogroup(responses_df.groupBy("sender")).applyInArrow(
        finalize_block, schema
    )


@dataclass(frozen=True)
class _Hop:
    """A shuffle that routes on the base-``fan_out`` bucket id digit with place value ``stride``."""

    stride: int
    fan_out: int

    @staticmethod
    def first(min_blocks: int, max_fan_out: int) -> "_Hop":
        num_hops = max(1, math.ceil(math.log(min_blocks, max_fan_out)))
        fan_out = math.ceil(min_blocks ** (1 / num_hops))
        return _Hop(fan_out ** (num_hops - 1), fan_out)

    @property
    def address_type(self) -> np.dtype:
        """The address dtype. The last hop's receiver is the bucket, so only the low 32 bits are sent."""
        return np.dtype("<u4" if self.stride == 1 else "<u8")

    def send(self, sender: int, addresses: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Pack sorted addresses and their counts into one request row per receiver."""
        digits = (addresses >> 32) // self.stride % self.fan_out
        run_starts = np.flatnonzero(run_start_mask(digits))
        offsets = np.append(run_starts, len(addresses))
        digit_deltas = (
            digits[run_starts].astype(np.int64) - sender // self.stride % self.fan_out
        )
        return pa.table(
            {
                "sender": np.full(len(run_starts), sender),
                "receiver": sender + digit_deltas * self.stride,
                "addresses": _pack_lists(addresses.astype(self.address_type), offsets),
                "counts": _pack_lists(_clip_counts(counts), offsets),
            }
        )

    def receive(self, requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct addresses, their summed counts, and each input's index into them."""
        addresses, _ = _unpack_lists(requests["addresses"], self.address_type)
        counts, _ = _unpack_lists(requests["counts"], _COUNT_DTYPE)
        unique_addresses, inverse_indices = np.unique(addresses, return_inverse=True)
        return unique_addresses, np.bincount(inverse_indices, counts), inverse_indices


def _compute_responses(requests_df: DataFrame, hop: _Hop) -> DataFrame:
    """Return one response per request row, with the corpus-wide totals for its addresses."""
    next_hop = _Hop(hop.stride // hop.fan_out, hop.fan_out)

    def compute_totals(requests: pa.Table) -> pa.Table:
        _, totals, inverse_indices = hop.receive(requests)
        return _build_response(requests, totals[inverse_indices])

    def forward_requests(requests: pa.Table) -> pa.Table:
        addresses, counts, _ = hop.receive(requests)
        return next_hop.send(requests["receiver"][0].as_py(), addresses, counts)

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        _, _, inverse_indices = hop.receive(requests)
        return _build_response(requests, _extract_totals(responses)[inverse_indices])

    requests_by_receiver = requests_df.groupBy("receiver")
    if hop.stride == 1:
        return requests_by_receiver.applyInArrow(compute_totals, _RESPONSE_SCHEMA)
    responses_df = _compute_responses(
        requests_by_receiver.applyInArrow(forward_requests, _REQUEST_SCHEMA), next_hop
    )
    return requests_by_receiver.cogroup(responses_df.groupBy("sender")).applyInArrow(
        relay_responses, _RESPONSE_SCHEMA
    )


def _deduplicate_documents(docs_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct documents and their total text size in bytes.

    Texts are shuffled only if the input contains duplicate rows.
    """
    docs_df = docs_df.selectExpr(IDENTITY_EXPR, "nvl(text, '') AS text")
    sizes_df = docs_df.groupBy("doc").agg(
        *named(rows="count(*)", bytes="max(octet_length(text))")
    )
    max_rows_per_doc, text_bytes = sizes_df.selectExpr(
        "nvl(max(rows), 0)", "nvl(sum(bytes), 0)"
    ).first()
    return docs_df.distinct() if max_rows_per_doc > 1 else docs_df, text_bytes


def _hashes_to_addresses(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to an address: bucket id in the high 32 bits, fingerprint in the low 32."""
    hashes = mix64(hashes)
    return (hashes >> 32) * num_buckets >> 32 << 32 | hashes & 0xFFFFFFFF


def _build_response(requests: pa.Table, totals: np.ndarray) -> pa.Table:
    _, offsets = _unpack_lists(requests["counts"], _COUNT_DTYPE)
    packed = _pack_lists(_clip_counts(totals), offsets)
    return requests.select(["sender", "receiver"]).append_column("totals", packed)


def _extract_totals(responses: pa.Table) -> np.ndarray:
    """Return the totals in the order in which their addresses were requested."""
    return _unpack_lists(responses.sort_by("receiver")["totals"], _COUNT_DTYPE)[0]


def _clip_counts(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, np.iinfo(_COUNT_DTYPE).max).astype(_COUNT_DTYPE)


def _pack_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list of values into a single binary value."""
    buffers = [
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def _unpack_lists(
    column: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    rows = column.to_pylist()
    return (
        np.frombuffer(b"".join(rows), dtype),
        lengths_to_offsets(list(map(len, rows))) // dtype.itemsize,
    )
