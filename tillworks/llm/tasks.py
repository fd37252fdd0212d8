"""Helpers for running NumPy kernels on bounded-size batches inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.arrays import run_start_mask, slices_by_size

# Bytes of text per kernel call: enough to amortise NumPy call overhead while fitting in CPU cache.
SLICE_BYTES = 512 * 1024


def text_slices(texts: pa.Array) -> list[slice]:
    """Return row slices covering about ``SLICE_BYTES`` each, without splitting any text."""
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES)


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a kernel that maps Arrow arrays (text first) to a single array."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[row_slice] for column in columns]
            for row_slice in text_slices(columns[0])
        )
        return pa.concat_arrays([kernel(*chunk) for chunk in chunks])

    # Mark as nondeterministic so Catalyst does not re-evaluate it for every filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``key`` to about ``target_rows`` rows, never splitting a key."""
    pending = []
    for batch in batches:
        for start in range(0, batch.num_rows, target_rows):
            chunk = batch.slice(start, target_rows)
            last_key_start = np.flatnonzero(run_start_mask(chunk[key].to_numpy()))[-1]
            if last_key_start:
                yield pa.concat_batches([*pending, chunk[:last_key_start]])
                pending = []
            pending.append(chunk[last_key_start:])
    if pending:
        yield pa.concat_batches(pending)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Broadcast ``factory`` and return a getter that caches its result per Python worker."""
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["build"])()
        return cache["built"]

    return get_or_create
