"""Detect hot (skewed) keys that have too many rows for a single task.

A bounded number of rows is sampled, so each key appears in proportion to its row count. The sample
only affects how work is partitioned; results never depend on it.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tillworks.functions.sql import comma_list, named
from tillworks.operators.sizes import input_bytes, shuffle_partitions
from tillworks.settings import HOT_KEY_ROWS

SAMPLES_PER_PARTITION = 8
MAX_SAMPLE_ROWS = 32_768

# Target sample size for a key right at the hot-key threshold, to estimate its row count reliably.
_EVIDENCE_ROWS = 32

# Low estimate of stored row size. Sampling is skipped for inputs too small to hold one hot key.
_BYTES_PER_ROW = 20


@dataclass(frozen=True)
class HotKeys:
    """The hot values of ``keys``, each stored as a 64-bit fingerprint with its sampled rows."""

    keys: tuple[str, ...]
    draws: Mapping[int, Sequence[tuple]]

    def __bool__(self) -> bool:
        return bool(self.draws)

    @property
    def fingerprint(self) -> str:
        """SQL expression for the fingerprint of a row's key."""
        return f"xxhash64({comma_list(self.keys)})"

    @property
    def is_hot(self) -> str:
        """SQL predicate that is true for rows with a hot key."""
        return self._is_among(self.draws) if self else "false"

    @property
    def ways(self) -> str:
        """SQL expression for the number of tasks (salt buckets) to split a row's key across.

        Sample counts are rounded up to a power of two, so a few set lookups cover any number of keys.
        """
        tiers = defaultdict(list)
        for fingerprint, rows in self.draws.items():
            tiers[2 ** (len(rows) - 1).bit_length()].append(fingerprint)
        branches = " ".join(
            f"WHEN {self._is_among(tiers[num_buckets])} THEN {num_buckets}"
            for num_buckets in tiers
        )
        return f"CASE WHEN NOT {self.is_hot} THEN 1 {branches} ELSE 1 END"

    def split_by_presence(self, other: DataFrame) -> tuple["HotKeys", "HotKeys"]:
        """Split the hot keys into those present in ``other`` and those absent from it."""
        if not self:
            return self, self
        shared = other.where(self.is_hot).selectExpr(self.fingerprint).distinct()
        found = {fingerprint for (fingerprint,) in shared.collect()}
        present = {key: rows for key, rows in self.draws.items() if key in found}
        absent = {key: rows for key, rows in self.draws.items() if key not in found}
        return replace(self, draws=present), replace(self, draws=absent)

    def _is_among(self, fingerprints: Iterable[int]) -> str:
        return f"{self.fingerprint} IN ({comma_list(f'{value}L' for value in fingerprints)})"


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], row_id: Sequence[str], keep: Sequence[str] = ()
) -> HotKeys:
    """Find hot keys by sampling, retaining the ``keep`` columns of each key's sampled rows.

    ``row_id`` lists the columns that identify a row. Rows are sampled by its hash, so the sample is
    deterministic, and if it is a raw column only the sampled lines are parsed.
    """
    hot_threshold = HOT_KEY_ROWS.get(df.sparkSession)
    if input_bytes(df) < hot_threshold * _BYTES_PER_ROW:
        return HotKeys(tuple(keys), {})
    num_buckets = min(
        SAMPLES_PER_PARTITION * shuffle_partitions(df.sparkSession), MAX_SAMPLE_ROWS
    )
    stride = max(1, hot_threshold // _EVIDENCE_ROWS)

    row_hash = f"xxhash64({comma_list(row_id)})"
    sample_struct = (
        f"struct({comma_list([HotKeys(tuple(keys), {}).fingerprint, *keep])})"
    )
    bucket_samples = (
        df.where(f"{row_hash} <= {2**64 // stride - 2**63 - 1}L")
        .groupBy(*named(lot=f"pmod({row_hash}, {num_buckets})"))
        .agg(*named(entrants="count(*)", drawn=f"min_by({sample_struct}, {row_hash})"))
    )

    samples_by_key = defaultdict(list)
    estimated_rows = Counter()
    for _, bucket_size, (fingerprint, *values) in bucket_samples.collect():
        samples_by_key[fingerprint].append(tuple(values))
        estimated_rows[fingerprint] += bucket_size * stride
    hot_samples = {
        fingerprint: samples
        for fingerprint, samples in samples_by_key.items()
        if len(samples) > 1 and estimated_rows[fingerprint] >= hot_threshold
    }
    return HotKeys(tuple(keys), hot_samples)
