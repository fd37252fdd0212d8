"""Fact-to-dimension joins that handle dimensions of any size and skewed facts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.sql import comma_list, named
from tillworks.operators.hot_keys import HotKeys, find_hot_keys
from tillworks.operators.sizes import fits_broadcast

# Bloom filter size in 64-bit words. A million words stay selective for up to ten million keys.
_BLOOM_FILTER_WORDS = 2**20


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``facts`` to a dimension with few rows per key: inner, left, right, semi or anti.

    A dimension within the broadcast limit is broadcast to avoid shuffling the facts. Larger
    dimensions and right joins use a shuffle join. If the facts may be skewed, pass the columns that
    distinguish a key's rows as ``spread_by`` to salt the shuffle.
    """
    if how != "right" and fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(keys), how)
    if not spread_by or facts.isStreaming:
        return facts.join(dimension, list(keys), how)
    return salted_join(
        facts, dimension, find_hot_keys(facts, keys, spread_by), how, spread_by
    )


def prune_dimension(
    dimension: DataFrame, facts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large dimension to the keys of a small fact table, to avoid shuffling all of it.

    The dimension is returned unchanged if it is small or the facts exceed the broadcast limit.
    """
    if fits_broadcast(dimension) or not fits_broadcast(facts):
        return dimension
    return dimension.join(
        F.broadcast(facts.select(*keys).distinct()), list(keys), "semi"
    )


def semi_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Return the rows whose keys appear in ``lookup``, without shuffling all non-matching rows.

    If the keys exceed the broadcast limit, a fixed-size Bloom filter prefilters the rows before
    the shuffle, and only those that pass are joined.
    """
    lookup = lookup.select(*keys)
    return join_dimension(
        prefilter_for_join(rows, lookup, keys), lookup, keys, "semi", spread_by
    )


def prefilter_for_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a Bloom filter of the ``lookup`` keys, keeping all matches and a few false positives.

    If ``lookup`` fits the broadcast limit, the join needs no shuffle and ``rows`` is returned as is.
    """
    if fits_broadcast(lookup):
        return rows
    fingerprint = f"xxhash64({comma_list(keys)})"
    word_index = named(_word=f"({fingerprint} >> 32) & {_BLOOM_FILTER_WORDS - 1}")
    bitmask = " | ".join(
        f"shiftleft(1L, int({fingerprint} >> {shift} & 63))" for shift in (0, 6, 12, 18)
    )
    bloom_filter = F.broadcast(
        lookup.groupBy(*word_index).agg(*named(_bits=f"bit_or({bitmask})"))
    )
    candidates = rows.select("*", *word_index).join(bloom_filter, "_word")
    return candidates.where(f"(({bitmask}) & ~_bits) = 0").select(*rows.columns)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    hot: HotKeys,
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join with salting, splitting each hot key's facts across tasks in proportion to its size.

    Only the dimension rows of hot keys are replicated.
    """
    keys = list(hot.keys)
    if not hot:
        return facts.join(dimension, keys, how)
    if facts.select(keys).dtypes != dimension.select(keys).dtypes:
        raise TypeError(f"the join keys {keys} must have the same types on both sides")
    salt = f"pmod(hash({comma_list(spread_by)}), {hot.ways}) AS _salt"
    replicated = dimension.selectExpr(
        "*", f"explode(sequence(0, {hot.ways} - 1)) AS _salt"
    )
    joined = facts.selectExpr("*", salt, "true AS _is_fact").join(
        replicated, [*keys, "_salt"], how
    )
    # A hot key always has facts, so unmatched replicas of its dimension row can safely be dropped.
    return joined.where(f"_is_fact OR NOT {hot.is_hot}").drop("_salt", "_is_fact")
