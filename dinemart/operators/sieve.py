"""Bloom filtering to exclude non-matching rows from a join's shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOOM_FILTER_WORDS = 2**20


class BloomSplit(NamedTuple):
    """Rows that pass the Bloom filter (``may_match``) and rows that definitely have no match (``others``)."""

    may_match: DataFrame
    others: DataFrame


def split_by_bloom_filter(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    word_count: int = BLOOM_FILTER_WORDS,
) -> BloomSplit:
    """Split ``df``, without shuffling it, by whether each row's key may occur in ``lookup``.

    The lookup keys form a Bloom filter of at most ``word_count`` 64-bit words, so it can be broadcast regardless of
    the number of keys. There are no false negatives, but false positives become common from about ten keys per word,
    so an exact join must follow.
    """
    # Project the hash as a column so it is computed once per row rather than once per use.
    hash_expr = F.xxhash64(*key).alias("_lot")
    key_hash = F.col("_lot")
    if df.select(*key).dtypes != lookup.select(*key).dtypes:
        raise TypeError(
            f"equal values of different types would have different hashes: {', '.join(key)}"
        )
    word_index = F.pmod(key_hash, F.lit(word_count)).alias("_word")
    positions = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = (
        lookup.select(hash_expr).groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    )
    joined = (
        df.select("*", hash_expr)
        .select("*", word_index)
        .join(F.broadcast(bloom_filter), "_word", "left")
    )
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return BloomSplit(
        joined.filter(may_match)[df.columns], joined.filter(~may_match)[df.columns]
    )
