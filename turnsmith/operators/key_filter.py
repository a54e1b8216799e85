"""A split block Bloom filter, stored as a small table, for pre-filtering rows by a large key set without a shuffle.

Each key hashes to a block of eight 64-bit words and sets one bit in each (Putze, Sanders and Singler, "Cache-, Hash-
and Space-Efficient Bloom Filters", 2007). Each block is a row, so the filter is built with an aggregation and probed
with a broadcast join, without Python UDFs.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnsmith.operators.columns import unused_name

MAX_BLOCKS = 500_000
"""Caps the broadcast bit array at 32 MB, regardless of the number of keys."""

_WORDS_PER_BLOCK = 8

# The false positive rate is about 1 in 1,000 at the target load and about 1 in 3 at the maximum load.
_KEYS_PER_BLOCK = 32
_MAX_KEYS_PER_BLOCK = 128


class KeyFilterResult(NamedTuple):
    """Two disjoint DataFrames that together contain every input row. Each scans the input separately."""

    candidates: DataFrame
    """All rows with a matching key, plus some false positives."""
    ruled_out: DataFrame


def screen_by_keys(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], max_blocks: int = MAX_BLOCKS
) -> KeyFilterResult:
    """Split ``rows``, without shuffling it, by whether the join key ``on`` may be in ``keys``.

    All rows are candidates if the keys exceed the capacity of ``max_blocks``, or if the join key types differ
    between the two sides and would therefore hash differently.
    """
    n_keys = keys.count()
    if (
        n_keys > max_blocks * _MAX_KEYS_PER_BLOCK
        or rows.select(*on).dtypes != keys.select(*on).dtypes
    ):
        return KeyFilterResult(rows, rows.limit(0))

    key_hash = F.xxhash64(*on)
    block_id = F.pmod(
        F.xxhash64(key_hash), F.lit(min(max_blocks, n_keys // _KEYS_PER_BLOCK + 1))
    )
    bits = {
        f"word_{i}": F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_WORDS_PER_BLOCK)
    }
    words = [F.bit_or(_mask(bit)).alias(word) for word, bit in bits.items()]

    block_col = unused_name(rows, "block")
    blocks = F.broadcast(
        keys.groupBy(block_id.alias("number"))
        .agg(*words)
        .select(F.struct("*").alias(block_col))
    )
    block = F.col(block_col)
    might_contain = reduce(
        and_,
        [F.getbit(block[word], bit) == 1 for word, bit in bits.items()],
        block["number"] == block_id,
    )
    return KeyFilterResult(
        rows.join(blocks, might_contain, "left_semi"),
        rows.join(blocks, might_contain, "left_anti"),
    )


def _mask(bit: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit)
