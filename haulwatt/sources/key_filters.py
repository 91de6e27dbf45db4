"""Per-bucket blocked Bloom filters, stored as a regular table so that a join can probe any number of keys.

Parquet's built-in Bloom filters only support literal predicates. Here each row is a 512-bit block covering about
16 keys, which costs 4 bytes per key and gives a false positive rate of a few per million.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEYS_PER_BLOCK = 16
_WORDS = [f"word_{index}" for index in range(8)]

SCHEMA = ", ".join(f"{name} bigint" for name in ("bucket", "block", *_WORDS))


def _bit_masks() -> dict[str, Column]:
    """Return a mask for each word in a block, with the two bits selected by the key's ``hash``."""

    def bit_mask(salt: int, word_index: int) -> Column:
        return F.expr(
            f"shiftleft(1L, int(shiftright(xxhash64(hash, {salt}), {6 * word_index}) & 63))"
        )

    return {
        name: bit_mask(1, word_index).bitwiseOR(bit_mask(2, word_index))
        for word_index, name in enumerate(_WORDS)
    }


def _with_block_index(keys: DataFrame, keys_per_bucket: float) -> DataFrame:
    return keys.withColumn(
        "block",
        F.pmod("hash", F.lit(math.floor(keys_per_bucket / _KEYS_PER_BLOCK) + 1)),
    )


def build(keys: DataFrame, keys_per_bucket: float) -> DataFrame:
    """Build Bloom filters from each key's ``bucket`` and 64-bit ``hash``."""
    words = (F.bit_or(mask).alias(name) for name, mask in _bit_masks().items())
    return (
        _with_block_index(keys, keys_per_bucket).groupBy("bucket", "block").agg(*words)
    )


def find_candidate_buckets(
    filters: DataFrame, keys: DataFrame, keys_per_bucket: float
) -> DataFrame:
    """Return each ``bucket`` that may contain one of the keys. There are no false negatives."""
    might_contain = reduce(
        and_,
        (F.col(name).bitwiseAND(mask) == mask for name, mask in _bit_masks().items()),
    )
    joined = filters.join(_with_block_index(keys, keys_per_bucket), ["bucket", "block"])
    return joined.filter(might_contain).select("bucket").distinct()
