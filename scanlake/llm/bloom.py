"""A blocked Bloom filter as a small DataFrame: four 64-bit words a block."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_BLOCK = 16
MOST_BLOCKS = 1 << 18
_WORDS = ["bits0", "bits1", "bits2", "bits3"]


def _bits(key: Column) -> list[Column]:
    """One bit in each word of the key's block."""
    spread = F.xxhash64(key, F.lit(1))
    places = [F.pmod(F.shiftright(spread, 8 * i), F.lit(64)).cast("int") for i in range(4)]
    return [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]


def keep_possible(rows: DataFrame, key: str, listed: DataFrame, count: int) -> DataFrame:
    """Rows whose ``key`` may occur in the one-column table ``listed`` of about ``count`` keys.

    All rows with a listed key stay; few others do, unless there are far more keys than
    ``KEYS_PER_BLOCK * MOST_BLOCKS``. The filter never takes more than ``MOST_BLOCKS`` rows,
    about 10 MB, and is broadcast.
    """
    blocks = min(-(-count // KEYS_PER_BLOCK) or 1, MOST_BLOCKS)

    def block(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(blocks)).alias("bloom_block")

    own = listed.columns[0]
    bits = [b.alias(w) for b, w in zip(_bits(F.col(own)), _WORDS, strict=True)]
    filled = listed.select(block(F.col(own)), *bits).groupBy("bloom_block").agg(*[F.bit_or(w).alias(w) for w in _WORDS])
    passed = reduce(Column.__and__, [F.col(w).bitwiseAND(b) != 0 for b, w in zip(_bits(F.col(key)), _WORDS, strict=True)])
    tested = rows.withColumn("bloom_block", block(F.col(key))).join(F.broadcast(filled), "bloom_block")
    return tested.where(passed).select(*rows.columns)
