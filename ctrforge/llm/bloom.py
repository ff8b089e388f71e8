"""Blocked Bloom filters, which tell rows that may meet a table from rows that cannot.

A key sets a few bits of one 64-bit word, its block. The filter is a table of
blocks with at most MOST_BLOCKS rows, whatever the number of keys, so it can
always be broadcast; more keys only let more false positives pass, which the
exact join behind the filter removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Filter bits for each key, and the bits that one key sets in its block.
BITS_PER_KEY, BITS_SET = 16, 4
MOST_BLOCKS = 1 << 20


def _block(keys: list[str], blocks: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(blocks))


def _bits(keys: list[str]) -> Column:
    """A word with BITS_SET bits, or fewer where they meet, chosen by a second hash."""
    second = F.xxhash64(*keys, F.lit("bits"))
    bit = lambda k: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(second, 6 * k).bitwiseAND(63).cast("int"))
    bits = bit(0)
    for k in range(1, BITS_SET):
        bits = bits.bitwiseOR(bit(k))
    return bits


def flag_possible(rows: DataFrame, table: DataFrame, keys: list[str], name: str = "possible") -> DataFrame:
    """Add whether a row's `keys` may occur in `table`: always true if they do, rarely if they do not.

    `table` is counted and then read, so callers stage it. No row is shuffled.
    """
    wanted = -(-table.count() * BITS_PER_KEY // 64)
    blocks = min(1 << max(wanted - 1, 0).bit_length(), MOST_BLOCKS)
    found = table.groupBy(_block(keys, blocks).alias("_block")).agg(F.bit_or(_bits(keys)).alias("_bits"))
    # at most MOST_BLOCKS rows of two numbers
    joined = rows.withColumn("_block", _block(keys, blocks)).join(F.broadcast(found), "_block", "left")
    hit = F.coalesce(F.col("_bits").bitwiseAND(_bits(keys)) == _bits(keys), F.lit(False))
    return joined.withColumn(name, hit).drop("_block", "_bits")
