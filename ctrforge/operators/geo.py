"""Address to region lookup through a table of IPv4 ranges.

Spark has no range join, so ranges are cut into /16 blocks: a range covering
k blocks becomes k rows keyed by block, the address's block is an equi-join
key, and the range condition is checked after the join. Each address meets
only the ranges of its own block, never the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrforge.functions import codes as C
from ctrforge.operators.sampling import count_copies, expand_copies

BLOCK_BITS = 16


def ranges_by_block(ranges: DataFrame) -> DataFrame:
    """(block, ip_from, ip_to, region): one row per /16 block a range touches."""
    lo = F.shiftright(F.col("ip_from"), BLOCK_BITS)
    hi = F.shiftright(F.col("ip_to"), BLOCK_BITS)
    return ranges.where(F.col("ip_from") <= F.col("ip_to")).select(
        F.explode(F.sequence(lo, hi)).alias("block"), "ip_from", "ip_to", "region")


def lookup_region(addresses: DataFrame, ranges: DataFrame, ip_col: str = "ip_num") -> DataFrame:
    """Left range join: every address row plus ``region`` of the range holding ``ip_col``.

    When ranges overlap, the narrowest (then the smallest start) wins, so each
    input row appears once; repeated input rows are kept.
    """
    cols = list(addresses.columns)
    counted = count_copies(addresses)
    keyed = counted.withColumn("_block", F.shiftright(F.col(ip_col), BLOCK_BITS))
    blocks = ranges_by_block(ranges)
    joined = keyed.join(blocks, (keyed["_block"] == blocks["block"])
                        & (keyed[ip_col] >= blocks["ip_from"]) & (keyed[ip_col] <= blocks["ip_to"]), "left")
    best = joined.groupBy(*cols, "copies").agg(F.min(F.struct(
        (F.col("ip_to") - F.col("ip_from")).alias("width"), F.col("ip_from"), F.col("region"))).alias("_m"))
    return expand_copies(best.select(*cols, F.col("_m.region").alias("region"), "copies")).drop("ordinal")


def prefix_ranges_from_addresses(addresses: DataFrame, ip_col: str = "ip_num") -> DataFrame:
    """A range table with one /16 range ``a.b.0.0 - a.b.255.255`` per prefix seen with even b.

    Regions are named ``r<a>_<b>``.
    """
    a = F.shiftright(F.col(ip_col), 24)
    b = F.shiftright(F.col(ip_col), 16).bitwiseAND(F.lit(255))
    prefixes = addresses.where(F.col(ip_col).isNotNull()).select(a.alias("a"), b.alias("b")) \
        .where(F.col("b") % 2 == 0).distinct()
    start = F.col("a") * 16777216 + F.col("b") * 65536
    return prefixes.select(start.alias("ip_from"), (start + 65535).alias("ip_to"),
                           F.concat(F.lit("r"), F.col("a").cast("string"), F.lit("_"),
                                    F.col("b").cast("string")).alias("region"))


def address_numbers(remote_ip: DataFrame, col: str = "remote_ip") -> DataFrame:
    """Distinct raw addresses with their first IP-like part as an IPv4 number (or NULL)."""
    return remote_ip.select(col).distinct().select(col, C.ipv4_to_long(C.first_ip(col)).alias("ip_num"))
