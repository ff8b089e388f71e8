"""A Merkle tree over a table, with a proof for every row.

The rows of each group, in order, are leaves; every FANOUT neighbouring digests
become the digest of their parent until one is left, the group's root. The group
roots form a tree of their own in the same way.

BLOCK neighbouring leaves form an aligned block that one task climbs on its own. A
block keeps each level as one string of hex digests end to end: parents are
hashes of fixed-width substrings, and a node's siblings are the substrings on its
two sides. The digests that the blocks end with are the leaves of the next round,
so a table of n rows takes log n / log BLOCK rounds, and no group of rows, however
large, meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ctrforge.sources.store import stage

FANOUT = 3
#: Levels that one round climbs, and the leaves below them.
LEVELS = 7
BLOCK = FANOUT ** LEVELS
_DIGEST = 64


def row_digest(*columns: str) -> Column:
    """sha256 of the columns' values: each as its UTF-8 length, a colon and the value, or "-" for null."""
    text = lambda name: F.col(name).cast("string")
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text(name)).cast("string"), F.lit(":"), text(name)), F.lit("-"))
                             for name in columns)), 256)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add `at`, a row's place in its group from 0, and `size`, the rows of the group.

    All rows are sorted by ranges, and only one count per task and group tells
    where each task's rows begin, so a large group is spread over many tasks.
    """
    placed = stage(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                   .withColumn("_row", F.monotonically_increasing_id()).withColumn("_task", F.shiftright("_row", 33)))
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(group, "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_count"))
              .withColumn("_before", F.coalesce(F.sum("_count").over(before), F.lit(0)))
              .withColumn("size", F.sum("_count").over(Window.partitionBy(group))))
    return (placed.join(starts, [group, "_task"]).withColumn("at", F.col("_row") - F.col("_first") + F.col("_before"))
            .drop("_task", "_row", "_first", "_count", "_before"))


def _parents(level: Column) -> Column:
    """The next level of a level: digests of its fixed-width parts."""
    width = FANOUT * _DIGEST
    last = F.floor((F.octet_length(level) - 1) / width).cast("int")
    return F.array_join(F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(
        F.substring(level, i * width + 1, F.lit(width)), 256)), "").cast("binary")


def _levels(leaves: Column, whole: Column) -> Column:
    """The levels of a block up to its last digest; `whole` says that the block is its whole tree."""
    def climb(levels: Column, _: Column) -> Column:
        top = F.element_at(levels, -1)
        return F.when(whole & (F.octet_length(top) == _DIGEST), levels).otherwise(F.concat(levels, F.array(_parents(top))))
    return F.reduce(F.sequence(F.lit(1), F.lit(LEVELS)), F.array(leaves), climb)


def _siblings(levels: Column, at: Column) -> Column:
    """What stands left and right of the node above leaf `at`, within its run, on each level but the last."""
    def flanks(level: Column, height: Column) -> Column:
        node = F.floor(at / F.pow(F.lit(FANOUT), height)).cast("int")
        left = (node % FANOUT) * _DIGEST
        part = lambda start, length: F.substring(level, start + 1, length).cast("string")
        return F.struct(part(node * _DIGEST - left, left).alias("left"),
                        part((node + 1) * _DIGEST, (FANOUT - 1) * _DIGEST - left).alias("right"))
    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), flanks)


def _climbed(leaves: DataFrame, rounds: int) -> DataFrame:
    """Blocks of `leaves` (tree, at, size, digest, more): their rows, levels, the proof above them and the root."""
    inner = F.struct((F.col("at") % BLOCK).cast("int").alias("at"), "digest", "more")
    blocks = (leaves.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"), "size")
              .agg(F.array_sort(F.collect_list(inner)).alias("rows")))  # BLOCK rows at most
    digests = F.array_join(F.transform("rows", lambda row: row["digest"]), "").cast("binary")
    blocks = blocks.withColumn("levels", _levels(digests, F.col("size") <= BLOCK))
    top = F.element_at("levels", -1).cast("string")
    if rounds == 1:
        return blocks.select("tree", "block", "rows", "levels", F.expr("array()").cast(
            "array<struct<left: string, right: string>>").alias("above"), top.alias("root"))
    blocks = stage(blocks)
    tops = blocks.select("tree", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"),
                         top.alias("digest"), F.lit(None).cast("int").alias("more"))
    above = _proofs(_climbed(tops, rounds - 1)).select("tree", F.col("at").alias("block"), F.col("proof").alias("above"), "root")
    return blocks.join(above, ["tree", "block"]).select("tree", "block", "rows", "levels", "above", "root")


def _proofs(blocks: DataFrame) -> DataFrame:
    """(tree, at, digest, more, proof, root) of every leaf in the blocks."""
    # the proofs are made before the rows part, so that no row carries a copy of its block's levels
    leaf = lambda row: F.struct((F.col("block") * BLOCK + row["at"]).alias("at"), row["digest"].alias("digest"), row["more"].alias("more"),
                                F.concat(_siblings(F.col("levels"), row["at"]), "above").alias("proof"))
    return blocks.select("tree", F.explode(F.transform("rows", leaf)).alias("leaf"), "root").select("tree", "leaf.*", "root")


def _rounds(leaves: DataFrame) -> int:
    most, rounds = leaves.agg(F.max("size")).first()[0] or 1, 1
    while most > BLOCK:
        most, rounds = -(-most // BLOCK), rounds + 1
    return rounds


def manifest(rows: DataFrame, group: str, order: str, digest: str = "digest") -> DataFrame:
    """The columns of `rows`, with `subroot` of the row's group, `root` of the table and the `proof`.

    These three replace columns of `rows` with the same names.

    Leaves are the column `digest` (64 hex letters). Within a group they ascend by
    `order`, nulls first, and rows that share it by digest; group roots ascend by
    `group`, a text, null first. The proof lists what stands left and right of the
    row's node on every level, up to the root; see `folded_root`. A row alone in
    its group is the group's root. An empty table gives an empty result.
    """
    # a prefix keeps the order of groups and leaves null before ""
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("_order"), F.col(digest).alias("digest"),
                         F.struct(*(c for c in rows.columns if c.lower() not in ("subroot", "root", "proof"))).alias("more"))
    leaves = numbered(stage(leaves), "tree", ["_order", "digest"]).drop("_order")
    blocks = stage(_climbed(leaves, _rounds(leaves)))
    roots = (blocks.select("tree", F.col("root").alias("digest")).distinct()
             .select(F.lit("").alias("tree"), F.col("tree").alias("more"), "digest"))
    roots = numbered(roots, "tree", ["more"])
    above = _proofs(_climbed(roots, _rounds(roots))).select(
        F.col("more").alias("tree"), F.col("digest").alias("subroot"), F.col("proof").alias("last"), F.col("root").alias("top"))
    whole = (blocks.join(above, "tree").withColumn("above", F.concat("above", "last")).withColumn("root", F.col("top")))
    found = _proofs(whole.select("tree", "block", "rows", "levels", "above", F.struct("subroot", "root").alias("root")))
    return found.select("more.*", "root.*", "proof")


def proof_text(proof: Column) -> Column:
    """The siblings of a proof end to end, level by level and left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def folded_root(digest: Column, proof: Column) -> Column:
    """The root that a row with this digest has by its proof; equal to the table's root only for the unchanged row."""
    return F.reduce(proof, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
