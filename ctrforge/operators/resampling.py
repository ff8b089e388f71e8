"""Balancing training rows: synthetic minority rows, and removal of Tomek links.

Both work within blocks of training rows. Encoded rows repeat a lot, so equal rows
are counted first and carried as one point with ``copies``; neighbours are
searched among different vectors only, however often each occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ctrforge.functions.hashing import row_hash, uniform_from_hash
from ctrforge.operators.neighbours import nearest
from ctrforge.operators.sampling import COPY_CHUNK, expand_copies
from ctrforge.sources.store import stage


def _points(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Equal rows as one, with ``copies`` and ``vector``, a 64-bit name of the features."""
    return rows.groupBy(*keys, "features").agg(F.count("*").alias("copies")).withColumn("vector", F.xxhash64("features"))


def synthetic_rows(rows: DataFrame, block: list[str], k: int = 5, seed: int = 0) -> DataFrame:
    """New minority rows (block columns, features, label) that even out the labels of every block.

    Each lies at a uniform random place between a random minority row of the
    block and one of its ``k`` nearest other minority rows, copies included. A
    block whose minority label has fewer than two rows gains none. All draws are
    hashes of (seed, block, number of the new row), so they do not depend on
    partitioning.
    """
    points = stage(_points(rows, [*block, "label"]))
    counts = points.groupBy(*block, "label").agg(F.sum("copies").alias("n"))
    few = F.min_by(F.struct("label", "n"), F.struct("n", "label"))
    # one row per block
    wanted = stage(counts.groupBy(*block).agg(few.alias("few"), (F.max("n") - F.min("n")).alias("missing"))
                   .where("missing > 0 and few.n > 1").select(*block, "few.label", "few.n", "missing"))
    minority = stage(points.join(F.broadcast(wanted.drop("n", "missing")), [*block, "label"]))
    near = nearest(minority.withColumnRenamed("vector", "id"), block, k).withColumnRenamed("id", "vector")

    # a row's k neighbours by vector: first its own copies, then those of the nearest other vectors
    own = F.array_repeat("vector", F.least(F.col("copies") - 1, F.lit(k)).cast("int"))
    others = F.flatten(F.transform("near", lambda one: F.array_repeat(one["id"], F.least(one["copies"], F.lit(k)).cast("int"))))
    before = Window.partitionBy(*block).orderBy("vector").rowsBetween(Window.unboundedPreceding, -1)
    bases = (minority.select(*block, "vector", "copies").join(near, [*block, "vector"], "left")
             .select(*block, "vector", "copies", F.coalesce(F.sum("copies").over(before), F.lit(0)).alias("before"),
                     F.slice(F.concat(own, F.coalesce(others, F.array().cast("array<bigint>"))), 1, k).alias("slots")))
    bases = expand_copies(stage(bases)).withColumn("at", F.col("before") + F.col("ordinal") - 1)

    draw = lambda salt: row_hash(seed, salt, *block, "ordinal")
    draws = (expand_copies(wanted.withColumnRenamed("missing", "copies"))
             .select(*block, "label", "ordinal", (draw("base") % F.col("n")).alias("at")))
    drawn = draws.join(bases.drop("ordinal", "copies"), [*block, "at"]).select(
        *block, "label", "vector", "ordinal", F.get("slots", (draw("neighbour") % F.size("slots")).cast("int")).alias("other"),
        uniform_from_hash(draw("share")).alias("share"))
    # the vectors of a pair are fetched once for up to COPY_CHUNK new rows
    pairs = (drawn.groupBy(*block, "label", "vector", "other", F.floor(F.col("ordinal") / COPY_CHUNK).alias("chunk"))
             .agg(F.collect_list("share").alias("shares")))
    vectors = minority.select(*block, "vector", F.col("features").alias("base"))
    ends = vectors.withColumnsRenamed({"vector": "other", "base": "end"})
    between = F.zip_with("base", "end", lambda a, b: a + F.col("share") * (b - a))
    return (pairs.join(vectors, [*block, "vector"]).join(ends, [*block, "other"])
            .select(*block, "label", "base", "end", F.explode("shares").alias("share"))
            .select(*block, between.alias("features"), "label"))


def oversample(rows: DataFrame, block: list[str], k: int = 5, seed: int = 0) -> DataFrame:
    """All ``rows`` (block columns, features, label) and their ``synthetic_rows``, told apart by ``synthetic``."""
    rows = rows.select(*block, "features", "label")
    return (rows.withColumn("synthetic", F.lit(False))
            .unionByName(synthetic_rows(rows, block, k, seed).withColumn("synthetic", F.lit(True))))


def _numbered(points: DataFrame, block: list[str]) -> DataFrame:
    """Add ``first_id``: the copies of a point own the row ids from there on, without gaps over all blocks."""
    order = Window.partitionBy(*block).orderBy("vector", "label", "synthetic").rowsBetween(Window.unboundedPreceding, -1)
    # one row per block
    starts = (points.groupBy(*block).agg(F.sum("copies").alias("_size"))
              .withColumn("_start", F.sum("_size").over(Window.orderBy(*block)) - F.col("_size")).drop("_size"))
    ids = (points.select(*block, "vector", "label", "synthetic", "copies")
           .withColumn("_before", F.coalesce(F.sum("copies").over(order), F.lit(0))).join(F.broadcast(starts), block)
           .select(*block, "vector", "label", "synthetic", (F.col("_start") + F.col("_before")).alias("first_id")))
    return points.join(ids, [*block, "vector", "label", "synthetic"])


def _linked_ids(points: DataFrame, block: list[str]) -> DataFrame:
    """``row_id`` of both ends of every Tomek link.

    Of equal vectors only the two smallest ids can be in a link: the smallest is
    the nearest neighbour of all others, and the second that of the smallest.
    """
    leading = F.explode(F.sequence("first_id", F.col("first_id") + F.least(F.col("copies") - 1, F.lit(1))))
    two = F.slice(F.array_sort(F.collect_list(F.struct("id", "label"))), 1, 2)
    heads = stage(points.select(*block, "vector", "label", leading.alias("id"))
                  .groupBy(*block, "vector").agg(two.alias("two")))
    firsts = heads.select(F.col("two")[0]["id"].alias("first_id"))
    near = nearest(stage(points.join(firsts, "first_id", "left_semi").withColumnRenamed("first_id", "id")), block, 1)
    outside = near.select("id", F.struct(F.col("near")[0]["distance"].alias("distance"), F.col("near")[0]["id"].alias("id")).alias("outside"))
    rows = (heads.withColumn("id", F.col("two")[0]["id"]).join(outside, "id", "left")
            .select("outside", "two", F.posexplode("two").alias("place", "row")))
    twin = F.get("two", 1 - F.col("place"))["id"]
    copy = F.when(twin.isNotNull(), F.struct(F.lit(0.0).alias("distance"), twin.alias("id")))
    rows = rows.select("row.id", "row.label", F.least("outside", copy)["id"].alias("other"))
    links = (rows.groupBy(F.least("id", "other").alias("low"), F.greatest("id", "other").alias("high"))
             .agg(F.count("*").alias("ways"), F.countDistinct("label").alias("labels"))
             .where("ways = 2 and labels = 2 and low < high"))
    return links.select(F.explode(F.array("low", "high")).alias("row_id"))


def flag_tomek_links(rows: DataFrame, block: list[str]) -> DataFrame:
    """Number all ``rows`` (block columns, features, label, synthetic) and mark those that stay as ``kept``.

    Two rows of different label that are each other's nearest neighbour in their
    block form a link, and neither is kept. Distances count to nine decimals, and
    ties go to the smaller ``row_id``. Ids follow from the rows' content alone, so
    any partitioning gives the same result.
    """
    points = stage(_numbered(stage(_points(rows, [*block, "label", "synthetic"])), block))
    linked = _linked_ids(points, block)
    heads = points.select("first_id", F.explode(F.sequence(
        "first_id", F.col("first_id") + F.least(F.col("copies") - 1, F.lit(1)))).alias("row_id"))
    cut = heads.join(linked, "row_id").groupBy("first_id").agg(F.collect_list("row_id").alias("cut"))
    marked = stage(points.join(cut, "first_id", "left"))
    row_id = F.col("first_id") + F.col("ordinal") - 1
    return expand_copies(marked).select(
        row_id.alias("row_id"), *block, "features", "label", "synthetic",
        (~F.coalesce(F.array_contains("cut", row_id), F.lit(False))).alias("kept"))
