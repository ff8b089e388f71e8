"""Transitive closure of the category parent links.

Semi-naive iteration: each round joins only the pairs found in the previous
round to the one-link table, keeps pairs not seen before, and stops when a
round finds nothing. Rounds are bounded by the longest chain (plus one pass
around a cycle); each round's tables are staged to cut the lineage.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrforge.sources import store


def parent_links(category_info: DataFrame) -> DataFrame:
    """(node_seq, ancestor_seq) for every row and each row whose new id is its parent id."""
    child = category_info.select(F.col("ctgr_seq").alias("node_seq"), F.col("hirnk_ctgr_seq").alias("_parent"))
    parent = category_info.select(F.col("ctgr_seq").alias("ancestor_seq"), F.col("ctgr_seq_new").alias("_parent"))
    return child.where(F.col("_parent").isNotNull()).join(parent, "_parent", "inner") \
        .select("node_seq", "ancestor_seq").distinct()


def ancestor_closure(category_info: DataFrame) -> DataFrame:
    """(node_seq, ancestor_seq, distance) for every ancestor reachable in one or more links."""
    links = store.stage(parent_links(category_info))
    closure = store.stage(links.withColumn("distance", F.lit(1)))
    frontier = closure
    for depth in count(2):
        step = (frontier.select("node_seq", F.col("ancestor_seq").alias("_mid"))
                .join(links.withColumnRenamed("node_seq", "_mid"), "_mid", "inner")
                .select("node_seq", "ancestor_seq").distinct())
        new = store.stage(step.join(closure, ["node_seq", "ancestor_seq"], "left_anti")
                          .withColumn("distance", F.lit(depth)))
        if new.limit(1).count() == 0:
            break
        closure = store.stage(closure.unionByName(new))
        frontier = new
    return closure.select("node_seq", "ancestor_seq", F.col("distance").cast("int").alias("distance"))
