"""Connected components of a graph given as a table of links.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond") hang every node below the smallest node it
can see until each component is one star. A step is a grouped minimum and a
lookup; links never leave the executors, and only whether all are stars reaches
the driver. Before the first step and after every round each task replaces its
own links by stars, which leaves fewer links to shuffle and fewer rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrforge.llm.tables import salted_lookup
from ctrforge.sources.store import stage

#: Links that a task turns into stars at once.
CHUNK_LINKS = 1 << 20


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what (a, b) connect: every node but the smallest of its component, and that one."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = np.split(at, 2)
    low = np.arange(len(nodes))
    while True:
        before = low.copy()
        np.minimum.at(low, before[left], before[right])
        np.minimum.at(low, before[right], before[left])
        while not np.array_equal(low, low[low]):
            low = low[low]
        if np.array_equal(low, before):
            break
    below = low != np.arange(len(nodes))
    return nodes[below], nodes[low[below]]


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, count = [], 0

    def joined() -> pa.RecordBatch:
        table = pa.Table.from_batches(waiting)
        ends = stars(table["a"].to_numpy(), table["b"].to_numpy())
        return pa.RecordBatch.from_arrays([pa.array(x, table.schema.field("a").type) for x in ends], ["a", "b"])
    for batch in batches:
        waiting.append(batch)
        count += batch.num_rows
        if count >= CHUNK_LINKS:
            yield joined()
            waiting, count = [], 0
    if count:
        yield joined()


def _hang_below(links: DataFrame, smallest: DataFrame) -> DataFrame:
    """For links (a, b), rows (b, smallest seen by a) unless they are the same node."""
    return (salted_lookup(links, smallest, "a", F.col("b"), salts=4)
            .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang the larger neighbours of every node, and the node itself, below its smallest one."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    seen = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return _hang_below(both.where("b > a"), seen).union(seen.where("low < a"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang every node's smaller neighbours, and the node itself, below the smallest; links lead from a down to b."""
    below = links.groupBy("a").agg(F.min("b").alias("low"))
    return _hang_below(links, below).union(below).distinct()


def _merged(links: DataFrame) -> DataFrame:
    """Links that were just shuffled, turned into stars once more where they now lie, and stored."""
    return stage(links.mapInArrow(_local_stars, links.schema))


def _all_stars(links: DataFrame) -> bool:
    """Whether every node hangs below one other at most, and none below a node that hangs itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(
        links.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return nodes.where("hangs > 1 or (hangs = 1 and holds = 1)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b), two columns of one type.

    The component is its smallest node. Links from a node to itself are ignored;
    null ends too. An empty table gives an empty result.
    """
    # stored first: links often come from a Python step, and two in one task need twice the memory
    links = stage(links.toDF("a", "b").where("a != b"))
    links = _merged(links.mapInArrow(_local_stars, links.schema).distinct())
    while not _all_stars(links):
        # stored in between: one plan for both steps has several times the shuffles
        links = _merged(_small_star(stage(_large_star(links))))
    below = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return below.union(links.select(F.col("b"), F.col("b")).distinct())
