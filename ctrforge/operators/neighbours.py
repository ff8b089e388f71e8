"""Exact nearest neighbours of vectors within blocks.

Vectors are only compared within their block. A block of more than
``PART_POINTS`` vectors is cut into parts, and every pair of parts is compared in a
group of its own, so a block of any size is spread over many tasks and each task
holds two parts. A group hands on only the ``k`` nearest it found for each vector.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors in one part of a block, about.
PART_POINTS = 8192
#: Distances are compared after rounding to this many decimals; equal ones go by id.
DECIMALS = 9
#: Vectors compared with a part at once, and pairs measured exactly at once.
_ROWS, _PAIRS = 256, 1 << 16


def closest(points: np.ndarray, ids: np.ndarray, others: np.ndarray, other_ids: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(point, other, distance) row numbers of the ``k`` nearest others of every point, without itself.

    One matrix product rules out all but the likely neighbours, whose distances
    are then taken from the differences, since the product cancels digits.
    """
    varied = np.ptp(np.concatenate([points, others]), axis=0) > 0
    points, others = points[:, varied], others[:, varied]
    square = (others ** 2).sum(axis=1)
    found = []
    for lo in range(0, len(points), _ROWS):
        some = points[lo:lo + _ROWS]
        rough = (some ** 2).sum(axis=1)[:, None] + square - 2 * some @ others.T
        rough[ids[lo:lo + _ROWS, None] == other_ids] = np.inf
        last = np.partition(rough, k - 1, axis=1)[:, k - 1:k] if k < len(others) else np.inf
        slack = 1e-7 * (1 + np.where(np.isfinite(last), np.abs(last), 0))
        row, col = np.nonzero((rough <= last + slack) & np.isfinite(rough))
        distance = np.concatenate([np.empty(0), *(
            np.sqrt(((some[row[at:at + _PAIRS]] - others[col[at:at + _PAIRS]]) ** 2).sum(axis=1))
            for at in range(0, len(row), _PAIRS))]).round(DECIMALS)
        order = np.lexsort((other_ids[col], distance, row))
        row, col, distance = row[order], col[order], distance[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        found.append((row[place < k] + lo, col[place < k], distance[place < k]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _compare(block: list[str], k: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        features = table["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
        ids, own = table["id"].to_numpy(), table["part"].to_numpy()
        sides = [np.flatnonzero(own == part) for part in np.unique(own)]
        within = table["low"][0] == table["high"][0]
        mine, other, distance = [], [], []
        for one in sides:
            for two in sides:
                if within or one is not two:
                    row, col, apart = closest(features[one], ids[one], features[two], ids[two], k)
                    mine.append(one[row])
                    other.append(two[col])
                    distance.append(apart)
        if not mine:
            return pa.table({**{c: table[c][:0] for c in block}, "id": pa.array([], pa.int64()), "distance": pa.array([], pa.float64()),
                             "other": pa.array([], pa.int64()), "copies": pa.array([], pa.int64())})
        mine, other = np.concatenate(mine), np.concatenate(other)
        return pa.table({**{c: table[c].take(pa.array(mine)) for c in block}, "id": pa.array(ids[mine]),
                         "distance": pa.array(np.concatenate(distance)), "other": pa.array(ids[other]),
                         "copies": table["copies"].take(pa.array(other))})
    return run


def nearest(points: DataFrame, block: list[str], k: int) -> DataFrame:
    """(block columns, id, near) for every point with another one in its block.

    ``points`` has the block columns (not NULL), ``id`` and ``copies`` (bigint; ids
    are unique within a block) and ``features`` (array<double> of one length). It
    is read twice, so callers stage it. ``near`` lists up to ``k`` structs (distance,
    id, copies) of other points, nearest first and then by id.
    """
    # at most one row per PART_POINTS points
    large = (points.groupBy(*block).agg(F.ceil(F.count("*") / PART_POINTS).cast("int").alias("parts"))
             .where("parts > 1"))
    dealt = (points.select(*block, "id", "copies", "features").join(F.broadcast(large), block, "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(*block, "id", "copies", "features", "part", F.least("part", "other").alias("low"),
                     F.greatest("part", "other").alias("high")))
    keys = ", ".join(f"`{c}` {points.schema[c].dataType.simpleString()}" for c in block)
    found = dealt.groupBy(*block, "low", "high").applyInArrow(
        _compare(block, k), f"{keys}, id bigint, distance double, other bigint, copies bigint")
    near = F.array_sort(F.collect_list(F.struct("distance", F.col("other").alias("id"), "copies")))
    return found.groupBy(*block, "id").agg(F.slice(near, 1, k).alias("near"))
