"""Neighbours, synthetic rows and Tomek links against plain searches over small blocks."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ctrforge.operators import neighbours, resampling
from ctrforge.plans import resampling as jobs
from ctrforge.plans import training as TR

BLOCK = ["hour", "kind"]
SCHEMA = "hour int, kind string, features array<double>, label int"


def made_rows(seed, blocks=6, size=40):
    """Grid points, so that copies and equal distances are common; some blocks have one row or one label."""
    draw = random.Random(seed)
    rows = [(h, "a", [float(draw.randrange(4)), float(draw.randrange(3)), 7.0, draw.choice([0.0, 0.25])],
             int(draw.random() < 0.25)) for h in range(blocks) for _ in range(draw.randint(2, size))]
    return rows + [(1, "single", [1.0, 1.0, 1.0, 1.0], 1), *[(1, "all", [0.0, 1.0, float(i), 1.0], 0) for i in range(4)],
                   *[(2, "rare", [float(i), 0.0, 0.0, 0.0], int(i == 2)) for i in range(5)],
                   *[(2, "copies", [1.0, 0.0, 0.0, 0.0], int(i > 8)) for i in range(12)]]


def distance(a, b):
    return round(math.dist(a, b), 9)


def blocks_of(rows):
    found = defaultdict(list)
    for row in rows:
        found[tuple(row[:2])].append(row)
    return found


@pytest.mark.parametrize("part", [3, 8192])
def test_nearest_matches_a_plain_search(spark, monkeypatch, part):
    monkeypatch.setattr(neighbours, "PART_POINTS", part)
    draw = random.Random(part)
    points = [(h, "a", i, i % 3 + 1, [float(draw.randrange(5)), float(draw.randrange(5)), 1e-10 * draw.randrange(3)])
              for h in range(3) for i in range(1 + 12 * h)]
    table = spark.createDataFrame(points, "hour int, kind string, id long, copies long, features array<double>")
    found = {(r.hour, r.id): [tuple(n) for n in r.near] for r in neighbours.nearest(table, BLOCK, 4).collect()}
    expected = {}
    for h, _, i, _, one in points:
        others = sorted((distance(one, two), j, copies) for g, _, j, copies, two in points if g == h and j != i)
        if others:
            expected[h, i] = others[:4]
    assert found == expected


def test_synthetic_rows_balance_blocks_between_near_rows(spark):
    rows = made_rows(1)
    table = spark.createDataFrame(rows, SCHEMA)
    found = resampling.oversample(table, BLOCK, k=3, seed=5).collect()
    key = lambda r: (r[0], r[1], tuple(r[2]), r[3])
    assert Counter(key(r) for r in found if not r.synthetic) == Counter(map(key, rows))
    new = blocks_of(r for r in found if r.synthetic)
    for block, members in blocks_of(rows).items():
        labels = Counter(r[3] for r in members)
        few = min(labels, key=lambda label: (labels[label], label))
        missing = max(labels.values()) - labels[few] if labels[few] > 1 and len(labels) > 1 else 0
        assert len(new[block]) == missing and {r.label for r in new[block]} <= {few}
        minority = [r[2] for r in members if r[3] == few]
        for made in new[block]:
            assert any(on_segment(made.features, x, n) for i, x in enumerate(minority) for n in near_rows(minority, i, 3))
    again = resampling.oversample(table.repartition(7), BLOCK, k=3, seed=5).collect()
    assert Counter(key(r) for r in again) == Counter(key(r) for r in found)
    other = resampling.oversample(table, BLOCK, k=3, seed=6).collect()
    assert Counter(key(r) for r in other) != Counter(key(r) for r in found)


def near_rows(rows, i, k):
    """All rows that ties allow among the k nearest others of row i."""
    apart = sorted(distance(rows[i], other) for j, other in enumerate(rows) if j != i)
    return [other for j, other in enumerate(rows) if j != i and distance(rows[i], other) <= apart[min(k, len(apart)) - 1]]


def on_segment(point, a, b):
    whole = math.dist(a, b)
    return abs(math.dist(a, point) + math.dist(point, b) - whole) < 1e-9


def test_draws_are_uniform_over_rows_neighbours_and_places(spark):
    """Two minority rows far apart: new rows start at either equally often and spread evenly between them."""
    rows = [(1, "a", [0.0, 0.0], 1), (1, "a", [1.0, 0.0], 1)] + [(1, "a", [5.0, float(i)], 0) for i in range(4002)]
    made = [r.features for r in resampling.synthetic_rows(spark.createDataFrame(rows, SCHEMA), BLOCK, seed=1).collect()]
    assert len(made) == 4000
    assert np.abs(np.histogram([x for x, _ in made], bins=10, range=(0, 1))[0] - 400).max() < 100


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_tomek_links_match_a_plain_search(spark, monkeypatch, seed):
    monkeypatch.setattr(neighbours, "PART_POINTS", 5 if seed == 2 else 8192)
    rows = spark.createDataFrame(made_rows(seed), SCHEMA).withColumn("synthetic", F.col("features")[0] > 2)
    found = resampling.flag_tomek_links(rows, BLOCK).collect()
    content = lambda r: tuple(str(r[c]) for c in rows.columns)
    assert Counter(map(content, rows.collect())) == Counter(map(content, found))
    assert sorted(r.row_id for r in found) == list(range(len(found)))
    removed = set()
    for members in blocks_of((r.hour, r.kind, r) for r in found).values():
        members = {r.row_id: r for _, _, r in members}
        nearest = {i: min(((distance(r.features, o.features), j) for j, o in members.items() if j != i), default=(0, None))[1]
                   for i, r in members.items()}
        removed |= {i for i, j in nearest.items() if j is not None and nearest[j] == i and members[i].label != members[j].label}
    assert removed and {r.row_id for r in found if not r.kept} == removed
    again = resampling.flag_tomek_links(rows.repartition(9), BLOCK).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_resampled_sets_are_stored_and_replaced(spark, data_dir, scratch):
    labelled, dimensions = TR.stored_log(spark, os.path.join(data_dir, "sf0.01"))
    hours = TR.stored_hours(spark, labelled, 20260219, 20260219)
    run = lambda: jobs.resample_hours(spark, labelled, dimensions, scratch + "/sets", hours, seed=4)
    rows = run()
    kept = rows.where("kept").count()
    assert 0 < kept < rows.count() and rows.where("synthetic").count() > 0
    run()
    assert spark.read.parquet(scratch + "/sets").count() == kept
    originals = TR.build_training_sets(spark, labelled, dimensions, scratch + "/plain", hours)
    assert rows.where("not synthetic").count() == originals.count()
