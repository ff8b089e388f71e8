"""Walking forward through days: no day is scored by a model that saw it."""

import math
import random
from collections import defaultdict

import pytest

from ctrforge.operators import model as MD
from ctrforge.plans import models

DAYS = (20240501, 20240502, 20240503)


def made_rows(last_labels=None):
    """The first feature tells the label apart in two of three rows; the last day's labels can be set."""
    draw = random.Random(5)
    rows = []
    for day in DAYS:
        for _ in range(150):
            label = int(draw.random() < 0.3)
            rows.append((len(rows), day, [float(label if draw.random() < 0.66 else 1 - label), draw.random()], label))
    if last_labels is not None:
        rows = [(i, day, features, last_labels if day == DAYS[-1] else label) for i, day, features, label in rows]
    return rows


def walked(spark, folder, rows):
    table = spark.createDataFrame(rows, "row_id long, stats_dttm int, features array<double>, label int")
    return models.walk_forward(table, folder, {"base": None, "logistic": 0.01, "strict": 100.0}).collect()


def test_scores_come_from_earlier_days_and_the_lowest_loss_wins(spark, scratch):
    rows = made_rows()
    found = walked(spark, scratch, rows)
    assert len(found) == 3 * 300 and {r.stats_dttm for r in found} == set(DAYS[1:])
    for day in DAYS[1:]:
        earlier = [label for _, d, _, label in rows if d < day]
        assert {r.p_click for r in found if (r.model, r.stats_dttm) == ("base", day)} == {sum(earlier) / len(earlier)}
    losses = defaultdict(list)
    for r in found:
        losses[r.model].append(-math.log(r.p_click if r.label else 1 - r.p_click))
    best = min(losses, key=lambda name: sum(losses[name]))
    assert best == "logistic" and all(r.chosen == (r.model == best) for r in found)
    # other labels on the last day change no score
    score = lambda some: {(r.model, r.row_id): pytest.approx(r.p_click) for r in some}
    changed = walked(spark, scratch, made_rows(last_labels=1))
    assert {(r.model, r.row_id): r.p_click for r in changed} == score(found)


def test_the_choice_is_stored_for_scoring(spark, scratch):
    rows = made_rows()
    walked(spark, scratch, rows)
    name = spark.read.parquet(scratch + "/chosen/name").first()
    assert (name.model, name.trained_through) == ("logistic", DAYS[-1])
    stored = MD.LogisticRegressionModel.load(scratch + "/chosen/model")
    table = spark.createDataFrame([(1, [1.0, 0.5]), (2, [0.0, 0.5])], "row_id long, features array<double>")
    high, low = (r.p_click for r in sorted(MD.score(stored, table, ["row_id"]).collect()))
    assert high > low


def test_one_day_chooses_nothing(spark, scratch):
    assert walked(spark, scratch, made_rows()[:10]) == []
