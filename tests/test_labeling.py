from collections import Counter
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ctrforge.operators import labeling as L
from ctrforge.plans import click_reports
from ctrforge.plans import labelling as P

from helpers import log_frame, log_row, utc

BATCH = utc(2030, 1, 1)


def labels(spark, rows, min_clicks=1):
    log = log_frame(spark, rows)
    out = P.labelled_rows(log, BATCH, None, min_clicks=min_clicks, max_rows=None, sample_size=None,
                          random_key=False)
    return sorted((r.log_dttm, r.click_yn) for r in out.collect())


def test_click_window_is_view_hour_and_next(spark):
    view_at = utc(2024, 5, 1, 10, 30)
    expected = {utc(2024, 5, 1, 10, 5): 1, utc(2024, 5, 1, 11, 59): 1, utc(2024, 5, 1, 12, 0): 0,
                utc(2024, 5, 1, 9, 59): 0}
    for click_at, label in expected.items():
        rows = [log_row("V", at=view_at), log_row("C", at=click_at),
                # a second click in the view's hour keeps the inventory active in hour 10
                log_row("C", ip="9.9.9.9", at=utc(2024, 5, 1, 10, 1))]
        got = [lab for ts, lab in labels(spark, rows) if ts == view_at.replace(tzinfo=None) or ts == view_at]
        assert got == [label], (click_at, got)


def test_two_clicks_give_two_positive_rows(spark):
    rows = [log_row("V", at=utc(2024, 5, 1, 10, 30)), log_row("C", at=utc(2024, 5, 1, 10, 31)),
            log_row("C", at=utc(2024, 5, 1, 10, 40))]
    assert [lab for _, lab in labels(spark, rows)] == [1, 1]


def test_year_end_view_matches_click_after_midnight(spark):
    rows = [log_row("V", at=utc(2025, 12, 31, 23, 30)), log_row("C", at=utc(2025, 12, 31, 23, 31)),
            log_row("C", ip="8.8.8.8", at=utc(2026, 1, 1, 0, 10))]
    rows.append(log_row("C", at=utc(2026, 1, 1, 0, 10)))
    assert [lab for _, lab in labels(spark, rows)] == [1, 1]


def test_active_inventory_counts_its_own_hour_only(spark):
    h = utc(2024, 5, 1, 10)
    clicks = [log_row("C", at=h + timedelta(minutes=i)) for i in range(4)] + \
             [log_row("C", at=h + timedelta(hours=1, minutes=i)) for i in range(3)] + \
             [log_row("C", inventory="200", at=h + timedelta(minutes=i)) for i in range(5)]
    got = L.active_inventories(L.valid_clicks(log_frame(spark, clicks)), 5).collect()
    assert [(r.inventory_id, r.clicks) for r in got] == [("200", 5)]


def test_row_budget_keeps_the_crossing_inventory(spark):
    ranked = spark.createDataFrame([(utc(2024, 5, 1, 10), "a", 30, 1), (utc(2024, 5, 1, 10), "b", 20, 2),
                                    (utc(2024, 5, 1, 10), "c", 10, 3)], "hour timestamp, inventory_id string, clicks long, rank int")
    rows = spark.createDataFrame([(utc(2024, 5, 1, 10), "a", 6), (utc(2024, 5, 1, 10), "b", 5),
                                  (utc(2024, 5, 1, 10), "c", 4)], "hour timestamp, inventory_id string, rows long")
    assert sorted(r.inventory_id for r in L.row_budget(ranked, rows, 10).collect()) == ["a", "b"]
    assert sorted(r.inventory_id for r in L.row_budget(ranked, rows, 6).collect()) == ["a"]


def brute_force_labels(rows, min_clicks):
    """Label views by direct comparison of every view with every click."""
    df = pd.DataFrame(rows)
    df["hour"] = df["created_date"].map(lambda t: t.replace(minute=0, second=0, microsecond=0))
    clicks = df[(df.log_type == "C") & (df.inventory_id != "") & (df.ad_campaign != "") & (df.remote_ip != "")]
    active = clicks.groupby(["hour", "inventory_id"]).size()
    active = set(active[active >= min_clicks].index)
    views = df[(df.log_type == "V") & (df.ad_campaign != "") & (df.ad_type != "") & (df.remote_ip != "")]
    out = Counter()
    for _, v in views.iterrows():
        if (v.hour, v.inventory_id) not in active:
            continue
        k = sum(1 for _, c in clicks.iterrows()
                if (c.inventory_id, c.ad_campaign, c.remote_ip) == (v.inventory_id, v.ad_campaign, v.remote_ip)
                and c.hour in (v.hour, v.hour + timedelta(hours=1)))
        out[(v.created_date, v.remote_ip, 1 if k else 0)] += max(k, 1)
    return out


def test_labelling_matches_brute_force_on_odd_rows(spark):
    base = utc(2024, 5, 1, 10)
    rows = []
    # made-up traffic: shared addresses, empty keys, repeated rows and a late click
    for i in range(40):
        ip = ["10.0.0.1", "10.0.0.2", "", "10.0.0.3"][i % 4]
        rows.append(log_row("V", inventory=["100", "101", ""][i % 3], ip=ip, at=base + timedelta(minutes=i * 3)))
    rows += rows[:5]
    for i in range(30):
        rows.append(log_row("C", inventory=["100", "101"][i % 2], ip=["10.0.0.1", "10.0.0.2", "10.0.0.3"][i % 3],
                            campaign=["c1", "c1", ""][i % 3] if i % 7 else "c1",
                            at=base + timedelta(minutes=i * 4)))
    rows.append(log_row("v", at=base))
    rows.append(log_row("V", ad_type="", at=base))
    want = brute_force_labels(rows, 2)
    out = P.labelled_rows(log_frame(spark, rows), BATCH, None, min_clicks=2, max_rows=None, sample_size=None,
                          random_key=False)
    got = Counter((r.log_dttm.replace(tzinfo=None), r.remote_ip, r.click_yn) for r in out.collect())
    want = Counter({(k[0].replace(tzinfo=None), k[1], k[2]): n for k, n in want.items()})
    assert got == want


def test_range_run_equals_union_of_single_hours(spark):
    base = utc(2024, 5, 1, 10)
    rows = []
    for h in range(3):
        for i in range(6):
            rows.append(log_row("V", ip=f"1.1.1.{i}", at=base + timedelta(hours=h, minutes=i)))
            rows.append(log_row("C", ip=f"1.1.1.{i}", at=base + timedelta(hours=h, minutes=30 + i)))
    log = log_frame(spark, rows)
    hours = [base + timedelta(hours=h) for h in range(3)]
    args = dict(min_clicks=3, max_rows=4, sample_size=3, seed=7)
    whole = Counter(tuple(r) for r in P.labelled_rows(log, BATCH, hours, **args).collect())
    parts = Counter()
    for h in hours:
        parts.update(tuple(r) for r in P.labelled_rows(log, BATCH, [h], **args).collect())
    assert whole == parts
    per_hour = Counter(r.stats_hh for r in P.labelled_rows(log, BATCH, hours, **args).collect())
    assert set(per_hour.values()) == {3}


def test_normalised_columns(spark):
    rows = [log_row("V", at=utc(2024, 1, 1, 15, 7), platform="M", ad_product="sky_m", browser='{"code":7}')]
    out = L.normalise_views(log_frame(spark, rows), BATCH).first()
    assert (out.stats_dttm, out.stats_hh, out.stats_minute) == (20240102, 0, 7)
    assert (out.pltfom_tp_code, out.advrts_prdt_code, out.browser_code) == ("02", "02", "7")
    assert out.media_script_no == "100" and out.site_code == "c1"


def test_attribution_pairs_count_repeats(spark):
    v = log_row("V", at=utc(2024, 5, 1, 10, 30))
    c = log_row("C", at=utc(2024, 5, 1, 10, 35))
    log = log_frame(spark, [v, v, c, c, c])
    out = L.attribute_clicks(L.valid_views(log), L.valid_clicks(log))
    assert out.where(F.col("click_yn") == 1).count() == 6


def test_views_of_one_key_are_joined_in_several_tasks(spark):
    start = utc(2024, 5, 1, 10)
    log = log_frame(spark, [log_row("V", at=start + timedelta(seconds=s)) for s in range(600)]
                    + [log_row("C", at=start + timedelta(minutes=m)) for m in range(5)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = L.labelled_views(log).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(rows) == 600 and {r.copies for r in rows} == {5}
    assert len({r.task for r in rows}) > 1


def test_budget_usage_of_an_hour_without_views(spark, scratch):
    """Five clicks make the inventory active, but nobody saw it."""
    log_frame(spark, [log_row("C", at=utc(2024, 5, 1, 10, m)) for m in range(5)]).write.parquet(f"{scratch}/ad_log.parquet")
    row = click_reports.budget_usage_by_hour(spark, scratch).first()
    assert (row.active_inventories, row.attributed_rows, row.kept_rows, row.kept_share) == (1, 0, 0, None)


def test_budget_leaves_labelled_rows_in_place(spark):
    """The chosen inventories reach the rows by a broadcast, so the rows themselves are not shuffled."""
    rows = [(10, name, clicks, 3) for name, clicks in (("a", 9), ("b", 7), ("c", 7), ("d", 5))]
    labelled = spark.createDataFrame(rows, "hour int, media_script_no string, clicks long, copies long").withColumn("wide", F.lit("x"))
    kept = L.apply_budget(labelled, max_rows=4)
    assert sorted(r.media_script_no for r in kept.collect()) == ["a", "b"]
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan


def shuffles_above(plan, *columns):
    """Most shuffles that rows with these columns pass on their way from the scan to the result."""
    above, most = [], 0
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [(d, text) for d, text in above if d < depth] + [(depth, line)]
        if "Scan" in line and all(column in line for column in columns):
            most = max(most, sum("Exchange hashpartitioning" in text for _, text in above))
    return most


@pytest.fixture
def sort_merge_only(spark):
    """Plans as for tables that are too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def busy_hour():
    """Views and clicks of an active inventory, and views of fifty others without clicks."""
    start = utc(2024, 5, 1, 10)
    return ([log_row("V", ip=f"1.1.1.{i % 9}", auid=f"u{i % 4}", at=start + timedelta(minutes=i)) for i in range(50)]
            + [log_row("C", ip=f"1.1.1.{i}", at=start + timedelta(minutes=i)) for i in range(6)]
            + [log_row("V", inventory=str(i), at=start) for i in range(200, 250)])


def test_views_of_other_inventories_are_left_out_before_the_shuffle(spark):
    log = log_frame(spark, busy_hour())
    views = L._perhaps_active(L.with_hour(L.valid_views(log)), L.active_inventories(L.valid_clicks(log)))
    assert Counter(r.inventory_id for r in views.collect()) == {"100": 50}


def test_exposures_shuffle_matched_views_once_after_the_clicks(spark, scratch, sort_merge_only):
    log_frame(spark, busy_hour()).write.parquet(f"{scratch}/ad_log.parquet")
    out = click_reports.ctr_by_exposure(spark, scratch)
    # to the clicks, to the other views of the pair and hour, and as counts for each exposure
    assert shuffles_above(out._jdf.queryExecution().executedPlan().toString(), "auid", "inventory_id") == 3
    assert sum(r.views for r in out.collect()) == 100


def test_views_are_shuffled_once_for_their_inventory_and_clicks(spark, scratch, sort_merge_only):
    log_frame(spark, busy_hour()).write.parquet(f"{scratch}/ad_log.parquet")
    rows = L.labelled_copies(spark.read.parquet(f"{scratch}/ad_log.parquet"), utc(2024, 5, 2))
    assert shuffles_above(rows._jdf.queryExecution().executedPlan().toString(), "browser", "inventory_id") == 1
    # the six addresses that clicked have 35 of the 50 views
    assert sum(r.view_copies for r in rows.collect() if r.click_yn) == 35
