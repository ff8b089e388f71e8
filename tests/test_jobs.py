import os
from datetime import timedelta

from pyspark.sql import functions as F

from ctrforge.functions.time import local_day_number
from ctrforge.plans import click_reports
from ctrforge.plans import labelling as P
from ctrforge.plans import training as TR

from helpers import log_frame, log_row, utc


def small_log(spark, folder):
    base = utc(2024, 5, 1, 10)
    rows = []
    for h in range(3):
        for i in range(4):
            rows.append(log_row("V", ip=f"1.1.1.{i}", at=base + timedelta(hours=h, minutes=i)))
            rows.append(log_row("C", ip=f"1.1.1.{i}", at=base + timedelta(hours=h, minutes=30 + i)))
    log_frame(spark, rows).write.parquet(f"{folder}/ad_log.parquet")
    return ["2024050110", "2024050111", "2024050112"]


def stored_hours(spark, path):
    return sorted({(r.stats_dttm, r.stats_hh) for r in spark.read.parquet(path).select("stats_dttm", "stats_hh").collect()})


def test_labelling_rerun_replaces_covered_hours_only(spark, scratch):
    keys = small_log(spark, scratch)
    target = scratch + "/labelled"
    batch = utc(2030, 1, 1)
    first = P.run_labelling(spark, scratch, target, keys, batch_dttm=batch, min_clicks=1, seed=1)
    n = first.count()
    assert n > 0 and stored_hours(spark, target) == [(20240501, 19), (20240501, 20), (20240501, 21)]
    again = P.run_labelling(spark, scratch, target, keys, batch_dttm=batch, min_clicks=1, seed=1)
    assert again.count() == n and spark.read.parquet(target).count() == n
    # a rerun of the last hour that now yields nothing empties that hour and keeps the others
    P.run_labelling(spark, scratch, target, keys[-1:], batch_dttm=batch, min_clicks=100, seed=1)
    assert stored_hours(spark, target) == [(20240501, 19), (20240501, 20)]


def test_backfill_start_hour_applies_to_every_day():
    keys = P.backfill_hour_keys(20240501, 20240502, 22)
    assert keys == ["2024050122", "2024050123", "2024050222", "2024050223"]
    assert TR.local_hour_list(20240501, 20240502, 23) == [(20240501, 23), (20240502, 23)]


def test_local_hours_map_to_utc():
    got = TR.utc_hours_of_local([(20240502, 0), (20240501, 9)])
    assert got == [utc(2024, 5, 1, 15), utc(2024, 5, 1, 0)]


def test_labelled_rows_have_keys_in_range_and_distinct(spark, scratch):
    keys = small_log(spark, scratch)
    out = P.run_labelling(spark, scratch, scratch + "/l2", keys, batch_dttm=utc(2030, 1, 1), min_clicks=1, seed=2)
    keys_seen = [r.random_sample for r in out.collect()]
    assert all(0.0 <= k < 1.0 for k in keys_seen) and len(set(keys_seen)) == len(keys_seen)
    assert out.where(F.col("batch_dttm") != F.lit(utc(2030, 1, 1))).count() == 0


def test_hourly_sample_is_exact_on_the_log(spark, data_dir):
    import os
    from collections import Counter
    from ctrforge.sources.tables import read_raw_log
    log = read_raw_log(spark, os.path.join(data_dir, "sf0.01"))
    batch = utc(2030, 1, 1)
    full = Counter((r.stats_dttm, r.stats_hh) for r in
                   P.labelled_rows(log, batch, None, max_rows=None, sample_size=None, random_key=False).collect())
    sampled = Counter((r.stats_dttm, r.stats_hh) for r in
                      P.labelled_rows(log, batch, None, max_rows=None, sample_size=3, seed=9).collect())
    assert sampled == Counter({h: min(3, n) for h, n in full.items()})


def test_budget_in_labelling_matches_budget_report(spark, data_dir):
    import os
    from ctrforge.functions import time as TM
    from ctrforge.plans import click_reports as CR
    from ctrforge.sources.tables import read_raw_log
    root = os.path.join(data_dir, "sf0.01")
    log = read_raw_log(spark, root)
    rows = P.labelled_rows(log, utc(2030, 1, 1), None, max_rows=5, sample_size=None, random_key=False)
    got = {(r.h, r.media_script_no) for r in rows.select(TM.utc_hour("log_dttm").alias("h"), "media_script_no").distinct().collect()}
    want = {(r.hour, r.inventory_id) for r in CR.inventory_row_budget(spark, root, max_rows=5).where(F.col("rows") > 0).collect()}
    assert got == want and len(want) > 0


def test_weekday_quota_is_exact(spark, data_dir):
    import os
    from collections import Counter
    from ctrforge.plans import click_reports as CR
    root = os.path.join(data_dir, "sf0.01")
    out = CR.weekday_quota_sample(spark, root, targeting="ALL", sample_cnt=14)
    got = Counter(r.week_no for r in out.collect())
    labelled = CR._labelled(spark, root).where(F.col("advrts_prdt_code") == "01")
    days = Counter(r.stats_dttm for r in labelled.select("stats_dttm").collect())
    from datetime import date
    eligible = Counter()
    for d, n in days.items():
        eligible[date(d // 10000, d // 100 % 100, d % 100).isoweekday()] += n
    assert got == Counter({w: min(2, n) for w, n in eligible.items()})
    assert all("." in r.remote_ip or r.remote_ip == "" or r.remote_ip.isdigit() for r in out.collect())


def test_delay_quantiles_are_the_smallest_delays_that_cover_the_share(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    pairs = click_reports.click_attribution(spark, root).where("click_yn = 1").select(
        local_day_number("log_dttm").alias("day"),
        (F.unix_seconds("click_dttm") - F.unix_seconds("log_dttm")).alias("delay")).collect()
    found = click_reports.approx_click_delay_quantiles(spark, root).collect()
    assert found and {r.stats_dttm for r in found} == {r.day for r in pairs}
    for row in found:
        delays = sorted(r.delay for r in pairs if r.day == row.stats_dttm)
        assert row.pairs == len(delays)
        assert [row.p50, row.p90, row.p99] == [delays[-(-len(delays) * p // 100) - 1] for p in (50, 90, 99)]
