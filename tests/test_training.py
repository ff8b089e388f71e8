"""Training sets from stored labelled hours and stored snapshots."""

import os
import re
from collections import Counter
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ctrforge.operators import features as FE
from ctrforge.plans import dimensions as PD
from ctrforge.plans import labelling as P
from ctrforge.plans import training as TR
from ctrforge.sources.tables import Sources


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def stored(spark, source):
    return TR.stored_log(spark, source)


def vectors(df):
    return Counter((r.stats_dttm, r.stats_hh, tuple(r.features), r.label) for r in df.collect())


def file_times(path):
    return {str(p): p.stat().st_mtime_ns for p in Path(re.sub("^file:", "", path)).rglob("part-*")}


def test_stored_log_is_read_by_partition(spark, stored):
    hours = TR.local_hour_list(20260219, 20260220, 5)
    rows = TR.training_rows(P.read_labelled(spark, stored[0], hours), *TR.stored_dimensions(spark, stored[1]))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    labelled = [line for line in scans if "stored_labelled_log" in line]
    assert labelled and all("PartitionFilters: []" not in line and "stats_dttm" in line.split("PartitionFilters: ")[1]
                            for line in scans)
    assert "ad_log" not in plan


def test_rows_match_a_plain_join(spark, source, stored, scratch):
    """Vectors of one hour, rebuilt from collected rows with Python loops for the joins and filters."""
    hour = max(TR.stored_hours(spark, stored[0]),
               key=cache(lambda h: P.read_labelled(spark, stored[0], [h]).where("advrts_tp_code = 'AD'").count()))
    media, advertisers = (table.collect() for table in TR.stored_dimensions(spark, stored[1]))
    labelled = [r for r in Sources(spark, source).labelled_log.collect()
                if (r.stats_dttm, r.stats_hh) == hour and r.advrts_tp_code == "AD"]
    joined = [(r, m, a) for r in labelled for m in media if m.media_script_no == r.media_script_no
              for a in advertisers if a.adver_id == r.adver_id]
    devices = Counter((r.pltfom_tp_code, r.browser_code, r.os_code) for r, _, _ in joined)
    kept = [(r, m, a) for r, m, a in joined
            if None not in (r.pltfom_tp_code, r.browser_code, r.os_code)
            and devices[r.pltfom_tp_code, r.browser_code, r.os_code] >= 10
            and None not in [getattr(m, c) for c in ("script_tp_code", "media_size_code", "width", "height", "size_ratio")]
            and None not in [r.advrts_prdt_code]]
    found = TR.build_training_sets(spark, *stored, scratch + "/sets", [hour]).collect()
    assert len(found) == len(kept) > 0 and {(r.stats_dttm, r.stats_hh) for r in found} == {hour}
    assert sum(r.label for r in found) == sum(r.click_yn for r, _, _ in kept)
    sizes = Counter((m.width / 1000, m.height / 1000, m.size_ratio) for _, m, _ in kept)
    assert Counter(tuple(r.features[-3:]) for r in found) == sizes
    assert {len(r.features) for r in found} == {FE.FEATURE_WIDTH}


def test_range_is_the_union_of_its_hours_and_reruns_replace_only_them(spark, stored, scratch):
    hours = TR.stored_hours(spark, stored[0], 20260219, 20260220)
    target = scratch + "/sets"
    whole = vectors(TR.build_training_sets(spark, *stored, target, hours))
    assert whole
    before = file_times(target)
    single = sorted({key[:2] for key in whole})[0]
    again = vectors(TR.build_training_sets(spark, *stored, target, [single]))
    assert again == Counter({key: n for key, n in whole.items() if key[:2] == single})
    after = file_times(target)
    other = {path for path in before if f"stats_dttm={single[0]}/stats_hh={single[1]}/" not in path}
    assert other and {path: after[path] for path in other} == {path: before[path] for path in other}
    assert vectors(TR.read_training_sets(spark, target, hours)) == whole
    # an hour whose labels are of another targeting type only keeps no old rows
    assert TR.build_training_sets(spark, *stored, target, [single], targeting="none").count() == 0
    assert single not in {key[:2] for key in vectors(TR.read_training_sets(spark, target, hours))}


def test_an_older_snapshot_beside_the_newest_changes_nothing(spark, source, scratch):
    PD.refresh_for_training(Sources(spark, source), scratch, "2026031600")
    before = [Counter(map(tuple, table.collect())) for table in TR.stored_dimensions(spark, scratch)]
    for name, _ in PD.TRAINING_SNAPSHOTS:
        path = f"{scratch}/{name}_snapshot"
        older = PD.newest_snapshot(spark, path).select(F.lit(999).alias("stats_dttm"), "*").limit(3)
        older.write.mode("append").partitionBy("stats_dttm").parquet(path)
    assert [Counter(map(tuple, table.collect())) for table in TR.stored_dimensions(spark, scratch)] == before
    with pytest.raises(FileNotFoundError):
        PD.newest_snapshot(spark, scratch + "/none")


def test_daily_run_reports_what_it_stored(spark, source, scratch):
    hours = TR.local_hour_list(20260310, 20260310, 12)
    run = lambda: TR.run_days(spark, source, scratch, hours, "2026031600", min_clicks=2, seed=3)
    report = {tuple(r) for r in run().collect()}
    assert report and {tuple(r) for r in run().collect()} == report
    labelled = P.read_labelled(spark, scratch + "/labelled_log").collect()
    sets = TR.read_training_sets(spark, scratch + "/training_sets", hours).collect()
    count = lambda rows, name, hour: (sum((r.stats_dttm, r.stats_hh) == hour for r in rows),
                                      sum(r[name] for r in rows if (r.stats_dttm, r.stats_hh) == hour))
    assert report == {(*hour, *count(labelled, "click_yn", hour), *count(sets, "label", hour))
                      for hour in {(r.stats_dttm, r.stats_hh) for r in labelled}}
