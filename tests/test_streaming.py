import os
import time
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ctrforge.plans import labelling as P
from ctrforge.plans.defaults import output_path
from ctrforge.streaming import hourly as H
from ctrforge.streaming import jobs

from helpers import log_frame, log_row, utc


TWO_DAYS = timedelta(days=2)


def write_files(spark, folder, chunks):
    """One Parquet file per chunk, written in order (file order = stream order); None skips a number."""
    paths = []
    for i, rows in enumerate(chunks):
        if rows is None:
            continue
        path = f"{folder}/part-{i:03d}"
        log_frame(spark, rows).coalesce(1).write.parquet(path)
        files = [f for f in os.listdir(path) if f.endswith(".parquet")]
        target = f"{folder}/log/{i:03d}.parquet"
        os.makedirs(f"{folder}/log", exist_ok=True)
        os.link(f"{path}/{files[0]}", target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(target)
        time.sleep(0.01)
    return f"{folder}/log/*.parquet"


def traffic():
    base = utc(2024, 5, 1, 10)
    rows = []
    for h in range(4):
        for i in range(6):
            rows.append(log_row("V", ip=f"1.1.1.{i}", at=base + timedelta(hours=h, minutes=i)))
            rows.append(log_row("C", ip=f"1.1.1.{i}", at=base + timedelta(hours=h, minutes=20 + i)))
    # made-up replay: rows three days older arrive after newer ones and are late
    rows.append(log_row("C", ip="1.1.1.0", at=base - timedelta(days=3)))
    rows.append(log_row("V", ip="1.1.1.0", at=base + timedelta(days=3)))
    rows.append(log_row("C", ip="1.1.1.1", at=base + timedelta(hours=2)))
    return rows


def run_counts(spark, glob, folder, files_per_trigger):
    state = H.StreamState(spark, folder, TWO_DAYS)

    def handle(batch, batch_id):
        rows = H._prepare_batch(state, batch, batch_id)
        state.write_batch("counts", H.hourly_counts(rows), batch_id)

    H._run(H.read_log_stream(spark, glob, files_per_trigger), handle, state.path("checkpoint"))
    return Counter({(r.hour, r.inventory_id): (r.views, r.clicks) for r in H.final_counts(state).collect()})


def test_counts_do_not_depend_on_batch_size(spark, scratch):
    rows = traffic()
    glob = write_files(spark, scratch, [rows[i:i + 7] for i in range(0, len(rows), 7)])
    one = run_counts(spark, glob, scratch + "/a", 100)
    many = run_counts(spark, glob, scratch + "/b", 1)
    assert one == many
    again = run_counts(spark, glob, scratch + "/b", 1)
    assert again == many
    late_click_hour = utc(2024, 5, 1, 12)
    # the click at 12:00 arrives after a row three days newer, so it is late
    assert many[(late_click_hour.replace(tzinfo=None), "100")] == (6, 6) or \
        many[(late_click_hour, "100")] == (6, 6)


def stream_labels(spark, glob, folder):
    state = H.run_labelling_stream(spark, glob, folder, min_clicks=3, allowance=TWO_DAYS)
    return Counter(tuple(r) for r in H.current_labels(state, min_clicks=3).collect()), state


def batch_labels(spark, rows):
    batch = P.labelled_rows(log_frame(spark, rows), utc(2030, 1, 1), None, min_clicks=3, max_rows=None,
                            sample_size=None, random_key=False)
    return Counter(tuple(r) for r in batch.select(*H.STREAM_LABEL_COLUMNS).collect())


def test_stream_labels_match_batch_labels(spark, scratch):
    rows = traffic()[:-3]
    glob = write_files(spark, scratch, [rows[i:i + 12] for i in range(0, len(rows), 12)])
    got, _ = stream_labels(spark, glob, scratch + "/s")
    # views of the first three hours also match the next hour's click from the same address
    assert got == batch_labels(spark, rows) and sum(got.values()) == 42
    # a second start finds every batch committed and closes nothing new
    assert stream_labels(spark, glob, scratch + "/s")[0] == got


@pytest.fixture()
def seoul(monkeypatch, spark):
    """Run a test with the process and the session in another time zone."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    monkeypatch.setenv("TZ", "Asia/Seoul")
    time.tzset()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    yield
    spark.conf.set("spark.sql.session.timeZone", zone)
    monkeypatch.undo()
    time.tzset()


def test_stream_goes_on_with_new_files(spark, scratch, seoul):
    """Stopped inside an hour, extended by rows of that hour and of a week later, and started again."""
    first = traffic()[:-3]
    later = [log_row(kind, ip=f"1.1.1.{i}", at=utc(2024, 5, 8, 9, i)) for i in range(4) for kind in "VC"]
    last = [log_row(kind, ip="1.1.1.9", at=utc(2024, 5, 8, 10, 1)) for kind in "VCCC"]
    glob = write_files(spark, scratch, [first[:15], first[15:20]])
    assert stream_labels(spark, glob, scratch + "/s")[0] == batch_labels(spark, first[:20])
    write_files(spark, scratch, [None, None, first[20:], later, last])
    got, state = stream_labels(spark, glob, scratch + "/s")
    assert got == batch_labels(spark, first + later + last)
    # the first day is closed; its rows have left the pending table
    pending = state.read("pending", H.PENDING_SCHEMA)
    assert pending.where("created_date < '2024-05-07'").count() == 0 and pending.count() == len(later + last)


def test_copies_far_ahead_of_their_originals_are_not_late_by_default(spark, scratch):
    """Made-up order: a copy of a row stands ten days before rows that are older than it."""
    rows = [log_row("C", at=utc(2024, 5, 11, 9))] + [log_row("C", at=utc(2024, 5, 1, 10)) for _ in range(3)]
    state = H.run_hourly_counts(spark, write_files(spark, scratch, [rows]), scratch + "/s")
    assert sorted(r.clicks for r in H.final_counts(state).collect()) == [1, 3]


def test_only_blocks_that_raise_the_maximum_are_read_in_order(spark, monkeypatch):
    """Made-up log of one file whose rows jump back and forth by days, in blocks of two rows."""
    monkeypatch.setattr(H, "BLOCK_ROWS", 2)
    days = [20, 0, 1, 19, 30, 3, 25, 2]
    batch = spark.createDataFrame([(utc(2024, 5, 1) + timedelta(days=day), utc(2024, 7, 1), "log", row) for row, day in enumerate(days)],
                                  "created_date timestamp, _mtime timestamp, _file string, _row long")
    late = {r["_row"]: r.late for r in H.flag_late(batch, None, TWO_DAYS).collect()}
    assert late == {row: day < max(days[:row], default=0) - 2 for row, day in enumerate(days)}
    blocks = H.ordered_blocks(batch.selectExpr("*", "_row div 2 as _block"), F.lit(None).cast("timestamp"), TWO_DAYS)
    assert [r["_mixed"] for r in blocks.orderBy("_block").collect()] == [True, False, True, False]


def test_entry_points_read_many_small_files_in_one_batch(spark, scratch):
    """Made-up log of twelve files; a batch for each would take twelve times as long."""
    rows = traffic()[:-3]
    write_files(spark, scratch, [rows[i:i + 4] for i in range(0, len(rows), 4)])
    os.rename(f"{scratch}/log", f"{scratch}/ad_log.parquet")
    labels = jobs.label_views_stream(spark, scratch).select(*H.STREAM_LABEL_COLUMNS)
    assert Counter(tuple(r) for r in labels.collect()) == Counter(tuple(r) for r in P.labelled_rows(
        log_frame(spark, rows), utc(2030, 1, 1), None, max_rows=None, sample_size=None).select(*H.STREAM_LABEL_COLUMNS).collect())
    assert sum(r.views for r in jobs.stream_hourly_ctr(spark, scratch).collect()) == 24
    for name in ("stream_labels", "stream_hourly_counts"):
        assert H.StreamState(spark, output_path(spark, scratch, name)).next_batch() == 1
