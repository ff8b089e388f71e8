"""Repeated clicks, past rates and forecasts on small made-up logs."""

import random
from datetime import date, datetime, timedelta, timezone

import duckdb

from ctrforge.operators.audience import audience_overlap, paid_clicks
from ctrforge.operators.forecast import forecast_views
from ctrforge.operators.history import with_past_rates
from ctrforge.plans.campaign_reports import forecast_inventory_views
from helpers import utc

START = utc(2026, 3, 1)


def test_repeats_start_no_new_period(spark):
    rows = [("u", "c", START + timedelta(hours=h), 5) for h in (0, 20, 30, 54)]
    rows += [("u", "c", START, 7), ("", "c", START + timedelta(hours=1), 1)]
    clicks = spark.createDataFrame(rows, "auid string, ad_campaign string, created_date timestamp, cpoint int")
    got = {(r.auid, r.created_date.replace(tzinfo=timezone.utc), r.cpoint) for r in
           paid_clicks(clicks, ["auid", "ad_campaign"]).selectExpr("auid", "cast(created_date as timestamp_ntz) created_date", "cpoint").collect()}
    assert got == {("u", START, 7), ("u", START + timedelta(hours=30), 5), ("u", START + timedelta(hours=54), 5),
                   ("", START + timedelta(hours=1), 1)}
    assert paid_clicks(clicks.limit(0), ["auid", "ad_campaign"]).count() == 0


def test_past_rates_match_a_plain_count(spark):
    draw = random.Random(3)
    rows = []
    for _ in range(300):
        seen = START + timedelta(minutes=draw.randrange(0, 600, 20))
        rows.append((seen, draw.choice(["i", "I", ""]), seen + timedelta(minutes=draw.choice([-60, 0, 20, 90])), draw.randrange(2)))
    log = spark.createDataFrame(rows + rows[:20], "log_dttm timestamp, who string, batch_dttm timestamp, click_yn int")
    rows += rows[:20]

    def past(row):
        known = [r[3] for r in rows if r[1] == row[1] and r[0] < row[0] and r[2] < row[0]]
        return len(known), sum(known), sum(known) / len(known) if known else None
    got = with_past_rates(log, "x", ["who"]).selectExpr("unix_seconds(log_dttm) at", "who", "click_yn", "x_rows", "x_clicks", "x_ctr")
    want = [(int(r[0].timestamp()), r[1], r[3], *past(r)) for r in rows]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_overlap_counts_each_cookie_once(spark):
    views = spark.createDataFrame([("a", "1"), ("a", "1"), ("b", "1"), ("B", "1"), ("a", "2"), ("b", "2"), ("c", "3")], "o string, k string")
    assert {tuple(r) for r in audience_overlap(views, "o", "k").collect()} == {
        ("B", "a", 1, 2, 1), ("B", "b", 1, 2, 1), ("a", "b", 2, 2, 2)}


def test_forecast_uses_earlier_days_only(spark):
    first = date(2026, 3, 10)
    past = [("i", first - timedelta(days=d), h, 10 + h) for d in range(1, 8) for h in range(24)] + [("old", date(2025, 1, 1), 3, 50)]
    schema = "inventory_id string, day date, hour int, views long"
    later = [("i", first, 5, 1_000_000), ("new", first, 5, 7)]
    one, two = (sorted(map(tuple, forecast_views(spark.createDataFrame(rows, schema), first, first).collect()))
                for rows in (past, past + later))
    assert one == two and len(one) == 48
    by_hour = {(i, h): f for _, h, i, f in one}
    assert by_hour["old", 3] == 0 and all(abs(by_hour["i", h] - 10 - h) < 1e-6 for h in range(24))
    assert forecast_views(spark.createDataFrame([], schema), first, first).count() == 0


def test_forecast_beats_the_week_before(spark, data_dir):
    out = forecast_inventory_views(spark, f"{data_dir}/sf0.01").toPandas()
    day = lambda n: datetime.strptime(str(n), "%Y%m%d")
    seen = duckdb.execute(f"""SELECT strftime(created_date AT TIME ZONE 'Asia/Seoul', '%Y%m%d')::INT, hour(created_date AT TIME ZONE 'Asia/Seoul'),
        inventory_id, count(*) FROM '{data_dir}/sf0.01/ad_log.parquet' WHERE log_type = 'V' AND inventory_id <> ''
        AND ad_campaign <> '' AND ad_type <> '' AND remote_ip <> '' GROUP BY ALL""").fetchall()
    views = {(day(d), h, i): n for d, h, i, n in seen}
    before = [views.get((day(d) - timedelta(days=7), h, i), 0) for d, h, i in zip(out.stats_dttm, out.stats_hh, out.inventory_id)]
    assert out.views.tolist() == [views.get((day(d), h, i), 0) for d, h, i in zip(out.stats_dttm, out.stats_hh, out.inventory_id)]
    assert out.views.sum() >= 500 and (out.forecast >= 0).all()
    assert ((out.forecast - out.views) ** 2).mean() <= 0.75 * ((out.views - before) ** 2).mean()
