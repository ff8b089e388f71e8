import os

import duckdb

from ctrforge.plans import click_reports as CR
from ctrforge.plans import log_reports as LR

from helpers import  utc


def test_reach_estimate_within_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    est = {(r.stats_dttm, r.inventory_id): r.users for r in LR.approx_daily_reach(spark, root).collect()}
    exact = dict(((d, i), n) for d, i, n in duckdb.execute(f"""
        SELECT CAST(strftime(created_date AT TIME ZONE 'Asia/Seoul', '%Y%m%d') AS INTEGER), inventory_id,
               count(DISTINCT auid)
        FROM '{root}/ad_log.parquet'
        WHERE log_type = 'V' AND inventory_id <> '' AND ad_campaign <> '' AND ad_type <> '' AND remote_ip <> ''
        GROUP BY 1, 2""").fetchall())
    assert set(est) == set(exact)
    errors = [abs(est[k] - n) / n for k, n in exact.items()]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors) and max(errors) <= 0.15
    assert all(est[k] == n for k, n in exact.items() if n <= 100)


def test_delay_quantiles_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r.stats_dttm: r for r in CR.approx_click_delay_quantiles(spark, root).collect()}
    pairs = CR._clicked_delays(spark, root)
    from ctrforge.operators.sampling import expand_copies
    from ctrforge.functions import time as TM
    rows = expand_copies(pairs).select(TM.local_day_number("created_date").alias("d"), "delay").collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r.d, []).append(r.delay)
    for day, delays in by_day.items():
        delays.sort()
        n = len(delays)
        assert got[day].pairs == n
        for q, value in ((0.5, got[day].p50), (0.9, got[day].p90), (0.99, got[day].p99)):
            lo = delays.index(value)
            hi = n - 1 - delays[::-1].index(value)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
