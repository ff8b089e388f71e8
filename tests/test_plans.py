"""Physical-plan checks: no Python in the tasks, no Cartesian products, filters reach the scan."""

import os

import pytest

from ctrforge.plans import click_reports, dimensions, log_reports, training
from ctrforge.sources.tables import Sources

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def executed_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    click_reports.daily_inventory_ctr, click_reports.click_attribution, click_reports.orphan_clicks,
    click_reports.inventory_row_budget, log_reports.heavy_ip_hitters, log_reports.billing_log_reconciliation,
    log_reports.region_ctr, log_reports.duplicate_raw_rows, dimensions.media_with_sizes,
    training.assemble_feature_vectors,
])
def test_no_python_or_cartesian(spark, data_dir, fn):
    plan = executed_plan(fn(spark, os.path.join(data_dir, "sf0.01")))
    assert not [f for f in FORBIDDEN if f in plan]


def test_hour_slice_is_pushed_to_the_scan(spark, data_dir):
    df = click_reports.hour_slice_scan(spark, os.path.join(data_dir, "sf0.01"), "2026031012")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "PushedFilters: [IsNotNull(created_date), GreaterThanOrEqual(created_date" in scan


def test_click_scan_reads_only_needed_columns(spark, data_dir):
    df = click_reports.active_inventories(spark, os.path.join(data_dir, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    read = scan.split("ReadSchema: ")[1]
    assert "frame_combi_key" not in read and "browser" not in read and "created_date" in read


def test_refresh_all_counts_match_each_job(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = {r.target: (r.snapshot_id, r.rows) for r in dimensions.refresh_all_dimensions(spark, root).collect()}
    src = Sources(spark, root)
    from ctrforge.operators import dimensions as DM
    assert out["code"][1] == src.code_table.count()
    assert out["media"][1] == DM.media_dimension(src.media_script, src.media_site, src.media_category,
                                                 src.category_info, src.placement).count()
    assert out["billing"][0] is None and out["product"][0] == out["advertiser"][0]
