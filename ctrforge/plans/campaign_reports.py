"""Entry points for planning and billing campaigns, each a function of (spark, source folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrforge.functions import time as TM
from ctrforge.operators import labeling as L
from ctrforge.operators.audience import audience_overlap, paid_clicks
from ctrforge.operators.forecast import forecast_views
from ctrforge.operators.history import with_past_rates
from ctrforge.sources.store import stage
from ctrforge.sources.tables import Sources, read_raw_log


def past_click_rates(spark: SparkSession, root: str) -> DataFrame:
    """Each stored labelled view with the click rates its inventory, campaign and both together had shown by then."""
    out = Sources(spark, root).labelled_log.select("log_dttm", "media_script_no", "site_code", "click_yn", "batch_dttm")
    for name, who in {"inventory": ["media_script_no"], "campaign": ["site_code"],
                      "pair": ["media_script_no", "site_code"]}.items():
        out = with_past_rates(out, name, who)
    return out.select("log_dttm", "media_script_no", "site_code", "click_yn",
                      *(f"{name}_{what}" for name in ("inventory", "campaign", "pair") for what in ("rows", "clicks", "ctr")))


def repeat_click_costs(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """Clicks per report-zone day and campaign, and those a cookie repeated within ``hours`` of a paid one, with costs."""
    clicks = L.valid_clicks(read_raw_log(spark, root)).select("auid", "ad_campaign", "created_date", "cpoint")
    day = TM.local_day_number("created_date").alias("stats_dttm")
    sums = lambda rows, n, cost: rows.groupBy(day, "ad_campaign").agg(F.count("*").alias(n), F.sum("cpoint").alias(cost))
    paid = sums(paid_clicks(clicks, ["auid", "ad_campaign"], hours), "paid", "paid_cost")
    money = lambda c: c.cast("decimal(23,2)")
    return (sums(clicks, "clicks", "cost").join(paid, ["stats_dttm", "ad_campaign"], "left")
            .fillna(0, subset=["paid"]).select(
                "stats_dttm", "ad_campaign", "clicks", (F.col("clicks") - F.col("paid")).alias("repeats"),
                money(F.col("cost")).alias("cost"),
                money(F.col("cost") - F.coalesce("paid_cost", F.lit(0))).alias("repeat_cost")))


def advertiser_audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of advertisers that share cookies: audience sizes, shared cookies and their part of the smaller audience."""
    views = L.valid_views(read_raw_log(spark, root)).where("adver_id <> '' and auid <> ''")
    pairs = audience_overlap(views, "adver_id", "auid").withColumnsRenamed({"a": "adver_a", "b": "adver_b"})
    return pairs.withColumn("overlap", F.col("shared_cookies") / F.least("cookies_a", "cookies_b"))


def forecast_inventory_views(spark: SparkSession, root: str, first_day: int = 20260314, last_day: int = 20260315) -> DataFrame:
    """Forecast and real views per hour and inventory for a range of report-zone days, from earlier days alone."""
    first, last = (TM.parse_day_key(day).date() for day in (first_day, last_day))
    hourly = stage(L.valid_views(read_raw_log(spark, root), require_inventory=True)
                   .groupBy("inventory_id", TM.local_date("created_date").alias("day"), TM.local_hour("created_date").alias("hour"))
                   .agg(F.count("*").alias("views")))
    return (forecast_views(hourly, first, last).join(hourly, ["inventory_id", "day", "hour"], "left")
            .select(TM.day_number(F.col("day")).alias("stats_dttm"), F.col("hour").alias("stats_hh"), "inventory_id",
                    F.coalesce("views", F.lit(0)).alias("views"), "forecast"))
