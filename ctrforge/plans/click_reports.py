"""Entry points of the labelling domain, each a function of (spark, source folder).

They read the raw log under ``root`` and return a DataFrame; the ones that
store tables write below the shared checkpoint folder and return what they
stored. Hours are UTC; day, hour and minute columns are in the report zone.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrforge.functions import codes as C
from ctrforge.functions import time as TM
from ctrforge.operators import dimensions as DM
from ctrforge.operators import labeling as L
from ctrforge.operators import sampling as S
from ctrforge.plans import defaults as D
from ctrforge.plans import labelling as P
from ctrforge.schemas import LABELLED_COLUMNS, RAW_LOG_COLUMNS
from ctrforge.sources.tables import Sources, read_raw_log


# ------------------------------------------------------------------ scans and filters

def hour_slice_scan(spark: SparkSession, root: str, hour_key: str | None = None) -> DataFrame:
    """Raw-log rows of one UTC hour, all 26 columns (default: the busiest hour)."""
    hour = TM.parse_hour_key(hour_key or D.busiest_hour_key(spark, root))
    return read_raw_log(spark, root, hour, hour + timedelta(hours=1)).select(*RAW_LOG_COLUMNS)


def valid_clicks(spark: SparkSession, root: str, hour_key: str | None = None) -> DataFrame:
    """Valid clicks of UTC hours H and H+1 with their attribution keys."""
    hour = TM.parse_hour_key(hour_key or D.busiest_hour_key(spark, root))
    log = read_raw_log(spark, root, hour, hour + timedelta(hours=2))
    return L.valid_clicks(log).select(
        F.col("created_date").alias("click_dttm"), F.col("inventory_id").alias("media_script_no"),
        F.col("ad_campaign").alias("site_code"), "remote_ip")


def valid_views(spark: SparkSession, root: str, hour_key: str | None = None) -> DataFrame:
    """Valid views of one UTC hour, all 26 columns."""
    hour = TM.parse_hour_key(hour_key or D.busiest_hour_key(spark, root))
    return L.valid_views(read_raw_log(spark, root, hour, hour + timedelta(hours=1)))


def normalised_views(spark: SparkSession, root: str) -> DataFrame:
    """Every valid view of the log in the stored column layout."""
    log = read_raw_log(spark, root)
    return L.normalise_views(L.valid_views(log), D.batch_time(spark, root))


# ------------------------------------------------------------------ inventories

def active_inventories(spark: SparkSession, root: str, min_clicks: int = L.MIN_CLICKS) -> DataFrame:
    clicks = L.valid_clicks(read_raw_log(spark, root))
    return L.active_inventories(clicks, min_clicks).select("hour", "inventory_id", "clicks")


def inventory_click_rank(spark: SparkSession, root: str, min_clicks: int = L.MIN_CLICKS) -> DataFrame:
    active = active_inventories(spark, root, min_clicks)
    return L.rank_inventories(active).select("hour", "inventory_id", "clicks",
                                             F.col("rank").cast("int").alias("rank"))


def inventory_row_budget(spark: SparkSession, root: str, min_clicks: int = L.MIN_CLICKS,
                         max_rows: int = L.MAX_ROWS) -> DataFrame:
    """Per hour, the leading active inventories whose attributed rows fit the budget.

    Attributed rows are counted from per-key click counts (a view with k
    matching clicks stands for max(k, 1) rows), never by pairing rows.
    """
    log = read_raw_log(spark, root)
    key_counts = L.click_key_counts(L.valid_clicks(log))
    ranked = L.rank_inventories(L.active_from_key_counts(key_counts, min_clicks))
    rows = L.matched_views(log, key_counts, ranked).groupBy("hour", "inventory_id").agg(
        F.sum(F.greatest("matched_clicks", F.lit(1))).alias("rows"))
    chosen = L.row_budget(ranked, rows, max_rows)
    return chosen.select("hour", "inventory_id", F.col("rank").cast("int").alias("rank"),
                         F.col("rows").cast("long").alias("rows"), "rows_before")


# ------------------------------------------------------------------ attribution

def click_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Every valid view with each matching click of its hour or the next, labelled."""
    log = read_raw_log(spark, root)
    return L.attribute_clicks(L.valid_views(log), L.valid_clicks(log)).drop("hour")


def _clicked_delays(spark: SparkSession, root: str) -> DataFrame:
    log = read_raw_log(spark, root)
    return L.delay_seconds(L.attribution_pairs(L.valid_views(log), L.valid_clicks(log)))


#: Click-delay histogram buckets: name and upper bound in seconds (exclusive).
DELAY_BUCKETS = [("before_view", 0), ("under_1m", 60), ("under_5m", 300),
                 ("under_1h", 3600), ("under_2h", 7200), ("later", None)]


def click_delay_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Attributed (view, click) rows per delay bucket, with their share."""
    d = F.col("delay")
    bucket = None
    for name, upper in DELAY_BUCKETS:
        if upper is None:
            bucket = bucket.otherwise(F.lit(name))
        else:
            bucket = F.when(d < upper, F.lit(name)) if bucket is None else bucket.when(d < upper, F.lit(name))
    counts = _clicked_delays(spark, root).groupBy(bucket.alias("bucket")).agg(
        F.sum("copies").alias("pairs"))
    # at most six rows, so the window over all of them is cheap
    total = F.sum("pairs").over(Window.partitionBy())
    return counts.select("bucket", "pairs", (F.col("pairs") / total).alias("share"))


def approx_click_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """p50, p90 and p99 click delay per report-zone day: the smallest delay that covers the share.

    Pairs are counted per day and delay first. Delays span three hours, so a
    day has at most 10,800 counts to put in order.
    """
    counts = (_clicked_delays(spark, root).groupBy(TM.local_day_number("created_date").alias("stats_dttm"), "delay")
              .agg(F.sum("copies").alias("copies")))
    day = Window.partitionBy("stats_dttm")
    counts = (counts.withColumn("reached", F.sum("copies").over(day.orderBy("delay")))
              .withColumn("pairs", F.sum("copies").over(day)))

    def quantile(percent: int):
        return F.min(F.when(F.col("reached") * 100 >= F.col("pairs") * percent, F.col("delay"))).alias(f"p{percent}")

    return counts.groupBy("stats_dttm", "pairs").agg(quantile(50), quantile(90), quantile(99))


def orphan_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Valid clicks per UTC hour and inventory, and how many label no valid view."""
    log = read_raw_log(spark, root)
    # each view covers clicks of its hour and the next; one distinct over both
    view_keys = (L.with_hour(L.valid_views(log))
                 .select(*L.KEY, F.explode(F.array(F.col("hour"), TM.shift_hours("hour", 1))).alias("hour"))
                 .distinct().withColumn("seen", F.lit(True)))
    clicks = (L.with_hour(L.valid_clicks(log)).groupBy(*L.KEY, "hour")
              .agg(F.count(F.lit(1)).alias("n")))
    joined = clicks.join(view_keys, on=[*L.KEY, "hour"], how="left")
    return joined.groupBy("hour", "inventory_id").agg(
        F.sum("n").alias("clicks"),
        F.sum(F.when(F.col("seen").isNull(), F.col("n")).otherwise(0)).alias("orphans"))


def ctr_by_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Click rate by how many times a cookie had seen the campaign, as a base for frequency limits."""
    log = read_raw_log(spark, root)
    out = L.exposure_counts(L.all_matched_views(log), L.valid_views(log), ["auid", "ad_campaign"])
    return out.withColumn("ctr", F.col("clicked_views") / F.col("views"))


def product_category_costs(spark: SparkSession, root: str) -> DataFrame:
    """Views, clicks and click costs per report-zone day and standard category of the product.

    Rows are summed per product before they meet the categories, so a product
    with many views costs one row a day; products without a category form a
    group of their own.
    """
    log, src = read_raw_log(spark, root), Sources(spark, root)
    one = lambda rows, kind: rows.select(TM.local_day_number("created_date").alias("stats_dttm"), "adver_id",
                                         F.col("product_code").alias("pcode"), F.lit(kind).alias("click"), "cpoint")
    rows = one(L.valid_views(log), 0).unionByName(one(L.valid_clicks(log), 1))
    clicked = F.col("click") == 1
    products = rows.groupBy("stats_dttm", "adver_id", "pcode").agg(
        F.count(F.when(~clicked, 1)).alias("views"), F.count(F.when(clicked, 1)).alias("clicks"),
        F.sum(F.when(clicked, F.col("cpoint"))).alias("cost"))
    categories = (DM.product_standard_categories(src.product_category, src.standard_category)
                  .select("adver_id", "pcode", "first_cate", "second_cate").distinct())
    out = products.join(categories, ["adver_id", "pcode"], "left").groupBy("stats_dttm", "first_cate", "second_cate").agg(
        F.sum("views").alias("views"), F.sum("clicks").alias("clicks"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(23,2)").alias("cost"))
    return (out.withColumn("ctr", F.when(F.col("views") > 0, F.col("clicks") / F.col("views")))
            .withColumn("cost_per_click", F.when(F.col("clicks") > 0, F.col("cost").cast("double") / F.col("clicks"))))


# ------------------------------------------------------------------ labelled log

def _labelled(spark: SparkSession, root: str, **kwargs):
    log = read_raw_log(spark, root)
    return P.labelled_rows(log, D.batch_time(spark, root), None, seed=D.SEED, **kwargs)


def label_clicked_views(spark: SparkSession, root: str) -> DataFrame:
    """Label every hour of the log and store it partitioned by day and hour."""
    return P.run_labelling(spark, root, D.output_path(spark, root, "labelled_log"), None,
                           batch_dttm=D.batch_time(spark, root), seed=D.SEED)


def backfill_labelled_log(spark: SparkSession, root: str, from_hh: int = 0) -> DataFrame:
    """Label every hour of the log's UTC day span from ``from_hh`` in one plan."""
    first, last = D.log_span_days(spark, root)
    return P.run_backfill(spark, root, D.output_path(spark, root, "labelled_log_backfill"), first, last,
                          from_hh, batch_dttm=D.batch_time(spark, root), seed=D.SEED)


def daily_inventory_ctr(spark: SparkSession, root: str, min_clicks: int = L.MIN_CLICKS) -> DataFrame:
    """Which views were clicked: views, clicked views and fan-out rows per day and inventory."""
    c = L.labelled_views(read_raw_log(spark, root), min_clicks=min_clicks)
    out = c.groupBy("stats_dttm", "media_script_no").agg(
        F.sum("view_copies").alias("views"),
        F.sum(F.when(F.col("click_yn") == 1, F.col("view_copies")).otherwise(0)).alias("clicked_views"),
        F.sum("copies").alias("rows"))
    return out.withColumn("ctr", F.col("clicked_views") / F.col("views"))


def hourly_ctr_by_product_platform(spark: SparkSession, root: str) -> DataFrame:
    c = L.labelled_views(read_raw_log(spark, root))
    out = c.groupBy("stats_dttm", "stats_hh", "advrts_prdt_code", "pltfom_tp_code").agg(
        F.sum("copies").alias("rows"), F.sum(F.col("copies") * F.col("click_yn")).alias("clicks"))
    return out.withColumn("ctr", F.col("clicks") / F.col("rows"))


def hourly_uniform_sample(spark: SparkSession, root: str, n: int = L.SAMPLE_SIZE) -> DataFrame:
    """Exactly min(n, rows) labelled rows per hour, uniform without replacement."""
    return _labelled(spark, root, sample_size=n, random_key=False)


def random_sample_key(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows with a stored uniform key, repeatable for the seed."""
    return _labelled(spark, root)


def tenth_table_sample(spark: SparkSession, root: str, fraction: float = 0.1) -> DataFrame:
    """Each labelled row kept independently with probability ``fraction``."""
    rows = _labelled(spark, root)
    return S.bernoulli_sample(rows, fraction, D.SEED, LABELLED_COLUMNS, ordinal=None, salt="tenth")


def random_band_filter(spark: SparkSession, root: str, r: float = 0.3) -> DataFrame:
    """Labelled rows whose stored key lies strictly inside (r, r + 0.05)."""
    return S.band_filter(_labelled(spark, root), r)


def weekday_quota_sample(spark: SparkSession, root: str, first_day: int | None = None,
                         last_day: int | None = None, targeting: str = "AD",
                         sample_cnt: int = 10_000) -> DataFrame:
    """An equal quota of banner rows per weekday, uniform and repeatable."""
    rows = _labelled(spark, root)
    if first_day is not None:
        rows = rows.where(F.col("stats_dttm") >= first_day)
    if last_day is not None:
        rows = rows.where(F.col("stats_dttm") <= last_day)
    rows = rows.where(F.col("advrts_prdt_code") == "01")
    if targeting != "ALL":
        rows = rows.where(F.col("advrts_tp_code") == targeting)
    day = F.to_date(F.col("stats_dttm").cast("string"), "yyyyMMdd")
    rows = rows.withColumn("week_no", TM.weekday_number(day))
    picked = S.take_per_group(rows, ["week_no"], sample_cnt // 7, D.SEED, LABELLED_COLUMNS,
                              ordinal=None, salt="weekday_quota")
    cols = [c for c in LABELLED_COLUMNS if c not in ("batch_dttm", "random_sample")]
    return picked.withColumn("remote_ip", C.first_ip("remote_ip")).select(*cols, "week_no")


# ------------------------------------------------------------------ labelling health

def budget_usage_by_hour(spark: SparkSession, root: str, min_clicks: int = L.MIN_CLICKS,
                         max_rows: int = L.MAX_ROWS) -> DataFrame:
    """Per UTC hour: active inventories, those the row budget takes, and the rows it keeps."""
    log = read_raw_log(spark, root)
    key_counts = L.click_key_counts(L.valid_clicks(log))
    ranked = L.rank_inventories(L.active_from_key_counts(key_counts, min_clicks))
    rows = L.inventory_rows(L.labelled_views(log, min_clicks=min_clicks))
    both = ranked.join(rows, ["hour", "inventory_id"], "left").fillna(0, subset=["rows"])
    chosen = L.row_budget(ranked, rows, max_rows).select("hour", "inventory_id", F.lit(True).alias("taken"))
    flagged = both.join(chosen, ["hour", "inventory_id"], "left")
    taken = F.col("taken").isNotNull()
    out = flagged.groupBy("hour").agg(
        F.count(F.lit(1)).alias("active_inventories"),
        F.count(F.when(taken, 1)).alias("taken_inventories"),
        F.sum("rows").cast("long").alias("attributed_rows"),
        F.sum(F.when(taken, F.col("rows")).otherwise(0)).cast("long").alias("kept_rows"))
    return out.withColumn("kept_share", F.when(F.col("attributed_rows") > 0, F.col("kept_rows") / F.col("attributed_rows")))


def sample_ctr_bias(spark: SparkSession, root: str, sample_size: int = L.SAMPLE_SIZE) -> DataFrame:
    """Per report-zone hour: click rate of the hourly sample against all budgeted labelled rows."""
    copies = P.budgeted_copies(read_raw_log(spark, root), D.batch_time(spark, root))
    sample = P.sampled_rows(copies, sample_size, D.SEED).withColumn("copies", F.lit(1))

    def rates(df: DataFrame, prefix: str) -> DataFrame:
        rows = F.sum("copies")
        return df.groupBy("stats_dttm", "stats_hh").agg(
            rows.alias(f"{prefix}_rows"), (F.sum(F.col("copies") * F.col("click_yn")) / rows).alias(f"{prefix}_ctr"))

    both = rates(copies, "all").join(rates(sample, "sample"), ["stats_dttm", "stats_hh"], "left")
    return both.withColumn("ctr_gap", F.col("sample_ctr") - F.col("all_ctr"))
