"""Raw-log health checks, code maps and traffic reports; each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrforge.functions import codes as C
from ctrforge.functions import time as TM
from ctrforge.functions.hashing import content_digest
from ctrforge.functions.hashing import md5_bucket
from ctrforge.operators import dimensions as DM
from ctrforge.operators import geo as G
from ctrforge.operators import labeling as L
from ctrforge.schemas import RAW_LOG_COLUMNS
from ctrforge.sources import store
from ctrforge.sources.tables import Sources, read_raw_log

#: Hashing-trick dimensions used by the feature vectors.
HASH_DIMS = (20, 25, 100)

#: Sketch size (log2 of registers) of the reach estimate: about 0.8% error.
REACH_SKETCH_LG_K = 14


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_raw_log(spark, root)


def _utc_day(col: str = "created_date"):
    return TM.utc_day(col)


# ------------------------------------------------------------------ spans and health

def source_date_ranges(spark: SparkSession, root: str) -> DataFrame:
    """First and last day of the billing facts and of the raw log."""
    src = Sources(spark, root)
    billing = src.billing_hourly.agg(F.lit("billing").alias("source"),
                                     F.min("stats_dttm").cast("int").alias("first_day"),
                                     F.max("stats_dttm").cast("int").alias("last_day"))
    day = TM.day_number(_utc_day())
    log = _log(spark, root).agg(F.lit("log").alias("source"), F.min(day).alias("first_day"),
                                F.max(day).alias("last_day"))
    return billing.unionByName(log)


def daily_distinct_inventories(spark: SparkSession, root: str) -> DataFrame:
    return _log(spark, root).select(_utc_day().alias("day"), "inventory_id").distinct()


def duplicate_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct row contents and repeats per UTC day (NULL equals NULL).

    Rows are compared by a digest of all their columns, a small part of their
    size, so that a task can hold the distinct ones of its input.
    """
    text = [(F.unix_micros(c) if c == "created_date" else F.col(c)).cast("string") for c in RAW_LOG_COLUMNS]
    groups = _log(spark, root).groupBy(_utc_day().alias("day"), content_digest(*text).alias("content")).agg(
        F.count(F.lit(1)).alias("n"))
    out = groups.groupBy("day").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return out.withColumn("repeated", F.col("rows") - F.col("distinct_rows"))


#: Reasons a raw row is left out of labelling: (log type, reason, column that is empty).
EXCLUSION_REASONS = [
    ("V", "empty_campaign", "ad_campaign"),
    ("V", "empty_ad_type", "ad_type"),
    ("V", "empty_ip", "remote_ip"),
    ("C", "empty_inventory", "inventory_id"),
    ("C", "empty_campaign", "ad_campaign"),
    ("C", "empty_ip", "remote_ip"),
]


def invalid_row_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows excluded from labelling per UTC day, log type and reason."""
    t = F.col("log_type")
    reasons = [F.when((t == lt) & (F.col(c) == ""), F.lit(name)) for lt, name, c in EXCLUSION_REASONS]
    reasons.append(F.when(~t.isin("V", "C"), F.lit("other_log_type")))
    rows = _log(spark, root).select(_utc_day().alias("day"), "log_type",
                                    F.explode(F.array(*reasons)).alias("reason"))
    return rows.where(F.col("reason").isNotNull()).groupBy("day", "log_type", "reason").agg(
        F.count(F.lit(1)).alias("rows"))


def _known_inventories(spark: SparkSession, root: str) -> DataFrame:
    return Sources(spark, root).media_script.select(
        DM.decimal_text("no").alias("inventory_id")).distinct()


def unknown_inventory_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose inventory is missing from the inventory source, per UTC day."""
    unknown = _log(spark, root).join(_known_inventories(spark, root), "inventory_id", "left_anti")
    return unknown.groupBy(_utc_day().alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("log_type") == "V", 1)).alias("views"),
        F.count(F.when(F.col("log_type") == "C", 1)).alias("clicks"),
        F.countDistinct("inventory_id").alias("inventories"))


def billing_log_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Billed clicks against valid logged clicks per report-zone hour, campaign and inventory."""
    keys = ["stats_dttm", "stats_hh", "site_code", "media_script_no"]
    billing = Sources(spark, root).billing_hourly.groupBy(
        F.col("stats_dttm").cast("int").alias("stats_dttm"), F.col("stats_hh").cast("int").alias("stats_hh"),
        "site_code", DM.decimal_text("media_script_no").alias("media_script_no")).agg(
        F.sum("click_cnt").alias("billing_clicks"))
    clicks = L.valid_clicks(_log(spark, root))
    logged = clicks.groupBy(
        TM.local_day_number("created_date").alias("stats_dttm"), TM.local_hour("created_date").alias("stats_hh"),
        F.col("ad_campaign").alias("site_code"), F.col("inventory_id").alias("media_script_no")).agg(
        F.count(F.lit(1)).alias("log_clicks"))
    both = billing.join(logged, keys, "full_outer").fillna(0, subset=["billing_clicks", "log_clicks"])
    return both.select(*keys, F.col("billing_clicks").cast("long").alias("billing_clicks"),
                       F.col("log_clicks").cast("long").alias("log_clicks"),
                       (F.col("log_clicks") - F.col("billing_clicks")).cast("long").alias("diff"))


# ------------------------------------------------------------------ traffic

def heavy_ip_hitters(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` addresses by valid views per report-zone day.

    The rank filter lets Spark keep only the leading rows of each day inside
    every task before the final shuffle.
    """
    views = L.valid_views(_log(spark, root), require_inventory=True)
    per_ip = views.groupBy(TM.local_day_number("created_date").alias("stats_dttm"), "remote_ip").agg(
        F.count(F.lit(1)).alias("views"), F.countDistinct("auid").alias("cookies"))
    w = Window.partitionBy("stats_dttm").orderBy(F.col("views").desc(), F.col("remote_ip"))
    ranked = per_ip.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("stats_dttm", F.col("rank").cast("int").alias("rank"), "remote_ip", "views", "cookies")


def approx_daily_reach(spark: SparkSession, root: str, lg_k: int = REACH_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct cookies per report-zone day and inventory among valid views.

    A mergeable HLL sketch per group: partial sketches are built in every
    task and merged after the shuffle, so memory per group is fixed however
    many cookies an inventory reaches. Small groups are counted exactly by
    the sketch's list mode. Sketches skip empty strings, hence the prefix.
    """
    views = L.valid_views(_log(spark, root), require_inventory=True)
    grouped = views.groupBy(TM.local_day_number("created_date").alias("stats_dttm"), "inventory_id")
    return grouped.agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col("auid")), lg_k)).cast("double").alias("users"))


def adver_media_key(spark: SparkSession, root: str) -> DataFrame:
    """Distinct advertiser-by-site cross keys of views of known inventories."""
    src = Sources(spark, root)
    scripts = src.media_script.select(DM.decimal_text("no").alias("inventory_id"),
                                      DM.decimal_text("mediasite_no").alias("mediasite_no"))
    views = _log(spark, root).where(F.col("log_type") == "V").select("inventory_id", "adver_id")
    pairs = views.join(scripts, "inventory_id", "inner").select("adver_id", "mediasite_no").distinct()
    return pairs.withColumn("cross_key", C.cross_key("adver_id", "mediasite_no"))


# ------------------------------------------------------------------ code maps and time parts

def hour_key_shift(spark: SparkSession, root: str) -> DataFrame:
    hours = _log(spark, root).select(TM.utc_hour("created_date").alias("h")).distinct()
    return hours.select(TM.hour_key("h").alias("hour_key"), TM.hour_key(TM.shift_hours("h", 1)).alias("next_key"))


def seoul_time_parts(spark: SparkSession, root: str) -> DataFrame:
    ts = _log(spark, root).select("created_date").distinct()
    return ts.select("created_date", TM.local_day_number("created_date").alias("stats_dttm"),
                     TM.local_hour("created_date").alias("stats_hh"),
                     TM.local_minute("created_date").alias("stats_minute"))


def product_code_map(spark: SparkSession, root: str) -> DataFrame:
    return _log(spark, root).select("ad_product").distinct().select(
        "ad_product", C.product_code("ad_product").alias("code"))


def platform_code_map(spark: SparkSession, root: str) -> DataFrame:
    return _log(spark, root).select("platform").distinct().select(
        "platform", C.platform_code("platform").alias("code"))


def browser_code_extract(spark: SparkSession, root: str) -> DataFrame:
    return _log(spark, root).select("browser").distinct().select(
        "browser", C.browser_code("browser").alias("browser_code"))


def first_ip_extract(spark: SparkSession, root: str) -> DataFrame:
    return _log(spark, root).select("remote_ip").distinct().select(
        "remote_ip", C.first_ip("remote_ip").alias("ip"))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Weekday, month phase and minute bin of each report-zone day and minute in the log."""
    parts = _log(spark, root).select(TM.local_date("created_date").alias("d"),
                                     TM.local_minute("created_date").alias("stats_minute")).distinct()
    return parts.select(TM.day_number(F.col("d")).alias("stats_dttm"), "stats_minute",
                        TM.weekday_number(F.col("d")).alias("week_no"), TM.weekday_name(F.col("d")).alias("week"),
                        TM.month_phase(F.dayofmonth("d")).alias("month_cate"),
                        TM.minute_bin(F.col("stats_minute")).alias("minute_bins"))


def md5_hash_buckets(spark: SparkSession, root: str) -> DataFrame:
    values = _log(spark, root).select(F.col("adver_id").alias("value")).distinct()
    rows = values.select("value", F.explode(F.array(*[F.lit(d) for d in HASH_DIMS])).alias("dim"))
    bucket = F.lit(None).cast("int")
    for d in HASH_DIMS:
        bucket = F.when(F.col("dim") == d, md5_bucket("value", d)).otherwise(bucket)
    return rows.select("value", F.col("dim").cast("int").alias("dim"), bucket.alias("bucket"))


# ------------------------------------------------------------------ regions

def _address_regions(spark: SparkSession, root: str) -> DataFrame:
    # distinct addresses feed both the range table and the lookup; stage them once
    addresses = store.stage(G.address_numbers(_log(spark, root)))
    ranges = G.prefix_ranges_from_addresses(addresses)
    return G.lookup_region(addresses, ranges)


def ip_region_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each raw address with its IPv4 number and region from the /16 range table."""
    return _address_regions(spark, root).select("remote_ip", "ip_num", "region")


def region_ctr(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows and click rate per region of the viewer's address."""
    labelled = L.labelled_views(_log(spark, root))
    regions = _address_regions(spark, root).select("remote_ip", "region")
    joined = labelled.join(regions, "remote_ip", "left")
    out = joined.groupBy("region").agg(F.sum("copies").alias("rows"),
                                       F.sum(F.col("copies") * F.col("click_yn")).alias("clicks"))
    return out.withColumn("ctr", F.col("clicks") / F.col("rows"))


def category_media_ctr(spark: SparkSession, root: str) -> DataFrame:
    """Click rate by advertiser top category and media category."""
    src = Sources(spark, root)
    labelled = L.labelled_views(_log(spark, root))
    media = DM.media_dimension(src.media_script, src.media_site, src.media_category,
                               src.category_info, src.placement).select("media_script_no", "media_cate_name")
    advertisers = DM.advertiser_snapshot_rows(src.advertiser_category, src.category_info).select(
        "adver_id", "ctgr_nm_1")
    joined = labelled.join(media, "media_script_no", "inner").join(advertisers, "adver_id", "inner")
    out = joined.groupBy("ctgr_nm_1", "media_cate_name").agg(
        F.sum("copies").alias("rows"), F.sum(F.col("copies") * F.col("click_yn")).alias("clicks"))
    return out.withColumn("ctr", F.col("clicks") / F.col("rows"))
