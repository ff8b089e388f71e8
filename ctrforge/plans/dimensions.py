"""Dimension refresh jobs: snapshots stamped with the load hour, and billing facts.

A snapshot table is partitioned by its snapshot id (``stats_dttm``, a
yyyyMMddHH text) and keeps only the newest id, compared as an integer.
Writing the same id again replaces it; an empty result leaves the table as it
was; and since old snapshots are emptied only after the new one is stored, a
failed refresh leaves the previous snapshot in place.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ctrforge.functions import time as TM
from ctrforge.operators import dimensions as DM
from ctrforge.plans import defaults as D
from ctrforge.schemas import BILLING_COLUMNS
from ctrforge.sources import store
from ctrforge.sources.tables import Sources

SNAPSHOT_PARTITIONS = ["stats_dttm"]
BILLING_PARTITIONS = ["stats_dttm"]

#: Billing rows copied: the banner product on channel 01.
BILLING_PRODUCT = "01"
BILLING_CHANNEL = "01"


def load_hour_id(moment: datetime | None = None) -> str:
    """yyyyMMddHH of the load hour (UTC)."""
    return TM.format_hour_key(moment or datetime.now(timezone.utc))


def write_snapshot(rows: DataFrame, path: str, snapshot_id: str) -> DataFrame:
    """Store ``rows`` as snapshot ``snapshot_id`` and keep only the newest snapshot.

    Returns the rows the table holds for the newest snapshot afterwards.
    """
    spark = rows.sparkSession
    stamped = store.stage(DM.stamp(rows, snapshot_id))
    if stamped.limit(1).count() > 0:
        store.overwrite_partitions(stamped, path, SNAPSHOT_PARTITIONS)
        drop_older_snapshots(spark, path, stamped.schema)
    return read_snapshot(spark, path, stamped.schema)


def drop_older_snapshots(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Empty every snapshot partition except the newest id (integer order)."""
    ids = [str(p[0]) for p in store.stored_partitions(spark, path, SNAPSHOT_PARTITIONS)]
    if not ids:
        return
    newest = max(ids, key=int)
    older = [(i,) for i in ids if int(i) != int(newest)]
    store.clear_partitions(spark, path, schema, SNAPSHOT_PARTITIONS, older)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    stored = store.read_stored(spark, path, schema)
    stored = stored.withColumn("stats_dttm", F.col("stats_dttm").cast("string"))
    return DM.keep_latest(stored).select(*schema.fieldNames())


def newest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the newest stored snapshot, without its id.

    The id comes from the names of the stored partitions, so older snapshots
    beside it are neither read nor compared.
    """
    ids = [int(i) for (i,) in store.stored_partitions(spark, path, SNAPSHOT_PARTITIONS)]
    if not ids:
        raise FileNotFoundError(f"no snapshot is stored at {path}")
    return spark.read.parquet(path).where(F.col("stats_dttm") == max(ids)).drop("stats_dttm")


def keep_latest_snapshot(snapshots: DataFrame, path: str) -> DataFrame:
    """Rewrite the stored table at ``path`` to hold only the newest snapshot of ``snapshots``.

    ``snapshots`` must not read ``path``. An empty input leaves the table unchanged.
    """
    latest = store.stage(DM.keep_latest(snapshots))
    if latest.limit(1).count() == 0:
        return latest
    store.replace_table(latest, path, SNAPSHOT_PARTITIONS)
    return read_snapshot(latest.sparkSession, path, latest.schema)


# ------------------------------------------------------------------ refresh jobs

def refresh_product(src: Sources, path: str, snapshot_id: str) -> DataFrame:
    rows = DM.product_snapshot_rows(src.product_category, src.standard_category, src.shop_data)
    return write_snapshot(rows, path, snapshot_id)


def refresh_advertiser(src: Sources, path: str, snapshot_id: str) -> DataFrame:
    rows = DM.advertiser_snapshot_rows(src.advertiser_category, src.category_info)
    return write_snapshot(rows, path, snapshot_id)


def refresh_media(src: Sources, path: str, snapshot_id: str) -> DataFrame:
    rows = DM.media_dimension(src.media_script, src.media_site, src.media_category,
                              src.category_info, src.placement)
    return write_snapshot(rows, path, snapshot_id)


def refresh_code(src: Sources, path: str, snapshot_id: str) -> DataFrame:
    rows = src.code_table.select("code_tp_id", "code_id", "code_val", "use_yn", "code_desc")
    return write_snapshot(rows, path, snapshot_id)


def billing_rows(billing: DataFrame, first_day: int, last_day: int, advrts_tp_code: str = "01") -> DataFrame:
    """Billing rows of an inclusive day range for the banner product, channel 01,
    one targeting code and nonzero clicks."""
    return billing.where(
        F.col("stats_dttm").between(int(first_day), int(last_day))
        & (F.col("advrts_prdt_code") == BILLING_PRODUCT) & (F.col("itl_tp_code") == BILLING_CHANNEL)
        & (F.col("advrts_tp_code") == advrts_tp_code) & (F.col("click_cnt") > 0)
    ).select(*BILLING_COLUMNS)


def copy_billing(src: Sources, path: str, first_day: int, last_day: int,
                 advrts_tp_code: str = "01") -> DataFrame:
    """Copy the billing rows of a day range; a rerun replaces the days it covers."""
    rows = billing_rows(src.billing_hourly, first_day, last_day, advrts_tp_code)
    days = [(d,) for d in TM.day_numbers(first_day, last_day)]
    store.replace_covered(rows, path, BILLING_PARTITIONS, days)
    stored = store.read_stored(src.spark, path, rows.schema)
    return stored.where(F.col("stats_dttm").between(int(first_day), int(last_day))).select(*BILLING_COLUMNS)


#: Snapshots that training sets are built from.
TRAINING_SNAPSHOTS = (("advertiser", refresh_advertiser), ("media", refresh_media), ("code", refresh_code))


def refresh_for_training(src: Sources, folder: str, snapshot_id: str) -> None:
    """Refresh the snapshots that training sets are built from, below ``folder``."""
    for target, job in TRAINING_SNAPSHOTS:
        job(src, f"{folder}/{target}_snapshot", snapshot_id)


def refresh_all(src: Sources, folder: str, snapshot_id: str, first_day: int, last_day: int,
                advrts_tp_code: str = "01") -> DataFrame:
    """Refresh the four snapshots under one id, then copy billing facts.

    Returns one row per target with the snapshot id written and its row count.
    """
    counts = []
    for target, job in (("product", refresh_product), ("advertiser", refresh_advertiser),
                        ("media", refresh_media), ("code", refresh_code)):
        stored = job(src, f"{folder}/{target}_snapshot", snapshot_id)
        counts.append((target, snapshot_id, stored.where(F.col("stats_dttm") == snapshot_id).count()))
    billed = copy_billing(src, f"{folder}/billing_hourly_stats", first_day, last_day, advrts_tp_code)
    counts.append(("billing", None, billed.count()))
    return src.spark.createDataFrame(counts, "target string, snapshot_id string, rows bigint")


# ------------------------------------------------------------------ entry points

def _src(spark: SparkSession, root: str) -> Sources:
    return Sources(spark, root)


def refresh_product_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return refresh_product(_src(spark, root), D.output_path(spark, root, "product_snapshot"), load_hour_id())


def refresh_advertiser_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return refresh_advertiser(_src(spark, root), D.output_path(spark, root, "advertiser_snapshot"), load_hour_id())


def refresh_media_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return refresh_media(_src(spark, root), D.output_path(spark, root, "media_snapshot"), load_hour_id())


def refresh_code_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return refresh_code(_src(spark, root), D.output_path(spark, root, "code_snapshot"), load_hour_id())


def _billing_span(src: Sources) -> tuple[int, int]:
    row = src.billing_hourly.agg(F.min("stats_dttm").alias("lo"), F.max("stats_dttm").alias("hi")).first()
    return row["lo"], row["hi"]


def copy_billing_stats(spark: SparkSession, root: str) -> DataFrame:
    """Copy the billing rows of every billed day (targeting '01')."""
    src = _src(spark, root)
    lo, hi = _billing_span(src)
    return copy_billing(src, D.output_path(spark, root, "billing_hourly_stats"), lo, hi)


def refresh_all_dimensions(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    lo, hi = _billing_span(src)
    return refresh_all(src, D.output_path(spark, root, "dimensions"), load_hour_id(), lo, hi)


def product_standard_categories(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return DM.product_standard_categories(src.product_category, src.standard_category)


def product_property(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return DM.product_property(src.product_category, src.standard_category, src.shop_data)


def distinct_advertisers(spark: SparkSession, root: str) -> DataFrame:
    return DM.distinct_advertisers(_src(spark, root).product_category)


def category_price_stats(spark: SparkSession, root: str) -> DataFrame:
    return DM.category_price_stats(product_property(spark, root))


def category_tree_paths(spark: SparkSession, root: str) -> DataFrame:
    return DM.category_tree_paths(_src(spark, root).category_info)


def advertiser_categories(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return DM.advertiser_categories(src.advertiser_category, src.category_info)


def media_dimension(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return DM.media_dimension(src.media_script, src.media_site, src.media_category,
                              src.category_info, src.placement)


def media_size_codes(spark: SparkSession, root: str) -> DataFrame:
    return DM.media_size_codes(_src(spark, root).code_table)


def media_with_sizes(spark: SparkSession, root: str) -> DataFrame:
    return DM.media_with_sizes(media_dimension(spark, root), media_size_codes(spark, root))
