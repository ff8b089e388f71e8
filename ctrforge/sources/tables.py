"""Reading the source tables.

Each source is a Parquet dataset ``<root>/<name>.parquet``. Readers return lazy
DataFrames; Catalyst prunes columns and pushes filters into the scan, so
callers select and filter instead of reading eagerly.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrforge.schemas import RAW_LOG_COLUMNS

#: Source tables of the ad network.
SOURCE_TABLES = (
    "ad_log", "media_site", "media_script", "placement", "category_info",
    "media_category", "advertiser_category", "standard_category",
    "product_category", "shop_data", "code_table", "billing_hourly", "labelled_log",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_raw_log(spark: SparkSession, root: str, start: datetime | None = None,
                 end: datetime | None = None) -> DataFrame:
    """The raw log, optionally limited to ``start <= created_date < end``.

    The range is a plain comparison on the raw timestamp so that it reaches
    the Parquet reader as a pushed filter (and prunes day partitions of a
    stored log).
    """
    log = read_table(spark, root, "ad_log").select(*RAW_LOG_COLUMNS)
    return time_slice(log, "created_date", start, end)


def time_slice(df: DataFrame, ts: str, start: datetime | None, end: datetime | None) -> DataFrame:
    if start is not None:
        df = df.where(F.col(ts) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(ts) < F.lit(end))
    return df


class Sources:
    """Lazy accessors for every source table under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def log(self, start: datetime | None = None, end: datetime | None = None) -> DataFrame:
        return read_raw_log(self.spark, self.root, start, end)
