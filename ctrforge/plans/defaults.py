"""Run parameters that the entry points derive from the data itself.

Entry points take only (spark, source folder). Where a job needs an hour, a
batch time or an output folder, these helpers pick a deterministic value:
the busiest hour of the log, the end of the log's last hour, and folders under
the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ctrforge.functions import time as TM
from ctrforge.session import work_path
from ctrforge.sources.tables import read_raw_log

#: Seed of the repeatable samples drawn by the entry points.
SEED = 42


def busiest_hour_key(spark: SparkSession, root: str) -> str:
    """yyyyMMddHH of the UTC hour with the most raw-log rows (earliest on a tie)."""
    row = (read_raw_log(spark, root)
           .groupBy(TM.hour_key(TM.utc_hour("created_date")).alias("k"))
           .count().orderBy(F.col("count").desc(), F.col("k")).first())
    return row["k"]


def batch_time(spark: SparkSession, root: str) -> datetime:
    """End of the last hour present in the log, as the batch stamp of a run."""
    row = read_raw_log(spark, root).select(
        TM.hour_key(TM.utc_hour(F.max("created_date"))).alias("k")).first()
    return TM.parse_hour_key(row["k"]) + timedelta(hours=1)


def log_span_days(spark: SparkSession, root: str, tz: str = "UTC") -> tuple[int, int]:
    """First and last day (yyyyMMdd) of the log in ``tz``."""
    day = TM.day_number(TM.utc_day("created_date")) if tz == "UTC" else \
        TM.local_day_number("created_date", tz)
    row = read_raw_log(spark, root).select(day.alias("d")).agg(
        F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    return row["lo"], row["hi"]


def output_path(spark: SparkSession, root: str, name: str) -> str:
    """Folder of a table an entry point stores for the sources under ``root``.

    Tables of different source folders never share a folder (or a stream
    checkpoint): the folder holds the source folder's name and a short hash of
    its full path.
    """
    import hashlib
    clean = root.rstrip("/")
    key = clean.rsplit("/", 1)[-1] + "-" + hashlib.sha1(clean.encode("utf-8")).hexdigest()[:8]
    return work_path(spark, "tables", key, name)
