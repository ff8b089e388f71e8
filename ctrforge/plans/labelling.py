"""The hourly click-labelling job and its range backfill.

One plan labels any set of UTC hours: the hour is a column, so a backfill over
months is the same query as a single hour, and its result equals the union of
single-hour runs. The stored labelled log is partitioned by report-zone day and
hour (``stats_dttm``, ``stats_hh``); a run replaces exactly the hours it covers.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrforge.functions import time as TM
from ctrforge.operators import labeling as L
from ctrforge.operators.sampling import expand_copies, take_per_group, with_uniform_key
from ctrforge.schemas import LABELLED_COLUMNS, LABELLED_SCHEMA
from ctrforge.sources import store
from ctrforge.sources.ingest import read_stored_log
from ctrforge.sources.tables import read_raw_log

LABELLED_PARTITIONS = ["stats_dttm", "stats_hh"]
CONTENT = L.LABELLED_OUTPUT
#: What sampling keys depend on: reruns at another batch time draw the same rows.
KEYED = [column for column in CONTENT if column != "batch_dttm"]


def budgeted_copies(log: DataFrame, batch_dttm: datetime, hours: list[datetime] | None = None,
                    min_clicks: int = L.MIN_CLICKS, max_rows: int | None = L.MAX_ROWS, tz: str = TM.REPORT_TZ) -> DataFrame:
    """Distinct labelled rows within the row budget, with ``hour`` and ``copies``; they may be read several times."""
    # Staged, as the budget and the copy expansion read it several times and
    # must not repeat the attribution.
    copies = store.stage_table(L.labelled_copies(log, batch_dttm, hours, min_clicks, tz)
                               .select(*CONTENT, "hour", "clicks", "copies"))
    return (copies if max_rows is None else L.apply_budget(copies, max_rows)).drop("clicks")


def sampled_rows(copies: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """An exact uniform sample of ``sample_size`` rows per hour of ``budgeted_copies``, with their ordinals."""
    return take_per_group(expand_copies(copies), ["hour"], sample_size, seed, KEYED, salt="hourly_sample")


def labelled_rows(log: DataFrame, batch_dttm: datetime, hours: list[datetime] | None = None,
                  min_clicks: int = L.MIN_CLICKS, max_rows: int | None = L.MAX_ROWS,
                  sample_size: int | None = L.SAMPLE_SIZE, seed: int = 0,
                  tz: str = TM.REPORT_TZ, random_key: bool = True) -> DataFrame:
    """Labelled rows of ``hours`` (None: every hour of ``log``).

    Steps: active inventories, attribution, the per-hour row budget, an exact
    uniform sample of ``sample_size`` rows per hour and a stored random key.
    ``max_rows`` or ``sample_size`` of None switch that step off. ``log`` must
    cover one hour past the last labelled hour.
    """
    copies = budgeted_copies(log, batch_dttm, hours, min_clicks, max_rows, tz)
    rows = expand_copies(copies) if sample_size is None else sampled_rows(copies, sample_size, seed)
    if random_key:
        rows = with_uniform_key(rows, seed, "random_sample", KEYED, name="random_sample")
        return rows.select(*LABELLED_COLUMNS)
    return rows.select(*CONTENT)


def covered_partitions(hours: list[datetime], tz: str = TM.REPORT_TZ) -> list[tuple[int, int]]:
    """Report-zone (day, hour) partitions of UTC ``hours``."""
    from zoneinfo import ZoneInfo
    zone = ZoneInfo(tz)
    out = []
    for h in hours:
        local = h.astimezone(zone)
        out.append((int(local.strftime("%Y%m%d")), local.hour))
    return out


def label_hours(log: DataFrame, target: str, hours: list[datetime] | None, batch_dttm: datetime | None = None,
                tz: str = TM.REPORT_TZ, **label_args) -> DataFrame:
    """Label the UTC ``hours`` of ``log`` and store them at ``target``, replacing every covered hour.

    Hours that now yield no rows are emptied and other hours are untouched, so
    reruns and resumed runs store each hour once. ``hours`` of None labels all
    of ``log`` and replaces the whole table. Returns the stored rows of the
    covered hours. ``label_args`` go to ``labelled_rows``.
    """
    spark = log.sparkSession
    batch = batch_dttm or datetime.now().astimezone().replace(microsecond=0)
    rows = labelled_rows(log, batch, hours, tz=tz, **label_args)
    if hours is None:
        store.replace_table(rows, target, LABELLED_PARTITIONS)
        return read_labelled(spark, target)
    covered = covered_partitions(hours, tz)
    store.replace_covered(rows, target, LABELLED_PARTITIONS, covered)
    return read_labelled(spark, target, covered)


def run_labelling(spark: SparkSession, source_root: str, target: str, hour_keys: list[str] | None,
                  stored: bool = False, **label_args) -> DataFrame:
    """Label the UTC hours ``hour_keys`` (yyyyMMddHH; None: all) of a raw log; see ``label_hours``.

    The log is read from the first hour to one hour past the last. ``source_root``
    is the folder of the source tables, or with ``stored`` an ingested log, of
    which only the days of these hours are opened.
    """
    hours = None if hour_keys is None else sorted({TM.parse_hour_key(k) for k in hour_keys})
    log = read_stored_log(spark, source_root, hours) if stored else read_raw_log(spark, source_root, *L.scan_bounds(hours))
    return label_hours(log, target, hours, **label_args)


def in_local_hours(local_hours: list[tuple[int, int]]) -> Column:
    """Condition on ``stats_dttm`` and ``stats_hh`` that prunes a stored table to report-zone (day, hour) pairs.

    Days with the same hours share one term, so months of whole days stay short.
    """
    hours: dict[int, list[int]] = {}
    for day, hh in sorted(set(local_hours)):
        hours.setdefault(int(day), []).append(int(hh))
    days: dict[tuple[int, ...], list[int]] = {}
    for day, hh in hours.items():
        days.setdefault(tuple(hh), []).append(day)
    wanted = F.lit(False)
    for hh, some in days.items():
        wanted = wanted | (F.col("stats_dttm").isin(some) & F.col("stats_hh").isin(list(hh)))
    return wanted


def read_labelled(spark: SparkSession, path: str, local_hours: list[tuple[int, int]] | None = None) -> DataFrame:
    """The stored labelled log, or only its report-zone (day, hour) pairs ``local_hours``."""
    rows = store.read_stored(spark, path, LABELLED_SCHEMA).select(*LABELLED_COLUMNS)
    return rows if local_hours is None else rows.where(in_local_hours(local_hours))


def store_labelled(rows: DataFrame, path: str) -> None:
    """Load labelled rows that come as one table into the stored log, replacing the hours they hold."""
    store.overwrite_partitions(rows.select(*LABELLED_COLUMNS), path, LABELLED_PARTITIONS)


def backfill_hour_keys(first_day: str | int, last_day: str | int, from_hh: int = 0) -> list[str]:
    """UTC hour keys of an inclusive day range, hours >= from_hh of every day."""
    return TM.hour_keys_for_days(first_day, last_day, from_hh)


def run_backfill(spark: SparkSession, source_root: str, target: str, first_day: str | int,
                 last_day: str | int, from_hh: int = 0, **kwargs) -> DataFrame:
    """Label every listed hour of a day range in one plan; see ``run_labelling``."""
    return run_labelling(spark, source_root, target, backfill_hour_keys(first_day, last_day, from_hh),
                         **kwargs)
