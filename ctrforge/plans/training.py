"""Training-set jobs: stored labelled hours to stored ``(features, label)`` rows.

The jobs read the stored labelled log, of which they open only the hours asked
for, and the newest stored dimension snapshots; nothing is labelled anew.

A training set is stored under ``<version>/<stats_dttm>/<stats_hh>`` (report-zone
day and hour). Every step groups by hour, so a range of hours is one plan
whose result equals the union of single-hour runs, and a rerun replaces
exactly the hours it covers.
"""

from __future__ import annotations

from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ctrforge.functions import time as TM
from ctrforge.operators import dimensions as DM
from ctrforge.operators import features as FE
from ctrforge.plans import defaults as D
from ctrforge.plans import dimensions as PD
from ctrforge.plans import labelling as P
from ctrforge.sources import store
from ctrforge.sources.tables import Sources, read_raw_log

TRAINING_PARTITIONS = ["version", "stats_dttm", "stats_hh"]
TRAINING_SCHEMA = T.StructType([
    T.StructField("features", T.ArrayType(T.DoubleType())), T.StructField("label", T.IntegerType()),
    T.StructField("version", T.StringType()), T.StructField("stats_dttm", T.IntegerType()),
    T.StructField("stats_hh", T.IntegerType())])
DEFAULT_VERSION = "ver_01"
DEFAULT_TARGETING = "AD"


def media_sizes(src: Sources) -> DataFrame:
    media = DM.media_dimension(src.media_script, src.media_site, src.media_category,
                               src.category_info, src.placement)
    return DM.media_with_sizes(media, DM.media_size_codes(src.code_table))


def advertisers(src: Sources) -> DataFrame:
    return DM.advertiser_snapshot_rows(src.advertiser_category, src.category_info)


def enriched(src: Sources, labelled: DataFrame) -> DataFrame:
    return FE.enrich(labelled, media_sizes(src), advertisers(src))


def stored_dimensions(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(media with banner sizes, advertisers) from the newest snapshots below ``folder``."""
    media, codes = (PD.newest_snapshot(spark, f"{folder}/{name}_snapshot") for name in ("media", "code"))
    return (DM.media_with_sizes(media, DM.media_size_codes(codes)),
            PD.newest_snapshot(spark, f"{folder}/advertiser_snapshot"))


def training_rows(labelled: DataFrame, media: DataFrame, advertiser: DataFrame, targeting: str = DEFAULT_TARGETING,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """(stats_dttm, stats_hh, features, label) of labelled rows of one targeting type, after the columns ``keep``.

    Rows pass the media and advertiser joins, the rare-device filter and the NULL filter.
    """
    rows = FE.enrich(labelled.where(F.col("advrts_tp_code") == targeting), media, advertiser)
    return FE.assemble(FE.complete_rows(FE.rare_device_filter(rows)), keep)


def utc_hours_of_local(local_keys: list[tuple[int, int]], tz: str = TM.REPORT_TZ) -> list[datetime]:
    """UTC hour starts of report-zone (yyyyMMdd, hour) pairs."""
    zone = ZoneInfo(tz)
    out = []
    for day, hh in local_keys:
        local = datetime.strptime(f"{day}{hh:02d}", "%Y%m%d%H").replace(tzinfo=zone)
        out.append(local.astimezone(timezone.utc))
    return out


def build_training_sets(spark: SparkSession, labelled: str, dimensions: str, target: str,
                        local_hours: list[tuple[int, int]], targeting: str = DEFAULT_TARGETING,
                        version: str = DEFAULT_VERSION) -> DataFrame:
    """Encode the stored labels of the report-zone hours ``local_hours`` and store them under ``version``.

    ``labelled`` is the stored labelled log and ``dimensions`` the folder of the
    snapshots. Hours without rows keep no old rows; hours outside the list are
    untouched. Returns the stored rows of the covered hours.
    """
    rows = training_rows(P.read_labelled(spark, labelled, local_hours), *stored_dimensions(spark, dimensions), targeting)
    covered = [(version, int(d), int(h)) for d, h in local_hours]
    store.replace_covered(rows.select("features", "label", F.lit(version).alias("version"), "stats_dttm", "stats_hh"),
                          target, TRAINING_PARTITIONS, covered)
    return read_training_sets(spark, target, local_hours, version)


def read_training_sets(spark: SparkSession, path: str, local_hours: list[tuple[int, int]],
                       version: str = DEFAULT_VERSION) -> DataFrame:
    """Stored training rows of the given report-zone hours."""
    stored = store.read_stored(spark, path, TRAINING_SCHEMA).where(F.col("version") == version)
    return stored.where(P.in_local_hours(local_hours)).select("version", "stats_dttm", "stats_hh", "features", "label")


def run_days(spark: SparkSession, source_root: str, folder: str, local_hours: list[tuple[int, int]],
             snapshot_id: str, targeting: str = DEFAULT_TARGETING, version: str = DEFAULT_VERSION,
             **label_args) -> DataFrame:
    """From raw log to training sets: refresh dimensions, label the hours, build their sets from what was stored.

    All tables lie below ``folder``: ``dimensions``, ``labelled_log`` and
    ``training_sets``. Every step replaces what it covers, so a rerun, also after
    a stop halfway, leaves no copies. Returns one row per hour with labelled rows:
    how many there are, how many of them are clicked, and the same of its training set.
    """
    labelled, dimensions, sets = (f"{folder}/{name}" for name in ("labelled_log", "dimensions", "training_sets"))
    PD.refresh_for_training(Sources(spark, source_root), dimensions, snapshot_id)
    keys = [TM.format_hour_key(hour) for hour in utc_hours_of_local(local_hours)]
    stored = P.run_labelling(spark, source_root, labelled, keys, **label_args)
    training = build_training_sets(spark, labelled, dimensions, sets, local_hours, targeting, version)
    hour = ["stats_dttm", "stats_hh"]
    rows = stored.groupBy(*hour).agg(F.count("*").alias("labelled_rows"), F.sum("click_yn").alias("clicked_rows"))
    encoded = training.groupBy(*hour).agg(F.count("*").alias("training_rows"), F.sum("label").alias("positives"))
    return rows.join(encoded, hour, "left").fillna(0, ["training_rows", "positives"])


def local_hour_list(first_day: int, last_day: int, from_hh: int = 0) -> list[tuple[int, int]]:
    """(day, hour) for every hour h >= from_hh of every report-zone day in the range."""
    return [(d, h) for d in TM.day_numbers(first_day, last_day) for h in range(from_hh, 24)]


# ------------------------------------------------------------------ entry points

def _labelled_all(spark: SparkSession, root: str) -> DataFrame:
    return P.labelled_rows(read_raw_log(spark, root), D.batch_time(spark, root), None, seed=D.SEED)


def enriched_labelled_rows(spark: SparkSession, root: str) -> DataFrame:
    return enriched(Sources(spark, root), _labelled_all(spark, root))


def device_combination_counts(spark: SparkSession, root: str) -> DataFrame:
    return FE.device_combination_counts(enriched_labelled_rows(spark, root))


def rare_device_filter(spark: SparkSession, root: str) -> DataFrame:
    return FE.rare_device_filter(enriched_labelled_rows(spark, root))


def complete_rows_only(spark: SparkSession, root: str) -> DataFrame:
    return FE.complete_rows(rare_device_filter(spark, root))


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    return FE.one_hot_views(read_raw_log(spark, root))


def assemble_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    return FE.assemble(complete_rows_only(spark, root))


def fit_encoder_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    return FE.fit_vocabularies(complete_rows_only(spark, root))


def _busiest_local_hour(spark: SparkSession, root: str) -> tuple[int, int]:
    local = TM.parse_hour_key(D.busiest_hour_key(spark, root)).astimezone(ZoneInfo(TM.REPORT_TZ))
    return int(local.strftime("%Y%m%d")), local.hour


def _run_hours(spark: SparkSession, root: str, name: str, local_hours: list[tuple[int, int]]) -> tuple[DataFrame, str]:
    """Report of ``run_days`` over ``local_hours``, and the folder of its tables."""
    folder = D.output_path(spark, root, name)
    return run_days(spark, root, folder, local_hours, PD.load_hour_id(), batch_dttm=D.batch_time(spark, root),
                    seed=D.SEED), folder


def build_training_set(spark: SparkSession, root: str) -> DataFrame:
    """The training set of the log's busiest hour, stored under ver_01."""
    hours = [_busiest_local_hour(spark, root)]
    _, folder = _run_hours(spark, root, "training", hours)
    return read_training_sets(spark, f"{folder}/training_sets", hours)


def backfill_training_sets(spark: SparkSession, root: str, from_hh: int = 0) -> DataFrame:
    """Training sets for every report-zone hour of the log's span, from ``from_hh`` each day."""
    hours = local_hour_list(*D.log_span_days(spark, root, TM.REPORT_TZ), from_hh)
    _, folder = _run_hours(spark, root, "training_backfill", hours)
    return read_training_sets(spark, f"{folder}/training_sets", hours)


def daily_training_run(spark: SparkSession, root: str, first_day: int = 20260306, last_day: int = 20260315) -> DataFrame:
    """What every hour of a day range gave on the way from the raw log to its training set."""
    return _run_hours(spark, root, "training_daily", local_hour_list(first_day, last_day))[0]


def stored_log(spark: SparkSession, root: str) -> tuple[str, str]:
    """Load the delivered labelled log and refresh the snapshots; returns the paths of both."""
    labelled, dimensions = (D.output_path(spark, root, name) for name in ("stored_labelled_log", "stored_dimensions"))
    src = Sources(spark, root)
    P.store_labelled(src.labelled_log, labelled)
    PD.refresh_for_training(src, dimensions, PD.load_hour_id())
    return labelled, dimensions


def stored_hours(spark: SparkSession, labelled: str, first_day: int | None = None,
                 last_day: int | None = None) -> list[tuple[int, int]]:
    """Every hour from ``first_day`` to ``last_day``; by default the span of days that the stored log holds."""
    days = [day for day, _ in store.stored_partitions(spark, labelled, P.LABELLED_PARTITIONS)]
    return local_hour_list(first_day or min(days), last_day or max(days)) if days else []


def stored_log_training_sets(spark: SparkSession, root: str, first_day: int | None = None,
                             last_day: int | None = None) -> DataFrame:
    """Training sets of a day range of the labelled log that is already stored."""
    labelled, dimensions = stored_log(spark, root)
    return build_training_sets(spark, labelled, dimensions, D.output_path(spark, root, "stored_log_sets"),
                               stored_hours(spark, labelled, first_day, last_day))


def label_balance(training: DataFrame) -> DataFrame:
    """Rows and positive share per stored version and hour."""
    out = training.groupBy("version", "stats_dttm", "stats_hh").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("long").alias("positives"))
    return out.withColumn("positive_rate", F.col("positives") / F.col("rows"))


def training_label_balance(spark: SparkSession, root: str) -> DataFrame:
    return label_balance(backfill_training_sets(spark, root))


def train_and_score(training: DataFrame, held_out_days: tuple[int, ...], model_path: str) -> DataFrame:
    """Fit on rows before the first held-out day (yyyyMMdd), store the model, score the held-out days.

    Rows are numbered once after staging, so ``row_id`` is stable for the run.
    """
    from ctrforge.operators import model as MD
    numbered = store.stage(training.withColumn("row_id", F.monotonically_increasing_id()))
    fitted = MD.fit_ctr_model(numbered.where(F.col("stats_dttm") < min(held_out_days)))
    fitted.write().overwrite().save(model_path)
    held_out = numbered.where(F.col("stats_dttm").isin(*held_out_days))
    return MD.score(fitted, held_out, ["row_id", "label"])


def train_ctr_model(spark: SparkSession, root: str,
                    held_out_days: tuple[int, ...] = (20260314, 20260315)) -> DataFrame:
    """Train on every stored hour before ``held_out_days`` and score those days."""
    sets = backfill_training_sets(spark, root)
    if sets.where(F.col("stats_dttm") < min(held_out_days)).isEmpty():
        return spark.createDataFrame([], "row_id bigint, label int, p_click double")
    return train_and_score(sets, held_out_days, D.output_path(spark, root, "ctr_model"))


def vocabulary_drift(spark: SparkSession, root: str) -> DataFrame:
    """Encoded values of the training inputs that the fixed vocabularies do not cover, per day."""
    return FE.vocabulary_misses(complete_rows_only(spark, root))
