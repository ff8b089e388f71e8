"""Model inputs: enrichment, cleaning and the 284-slot feature vector.

The vector is, in order: one-hot month phase (3), weekday (7), report-zone hour
(24) and platform (2); hashing-trick blocks of the media category (20), the
script type (25), the advertiser-by-site key (100) and the advertiser's second
category (100); then width / 1000, height / 1000 and the size ratio.

Every block is a built-in array expression evaluated per row; no Python runs
in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ctrforge.functions import codes as C
from ctrforge.functions import time as TM
from ctrforge.functions.hashing import md5_bucket
from ctrforge.schemas import ENRICHED_COLUMNS

#: Fixed encoder vocabularies, each in ascending order.
MONTH_PHASES = [1, 2, 3]
WEEKDAYS_SORTED = ["Fri", "Mon", "Sat", "Sun", "Thu", "Tue", "Wed"]
HOURS = list(range(24))
PLATFORMS = ["01", "02"]

#: Hashing-trick dimensions of the encoded text columns.
HASH_BLOCKS = [("media_cate_info", 20), ("script_tp_code", 25), ("adver_media_key", 100), ("ctgr_seq_2", 100)]

FEATURE_WIDTH = len(MONTH_PHASES) + len(WEEKDAYS_SORTED) + len(HOURS) + len(PLATFORMS) \
    + sum(d for _, d in HASH_BLOCKS) + 3

#: Device combinations rarer than this within an hour are dropped.
RARE_DEVICE_THRESHOLD = 10

DEVICE_KEYS = ["pltfom_tp_code", "browser_code", "os_code"]
LABELLED_INPUTS = ["stats_dttm", "stats_hh", "stats_minute", "media_script_no", "advrts_prdt_code",
                   "advrts_tp_code", "adver_id", "pltfom_tp_code", "browser_code", "os_code", "click_yn"]


def enrich(labelled: DataFrame, media_sizes: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Model-input columns of labelled rows with media attributes and category ids (inner joins)."""
    media = media_sizes.select("media_script_no", "mediasite_no", "script_tp_code", "media_size_code",
                               "media_cate_info", "width", "height", "size_ratio")
    adv = advertisers.select("adver_id", "ctgr_seq_3", "ctgr_seq_2", "ctgr_seq_1")
    rows = labelled.select(*LABELLED_INPUTS)
    return rows.join(media, "media_script_no", "inner").join(adv, "adver_id", "inner").select(*ENRICHED_COLUMNS)


def device_combination_counts(enriched: DataFrame) -> DataFrame:
    """Rows per hour and (platform, browser, OS), leaving out combinations with a NULL."""
    complete = enriched.where(F.col("pltfom_tp_code").isNotNull() & F.col("browser_code").isNotNull()
                              & F.col("os_code").isNotNull())
    return complete.groupBy("stats_dttm", "stats_hh", *DEVICE_KEYS).agg(F.count(F.lit(1)).alias("n"))


def rare_device_filter(enriched: DataFrame, threshold: int = RARE_DEVICE_THRESHOLD) -> DataFrame:
    """Keep rows whose device combination has at least ``threshold`` rows in its hour.

    The counts are aggregated map-side and joined back, so a dominant
    combination is one row on the count side. Empty browser and OS codes then
    read 'vacant'.
    """
    frequent = device_combination_counts(enriched).where(F.col("n") >= threshold).drop("n")
    kept = enriched.join(frequent, ["stats_dttm", "stats_hh", *DEVICE_KEYS], "left_semi")
    return kept.select(*[C.vacant_if_empty(c).alias(c) if c in ("browser_code", "os_code") else F.col(c)
                         for c in ENRICHED_COLUMNS])


def complete_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows with no NULL in any column (or in ``subset``); '' and 'null' texts stay."""
    return df.na.drop(how="any", subset=subset)


def one_hot(value: Column, vocabulary: list) -> Column:
    """1.0 at the value's position in ``vocabulary``, 0.0 elsewhere; all zero when absent."""
    return F.array(*[F.when(value == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in vocabulary])


def one_hot_index(index: Column, dim: int) -> Column:
    """1.0 at ``index`` (0-based) of ``dim`` slots, 0.0 elsewhere; all zero for NULL.

    An explicit array keeps the block inside generated code, where the index
    expression is computed once per row; a ``transform`` lambda would run
    interpreted and, once projections are collapsed, recompute it per slot.
    """
    return F.array(*[F.when(index == i, F.lit(1.0)).otherwise(F.lit(0.0)) for i in range(dim)])


def stats_date(stats_dttm: Column) -> Column:
    """A yyyyMMdd integer as a date."""
    return F.make_date(F.floor(stats_dttm / 10000).cast("int"), F.floor(stats_dttm / 100).cast("int") % 100,
                       stats_dttm % 100)


def calendar_block(stats_dttm: Column, stats_hh: Column, platform: Column) -> Column:
    """The 36 one-hot slots: month phase, weekday, hour and platform."""
    d = stats_date(stats_dttm)
    return F.concat(one_hot(TM.month_phase(F.dayofmonth(d)), MONTH_PHASES),
                    one_hot(TM.weekday_name(d), WEEKDAYS_SORTED),
                    one_hot(stats_hh, HOURS), one_hot(platform, PLATFORMS))


def hash_keys() -> dict[str, Column]:
    """Texts hashed into the four hashing-trick blocks."""
    return {
        "media_cate_info": F.col("media_cate_info"),
        "script_tp_code": C.merge_script_type("script_tp_code"),
        "adver_media_key": C.cross_key("adver_id", "mediasite_no"),
        "ctgr_seq_2": F.col("ctgr_seq_2"),
    }


def assemble(complete: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(stats_dttm, stats_hh, features, label) for complete enriched rows, after the columns ``keep``.

    Each MD5 bucket is computed once per row, then spread into its block.
    """
    keys = hash_keys()
    buckets = complete.select(
        *keep, "stats_dttm", "stats_hh", "pltfom_tp_code", "width", "height", "size_ratio", "click_yn",
        *[md5_bucket(keys[name], dim).alias(f"_bucket_{name}") for name, dim in HASH_BLOCKS])
    blocks = [calendar_block(F.col("stats_dttm"), F.col("stats_hh"), F.col("pltfom_tp_code"))]
    blocks += [one_hot_index(F.col(f"_bucket_{name}"), dim) for name, dim in HASH_BLOCKS]
    blocks.append(F.array((F.col("width") / 1000.0).cast("double"), (F.col("height") / 1000.0).cast("double"),
                          F.col("size_ratio").cast("double")))
    return buckets.select(*keep, "stats_dttm", "stats_hh", F.concat(*blocks).alias("features"),
                          F.col("click_yn").cast("int").alias("label"))


def one_hot_views(log: DataFrame, tz: str = TM.REPORT_TZ) -> DataFrame:
    """The 36-slot calendar and platform block of every view row of the raw log."""
    views = log.where(F.col("log_type") == "V")
    d = TM.local_date("created_date", tz)
    platform = C.platform_code("platform")
    stats = views.select(TM.month_phase(F.dayofmonth(d)).alias("month_cate"), TM.weekday_name(d).alias("week"),
                         TM.local_hour("created_date", tz).alias("stats_hh"), platform.alias("pltfom_tp_code"),
                         TM.day_number(d).alias("_day"))
    return stats.select("month_cate", "week", "stats_hh", "pltfom_tp_code",
                        calendar_block(F.col("_day"), F.col("stats_hh"), F.col("pltfom_tp_code")).alias("one_hot"))


#: Encoded columns of the vocabularies and whether they sort as numbers.
VOCABULARY_COLUMNS = [("month_cate", True), ("week", False), ("stats_hh", True), ("minute_bins", True),
                      ("pltfom_tp_code", False), ("media_cate_info", False), ("script_tp_code", False)]


def fit_vocabularies(complete: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL values of each encoded column with their 0-based positions."""
    d = stats_date(F.col("stats_dttm"))
    rows = complete.select(
        TM.month_phase(F.dayofmonth(d)).alias("month_cate"), TM.weekday_name(d).alias("week"),
        F.col("stats_hh"), TM.minute_bin(F.col("stats_minute")).alias("minute_bins"), F.col("pltfom_tp_code"),
        F.col("media_cate_info"), C.merge_script_type("script_tp_code").alias("script_tp_code"))
    pairs = rows.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value"),
                 (F.col(name).cast("double") if numeric else F.lit(None).cast("double")).alias("num"))
        for name, numeric in VOCABULARY_COLUMNS])).alias("p")).select("p.*")
    distinct = pairs.where(F.col("value").isNotNull()).distinct()
    # one window partition per encoded column, holding only its distinct values
    w = Window.partitionBy("column_name").orderBy(F.col("num").asc_nulls_last(), F.col("value"))
    return distinct.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("position"))


def vocabulary_misses(complete: DataFrame) -> DataFrame:
    """Per report-zone day, encoded values outside the fixed vocabularies, with their row counts.

    Such values encode as an all-zero block, so a growing count means the
    vocabularies need refitting.
    """
    d = stats_date(F.col("stats_dttm"))
    fixed = [("month_cate", TM.month_phase(F.dayofmonth(d)).cast("string"), [str(v) for v in MONTH_PHASES]),
             ("week", TM.weekday_name(d), WEEKDAYS_SORTED),
             ("stats_hh", F.col("stats_hh").cast("string"), [str(v) for v in HOURS]),
             ("pltfom_tp_code", F.col("pltfom_tp_code"), PLATFORMS)]
    misses = complete.select("stats_dttm", F.explode(F.array(*[
        F.when(~value.isin(*vocab), F.struct(F.lit(name).alias("column_name"), value.alias("value")))
        for name, value, vocab in fixed])).alias("m")).where(F.col("m").isNotNull())
    return misses.groupBy("stats_dttm", F.col("m.column_name").alias("column_name"),
                          F.col("m.value").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
