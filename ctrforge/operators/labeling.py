"""Click attribution: which views were clicked?

A valid click of UTC hour K labels every valid view of the same inventory,
campaign and address in hour K or K-1. The plan never pairs raw views with raw
clicks: clicks are first counted per (inventory, campaign, address, view hour),
a table with one row per key, and views are joined to those counts. A hot key
(a shared NAT address on a busy inventory) therefore costs one row on the click
side; its views are dealt over ``KEY_PARTS`` parts by their time, and its
count is repeated for each. Counts of other keys stay single. Fan-out copies (k matching clicks give k rows) are
carried as a ``copies`` count and expanded only at the end.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ctrforge.functions import codes as C
from ctrforge.functions import time as TM
from ctrforge.functions.hashing import content_digest
from ctrforge.operators.sampling import expand_copies
from ctrforge.schemas import NORMALISED_VIEW_COLUMNS

KEY = ["inventory_id", "ad_campaign", "remote_ip"]

#: Parts over which the views of an inventory and hour are dealt.
KEY_PARTS = 16

#: Buckets in which views are counted to find hot keys, and the share of all views that makes a bucket's keys hot.
KEY_BUCKETS, HOT_SHARE = 1 << 16, 0.001

#: Words of 64 bits in the map of active inventories.
ACTIVE_WORDS = 1 << 20

#: Default thresholds of the hourly labelling job.
MIN_CLICKS = 5
MAX_ROWS = 2_000_000
SAMPLE_SIZE = 500_000


def _nonempty(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) != "")
    return cond


def is_valid_click() -> Column:
    return (F.col("log_type") == "C") & _nonempty("inventory_id", "ad_campaign", "remote_ip")


def is_valid_view(require_inventory: bool = False) -> Column:
    cond = (F.col("log_type") == "V") & _nonempty("ad_campaign", "ad_type", "remote_ip")
    return cond & (F.col("inventory_id") != "") if require_inventory else cond


def valid_clicks(log: DataFrame) -> DataFrame:
    """Clicks with non-empty inventory, campaign and address (no trimming)."""
    return log.where(is_valid_click())


def valid_views(log: DataFrame, require_inventory: bool = False) -> DataFrame:
    """Views with non-empty campaign, targeting type and address.

    ``require_inventory`` also demands a non-empty inventory, as reach and
    traffic reports do; labelling gets it from the active-inventory filter.
    """
    return log.where(is_valid_view(require_inventory))


def with_hour(df: DataFrame, ts: str = "created_date", name: str = "hour") -> DataFrame:
    return df.withColumn(name, TM.utc_hour(ts))


def in_hours(df: DataFrame, hours: list[datetime] | None, col: str = "hour") -> DataFrame:
    """Keep rows whose hour column is one of ``hours`` (None keeps all).

    The hour list is a broadcast semi join: its size is the number of hours
    asked for, a few thousand for a backfill of months.
    """
    if hours is None:
        return df
    wanted = df.sparkSession.createDataFrame([(h,) for h in hours], f"{col} timestamp")
    return df.join(F.broadcast(wanted), on=col, how="left_semi")


def click_key_counts(clicks: DataFrame) -> DataFrame:
    """Valid clicks counted per (inventory, campaign, address, click hour), combined map-side."""
    return with_hour(clicks, name="click_hour").groupBy(*KEY, "click_hour").agg(F.count(F.lit(1)).alias("n"))


def active_from_key_counts(key_counts: DataFrame, min_clicks: int = MIN_CLICKS) -> DataFrame:
    """(hour, inventory_id, clicks) with at least ``min_clicks`` clicks in that hour alone."""
    return (key_counts.groupBy(F.col("click_hour").alias("hour"), "inventory_id")
            .agg(F.sum("n").alias("clicks")).where(F.col("clicks") >= min_clicks))


def active_inventories(clicks: DataFrame, min_clicks: int = MIN_CLICKS) -> DataFrame:
    """(hour, inventory_id, clicks) with at least ``min_clicks`` valid clicks in that hour alone."""
    return active_from_key_counts(click_key_counts(clicks), min_clicks)


def rank_inventories(active: DataFrame) -> DataFrame:
    """Rank per hour by clicks descending, ties by inventory id.

    One window partition per hour holds that hour's active inventories only.
    """
    w = Window.partitionBy("hour").orderBy(F.col("clicks").desc(), F.col("inventory_id"))
    return active.withColumn("rank", F.row_number().over(w))


def view_hour_counts(key_counts: DataFrame) -> DataFrame:
    """Click counts per (inventory, campaign, address, view hour).

    A click of hour K can label views of hours K and K-1, so each count is
    emitted for both view hours before the final sum.
    """
    slots = key_counts.select(*KEY, "n", F.explode(F.array(
        F.col("click_hour"), TM.shift_hours("click_hour", -1))).alias("hour"))
    return slots.groupBy(*KEY, "hour").agg(F.sum("n").alias("matched_clicks"))


def click_counts_per_view_hour(clicks: DataFrame) -> DataFrame:
    return view_hour_counts(click_key_counts(clicks))


def with_codes(views: DataFrame) -> DataFrame:
    """Raw rows with their product, platform and browser codes, which are shorter than what they are made from."""
    return views.withColumns({"advrts_prdt_code": C.product_code("ad_product"), "pltfom_tp_code": C.platform_code("platform"),
                              "browser_code": C.browser_code("browser")})


def normalised_columns(batch_dttm: datetime, tz: str = TM.REPORT_TZ) -> list:
    """Stored view columns from raw-log columns ``with_codes``, in stored order."""
    ts = F.col("created_date")
    return [
        ts.alias("log_dttm"),
        TM.local_day_number(ts, tz).alias("stats_dttm"),
        TM.local_hour(ts, tz).alias("stats_hh"),
        TM.local_minute(ts, tz).alias("stats_minute"),
        F.col("inventory_id").alias("media_script_no"),
        F.col("ad_type").alias("advrts_tp_code"),
        F.col("advrts_prdt_code"),
        F.col("pltfom_tp_code"),
        F.col("ad_campaign").alias("site_code"),
        F.col("adver_id"),
        F.col("product_code").alias("pcode"),
        F.col("remote_ip"),
        F.col("browser_code"),
        F.col("freq_log").alias("freqlog"),
        F.col("t_time"), F.col("kwrd_seq"), F.col("gender"), F.col("age"),
        F.col("os_code"), F.col("frame_combi_key"),
        F.lit(batch_dttm).cast("timestamp").alias("batch_dttm"),
    ]


def normalise_views(views: DataFrame, batch_dttm: datetime, tz: str = TM.REPORT_TZ) -> DataFrame:
    """Rename and derive the stored view columns."""
    return with_codes(views).select(*normalised_columns(batch_dttm, tz))


def scan_bounds(hours: list[datetime] | None) -> tuple[datetime | None, datetime | None]:
    """Raw-log range to read for ``hours``: clicks are read one hour past the last."""
    if not hours:
        return None, None
    return min(hours), max(hours) + timedelta(hours=2)


def _all_parts() -> Column:
    return F.sequence(F.lit(0), F.lit(KEY_PARTS - 1))


def _bucket() -> Column:
    return F.pmod(F.xxhash64(*KEY, "hour"), F.lit(KEY_BUCKETS))


def _hot_buckets(log: DataFrame) -> DataFrame:
    """Buckets of keys whose views are too many for one task; at most KEY_BUCKETS rows."""
    views = with_hour(valid_views(log).select(*KEY, "created_date"))
    counts = views.groupBy(_bucket().alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    return (counts.withColumn("total", F.sum("n").over(Window.partitionBy())).where(F.col("n") > F.col("total") * HOT_SHARE)
            .select("bucket", F.lit(True).alias("hot")))


def matched_views(log: DataFrame, key_counts: DataFrame, active: DataFrame,
                  hours: list[datetime] | None = None) -> DataFrame:
    """Valid views of ``active`` inventories, with ``hour``, ``part``, ``matched_clicks`` and the inventory's ``clicks``.

    ``part`` depends on the view's key and time alone, so identical views share it.
    Most views of other inventories are left out where they are read, before any shuffle.
    """
    views = _perhaps_active(in_hours(with_hour(with_codes(valid_views(log))), hours), active)
    views, counts = _in_parts(views, key_counts, _hot_buckets(log))
    wanted = active.select("hour", "inventory_id", "clicks", F.explode(_all_parts()).alias("part"))
    # the counts travel as rows beside the views: a window finds them where the views already are, a join would shuffle all again
    both = (views.unionByName(_perhaps_active(counts.withColumnRenamed("matched_clicks", "n"), active), allowMissingColumns=True)
            .join(wanted, ["hour", "inventory_id", "part"]))
    same_key = Window.partitionBy("hour", "inventory_id", "part", "ad_campaign", "remote_ip")
    return both.withColumn("matched_clicks", F.coalesce(F.max("n").over(same_key), F.lit(0))).where("n is null").drop("n")


def _perhaps_active(views: DataFrame, active: DataFrame) -> DataFrame:
    """Views whose inventory and hour may be in ``active``; few others pass, and none is shuffled.

    Each active pair sets one bit of a map of at most ACTIVE_WORDS rows, so it can be broadcast whatever their number.
    """
    spot = F.xxhash64("hour", "inventory_id")
    word, bit = F.pmod(F.shiftright(spot, 6), F.lit(ACTIVE_WORDS)), F.call_function(
        "shiftleft", F.lit(1).cast("long"), spot.bitwiseAND(63).cast("int"))
    words = active.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return (views.withColumn("word", word).join(F.broadcast(words), "word")
            .where(F.col("bits").bitwiseAND(bit) != 0).drop("word", "bits"))


def _in_parts(views: DataFrame, key_counts: DataFrame, hot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Views that have their ``hour``, and the click counts of view hours, both with the ``part`` in which they meet.

    Keys in ``hot`` buckets are dealt over all parts by the views' time; any other key has one part.
    """
    marked = lambda rows: rows.withColumn("bucket", _bucket()).join(F.broadcast(hot), "bucket", "left").drop("bucket")
    dealt = lambda *by: F.pmod(F.xxhash64(*by), F.lit(KEY_PARTS)).cast("int")
    own = dealt("ad_campaign", "remote_ip")
    counts = marked(view_hour_counts(key_counts)).withColumn(
        "part", F.explode(F.when(F.col("hot"), _all_parts()).otherwise(F.array(own))))
    return marked(views).withColumn("part", F.when(F.col("hot"), dealt("created_date")).otherwise(own)).drop("hot"), counts.drop("hot")


def _with_counts(views: DataFrame, counts: DataFrame) -> DataFrame:
    return views.join(counts, on=[*KEY, "hour", "part"], how="left").fillna(0, subset=["matched_clicks"])


def all_matched_views(log: DataFrame) -> DataFrame:
    """Valid views of every inventory, active or not, with their ``hour`` and ``matched_clicks``."""
    key_counts = click_key_counts(valid_clicks(log).select(*KEY, "created_date"))
    return _with_counts(*_in_parts(with_hour(valid_views(log)), key_counts, _hot_buckets(log))).drop("part")


def exposure_counts(matched: DataFrame, views: DataFrame, who: list[str]) -> DataFrame:
    """(exposure, views, clicked_views): views by how often their cookie had seen the campaign.

    ``matched`` are the ``views`` with their ``matched_clicks``, and ``who`` names
    the columns of cookie and campaign. A view's exposure is 1 plus
    the number of earlier views of the same pair; views of one instant share it.
    The running count of a pair goes over its hours first and then over the
    instants within each hour, so even a cookie with most of the views is spread
    over as many tasks as it has hours.
    """
    pair = content_digest(*(F.col(c) for c in who)).alias("pair")
    before = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    # dealt by pair and hour at once, which serves the counts, their running sum and the lookup
    instants = (matched.select(pair, "hour", "created_date", "matched_clicks").repartition("pair", "hour")
                .groupBy("pair", "hour", "created_date").agg(
                    F.count("*").alias("n"), F.count(F.when(F.col("matched_clicks") > 0, 1)).alias("clicked")))
    hours = with_hour(views).select(pair, "hour").groupBy("pair", "hour").agg(F.count("*").alias("n")).select(
        "pair", "hour", F.coalesce(F.sum("n").over(before("pair", "hour")), F.lit(0)).alias("earlier"))
    within = F.coalesce(F.sum("n").over(before("pair", "hour", "created_date")), F.lit(0))
    # most pairs are seen in one hour only, and such hours need no lookup
    numbered = instants.withColumn("within", within).join(hours.where(F.col("earlier") > 0), ["pair", "hour"], "left")
    return numbered.groupBy((1 + F.coalesce("earlier", F.lit(0)) + F.col("within")).alias("exposure")).agg(
        F.sum("n").alias("views"), F.sum("clicked").alias("clicked_views"))


def labelled_views(log: DataFrame, batch_dttm: datetime | None = None, hours: list[datetime] | None = None,
                   min_clicks: int = MIN_CLICKS, tz: str = TM.REPORT_TZ) -> DataFrame:
    """One row per view of an active inventory, before budget and sample.

    Columns: the normalised view columns, ``hour`` (UTC), ``part``,
    ``click_yn``, ``view_copies`` (1), ``matched_clicks``, ``clicks`` (valid clicks
    of the inventory in that hour) and ``copies`` (labelled rows the view stands for: its matching clicks, or 1 when
    unclicked). Reports aggregate these rows directly, so only the columns they
    use are read and shuffled.
    """
    # one scan and one aggregation of the clicks serve both the active
    # inventories and the per-key counts
    key_counts = click_key_counts(valid_clicks(log).select(*KEY, "created_date"))
    active = in_hours(active_from_key_counts(key_counts, min_clicks), hours)
    k = F.col("matched_clicks")
    return matched_views(log, key_counts, active, hours).select(
        *normalised_columns(batch_dttm, tz), "hour", "part", (k > 0).cast("int").alias("click_yn"),
        F.lit(1).cast("long").alias("view_copies"), k, "clicks", F.greatest(k, F.lit(1)).alias("copies"))


def labelled_copies(log: DataFrame, batch_dttm: datetime, hours: list[datetime] | None = None,
                    min_clicks: int = MIN_CLICKS, tz: str = TM.REPORT_TZ) -> DataFrame:
    """``labelled_views`` as distinct rows, with ``view_copies`` and ``copies`` summed.

    Grouping identical rows reuses the partitioning of the join before it.
    """
    rows = labelled_views(log, batch_dttm, hours, min_clicks, tz)
    content = [*NORMALISED_VIEW_COLUMNS, "hour", "click_yn", "matched_clicks", "clicks"]
    return (rows.groupBy(*content, "part").agg(F.sum("view_copies").alias("view_copies"), F.sum("copies").alias("copies"))
            .drop("part"))


def inventory_rows(labelled: DataFrame) -> DataFrame:
    """Labelled rows (fan-out included) per hour and inventory."""
    return (labelled.groupBy("hour", F.col("media_script_no").alias("inventory_id"))
            .agg(F.sum("copies").alias("rows")))


def row_budget(ranked: DataFrame, rows: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """Inventories taken whole, in rank order, while the rows before them are under ``max_rows``.

    The inventory that crosses the budget is kept. Input and output have one
    row per active (hour, inventory).
    """
    w = Window.partitionBy("hour").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    both = ranked.join(rows, on=["hour", "inventory_id"], how="left").fillna(0, subset=["rows"])
    both = both.withColumn("rows_before", F.coalesce(F.sum("rows").over(w), F.lit(0)).cast("long"))
    return both.where(F.col("rows_before") < max_rows)


def apply_budget(labelled: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """Keep labelled rows of the inventories chosen by the row budget.

    ``labelled`` carries the clicks of each row's inventory, so the ranking needs
    no other table. The chosen inventories lead their hour's ranking, so the last
    one of each hour, a broadcast row, tells them from the rest.
    """
    inventory = F.col("media_script_no").alias("inventory_id")
    active = labelled.groupBy("hour", inventory).agg(F.max("clicks").alias("clicks"), F.sum("copies").alias("rows"))
    chosen = row_budget(rank_inventories(active.drop("rows")), active.drop("clicks"), max_rows)
    last = chosen.groupBy("hour").agg(F.max_by(F.struct("clicks", "inventory_id"), "rank").alias("last"))
    clicks, inventory = F.col("clicks"), F.col("media_script_no")
    taken = (clicks > F.col("last.clicks")) | ((clicks == F.col("last.clicks")) & (inventory <= F.col("last.inventory_id")))
    return labelled.join(F.broadcast(last), "hour").where(taken).select(*labelled.columns)


def attribution_pairs(views: DataFrame, clicks: DataFrame) -> DataFrame:
    """Views paired with each matching click of their hour or the next, as counted pairs.

    Identical views and identical click times are counted before the join, so
    repeated rows never meet row by row. Columns: the key, ``hour`` (the view's
    UTC hour), ``created_date`` (view time), ``click_dttm`` (NULL when
    unclicked), ``click_yn`` and ``copies`` (rows the pair stands for).
    """
    v = (with_hour(views).groupBy(*KEY, "hour", "created_date")
         .agg(F.count(F.lit(1)).alias("view_copies")))
    c = (with_hour(clicks, name="click_hour").groupBy(*KEY, "click_hour", "created_date")
         .agg(F.count(F.lit(1)).alias("click_copies")))
    c = c.select(*KEY, F.col("created_date").alias("click_dttm"), "click_copies",
                 F.explode(F.array(F.col("click_hour"), TM.shift_hours("click_hour", -1))).alias("hour"))
    pairs = v.join(c, on=[*KEY, "hour"], how="left")
    return pairs.select(
        *KEY, "hour", "created_date", "click_dttm",
        F.col("click_dttm").isNotNull().cast("int").alias("click_yn"),
        (F.col("view_copies") * F.coalesce(F.col("click_copies"), F.lit(1))).alias("copies"))


def attribute_clicks(views: DataFrame, clicks: DataFrame) -> DataFrame:
    """One row per view and matching click, or one unclicked row per view."""
    pairs = attribution_pairs(views, clicks)
    return expand_copies(pairs).drop("ordinal").select(
        F.col("created_date").alias("log_dttm"), F.col("inventory_id").alias("media_script_no"),
        F.col("ad_campaign").alias("site_code"), "remote_ip", "click_dttm", "click_yn", "hour")


def delay_seconds(pairs: DataFrame) -> DataFrame:
    """Clicked pairs with ``delay`` = click time minus view time in seconds."""
    return (pairs.where(F.col("click_yn") == 1)
            .withColumn("delay", F.unix_seconds("click_dttm") - F.unix_seconds("created_date")))


# Column order of the labelled log, new layout.
LABELLED_OUTPUT = NORMALISED_VIEW_COLUMNS + ["click_yn"]
