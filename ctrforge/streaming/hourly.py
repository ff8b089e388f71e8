"""Streaming counters and the streaming labeller over the raw log.

The raw log is read as a file stream. A row is late, and ignored, when its
``created_date`` is more than the lateness allowance (11 days by default, since
copies of a row can stand days before it in the log) before the
largest ``created_date`` read before it in file order. The rule is applied
per row, not per micro-batch, so results do not depend on batch sizes:

* file order is (file modification time, file path, row position in the file);
* each batch is cut into blocks of at most ``BLOCK_ROWS`` consecutive rows;
  the maximum before each block comes from a running maximum over the block
  maxima (one small row per block) and the maximum carried from earlier
  batches, and the maximum before each row inside its block from a window
  over that block alone. Only blocks that raise the maximum and hold rows that
  could be late need that window; the rows of all others stay where they are.

Every micro-batch goes through ``foreachBatch`` and writes only partitions
keyed by its own batch id, with overwrite. A batch replayed after a restart
(Spark's checkpoint records which batches committed) rewrites the same
partitions, so no row is lost or counted twice.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ctrforge.functions import time as TM
from ctrforge.operators import labeling as L
from ctrforge.operators.sampling import expand_copies
from ctrforge.schemas import RAW_LOG_COLUMNS, RAW_LOG_SCHEMA
from ctrforge.sources import store

LATENESS = timedelta(days=11)
BLOCK_ROWS = 1 << 20
#: Bytes of the files that one batch reads where their number is not given.
BATCH_BYTES = 2 << 30
STREAM_LABEL_COLUMNS = ["log_dttm", "stats_dttm", "stats_hh", "stats_minute", "media_script_no", "site_code",
                        "adver_id", "advrts_tp_code", "remote_ip", "click_yn"]


def read_log_stream(spark: SparkSession, path_glob: str, files_per_trigger: int | None = 1,
                    columns: list[str] = RAW_LOG_COLUMNS) -> DataFrame:
    """Columns of the raw log as a stream with its file-order key columns; batches of BATCH_BYTES where `files_per_trigger` is None."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    stream = spark.readStream.schema(RAW_LOG_SCHEMA).option(*limit).parquet(path_glob)
    return stream.select(*columns, F.col("_metadata.file_modification_time").alias("_mtime"),
                         F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def stream_glob(table_path: str) -> str:
    """A glob matching exactly one table path (file streams need a pattern or a folder)."""
    return table_path[:-1] + "[" + table_path[-1] + "]"


def _is_late(at: str, allowance: timedelta, *before: Column | str) -> Column:
    """Whether a timestamp is more than the allowance before the largest of others, of which some may be NULL."""
    return F.coalesce(F.col(at) < F.greatest(*before) - F.expr(f"INTERVAL {int(allowance.total_seconds())} SECONDS"), F.lit(False))


def ordered_blocks(blocked: DataFrame, carried: Column, allowance: timedelta) -> DataFrame:
    """Each block with the largest timestamp of the batch before it, and whether its rows must be looked at in order (``_mixed``)."""
    order = ["_mtime", "_file", "_block"]
    blocks = blocked.groupBy(*order).agg(F.max("created_date").alias("_block_max"), F.min("created_date").alias("_block_min"))
    # one row per block of a million rows: a small table, ordered once
    before_block = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before_block", F.max("_block_max").over(before_block))
    # in a block that does not raise the maximum, the one before the block holds for every row
    raises = F.coalesce(F.col("_block_max") > F.greatest(carried, "_before_block"), F.lit(True))
    return blocks.select(*order, "_before_block",
                         (raises & _is_late("_block_min", allowance, carried, "_before_block", "_block_max")).alias("_mixed"))


def flag_late(batch: DataFrame, carried_max: int | None, allowance: timedelta = LATENESS) -> DataFrame:
    """Add ``late`` to each row of a batch, given the largest timestamp of earlier batches in epoch microseconds."""
    blocked = batch.withColumn("_block", F.floor(F.col("_row") / BLOCK_ROWS))
    carried = F.timestamp_micros(F.lit(carried_max).cast("long"))
    rows = blocked.join(F.broadcast(ordered_blocks(blocked, carried, allowance)), ["_mtime", "_file", "_block"])
    in_block = Window.partitionBy("_file", "_block").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    mixed = rows.where("_mixed").withColumn("_before_row", F.max("created_date").over(in_block))
    flagged = mixed.withColumn("late", _is_late("created_date", allowance, carried, "_before_block", "_before_row")).drop("_before_row")
    others = rows.where("not _mixed").withColumn("late", _is_late("created_date", allowance, carried, "_before_block"))
    return others.unionByName(flagged).drop("_block", "_before_block", "_mixed")


MAX_SEEN_SCHEMA = T.StructType([T.StructField("max_micros", T.LongType())])


class StreamState:
    """Per-batch tables under one folder: the running maximum and the batch outputs.

    ``allowance`` belongs to the stored results: a folder is always used with the same one.
    """

    def __init__(self, spark: SparkSession, folder: str, allowance: timedelta = LATENESS):
        self.spark = spark
        self.allowance = allowance
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def carried_max(self, batch_id: int) -> int | None:
        """Largest timestamp before a batch, in epoch microseconds; every batch stores the one that it carries on."""
        path = f"{self.path('max_seen')}/batch_id={batch_id - 1}"
        return store.read_stored(self.spark, path, MAX_SEEN_SCHEMA).agg(F.max("max_micros")).first()[0]

    def closed_before(self, batch_id: int) -> int | None:
        """The last hour whose labels were final before a batch; None before the first row.

        Rows of that hour and of the next one would be late from then on.
        """
        seen = self.carried_max(batch_id)
        return None if seen is None else (seen // 1_000_000 - int(self.allowance.total_seconds())) // 3600 - 2

    def next_batch(self) -> int:
        """The number that the next batch will have."""
        return max((b[0] for b in store.stored_partitions(self.spark, self.path("max_seen"), ["batch_id"])), default=-1) + 1

    def write_batch(self, name: str, df: DataFrame, batch_id: int, by: list[str] | None = None) -> None:
        """Overwrite this batch's partitions of table ``name`` (optionally also split by ``by``)."""
        store.overwrite_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("long")), self.path(name),
                                   [*(by or []), "batch_id"])

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        return store.read_stored(self.spark, self.path(name), schema)


def _prepare_batch(state: StreamState, batch: DataFrame, batch_id: int) -> DataFrame:
    """Flag late rows of a batch, record the new running maximum, return the non-late rows."""
    carried = state.carried_max(batch_id)
    state.write_batch("max_seen", batch.agg(F.greatest(F.unix_micros(F.max("created_date")), F.lit(carried).cast("long"))
                                               .alias("max_micros")), batch_id)
    return flag_late(batch, carried, state.allowance).where(~F.col("late")).drop("late", "_mtime", "_file", "_row")


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ------------------------------------------------------------------ hourly counters

COUNT_SCHEMA = T.StructType([T.StructField("hour", T.TimestampType()), T.StructField("inventory_id", T.StringType()),
                             T.StructField("views", T.LongType()), T.StructField("clicks", T.LongType()),
                             T.StructField("batch_id", T.LongType())])


#: The columns that views and clicks are counted from.
COUNTED_COLUMNS = ["log_type", "inventory_id", "ad_campaign", "ad_type", "remote_ip", "created_date"]


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Valid views and clicks per UTC hour and inventory of non-late rows."""
    view, click = L.is_valid_view(require_inventory=True), L.is_valid_click()
    return rows.where(view | click).groupBy(TM.utc_hour("created_date").alias("hour"), "inventory_id").agg(
        F.count(F.when(view, 1)).alias("views"), F.count(F.when(click, 1)).alias("clicks"))


def run_hourly_counts(spark: SparkSession, log_path: str, folder: str, files_per_trigger: int | None = 1,
                      allowance: timedelta = LATENESS) -> StreamState:
    """Stream the raw log and store per-batch hourly view and click counts."""
    state = StreamState(spark, folder, allowance)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _prepare_batch(state, batch, batch_id)
        state.write_batch("counts", hourly_counts(rows), batch_id)

    _run(read_log_stream(spark, stream_glob(log_path), files_per_trigger, COUNTED_COLUMNS), handle, state.path("checkpoint"))
    return state


def final_counts(state: StreamState) -> DataFrame:
    """Counts of every batch written so far, summed per hour and inventory."""
    return state.read("counts", COUNT_SCHEMA).groupBy("hour", "inventory_id").agg(
        F.sum("views").alias("views"), F.sum("clicks").alias("clicks"))


def active_from_counts(counts: DataFrame, min_clicks: int = L.MIN_CLICKS) -> DataFrame:
    return counts.where(F.col("clicks") >= min_clicks).select("hour", "inventory_id", "clicks")


def ctr_from_counts(counts: DataFrame) -> DataFrame:
    return counts.select("hour", "inventory_id", "views", "clicks",
                         F.when(F.col("views") > 0, F.col("clicks") / F.col("views")).alias("ctr"))


# ------------------------------------------------------------------ streaming labeller

PENDING_SCHEMA = T.StructType(RAW_LOG_SCHEMA.fields + [T.StructField("hour_id", T.LongType()),
                                                       T.StructField("batch_id", T.LongType())])

#: What labels are made from; the pending table stores no other column, and those read as NULL.
PENDING_COLUMNS = ["log_type", "inventory_id", "ad_campaign", "ad_type", "adver_id", "remote_ip", "created_date"]


def hour_id(ts) -> F.Column:
    """Hours since the epoch: the pending table's partition key."""
    return F.floor(F.unix_seconds(ts) / 3600).cast("long")


def _pending_hours(state: StreamState, after: int | None, through: int | None = None) -> list[int]:
    """Hours with stored rows after one hour and up to another, from the file listing alone."""
    found = {p[0] for p in store.stored_partitions(state.spark, state.path("pending"), ["hour_id", "batch_id"])}
    return sorted(h for h in found if (after is None or h > after) and (through is None or h <= through))


def _labels_for_hours(state: StreamState, hours: list[int], batch_dttm, min_clicks: int) -> DataFrame:
    """Labelled rows of some hours, from the stored rows of those hours and the next."""
    needed = sorted({*hours, *(h + 1 for h in hours)})
    # a partition filter: only the pending rows of these hours are read
    pending = state.read("pending", PENDING_SCHEMA).where(F.col("hour_id").isin(needed)).select(*RAW_LOG_COLUMNS)
    moments = [datetime.fromtimestamp(h * 3600, tz=timezone.utc) for h in hours]
    copies = L.labelled_views(pending, batch_dttm, moments, min_clicks)
    return expand_copies(copies.select(*STREAM_LABEL_COLUMNS, "copies")).select(*STREAM_LABEL_COLUMNS)


def _forget_hours(state: StreamState, through: int | None) -> None:
    """Empty the pending partitions of hours whose labels an earlier batch has stored."""
    if through is None:
        return
    by = ["hour_id", "batch_id"]
    done = [p for p in store.stored_partitions(state.spark, state.path("pending"), by) if p[0] <= through]
    store.clear_partitions(state.spark, state.path("pending"), PENDING_SCHEMA, by, done)


def run_labelling_stream(spark: SparkSession, log_path: str, folder: str, min_clicks: int = L.MIN_CLICKS,
                         files_per_trigger: int | None = 1, allowance: timedelta = LATENESS) -> StreamState:
    """Stream the raw log; store each hour's labelled views once the hour after it has closed.

    Non-late valid views and clicks are kept per hour in a pending table. The
    largest timestamp read so far decides which hours are closed, so each batch
    stores the labels of the hours that it closes, and a replayed batch closes
    the same ones. Rows of hours closed by earlier batches leave the pending
    table. A later run goes on with new files; ``current_labels`` adds the hours
    that are still open.
    """
    state = StreamState(spark, folder, allowance)

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = state.closed_before(batch_id)
        _forget_hours(state, before)
        rows = _prepare_batch(state, batch, batch_id)
        keep = rows.where(L.is_valid_view() | L.is_valid_click()).select(*PENDING_COLUMNS)
        state.write_batch("pending", keep.withColumn("hour_id", hour_id(F.col("created_date"))), batch_id,
                          by=["hour_id"])
        now = state.closed_before(batch_id + 1)
        closing = [] if now is None else _pending_hours(state, before, now)
        if closing:
            # the stored columns do not include the batch time
            state.write_batch("labels", _labels_for_hours(state, closing, None, min_clicks), batch_id)

    _run(read_log_stream(spark, stream_glob(log_path), files_per_trigger, PENDING_COLUMNS), handle, state.path("checkpoint"))
    return state


LABEL_SCHEMA = T.StructType([
    T.StructField("log_dttm", T.TimestampType()), T.StructField("stats_dttm", T.IntegerType()),
    T.StructField("stats_hh", T.IntegerType()), T.StructField("stats_minute", T.IntegerType()),
    T.StructField("media_script_no", T.StringType()), T.StructField("site_code", T.StringType()),
    T.StructField("adver_id", T.StringType()), T.StructField("advrts_tp_code", T.StringType()),
    T.StructField("remote_ip", T.StringType()), T.StructField("click_yn", T.IntegerType()),
    T.StructField("batch_id", T.LongType())])


def current_labels(state: StreamState, min_clicks: int = L.MIN_CLICKS) -> DataFrame:
    """Stored labels, and those of the open hours as if the input ended here; the latter are not stored."""
    stored = state.read("labels", LABEL_SCHEMA).select(*STREAM_LABEL_COLUMNS)
    still_open = _pending_hours(state, state.closed_before(state.next_batch()))
    return stored.unionByName(_labels_for_hours(state, still_open, None, min_clicks)) if still_open else stored
