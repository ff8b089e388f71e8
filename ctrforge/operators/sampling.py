"""Repeatable sampling.

Every random choice comes from a hash of (seed, salt, row content, ordinal
among identical rows), so a draw depends neither on partitioning nor on the
order rows arrive in, and re-running a task after an executor loss yields the
same rows.

Rows that are exact copies of each other are carried as one row with a
``copies`` count until a step needs them one by one; ``expand_copies`` then
produces the copies with their ordinals, spreading very large groups over many
tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ctrforge.functions.hashing import row_hash, uniform_from_hash

#: Copies produced by one row in one task before large groups are split.
COPY_CHUNK = 4096

#: Bits of the 63-bit key used for the per-group histogram of ``take_per_group``.
HISTOGRAM_BITS = 16


def count_copies(df: DataFrame, cols: list[str] | None = None, name: str = "copies") -> DataFrame:
    """Collapse exact copies into one row with a count (map-side combined)."""
    cols = cols or df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def expand_copies(df: DataFrame, copies: str = "copies", ordinal: str = "ordinal",
                  chunk: int = COPY_CHUNK) -> DataFrame:
    """One row per copy, numbered 1..copies, dropping the count column.

    Rows with at most ``chunk`` copies expand in place. Larger groups first
    expand into chunks that are hash-partitioned across tasks, so a single
    group holding a large share of all rows is produced by many tasks.
    """
    cols = [c for c in df.columns if c != copies]
    n = F.col(copies)
    small = (df.where(n <= chunk)
             .select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), n.cast("long"))).alias(ordinal)))
    big = (df.where(n > chunk)
           .select(*cols, n.alias("_n"),
                   F.explode(F.sequence(F.lit(0).cast("long"),
                                        F.floor((n - 1) / chunk).cast("long"))).alias("_chunk"))
           .repartition("_chunk", *cols)
           .select(*cols, F.explode(F.sequence(
               F.col("_chunk") * chunk + 1,
               F.least(F.col("_chunk") * chunk + chunk, F.col("_n").cast("long")))).alias(ordinal)))
    return small.unionByName(big)


def _key_cols(content: list[str], ordinal: str | None) -> list[str]:
    return [*content, ordinal] if ordinal else list(content)


def with_uniform_key(df: DataFrame, seed: int, salt: str, content: list[str],
                     name: str = "random_key", ordinal: str | None = "ordinal") -> DataFrame:
    """Attach a uniform [0, 1) double from (seed, salt, content, ordinal)."""
    return df.withColumn(name, uniform_from_hash(row_hash(seed, salt, *_key_cols(content, ordinal))))


def add_random_key(df: DataFrame, seed: int, name: str = "random_sample",
                   salt: str = "random_sample", leave_out: tuple[str, ...] = ("batch_dttm",)) -> DataFrame:
    """Every row of ``df`` plus a uniform [0, 1) key from (seed, content, ordinal among copies).

    Identical rows get different keys; the keys do not depend on partitioning,
    nor on the columns in ``leave_out``, such as the time of the run.
    """
    content = [c for c in df.columns if c != name]
    rows = expand_copies(count_copies(df.select(*content)))
    keyed = [c for c in content if c not in leave_out]
    return with_uniform_key(rows, seed, salt, keyed, name=name).drop("ordinal")


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, content: list[str],
                     ordinal: str | None = "ordinal", salt: str = "bernoulli") -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    u = uniform_from_hash(row_hash(seed, salt, *_key_cols(content, ordinal)))
    return df.where(u < F.lit(float(fraction)))


def band_filter(df: DataFrame, r: float, width: float = 0.05, key: str = "random_sample") -> DataFrame:
    """Rows with r < key < r + width, both bounds open and without wrap-around."""
    return df.where((F.col(key) > F.lit(float(r))) & (F.col(key) < F.lit(float(r) + width)))


def take_per_group(df: DataFrame, group: list[str], n: int, seed: int,
                   content: list[str], ordinal: str | None = "ordinal", salt: str = "take") -> DataFrame:
    """Exactly min(n, rows of the group) rows per group, uniformly without replacement.

    Each row gets a 63-bit hash key and a group keeps its n smallest keys. No
    group is sorted whole: a histogram over the top key bits (one aggregation,
    at most 2^16 rows per group) finds the bucket where the n-th key falls, and
    that bucket's keys (about rows / 2^16) give the n-th key itself. ``df`` is
    read three times, so callers stage it. The groups must be few, such as
    hours: the table of their n-th keys is broadcast. Rows that agree in
    ``content`` and ``ordinal`` share a key and are kept or dropped together.
    """
    if n <= 0:
        return df.where(F.lit(False))
    keyed = (df.withColumn("_key", row_hash(seed, salt, *_key_cols(content, ordinal)))
             .withColumn("_bucket", F.shiftright(F.col("_key"), 63 - HISTOGRAM_BITS)))
    hist = keyed.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    order = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("_before", F.coalesce(F.sum("_cnt").over(order), F.lit(0)))
    cut = (hist.where((F.col("_before") < n) & (F.col("_before") + F.col("_cnt") >= n))
           .select(*group, "_bucket", (F.lit(n) - F.col("_before")).cast("int").alias("_need")))
    # one row per group; groups without a cut row hold fewer than n rows and are kept whole
    last = (keyed.join(F.broadcast(cut), [*group, "_bucket"]).groupBy(*group)
            .agg(F.get(F.array_sort(F.collect_list("_key")), F.first("_need") - 1).alias("_last")))
    return (keyed.join(F.broadcast(last), group, "left").where(F.col("_last").isNull() | (F.col("_key") <= F.col("_last")))
            .drop("_key", "_bucket", "_last"))
