"""Mix sources to target word totals by entropy balancing.

The mix should differ as little as possible, in relative entropy per word, from
the corpus itself, while every source reaches its target. Documents of all lengths
should keep their part in the mix, so each band of lengths (a doubling) also has a
target, its words in the corpus, that may be missed at a price. No document is
repeated more than a given number of times.

The answer is an exponentially tilted rate: exp of one variable of the document's
source plus one of its band, up to the limit. The convex dual of the problem has
these variables. Given those of the bands, a source's own follows from its target
alone, so tasks solve the sources, and Newton steps for the few bands need only
sums over all sources.

Rates become whole copies so that totals stay exact: sizes are worked through
from large to small, and what rounding one size leaves over is made up by the
next smaller one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ctrforge.llm.tables import row_keys
from ctrforge.sources.store import stage

#: Parts into which the documents of one size in one group are ranked.
RANK_PARTS = 1024
#: Bands of document sizes; band b holds 2^b - 1 up to 2^(b + 1) - 2 words, the last one all above.
BANDS = 32
#: Relative change of the bands' totals at which Newton steps end, and margin in rounding rates.
TOLERANCE = 1e-9


def group_key(column: str) -> Column:
    """A join key for a text column that may be null."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def size_band(size: Column) -> Column:
    return F.least(F.floor(F.log2(size + 1)), F.lit(BANDS - 1)).cast("int")


def tilted_rates(tokens: np.ndarray, target: np.ndarray, tilt: np.ndarray, most: float) -> np.ndarray:
    """Rates min(most, exp(own + tilt)) per source and band that bring every source's tokens to its target.

    The total grows with the source's own variable, so halving its range finds it.
    """
    low, high = np.full(len(target), -60.0), np.full(len(target), np.log(most) - tilt.min())
    for _ in range(70):
        own = (low + high) / 2
        short = (tokens * np.minimum(most, np.exp(own[:, None] + tilt))).sum(axis=1) < target
        low, high = np.where(short, own, low), np.where(short, high, own)
    return np.where(target[:, None] > 0, np.minimum(most, np.exp(high[:, None] + tilt)), 0.0)


def _band_sums(tilt: np.ndarray, most: float):
    """Totals of all bands, and how they change with the tilt while sources keep to their targets."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens, target = np.stack(batch["tokens"]), batch["target"].to_numpy(float)
            rates = tilted_rates(tokens, target, tilt, most)
            free = tokens * rates * (rates < most)
            slope = np.diag(free.sum(axis=0)) - free.T @ (free / np.maximum(free.sum(axis=1, keepdims=True), 1e-300))
            yield pd.DataFrame({"total": [(tokens * rates).sum(axis=0)], "slope": [slope.ravel()]})
    return run


def band_tilt(sources: DataFrame, most: float = 3.0, strength: float = 10.0) -> np.ndarray:
    """The dual variables of the bands, for `sources` with `target` and `tokens`, an array over bands.

    A band's variable is `strength` times the share of its own words that it lacks
    in the mix, so it always has a solution, even where no mix meets all targets.
    """
    sources = stage(sources.select("target", "tokens"))
    wanted = np.array(sources.select(*(F.sum(F.col("tokens")[b]).cast("double") for b in range(BANDS))).first(), dtype=float)
    tilt = np.zeros(BANDS)
    used = wanted > 0
    if not np.nansum(wanted):
        return tilt

    def gap(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # one row of BANDS^2 numbers for each batch of sources
        sums = sources.mapInPandas(_band_sums(at, most), "total array<double>, slope array<double>").toPandas()
        slope = np.sum(np.stack(sums["slope"]), axis=0).reshape(BANDS, BANDS) + np.diag(np.where(used, wanted, 1) / strength)
        return np.where(used, np.sum(np.stack(sums["total"]), axis=0) - wanted + at * wanted / strength, 0), slope
    now, slope = gap(tilt)
    for _ in range(50):
        if np.abs(now).max() <= TOLERANCE * wanted.max():
            break
        step = np.linalg.solve(slope, now)
        part = 1.0
        while True:  # the limit on rates bends the sums, so a whole step can be too long
            next_gap, next_slope = gap(tilt - part * step)
            if np.abs(next_gap).sum() < np.abs(now).sum() or part < 1e-3:
                break
            part /= 2
        tilt, now, slope = tilt - part * step, next_gap, next_slope
    return tilt


def entropy_rates(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """(group, band, rate) for `sources` with group, `target` and `tokens`, an array of words over bands.

    Each source reaches its target, which is at most `most` times its words.
    Sources without words or with a target of 0 get the rate 0.
    """
    tilt = band_tilt(sources, most)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rates = tilted_rates(np.stack(batch["tokens"]), batch["target"].to_numpy(float), tilt, most) if len(batch) else []
            yield pd.DataFrame({"group": batch["group"], "rates": list(rates)})
    return (sources.select("group", "target", "tokens").mapInPandas(run, "group string, rates array<double>")
            .select("group", F.posexplode("rates").alias("band", "rate")))


def _round_sizes(sizes: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for each size of one group, (number of documents, rate) given."""
    sizes = sizes.sort_values("size", ascending=False)
    left, copies = 0.0, []
    for size, docs, rate in zip(sizes["size"].tolist(), sizes["docs"].tolist(), sizes["rate"].tolist()):
        wanted = rate * docs * size + left
        low = math.floor(rate + TOLERANCE) * docs
        high = math.ceil(rate - TOLERANCE) * docs
        total = min(max(round(wanted / size) if size else round(rate * docs), low), high)
        copies.append(total)
        left = wanted - total * size
    return sizes.assign(total=copies)[["group", "size", "total"]]


def round_to_copies(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `copies` to documents (id, group, size), given (group, band, rate).

    Each document gets the rate of its group and size rounded down or up, and the groups'
    totals of copies * size come as near to rate * total as their smallest
    documents allow. Which documents are rounded up depends on a hash of their
    id, so reruns agree.
    """
    part = F.pmod(F.xxhash64("id"), F.lit(RANK_PARTS)).alias("part")
    docs = docs.withColumn("part", part)
    parts = stage(docs.groupBy("group", "size", "part").agg(F.count("*").alias("docs")))
    sizes = (parts.groupBy("group", "size").agg(F.sum("docs").alias("docs"))
             .withColumn("band", size_band(F.col("size"))).join(rates, ["group", "band"])
             .groupBy("group").applyInPandas(_round_sizes, "group string, size long, total long"))
    cell = Window.partitionBy("group", "size")
    earlier = cell.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    plan = (parts.withColumn("_all", F.sum("docs").over(cell))
            .withColumn("_before", F.coalesce(F.sum("docs").over(earlier), F.lit(0)))
            .join(sizes, ["group", "size"])
            .select("group", "size", "part", "_before", F.expr("total div _all").alias("_each"),
                    (F.col("total") % F.col("_all")).alias("_more")))
    rank = F.row_number().over(Window.partitionBy("group", "size", "part").orderBy(F.xxhash64("id"), "id"))
    return (docs.join(plan, ["group", "size", "part"])
            .withColumn("copies", F.col("_each") + (F.col("_before") + rank <= F.col("_more")).cast("long"))
            .drop("part", "_before", "_each", "_more"))


def weighted_targets(groups: DataFrame, most: float = 3.0) -> DataFrame:
    """Add `target` to groups with `tokens` and `weight`.

    The groups share the sum of all tokens by weight. A target stops at `most`
    times its group's tokens, and what is left over is shared again by weight
    among the others, until none is above its limit.
    """
    limit = F.col("tokens") * F.lit(float(most))
    order = Window.orderBy(limit / F.col("weight"), "group")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    share = (F.sum("tokens").over(whole) - filled) / open_weight
    return (groups.withColumn("_share", share).withColumn("_open", limit > F.col("weight") * F.col("_share"))
            .withColumn("_level", F.max(F.when(F.col("_open"), F.col("_share"))).over(whole))
            .withColumn("target", F.when(F.col("_open"), F.col("weight") * F.col("_level")).otherwise(limit))
            .drop("_share", "_open", "_level"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """(id, group, size, source_size, target, copies) for every row of `docs`.

    Size is the number of words, runs of characters outside space and
    \\x09-\\x0D; a null text has none. Sources in code point order, null last,
    take `weights` in turn. No document is copied more than `most` times.
    """
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    sized = stage(docs.select(F.col(id_col).alias("id"), group_key(source_col).alias("group"),
                              words.cast("long").alias("size")))
    turn = F.row_number().over(Window.orderBy(F.col("group") == "", "group")) - 1
    groups = (sized.groupBy("group").agg(F.sum("size").alias("tokens"))
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))))
    targets = stage(weighted_targets(groups, most))
    by_band = F.array(*(F.coalesce(F.sum(F.when(size_band(F.col("size")) == b, F.col("size"))), F.lit(0)).cast("double")
                        for b in range(BANDS)))
    bands = sized.groupBy("group").agg(by_band.alias("tokens"))
    rates = entropy_rates(stage(bands.join(targets.select("group", "target"), "group")), most)
    totals = targets.select("group", F.col("tokens").alias("source_size"), "target")
    return round_to_copies(sized, rates).join(totals, "group")


def apply_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of `docs` with all their columns, each as often as `mix_sources` copies it."""
    keyed = docs.withColumn("_row", F.struct(*row_keys(id_col, text_col)))
    copies = (mix_sources(keyed, "_row", text_col, source_col).where("copies > 0")
              .groupBy(F.col("id").alias("_row")).agg(F.sum("copies").alias("_copies"), F.count("*").alias("_rows")))
    share = F.ceil(F.col("_copies") / F.col("_rows")).cast("int")
    return (keyed.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), share)))
            .select(*docs.columns))
