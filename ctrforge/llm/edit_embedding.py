"""Fingerprints whose likeness follows edit distance, by a randomised embedding.

A pointer walks over the bytes of a text; at every step a random bit, shared by
all texts and chosen by the step and the byte under the pointer, says whether it
moves on (Chakraborty, Goldenberg and Koucky, "Streaming algorithms for
embedding and computing edit distance in the low distance regime"). After an
edit, the pointers of two texts drift apart and meet again, so few edits leave
few differences between the two walks, compared step by step.

The fingerprint samples the walk at fixed steps: as many in each doubling of the
step number, which suits texts of any length. Bands of samples find candidates,
and the likeness of whole fingerprints verifies them.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ctrforge.llm.components import components
from ctrforge.llm.tables import STEP_BYTES
from ctrforge.llm.wordhash import utf8_view
from ctrforge.sources.store import stage

#: Samples in each doubling of the step number.
SAMPLES = 32
#: Walks left at which the rest is followed text by text.
FEW = 24
#: Fingerprints in one block of a large band, and in one group of small bands, about.
BLOCK_PRINTS, BIN_PRINTS = 2048, 1 << 15
_PERIOD = 4096
_LETTERS = np.frombuffer((string.ascii_letters + string.digits + "+-").encode(), dtype=np.uint8)

_random = np.random.Generator(np.random.PCG64(1729))
_MOVES = _random.integers(0, 2, (_PERIOD, 256), dtype=np.uint8)
_MOVES[:, 0] = 0
_MOVE_ROWS = [row.tobytes() for row in _MOVES]


def _sampled_steps(doublings: int = 48) -> np.ndarray:
    """Steps 0 to 31, then SAMPLES steps of each range from 2^k to 2^(k+1) - 1."""
    first = int(np.log2(SAMPLES))
    later = [np.sort(_random.choice(1 << k, SAMPLES, replace=False) if k < 20
                     else _random.integers(0, 1 << k, SAMPLES)) + (1 << k) for k in range(first, doublings)]
    return np.concatenate([np.arange(SAMPLES), *later])


_STEPS = _sampled_steps()
_STEP_LIST = _STEPS.tolist()
#: Steps of the walk that each sample stands for.
_WEIGHTS = np.concatenate([np.ones(SAMPLES), np.repeat(2.0 ** np.arange(len(_STEPS) // SAMPLES - 1), SAMPLES)])


def _walk_on(data: bytes, letters: bytes, at: int, end: int, sample: int, out: bytearray) -> None:
    """Follow one text from sampled step number `sample` to its end."""
    step = _STEP_LIST[sample]
    while at < end:
        out.append(letters[at])
        sample += 1
        for step in range(step, _STEP_LIST[sample]):
            if _MOVE_ROWS[step % _PERIOD][data[at]]:
                at += 1
        step = _STEP_LIST[sample]


def fingerprints(texts: pa.Array) -> list[str]:
    """One string per text; null counts as empty, whose fingerprint is empty."""
    data, offsets = utf8_view(texts)
    sizes = np.diff(offsets)
    starts = offsets[:-1] + 4 * np.arange(len(sizes))
    padded = np.zeros(len(data) + 4 * len(sizes) + 4, dtype=np.uint8)
    padded[np.arange(len(data)) + 4 * np.repeat(np.arange(len(sizes)), sizes)] = np.maximum(data, 1)
    four = padded[:-3].astype(np.uint32)
    for k in range(1, 4):
        four |= padded[k:len(padded) - 3 + k].astype(np.uint32) << np.uint32(8 * k)
    letters = _LETTERS[(four * np.uint32(0x9E3779B1)) >> np.uint32(26)]

    rows = np.flatnonzero(sizes)
    at, end = starts[rows].copy(), (starts + sizes)[rows]
    found = [bytearray() for _ in sizes]
    taken, who = [], []
    sample = step = 0
    while len(rows) > FEW:
        taken.append(letters[at])
        who.append(rows)
        sample += 1
        for step in range(step, _STEP_LIST[sample]):
            at += _MOVES[step % _PERIOD].take(padded.take(at))
        step = _STEP_LIST[sample]
        left = at < end
        if not left.all():
            rows, at, end = rows[left], at[left], end[left]
    if taken:
        whose, what = np.concatenate(who), np.concatenate(taken)
        order = np.argsort(whose, kind="stable")
        cuts = np.searchsorted(whose[order], np.arange(len(sizes) + 1))
        joined = what[order].tobytes()
        found = [bytearray(joined[lo:hi]) for lo, hi in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
    if len(rows):
        whole, marks = padded.tobytes(), letters.tobytes()
        for row, one, stop in zip(rows.tolist(), at.tolist(), end.tolist()):
            _walk_on(whole, marks, one, stop, sample, found[row])
    return [one.decode("ascii") for one in found]


def _fingerprint_series(texts: pd.Series) -> pd.Series:
    array = pa.array(texts, pa.string(), from_pandas=True)
    sizes = np.cumsum(pc.binary_length(array).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.unique(np.searchsorted(sizes, np.arange(0, sizes[-1] if len(sizes) else 0, 2 * STEP_BYTES), side="right"))
    edges = np.unique([0, *cuts, len(array)])
    return pd.Series([one for lo, hi in zip(edges[:-1], edges[1:]) for one in fingerprints(array[lo:hi])], dtype=object)


def _alike(one: str | None, other: str | None) -> float:
    one, other = one or "", other or ""
    if one == other:
        return 1.0
    both, size = min(len(one), len(other)), max(len(one), len(other))
    same = np.frombuffer(one[:both].encode(), dtype=np.uint8) == np.frombuffer(other[:both].encode(), dtype=np.uint8)
    share = _WEIGHTS[:both][same].sum() / _WEIGHTS[:size].sum()
    return max(0.0, (share - 1 / 64) / (1 - 1 / 64))


@F.pandas_udf(T.StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Column form of `fingerprints`."""
    return _fingerprint_series(texts)


def _likeness_series(one: pd.Series, other: pd.Series) -> pd.Series:
    return pd.Series([_alike(a, b) for a, b in zip(one, other)], dtype=float)


@F.pandas_udf(T.DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """Share of the two walks that agrees, from 0 to 1, less what chance gives; 1 for equal fingerprints."""
    return _likeness_series(one, other)


@F.pandas_udf(T.StructType([T.StructField("fingerprint", T.StringType()), T.StructField("near_text", T.DoubleType()),
                            T.StructField("near_other", T.DoubleType())]))
def compare_fingerprint(prints: pd.Series, texts: pd.Series, others: pd.Series) -> pd.DataFrame:
    """The fingerprint of a text, and the likeness of a known fingerprint to it and to another one.

    One Python step does what `fingerprint` and `likeness` would need two for.
    """
    found = _fingerprint_series(texts)
    return pd.DataFrame({"fingerprint": found, "near_text": _likeness_series(prints, found), "near_other": _likeness_series(prints, others)})


def _forest(ids: list[int], prints: list[str], least: float) -> list[tuple[int, int]]:
    """Links that connect what all links of likeness `least` among different fingerprints connect."""
    sizes = np.array([len(one) for one in prints])
    letters = np.array([one.encode() for one in prints], dtype=f"S{sizes.max()}").view(np.uint8).reshape(len(prints), -1)
    whole = np.concatenate([[0], np.cumsum(_WEIGHTS)])
    label, links = np.arange(len(prints)), []
    for i, size in enumerate(sizes.tolist()):
        others = i + 1 + np.flatnonzero(label[i + 1:] != label[i])
        share = (letters[others, :size] == letters[i, :size]) @ _WEIGHTS[:size] / whole[np.maximum(sizes[others], size)]
        for j in others[(share - 1 / 64) / (1 - 1 / 64) >= least].tolist():
            if label[i] != label[j]:
                links.append((ids[i], ids[j]))
                label[label == label[j]] = label[i]
    return links


def _compare(least: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("band")
        band, ids, prints = (table[c].to_pylist() for c in ("band", "id", "fingerprint"))
        cuts = [0, *(i for i in range(1, len(band)) if band[i] != band[i - 1]), len(band)]
        links = {link for lo, hi in zip(cuts[:-1], cuts[1:]) if hi - lo > 1
                 for link in _forest(ids[lo:hi], prints[lo:hi], least)}
        kind = table["id"].type
        return pa.table({"a": pa.array([a for a, _ in links], kind), "b": pa.array([b for _, b in links], kind)})
    return run


def near_copies(prints: DataFrame, least: float = 0.8, bands: int = 16, band_samples: int = 5) -> DataFrame:
    """(id, class_id) for every row of `prints` (id, fingerprint) that is near another one.

    A band is a random choice of samples from one doubling of the step number.
    Texts of about the same length share complete doublings; each text uses its
    last two. All members of a band are compared with each other, unless links
    already connect them; large bands are cut into blocks, and each pair of
    blocks is compared in a group of its own. Equal fingerprints count as one.
    Classes are connected components of the verified links.
    """
    draw = np.random.default_rng(5)
    chosen = [sorted(draw.choice(SAMPLES, band_samples, replace=False).tolist()) for _ in range(bands)]
    prints = stage(prints.select("id", "fingerprint").where("id is not null and fingerprint is not null").distinct())
    distinct = stage(prints.groupBy("fingerprint").agg(F.min("id").alias("id")))
    equal = prints.join(distinct.withColumnRenamed("id", "low"), "fingerprint").where("id > low").select("id", "low")

    whole = F.expr(f"length(fingerprint) div {SAMPLES}")
    keys = [F.concat_ws(":", F.lit(band), F.col("_part"),
                        *(F.substring("fingerprint", F.col("_part") * SAMPLES + (i + 1), F.lit(1)) for i in picks))
            for band, picks in enumerate(chosen)]
    last = F.array_distinct(F.array(F.greatest(whole - 1, F.lit(0)), F.greatest(whole - 2, F.lit(0))))
    banded = distinct.withColumn("_part", F.explode(last)).select("id", F.explode(F.array(*keys)).alias("band")).distinct()
    sizes = stage(banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1"))
    bins = (sizes.agg(F.sum("members")).first()[0] or 0) // BIN_PRINTS + 1
    places = (banded.join(sizes, "band").withColumn("blocks", F.ceil(F.col("members") / BLOCK_PRINTS).cast("int"))
              .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
                  F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own")))))
              .select("id", "band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                      F.when(F.col("blocks") > 1, F.xxhash64("band")).otherwise(F.pmod(F.xxhash64("band"), F.lit(bins))).alias("bin")))
    id_type = prints.schema["id"].dataType.simpleString()
    links = (places.join(distinct, "id").groupBy("bin", "low", "high")
             .applyInArrow(_compare(least), f"a {id_type}, b {id_type}"))
    return components(links.union(equal)).toDF("id", "class_id")
