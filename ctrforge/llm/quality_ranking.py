"""Document quality by Bradley-Terry ranking of labelled pairs.

A preferred and a rejected document form a pair. Their scores are linear in
simple text features, and the chance that the preferred one wins is the logistic
function of the score difference, so the weights come from logistic loss on
feature differences. The threshold is the score quantile that splits labelled
documents in the proportion of their labels.

Features are the shares of hashed byte trigrams (with case and punctuation), and
two step functions: text length, and how many of the three-word runs are new.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrforge.llm.bloom import flag_possible
from ctrforge.llm.tables import text_steps
from ctrforge.llm.wordhash import shingle_sets, utf8_view, word_hashes
from ctrforge.sources.store import stage

BITS = 11
#: Trigram shares are small numbers; this brings them to the scale of the steps.
SHARE_SCALE = 30.0
_STEPS = 12
#: Features of a text.
WIDTH = (1 << BITS) + 2 * _STEPS
#: Documents that one fit takes at least, where there are as many, and its pairs for each.
BLOCK_DOCUMENTS, PAIRS_PER_DOCUMENT = 3000, 5


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, and the score at which the two labels part."""

    weights: np.ndarray
    threshold: float


def _steps(texts: pa.Array, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(step of text length, step of the share of new three-word runs) per text."""
    words = np.diff(word_hashes(texts)[1])
    new = np.diff(shingle_sets(texts, 3)[1]) / np.maximum(words - 2, 1)
    length = np.log2(sizes + 1.0).astype(int) // 2
    return np.minimum(length, _STEPS - 1), np.minimum((new * (_STEPS - 1)).astype(int), _STEPS - 1)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash of the three bytes from each position on, n + 1 offsets).

    Two zero bytes follow every text, so that no hash reaches into the next one;
    the hashes that start in them are 1 << BITS, which stands for nothing.
    """
    data, offsets = utf8_view(pc.binary_join_element_wise(texts.fill_null(""), "\0\0", ""))
    three = np.zeros(len(data), dtype=np.uint32)
    for k in range(3):
        three[:len(data) - k] |= data[k:].astype(np.uint32) << np.uint32(8 * k)
    grams = (three * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    grams[offsets[1:, None] - np.arange(1, 3)] = 1 << BITS
    return grams, offsets


def _features(texts: pa.Array) -> np.ndarray:
    """One row of features per text."""
    grams, offsets = _grams(texts)
    sizes = np.diff(offsets) - 2
    table = np.zeros((len(texts), WIDTH), dtype=np.float32)
    for i in range(len(texts)):
        count = np.bincount(grams[offsets[i]:offsets[i] + sizes[i]], minlength=1 << BITS)
        table[i, :1 << BITS] = SHARE_SCALE * count[:1 << BITS] / max(sizes[i], 1)
    length, new = _steps(texts, sizes)
    table[np.arange(len(table)), (1 << BITS) + length] = 1
    table[np.arange(len(table)), (1 << BITS) + _STEPS + new] = 1
    return table


def fit_pairs(features: np.ndarray, preferred: np.ndarray, rejected: np.ndarray,
              rounds: int = 150, decay: float = 1e-3) -> np.ndarray:
    """Weights that maximise the Bradley-Terry likelihood of pairs of row numbers."""
    weights = np.zeros(features.shape[1], dtype=np.float32)
    speed, size = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        score = features @ weights
        lost = 1 / (1 + np.exp(np.clip(score[preferred] - score[rejected], -30, 30)))
        pull = np.bincount(preferred, lost, len(features)) - np.bincount(rejected, lost, len(features))
        slope = decay * weights - (pull / len(preferred)).astype(np.float32) @ features
        speed = 0.9 * speed + 0.1 * slope
        size = 0.99 * size + 0.01 * slope * slope
        weights -= 0.1 * (speed / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-8)
    return weights


def _fit_block(features: np.ndarray, label: np.ndarray, seed: int) -> tuple[np.ndarray, int]:
    """(weights, documents used) of one block, every document in some pairs; no documents without both labels."""
    good, bad = np.flatnonzero(label == 1), np.flatnonzero(label == 0)
    if not len(good) or not len(bad):
        return np.zeros(WIDTH), 0
    draw, pairs = np.random.default_rng(seed), PAIRS_PER_DOCUMENT * max(len(good), len(bad))
    dealt = lambda rows: draw.permutation(np.resize(draw.permutation(rows), pairs))
    return fit_pairs(features, dealt(good), dealt(bad)), len(label)


def _block_weights(seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, used, waiting, labels = np.zeros(WIDTH), 0, [], []

        def fit(rows: int) -> None:
            nonlocal total, used, waiting, labels
            features, label = np.concatenate(waiting), np.concatenate(labels)
            weights, count = _fit_block(features[:rows], label[:rows], seed)
            total, used = total + weights * count, used + count
            waiting, labels = [features[rows:]], [label[rows:]]
        for batch in text_steps(batches, "text"):
            waiting.append(_features(batch.column("text")))
            labels.append(batch.column("label").to_numpy())
            # the last block of a task has BLOCK_DOCUMENTS at least, if the task does
            while sum(map(len, labels)) >= 2 * BLOCK_DOCUMENTS:
                fit(BLOCK_DOCUMENTS)
        if labels:
            fit(2 * BLOCK_DOCUMENTS)
        if used:
            yield pa.RecordBatch.from_arrays([pa.array(range(WIDTH), pa.int32()), pa.array(total),
                                              pa.array(np.full(WIDTH, used))], names=["at", "total", "used"])
    return run


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", seed: int = 11) -> QualityModel:
    """Learn from all documents of label 1 and of label 0.

    Tasks fit blocks of documents, paired at random, and the weights are the mean
    over all blocks. The threshold comes from the scores of all labelled documents.
    Rows without an id, text or label are left out, and repeated label rows count
    once. Without rows of both labels every text gets the score 0.5.
    """
    known = stage(labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
                  .where("label in (0, 1)").distinct())
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    # only texts with a label are shuffled
    found = (flag_possible(texts, known, ["id"]).where("possible").join(known, "id").select("text", "label")
             .mapInArrow(_block_weights(seed), "at int, total double, used long")
             .groupBy("at").agg((F.sum("total") / F.sum("used")).alias("weight")).orderBy("at").toPandas())
    if found.empty:
        return QualityModel(np.zeros(WIDTH, dtype=np.float32), 0.0)
    weights = found["weight"].to_numpy(np.float32)
    scored = texts.mapInArrow(_raw_scores(weights), f"id {texts.schema['id'].dataType.simpleString()}, score double")
    # scores in steps of 0.001, so that few values are left to put in order
    counts = stage(scored.join(known, "id").groupBy(F.round("score", 3).alias("score"))
                   .agg(F.count("*").alias("n"), F.count(F.when(F.col("label") == 0, 1)).alias("bad")))
    total, bad = counts.agg(F.sum("n"), F.sum("bad")).first()
    threshold = counts.agg(F.percentile("score", F.lit(float((bad - 0.5) / (total - 1))), F.col("n"))).first()[0]
    return QualityModel(weights, float(threshold))


def _linear_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    grams_weight, steps_weight = np.append(weights[:1 << BITS] * SHARE_SCALE, 0.0), weights[1 << BITS:]
    grams, offsets = _grams(texts)
    sizes = np.diff(offsets) - 2
    length, new = _steps(texts, sizes)
    return (np.add.reduceat(grams_weight[grams], offsets[:-1]) / np.maximum(sizes, 1)
            + (steps_weight[length] + steps_weight[_STEPS + new]))


def _raw_scores(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(_linear_scores(batch.column("text"), weights))],
                                             names=["id", "score"])
    return run


def _score(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches, "text"):
            score = _linear_scores(batch.column("text"), model.weights) - model.threshold
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(1 / (1 + np.exp(-np.clip(score, -30, 30))))], names=["id", "score"])
    return run


def quality_scores(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every row of `docs`, from its whole text; 0.5 is the model's threshold.

    Null texts count as empty, and empty texts get a score like all others.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(_score(model), f"id {rows.schema['id'].dataType.simpleString()}, score double")
