"""Language proportions of documents by expectation-maximisation.

A document is taken as a mixture of languages (after Lui, Lau and Baldwin,
"Automatic Detection and Language Identification of Multilingual Documents").
Each language is a distribution over hashed byte n-grams, learnt from labelled
texts. Expectation-maximisation finds the shares of the languages from the
likelihoods of a document's words, each word being the product of its n-grams.
The set of languages grows one at a time while the likelihood gains more than
the penalty for one more language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrforge.llm.tables import sample_per_label, text_steps
from ctrforge.llm.wordhash import in_word, utf8_view

#: Bits of an n-gram's hash; each language has 2^BITS probabilities.
BITS = 16
#: Rounds of expectation-maximisation for one set of languages.
ROUNDS = 12
#: Share of a text's words that a known language must explain better than chance.
LEAST_RECOGNISED = 0.4
#: Language of texts without letters.
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Labels, and for each a row of log-probabilities of hashed n-grams."""

    labels: tuple[str, ...]
    log_probability: np.ndarray


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes of the lower-cased texts, n + 1 offsets, hash of the four bytes from each position on).

    Three spaces follow every text, so that no hash reaches into the next one;
    the hashes that start in them are 1 << BITS, which stands for nothing.
    """
    data, offsets = utf8_view(pc.binary_join_element_wise(pc.utf8_lower(texts.fill_null("")), "   ", ""))
    four = np.zeros(len(data), dtype=np.uint32)
    for k in range(4):
        four[:len(data) - k] |= data[k:].astype(np.uint32) << np.uint32(8 * k)
    grams = (four * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    grams[offsets[1:, None] - np.arange(1, 4)] = 1 << BITS
    return data, offsets, grams


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(label, gram, n) totals of one task."""
    totals: dict[str, np.ndarray] = {}
    for batch in text_steps(batches, "text"):
        _, offsets, grams = _grams(batch.column("text"))
        for i, label in enumerate(batch.column("label").to_pylist()):
            total = totals.setdefault(label, np.zeros(1 << BITS, dtype=np.int64))
            total += np.bincount(grams[offsets[i]:offsets[i + 1] - 3], minlength=1 << BITS)
    for label, total in totals.items():
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([label] * len(found), pa.string()), pa.array(found, pa.int64()),
                                          pa.array(total[found])], names=["label", "gram", "n"])


def fit_languages(labelled: DataFrame, text_col: str = "text", label_col: str = "lang",
                  rows_per_label: int = 2000) -> LanguageModel:
    """Learn each label's n-gram distribution from about `rows_per_label` of its rows.

    Rows without a text or label are left out. Without any labelled row the
    model is empty and finds no language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).dropna()
    counts = (sample_per_label(rows, "label", F.xxhash64("text"), rows_per_label)
              .mapInArrow(_count, "label string, gram long, n long")
              .groupBy("label", "gram").agg(F.sum("n").alias("n")).toPandas())
    labels = tuple(sorted(counts["label"].unique()))
    table = np.full((len(labels), 1 << BITS), 0.5)
    table[np.searchsorted(labels, counts["label"]), counts["gram"].to_numpy(int)] += counts["n"].to_numpy(float)
    return LanguageModel(labels, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def _shares(word: np.ndarray, doc: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(shares of each language, log-likelihood gained over `word`'s scale) per document."""
    share = allowed / allowed.sum(axis=1, keepdims=True)
    words = np.diff(np.append(starts, len(doc)))[:, None]
    for _ in range(ROUNDS):
        weight = word * share[doc]
        total = weight.sum(axis=1, keepdims=True)
        share = np.add.reduceat(weight / total, starts, axis=0) / words
    fit = np.log((word * share[doc]).sum(axis=1))
    return share, np.add.reduceat(fit, starts)


def mixture(likelihood: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Language shares per document, from log-likelihoods (word, language) and each document's first word.

    Languages outside the chosen set get 0. One more language must raise the
    log-likelihood by more than log(number of words) + 3.
    """
    words = np.diff(np.append(starts, len(likelihood)))
    doc = np.repeat(np.arange(len(starts)), words)
    word = np.exp(np.maximum(likelihood - likelihood.max(axis=1, keepdims=True), -60)).astype(np.float64)
    alone = np.add.reduceat(np.log(word), starts, axis=0)
    chosen = np.zeros(alone.shape)
    chosen[np.arange(len(starts)), alone.argmax(axis=1)] = 1
    result, fit = chosen.copy(), alone.max(axis=1)
    every = _shares(word, doc, starts, np.ones(alone.shape))[0]
    active = np.arange(len(starts))
    while len(active):
        rest = np.where(chosen[active] > 0, -1, every[active])
        active = active[rest.max(axis=1) > 0.01]
        if not len(active):
            break
        trial = chosen[active].copy()
        trial[np.arange(len(active)), np.where(trial > 0, -1, every[active]).argmax(axis=1)] = 1
        rows = np.isin(doc, active)
        inner = np.concatenate([[0], np.cumsum(words[active])])[:-1]
        share, gained = _shares(word[rows], np.repeat(np.arange(len(active)), words[active]), inner, trial)
        better = gained - fit[active] > np.log(words[active]) + 3
        active, share, trial = active[better], share[better], trial[better]
        chosen[active], result[active], fit[active] = trial, share, gained[better]
    return result


def text_shares(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Shares (text, language) of whole texts; all 0 for texts without letters."""
    texts = texts.fill_null("")
    share = np.zeros((len(texts), max(len(model.labels), 1)))
    known = np.flatnonzero(pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False))
    if not len(known) or not model.labels:
        return share
    data, offsets, grams = _grams(texts)
    inside = in_word(data)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[offsets[:-1]] = True
    words = np.flatnonzero(first)
    fit = np.stack([np.add.reduceat(np.append(row, np.float32(0))[grams], words) for row in model.log_probability], axis=1)
    lo, hi = np.searchsorted(words, offsets[:-1][known]), np.searchsorted(words, offsets[1:][known])
    rows = np.concatenate([np.arange(a, b) for a, b in zip(lo, hi)])
    share[known] = mixture(fit[rows], np.concatenate([[0], np.cumsum(hi - lo)])[:-1])
    return share


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([*model.labels, UNKNOWN], pa.string())
        for batch in text_steps(batches, "text"):
            share = text_shares(batch.column("text"), model)
            best, score, kept = share.argmax(axis=1), share.max(axis=1), share > 0
            ends = pa.array(np.concatenate([[0], np.cumsum(kept.sum(axis=1))]), pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), labels.take(pa.array(np.where(score > 0, best, len(model.labels)))),
                pa.array(np.minimum(score, 1.0)),
                pa.ListArray.from_arrays(ends, labels.take(pa.array(np.nonzero(kept)[1]))),
                pa.ListArray.from_arrays(ends, pa.array(share[kept]))],
                names=["id", "language", "score", "languages", "shares"])
    return run


def language_mixtures(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, language, score, languages, shares) for every row of `docs`, from its whole text.

    `language` has the largest share, `score`. Texts that are null, empty or
    without letters are "und" with score 0 and no languages.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_predict(model), f"id {id_type}, language string, score double, "
                                            "languages array<string>, shares array<double>")


def recognised_words(texts: pa.Array, model: LanguageModel, spoken: np.ndarray | None = None) -> np.ndarray:
    """Share of each text's words with letters that some language makes likelier than chance; 0 without such words.

    `spoken` (text, language) limits the languages of each text.
    """
    data, offsets, grams = _grams(texts)
    inside = in_word(data)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    words = np.flatnonzero(first)
    if not len(words):
        return np.zeros(len(texts))
    likelier = np.zeros(len(words), dtype=bool)
    text = np.searchsorted(offsets, words, side="right") - 1
    for language, row in enumerate(model.log_probability):
        gain = np.where(inside, np.append(row, np.float32(0))[grams] + np.float32(BITS * np.log(2)), np.float32(0))
        found = np.add.reduceat(gain, words) > 0
        likelier |= found if spoken is None else found & spoken[text, language]
    letters = np.logical_or.reduceat((data >= 0x80) | ((data >= ord("a")) & (data <= ord("z"))), words)
    bounds = np.searchsorted(words, offsets)
    count = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])
    return count(likelier & letters) / np.maximum(count(letters), 1)


def drop_unknown_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of `docs` in a language of the model, with all their columns.

    The languages of a text are those of its mixture. It stays when at least
    LEAST_RECOGNISED of its words are likelier in one of them than by chance. Null and empty texts, and texts without
    letters, go. An empty model cannot tell languages apart, so then every text
    with letters stays.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches, text_col):
            texts = batch.column(text_col)
            kept = pc.match_substring_regex(texts.fill_null(""), r"\p{L}")
            if model.labels:
                spoken = text_shares(texts, model) > 0
                kept = pc.and_(kept, pa.array(recognised_words(texts, model, spoken) >= LEAST_RECOGNISED))
            yield batch.filter(kept)
    return docs.mapInArrow(run, docs.schema)
