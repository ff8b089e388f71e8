"""Stretches of words that repeat with a period, and texts without the repeats.

A run is a stretch of words with smallest period q that no neighbouring word
extends, at least 4 periods and LEAST_WORDS words long. Each word of a run occurs
in it LEAST_PERIODS times or more, so a word that is rarer within its segment
cannot belong to one and splits the segment; splitting goes on until nothing
changes, and ordinary prose falls apart within a few rounds. What survives is
scanned lag by lag. A run of period q covers four neighbouring multiples of q, so
lag q only looks at every q-th word, and a scan of n words takes n log n steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ctrforge.llm.tables import text_steps
from ctrforge.llm.wordhash import mix

LEAST_PERIODS = 4
LEAST_WORDS = 6


def surviving_segments(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word positions, segment of each): what frequency splitting leaves of the texts.

    `words` are word numbers and `texts` the ascending text number of each word.
    """
    at, segment = np.arange(len(words)), texts
    while len(at):
        _, which, counts = np.unique(segment * (int(words.max()) + 1) + words[at], return_inverse=True, return_counts=True)
        kept = counts[which] >= LEAST_PERIODS
        if kept.all():
            break
        at, before = at[kept], segment[kept]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (np.diff(at) > 1) | (np.diff(before) > 0)
        segment = np.cumsum(new) - 1
        long = np.bincount(segment, minlength=1)[segment] >= LEAST_WORDS
        at, segment = at[long], segment[long]
    return at, segment


def _alike(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading items of two arrays of one length are equal."""
    done, size = 0, 64
    while done < len(one):
        differ = np.flatnonzero(one[done:done + size] != other[done:done + size])
        if len(differ):
            return done + int(differ[0])
        done, size = done + size, 2 * size
    return len(one)


def scan_lags(words: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in segments laid end to end, longest first.

    Segments must be parted by one item that occurs nowhere else; `lengths` include it.
    """
    runs = []
    reach = np.zeros(len(words), dtype=np.int64)  # how far runs of smaller periods over each word go
    ends = np.cumsum(lengths)
    up = np.full(len(words) + 1, 0x9E3779B97F4A7C15, dtype=np.uint64)
    up[0] = 1
    up = np.multiply.accumulate(up)
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.astype(np.uint64) + np.uint64(1)) * up[:-1])])
    for q in range(1, (int(lengths[0]) - 1) // LEAST_PERIODS + 1):
        limit = int(ends[np.searchsorted(-lengths, -LEAST_PERIODS * q - 1, side="right") - 1])
        every = words[:limit:q]
        same = every[1:] == every[:-1]
        marks = np.flatnonzero(same[2:] & same[1:-1] & same[:-2]) * q
        marks = marks[reach[marks] <= marks + 3 * q]
        if not len(marks):
            continue
        # words [m, m + 2q] must equal those one period on; their hashes tell most that do not
        one, other = (running[marks + lag + 2 * q + 1] - running[marks + lag] for lag in (0, q))
        done = 0
        for mark in marks[one * up[q] == other].tolist():
            if mark + 3 * q < done:
                continue
            end = mark + q + _alike(words[mark:limit - q], words[mark + q:limit])
            start = mark - _alike(words[:mark][::-1], words[q:mark + q][::-1])
            done = end
            if end - start >= max(LEAST_WORDS, LEAST_PERIODS * q):
                runs.append((start, end - start, q))
                reach[start:end] = np.maximum(reach[start:end], end)
    return runs


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of every run in each list of words, by start and then period."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    sizes = np.array([len(words) for words in texts])
    if not sizes.sum():
        return found
    words = pa.array([word for one in texts for word in one], pa.large_binary()).dictionary_encode().indices.to_numpy()
    words = words.astype(np.int64)
    at, segment = surviving_segments(words, np.repeat(np.arange(len(texts)), sizes))
    if not len(at):
        return found
    firsts = np.flatnonzero(np.diff(segment, prepend=-1))
    lengths = np.diff(np.append(firsts, len(at)))
    order = np.argsort(-lengths, kind="stable")
    gaps = int(words.max()) + 1 + np.arange(len(order))
    laid = np.concatenate([part for i, gap in zip(order.tolist(), gaps)
                           for part in (words[at[firsts[i]:firsts[i] + lengths[i]]], [gap])])
    places = np.concatenate([[0], np.cumsum(lengths[order] + 1)])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    for start, length, period in scan_lags(laid, lengths[order] + 1):
        which = int(np.searchsorted(places, start, side="right")) - 1
        position = int(at[firsts[order[which]]]) + start - int(places[which])
        text = int(np.searchsorted(offsets, position, side="right")) - 1
        found[text].append((position - int(offsets[text]), length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those after the first period of a run."""
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def _run_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in text_steps(batches, "text"):
        # bytes.split() parts at space and \x09-\x0D alone
        words = [(text.as_py() or b"").split() for text in batch.column("text").cast(pa.large_binary())]
        runs = find_runs(words)
        yield pa.RecordBatch.from_arrays([
            batch.column("id"),
            pa.array([[dict(zip(("start", "length", "period"), run)) for run in one] for one in runs], pa.list_(kind)),
            pa.array([collapse(one, found).decode() for one, found in zip(words, runs)], pa.string())],
            names=["id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs, collapsed) for every row of `docs`, from its whole text.

    `runs` lists (start, length, period) in words, by start and then period;
    `collapsed` is the text's words joined by one space, keeping only the first
    period of every run. Words are parted by space and \\x09-\\x0D and compared
    exactly. A null text counts as empty: no runs and an empty `collapsed`.
    Every row is judged alone, so repeated rows and null ids change nothing.
    """
    rows = docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text")
    return rows.mapInArrow(_run_step, f"id {rows.schema['id'].dataType.simpleString()}, "
                                      "runs array<struct<start: long, length: long, period: long>>, collapsed string")
