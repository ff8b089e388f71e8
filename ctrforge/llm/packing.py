"""Pack tokenised documents into sequences of fixed length with little padding.

Shortest-pack-first histogram packing (Krell et al., "Efficient Sequence Packing
without Cross-contamination"): only the histogram of piece lengths is packed,
longest lengths first, each into the pack that is shortest so far. The result is
a short list of packing patterns with counts. Every piece then finds its place
from its rank among the pieces of its length, so nothing but the histogram,
which has one row per length, leaves the executors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ctrforge.llm.tables import text_steps
from ctrforge.llm.tokens import load_tokenizer
from ctrforge.sources.store import stage


def pack_histogram(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """[(number of packs, lengths in each)] that hold `counts` pieces of each length."""
    packs: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    room: list[int] = []

    def put(free: int, number: int, lengths: tuple[int, ...]) -> None:
        if free not in packs:
            packs[free] = []
            heapq.heappush(room, -free)
        packs[free].append((number, lengths))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left and room and -room[0] >= length:
            free = -room[0]
            number, lengths = packs[free].pop()
            if not packs[free]:
                del packs[free]
                heapq.heappop(room)
            used = min(number, left)
            if used < number:
                put(free, number - used, lengths)
            put(free - length, used, (*lengths, length))
            left -= used
        each = capacity // length
        for number, copies in ((left // each, each), (1, left % each)):
            if number and copies:
                put(capacity - copies * length, number, (length,) * copies)
    return [pack for group in packs.values() for pack in group]


def _places(patterns: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset, tokens), sorted by length and rank."""
    rows, taken, sequence = [], {}, 0
    for number, lengths in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, taken.get(length, 0), sequence, offset, sum(lengths)))
            taken[length] = taken.get(length, 0) + number
            offset += length
        sequence += number
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def _place_udf(places: np.ndarray):
    starts = {length: np.searchsorted(places[:, 0], [length, length + 1]) for length in np.unique(places[:, 0]).tolist()}

    @F.pandas_udf("sequence_id long, offset long, sequence_tokens long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 3), dtype=np.int64)
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        for value in np.unique(lengths).tolist():
            own = lengths == value
            lo, hi = starts[value]
            row = lo + np.searchsorted(places[lo:hi, 1], ranks[own], side="right") - 1
            out[own, 0] = places[row, 2] + ranks[own] - places[row, 1]
            out[own, 1:] = places[row, 3:]
        return pd.DataFrame(out, columns=["sequence_id", "offset", "sequence_tokens"])
    return place


def _count_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the task and each piece's rank among the task's pieces of its length."""
    task, seen = TaskContext.get().partitionId(), {}
    for batch in batches:
        rank = []
        for length in batch.column("length").to_pylist():
            rank.append(seen.get(length, 0))
            seen[length] = rank[-1] + 1
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([task] * len(rank), pa.int32()), pa.array(rank, pa.int64())],
            names=[*batch.schema.names, "_task", "_rank"])


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id, offset and sequence_tokens to pieces with a `length` of 1 to `capacity`.

    Sequences are numbered from 0, and offsets in a sequence have no gaps. All
    other columns pass through. An empty table gives an empty result.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    counted = stage(pieces.mapInArrow(_count_in_task, f"{schema}, _task int, _rank long"))
    by_task = stage(counted.groupBy("_task", "length").agg(F.count("*").alias("_pieces")))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("_task", "length", F.coalesce(F.sum("_pieces").over(earlier), F.lit(0)).alias("_before"))
    histogram = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("_pieces").alias("n")).collect()}
    place = _place_udf(_places(pack_histogram(histogram, capacity)))
    return (counted.join(before, ["_task", "length"])
            .withColumn("_place", place("length", F.col("_before") + F.col("_rank")))
            .select(*pieces.columns, "_place.*"))


def _cut(tokenizer: str, capacity: int, end_id: int | None, id_bytes: int, shift: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(tokenizer)
        tail = [] if end_id is None else [end_id]
        for batch in text_steps(batches, "text"):
            row, start, length, ids, total = [], [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                tokens = np.array(encode(text or "") + tail, dtype=f"<u{id_bytes}") + shift
                for at in range(0, max(len(tokens), 1), capacity):
                    piece = tokens[at:at + capacity]
                    row.append(i)
                    start.append(at)
                    length.append(len(piece))
                    ids.append(piece.tobytes())
                    total.append(len(tokens))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row, pa.int64())), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(ids, pa.binary()), pa.array(total, pa.int64())],
                names=["id", "start", "length", "ids", "doc_tokens"])
    return run


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int | None = 1,
                 id_bytes: int = 4, shift: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, start, length, ids, doc_tokens): every text's token ids and `end_id`, cut at multiples of `capacity`.

    `ids` holds little-endian unsigned numbers of `id_bytes` bytes, raised by
    `shift`. A null or empty text is the single id `end_id`, or one piece of
    length 0 where that is None. Repeated rows are tokenised as often as they
    occur.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_cut(tokenizer, capacity, end_id, id_bytes, shift),
                           f"id {id_type}, start long, length long, ids binary, doc_tokens long")
