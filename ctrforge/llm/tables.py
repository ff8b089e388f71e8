"""Small DataFrame and Arrow helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text bytes that one vectorised step works on, so that its arrays stay small.
STEP_BYTES = 2 << 20


def text_steps(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each slice holds about STEP_BYTES of `text`, one row at least."""
    for batch in batches:
        sizes = np.cumsum(np.nan_to_num(
            pc.binary_length(batch.column(text)).to_numpy(zero_copy_only=False).astype(float)))
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            end = max(int(np.searchsorted(sizes, before + STEP_BYTES, side="right")), at + 1)
            yield batch.slice(at, end - at)
            at = end


def salted_lookup(rows: DataFrame, table: DataFrame, key: str, spread_by: Column, salts: int = 16) -> DataFrame:
    """Left join `rows` to `table`, which has one row per `key`.

    The rows of one key are dealt over `salts` join keys by a hash of
    `spread_by`, and the table's row is repeated for each, so a key that holds
    a large share of all rows does not meet in one task. `table` should hold
    only keys worth looking up.
    """
    copies = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return (rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int"))
            .join(copies, [key, "_salt"], "left").drop("_salt"))


def sample_per_label(rows: DataFrame, label: str, key: Column, most: int,
                     totals: dict | None = None) -> DataFrame:
    """About `most` rows of each label, or all where there are fewer, chosen by a hash of `key`.

    `totals` gives the rows of each label where they are known already.
    """
    if totals is None:
        totals = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / float(1 << 30)
    chosen = F.lit(False)
    for value, total in totals.items():
        chosen = chosen | ((F.col(label) == F.lit(value)) & (draw < most / total))
    return rows.where(chosen)


def row_keys(id_col: str, text_col: str) -> list[Column]:
    """Two columns that tell rows apart even where ids repeat or are null."""
    return [F.xxhash64(F.col(id_col)).alias("id_key"),
            F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_key")]
