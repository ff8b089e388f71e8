"""Exact duplicate texts by deterministic block naming.

Texts are cut into blocks of fixed size. Sorting all blocks gives equal blocks
one integer name (Karp, Miller and Rosenberg's naming); adjacent names are then
paired, and the pairs sorted and named in turn, until every text has a single
name. Equal names on one level mean equal bytes below, so the final name is an
identity without collisions, unlike a hash.

Blocks are sorted by their digest, which brings equal ones together and is short
enough for Spark to choose the ranges of the sort by. The ranges also go by row, so
even a block that a third of all texts share is dealt over many tasks. The tasks
compare the blocks themselves and number the runs of equal ones, and one summary
row per task stitches the numbers together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ctrforge.llm.tables import row_keys, salted_lookup
from ctrforge.sources.store import stage

BLOCK_BYTES = 4096

_NAMED = ("id_key long, text_key long, blocks int, at int, task int, name long, "
          "names long, first_part binary, last_part binary")


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal parts in one sorted task, then add a summary row."""
    task = TaskContext.get().partitionId()
    first = last = None
    names = 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        part = batch.column("part")
        new = np.ones(batch.num_rows, dtype=np.int64)
        new[1:] = pc.not_equal(part[1:], part[:-1]).to_numpy(zero_copy_only=False)
        new[0] = last is None or part[0].as_py() != last
        first = part[0].as_py() if first is None else first
        last = part[-1].as_py()
        name = names + np.cumsum(new)
        names = int(name[-1])
        size = batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("id_key", "text_key", "blocks", "at")),
             pa.array(np.full(size, task, dtype=np.int32)), pa.array(name),
             *(pa.nulls(size, kind) for kind in (pa.int64(), pa.binary(), pa.binary()))],
            names=["id_key", "text_key", "blocks", "at", "task", "name", "names", "first_part", "last_part"])
    if names:
        yield pa.RecordBatch.from_pylist(
            [{"task": task, "names": names, "first_part": first, "last_part": last}],
            schema=pa.schema([("id_key", pa.int64()), ("text_key", pa.int64()), ("blocks", pa.int32()),
                              ("at", pa.int32()), ("task", pa.int32()), ("name", pa.int64()),
                              ("names", pa.int64()), ("first_part", pa.binary()), ("last_part", pa.binary())]))


def _name_parts(parts: DataFrame) -> DataFrame:
    """Replace `part` (binary) by an integer `name`; equal parts, and only they, get equal names."""
    order = ["digest", "id_key", "text_key", "at"]
    parts = parts.withColumn("digest", F.sha2("part", 256))
    numbered = stage(parts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_number_runs, _NAMED))
    tasks = Window.orderBy("task")
    continued = F.coalesce((F.col("first_part") == F.lag("last_part").over(tasks)).cast("long"), F.lit(0))
    shifts = (numbered.where("names is not null")
              .select("task", "names", continued.alias("continued"))
              .select("task", (F.sum(F.col("names") - F.col("continued")).over(tasks) - F.col("names")).alias("shift")))
    # one row per sorted task
    return (numbered.where("name is not null").join(F.broadcast(shifts), "task")
            .select("id_key", "text_key", "blocks", "at", (F.col("name") + F.col("shift")).alias("name")))


def text_identities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_key, text_key, identity): equal identities mean byte-equal texts, null being empty."""
    blocks = F.greatest(F.ceil(F.length("bytes") / BLOCK_BYTES), F.lit(1)).cast("int")
    named = _name_parts(
        docs.select(*row_keys(id_col, text_col), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("bytes"))
        .withColumn("blocks", blocks).withColumn("at", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id_key", "text_key", "blocks", "at",
                F.substring("bytes", F.col("at") * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)).alias("part")))
    level, done = 0, []
    while True:
        done.append(named.where("blocks = 1").select(
            "id_key", "text_key", (F.col("name") * 64 + level).alias("identity")))
        longer = named.where("blocks > 1")
        if longer.isEmpty():
            break
        name_if = lambda odd: F.max(F.when(F.col("at") % 2 == odd, F.col("name")))
        pairs = (longer.groupBy("id_key", "text_key", "blocks", (F.col("at") / 2).cast("int").alias("at"))
                 .agg(F.concat_ws(":", name_if(0), name_if(1)).cast("binary").alias("part"))
                 .withColumn("blocks", F.ceil(F.col("blocks") / 2).cast("int")))
        named = _name_parts(pairs)
        level += 1
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found.distinct()


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, id_key, text_key, keep_id, group_size, kept, text_sha256) for every row of `docs`.

    Rows with byte-equal texts form a group; null counts as empty, and nothing is
    normalised. The row with the largest id stays; of rows that repeat that id
    and text, one. A null id stays only in groups without any other id.
    """
    rows = (docs.select(F.col(id_col).alias("id"), *row_keys(id_col, text_col),
                        F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text_sha256"))
            .groupBy("id", "id_key", "text_key", "text_sha256").agg(F.count("*").alias("copies")))
    rows = stage(rows.join(text_identities(docs, id_col, text_col), ["id_key", "text_key"]))
    groups = (rows.groupBy("identity").agg(F.max("id").alias("keep_id"), F.sum("copies").alias("group_size"))
              .where("group_size > 1"))
    return (salted_lookup(rows, groups, "identity", F.col("id_key"))
            .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("id", "id_key", "text_key", "keep_id", F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that `exact_copies` keeps, with all their columns."""
    kept = exact_copies(docs, id_col, text_col).where("kept").select(
        F.col("id_key").alias("_id_key"), F.col("text_key").alias("_text_key"))
    keys = [key.alias(f"_{name}") for key, name in zip(row_keys(id_col, text_col), ("id_key", "text_key"))]
    repeated = Window.partitionBy("_id_key", "_text_key").orderBy("_id_key", "_text_key")
    return (docs.select("*", *keys).join(kept, ["_id_key", "_text_key"])
            .withColumn("_copy", F.row_number().over(repeated)).where("_copy = 1").select(*docs.columns))
