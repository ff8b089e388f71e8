"""Document boundaries and token counts of flat token files without an index.

A token file is a run of fixed-width little-endian ids in which one id ends each
document. Files are cut into blocks; tasks read the byte range of each block
and search it for that id in one vectorised step. A prefix scan over one summary
row per block then carries the last boundary and the number of documents across,
so documents may span blocks, and a file of any size is read by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrforge.sources.store import stage

BLOCK_TOKENS = 1 << 20


def read_range(path: str, start: int, size: int) -> bytes:
    """Some bytes of a file on a file system that pyarrow knows (local, HDFS, S3, ...)."""
    if path.startswith("file:"):
        system, name = fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    else:
        system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as file:
        file.seek(start)
        return file.read(size)


def _search(end_id: int, width: int, block_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block in zip(batch.column("path").to_pylist(), batch.column("block").to_pylist()):
                part = read_range(path, block * block_tokens * width, block_tokens * width)
                ids = np.frombuffer(part, dtype=f"<u{width}", count=len(part) // width)
                ends = np.flatnonzero(ids == end_id) + block * block_tokens
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([block], pa.int64()), pa.array([len(ids)], pa.int64()),
                     pa.array([ends], pa.list_(pa.int64()))], names=["path", "block", "tokens", "ends"])
    return run


def document_tokens(spark: SparkSession, path: str, end_id: int, width: int = 2,
                    block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(path, document, start, tokens, ended) for every document of the token files below `path`.

    Documents are numbered from 0 in each file; `tokens` leaves out the end id.
    Tokens after the last end id are a document with `ended` false. Empty files
    have no documents, and a last id that is cut off does not count.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
    last = F.floor((F.col("length") - 1) / (block_tokens * width))
    blocks = (files.where("length > 0").select("path", F.explode(F.sequence(F.lit(0), last)).alias("block"))
              .repartition("path", "block"))
    found = stage(blocks.mapInArrow(_search(end_id, width, block_tokens),
                                    "path string, block long, tokens long, ends array<long>"))
    order = Window.partitionBy("path").orderBy("block")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    summary = found.select("path", "block", "tokens", F.size("ends").alias("count"), F.array_max("ends").alias("end"))
    carried = (summary.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
               .withColumn("begin", F.coalesce(F.max("end").over(earlier) + 1, F.lit(0)))
               .withColumn("last", F.lead("block").over(order).isNull())
               .withColumn("stop", F.sum("tokens").over(order)))
    ended = (found.select("path", "block", "ends").join(carried.select("path", "block", "before", "begin"), ["path", "block"])
             .select("path", "before", "begin", "ends", F.posexplode("ends").alias("i", "end"))
             .withColumn("start", F.when(F.col("i") == 0, F.col("begin")).otherwise(F.expr("ends[i - 1] + 1")))
             .select("path", (F.col("before") + F.col("i")).alias("document"), "start",
                     (F.col("end") - F.col("start")).alias("tokens"), F.lit(True).alias("ended")))
    rest = (carried.where("last").withColumn("start", F.coalesce(F.col("end") + 1, "begin")).where("start < stop")
            .select("path", (F.col("before") + F.col("count")).alias("document"), "start",
                    (F.col("stop") - F.col("start")).alias("tokens"), F.lit(False).alias("ended")))
    return ended.union(rest)
