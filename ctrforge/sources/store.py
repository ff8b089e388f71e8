"""Partitioned Parquet sinks with idempotent reruns.

All removal of old data goes through Spark's own overwrite semantics:

* ``overwrite_partitions`` replaces exactly the partitions present in the
  new rows (dynamic partition overwrite) and leaves the others alone;
* ``clear_partitions`` empties named partitions by a static-partition
  ``INSERT OVERWRITE`` of zero rows, for covered keys that now yield nothing;
* ``replace_table`` rewrites a whole table from rows that were first staged
  elsewhere, never from the path being overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ctrforge.session import checkpoint_root, work_path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's checkpoint folder at ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root)
    return root


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stage_table(df: DataFrame) -> DataFrame:
    """Like ``stage``, but as a Parquet table, a fraction of the size for wide rows.

    Spark removes the table's folder when the application ends.
    """
    spark = df.sparkSession
    path = work_path(spark, "staged", uuid.uuid4().hex)
    df.write.parquet(path)
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hpath)
    return spark.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it has.

    Rows are gathered by partition first, so each one gets few files however many
    tasks there are; adaptive execution splits the large ones.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def _sql_literal(value) -> str:
    if value is None:
        raise ValueError("partition values must not be NULL")
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("'", "''") + "'"


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def stored_partitions(spark: SparkSession, path: str, partition_by: list[str]) -> set[tuple]:
    """Partition values that hold data files under ``path`` (read from the file listing only).

    Folders left empty by an earlier clear do not count.
    """
    if not table_exists(spark, path):
        return set()
    jvm = spark._jvm
    pattern = path.rstrip("/") + "/" + "/".join(f"{c}=*" for c in partition_by) + "/part-*"
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    found = set()
    for status in fs.globStatus(hpath) or []:
        parts = str(status.getPath().getParent().toString()).rstrip("/").split("/")[-len(partition_by):]
        values = []
        for part in parts:
            raw = part.split("=", 1)[1]
            values.append(int(raw) if raw.lstrip("-").isdigit() else raw)
        found.add(tuple(values))
    return found


def clear_partitions(spark: SparkSession, path: str, schema: T.StructType,
                     partition_by: list[str], specs: list[tuple]) -> None:
    """Empty the partitions ``specs`` (tuples in ``partition_by`` order) of a stored table.

    Only partitions that exist are touched, each by one zero-row static insert.
    """
    existing = {tuple(str(v) for v in p) for p in stored_partitions(spark, path, partition_by)}
    specs = [s for s in specs if tuple(str(v) for v in s) in existing]
    if not specs:
        return
    name = "ctrforge_clear_" + uuid.uuid4().hex[:12]
    data_fields = [f for f in schema.fields if f.name not in partition_by]
    part_fields = [schema[c] for c in partition_by]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_fields + part_fields)
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet "
              f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{path}'")
    try:
        empty = spark.createDataFrame([], T.StructType(data_fields))
        view = name + "_rows"
        empty.createOrReplaceTempView(view)
        cols = ", ".join(f"`{f.name}`" for f in data_fields)
        for spec in specs:
            part = ", ".join(f"{c}={_sql_literal(v)}" for c, v in zip(partition_by, spec))
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({part}) SELECT {cols} FROM {view}")
        spark.catalog.dropTempView(view)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def replace_covered(df: DataFrame, path: str, partition_by: list[str],
                    covered: list[tuple]) -> DataFrame:
    """Store ``df`` so that every covered partition holds exactly its new rows.

    ``df`` is staged first, so it is computed once and never reads ``path``
    while ``path`` is being written. Covered partitions without new rows are
    emptied; partitions outside ``covered`` are untouched. Returns the staged rows.
    """
    spark = df.sparkSession
    staged = stage_table(df)
    present = {tuple(r) for r in staged.select(*partition_by).distinct().collect()}
    overwrite_partitions(staged, path, partition_by)
    missing = [tuple(c) for c in covered if tuple(c) not in present]
    clear_partitions(spark, path, staged.schema, partition_by, missing)
    return staged


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Rewrite the whole table at ``path`` with ``df`` (which must not read ``path``)."""
    gathered = df.hint("rebalance", *partition_by) if partition_by else df
    writer = gathered.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table; an absent table reads as empty with ``schema``."""
    if table_exists(spark, path):
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    if schema is None:
        raise FileNotFoundError(path)
    return spark.createDataFrame([], schema)


def only_partitions(df: DataFrame, partition_by: list[str], specs: list[tuple]) -> DataFrame:
    """Rows of ``df`` in the given partitions.

    The partition list is a broadcast semi join, bounded by the number of
    partitions asked for; on a stored table it prunes partitions at run time.
    """
    spark = df.sparkSession
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    ddl = ", ".join(f"`{c}` {types[c]}" for c in partition_by)
    wanted = spark.createDataFrame([tuple(s) for s in specs], ddl)
    return df.join(F.broadcast(wanted), on=partition_by, how="left_semi").select(*df.columns)
