from pyspark.sql import functions as F

from ctrforge.operators import dimensions as DM
from ctrforge.plans import dimensions as PD
from ctrforge.sources import store


def test_replace_covered_empties_stale_partitions(spark, scratch):
    path = scratch + "/t"
    first = spark.createDataFrame([(1, 20240101, 1), (2, 20240101, 2), (3, 20240102, 1)], "x int, d int, h int")
    store.replace_covered(first, path, ["d", "h"], [(20240101, 1), (20240101, 2), (20240102, 1)])
    again = spark.createDataFrame([(10, 20240101, 1)], "x int, d int, h int")
    store.replace_covered(again, path, ["d", "h"], [(20240101, 1), (20240101, 2)])
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("x", "d", "h").collect())
    assert got == [(3, 20240102, 1), (10, 20240101, 1)]
    store.replace_covered(again, path, ["d", "h"], [(20240101, 1), (20240101, 2)])
    assert spark.read.parquet(path).count() == 2


def test_snapshot_keeps_newest_id_by_integer_value(spark, scratch):
    path = scratch + "/snap"
    rows = spark.createDataFrame([("a", 1)], "k string, v int")
    PD.write_snapshot(rows, path, "2024010109")
    PD.write_snapshot(rows.union(rows), path, "2024010210")
    stored = spark.read.parquet(path).withColumn("stats_dttm", F.col("stats_dttm").cast("string"))
    assert sorted(r.stats_dttm for r in stored.collect()) == ["2024010210", "2024010210"]
    PD.write_snapshot(rows, path, "2024010210")
    assert spark.read.parquet(path).count() == 1
    PD.write_snapshot(rows.limit(0), path, "2024010311")
    assert [str(r.stats_dttm) for r in spark.read.parquet(path).collect()] == ["2024010210"]


def test_latest_id_compares_as_integers(spark):
    df = spark.createDataFrame([("998",), ("2024010109",), ("99",)], "stats_dttm string")
    assert DM.latest_snapshot_id(df).first().latest_id == 2024010109
    assert DM.latest_snapshot_id(df.limit(0)).first().latest_id is None
    assert [r.stats_dttm for r in DM.keep_latest(df).collect()] == ["2024010109"]


def test_partitioned_writes_make_few_files(spark, scratch):
    rows = spark.range(3000, numPartitions=16).selectExpr("id", "cast(id % 3 as int) as part")
    store.overwrite_partitions(rows, scratch + "/t", ["part"])
    written = spark.read.parquet(scratch + "/t")
    assert written.count() == 3000 and len(written.inputFiles()) == 3
