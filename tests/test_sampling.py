from collections import Counter

from pyspark.sql import functions as F

from ctrforge.operators import sampling as S


def groups_frame(spark, sizes, copies=1):
    rows = [(g, i % 3, f"x{i % 5}") for g, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows * copies, "g string, a int, b string")
    return df


def test_expand_copies_splits_large_groups(spark):
    df = spark.createDataFrame([("a", 3), ("b", 10), ("c", 1)], "k string, copies long")
    out = S.expand_copies(df, chunk=4).collect()
    got = Counter(r.k for r in out)
    assert got == {"a": 3, "b": 10, "c": 1}
    assert sorted(r.ordinal for r in out if r.k == "b") == list(range(1, 11))


def test_take_per_group_is_exact_and_partition_independent(spark):
    df = S.expand_copies(S.count_copies(groups_frame(spark, {"h1": 50, "h2": 7, "h3": 0}, copies=2)))
    content = ["g", "a", "b"]
    first = S.take_per_group(df, ["g"], 10, 5, content)
    counts = Counter(r.g for r in first.collect())
    assert counts == {"h1": 10, "h2": 10}
    again = S.take_per_group(df.repartition(7), ["g"], 10, 5, content)
    assert Counter(tuple(r) for r in first.collect()) == Counter(tuple(r) for r in again.collect())
    other_seed = S.take_per_group(df, ["g"], 10, 6, content)
    assert Counter(tuple(r) for r in other_seed.collect()) != Counter(tuple(r) for r in first.collect())
    assert S.take_per_group(df, ["g"], 0, 5, content).count() == 0


def test_take_per_group_is_uniform(spark):
    df = spark.range(200).select(F.lit("g").alias("g"), F.col("id"))
    hits = Counter()
    for seed in range(40):
        hits.update(r.id for r in S.take_per_group(df, ["g"], 20, seed, ["id"], ordinal=None).collect())
    # every row is drawn with probability 0.1; 40 draws give about 4 hits each
    assert len(hits) > 150
    assert max(hits.values()) < 16


def test_random_key_separates_copies(spark):
    df = spark.createDataFrame([("a", 1)] * 5 + [("b", 2)], "k string, v int")
    out = S.add_random_key(df, 3).collect()
    keys = [r.random_sample for r in out]
    assert len(out) == 6 and len(set(keys)) == 6
    assert all(0.0 <= k < 1.0 for k in keys)
    again = sorted(r.random_sample for r in S.add_random_key(df.repartition(3), 3).collect())
    assert again == sorted(keys)


def test_bernoulli_fraction(spark):
    df = spark.range(20000).select(F.col("id"))
    n = S.bernoulli_sample(df, 0.1, 1, ["id"], ordinal=None).count()
    assert abs(n - 2000) < 4 * (20000 * 0.09) ** 0.5


def test_band_is_open_and_does_not_wrap(spark):
    df = spark.createDataFrame([(0.3,), (0.31,), (0.35,), (0.97,), (0.01,)], "random_sample double")
    assert sorted(r[0] for r in S.band_filter(df, 0.3).collect()) == [0.31]
    assert sorted(r[0] for r in S.band_filter(df, 0.96).collect()) == [0.97]
