import hashlib

import pytest
from pyspark.sql import functions as F

from ctrforge.llm import merkle
from ctrforge.llm.merkle import folded_root, manifest, proof_text, row_digest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([digest("".join(last[i:i + 3])) for i in range(0, len(last), 3)])
    return levels


def siblings_of(levels, at):
    found = []
    for level in levels[:-1]:
        first = at - at % 3
        found += level[first:at] + level[at + 1:first + 3]
        at //= 3
    return found


def whole_tree(rows):
    """{id: (subroot, root, siblings)} built level by level from (id, group, digest)."""
    groups = sorted({group for _, group, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted((i, d) for i, group, d in rows if group == g) for g in groups}
    trees = {g: levels_of([d for _, d in members[g]]) for g in groups}
    top = levels_of([trees[g][-1][0] for g in groups])
    return {i: (trees[g][-1][0], top[-1][0], siblings_of(trees[g], at) + siblings_of(top, place))
            for place, g in enumerate(groups) for at, (i, _) in enumerate(members[g])}


@pytest.mark.parametrize("height", [1, 2, 7])
def test_manifest_matches_a_tree_built_at_once(spark, monkeypatch, height):
    """Low blocks make several rounds of a few rows, for one large group and for many small ones."""
    monkeypatch.setattr(merkle, "LEVELS", height)
    monkeypatch.setattr(merkle, "BLOCK", 3 ** height)
    groups = ["big"] * 85 + [None, "", "é", "z", "z", "one", "nine"] + ["nine"] * 8 + [f"g{i}" for i in range(20)]
    rows = [(i * 7 - 50, group, digest(str(i))) for i, group in enumerate(groups)]
    table = spark.createDataFrame(rows, "doc_id long, source string, digest string").repartition(5)
    found = (manifest(table, "source", "doc_id").withColumn("folded", folded_root(F.col("digest"), F.col("proof")))
             .withColumn("forged", folded_root(F.sha2(F.lit("other"), 256), F.col("proof")))
             .withColumn("text", proof_text(F.col("proof"))).collect())
    expected = whole_tree(rows)
    assert len(found) == len(rows)
    for row in found:
        subroot, root, siblings = expected[row.doc_id]
        assert (row.subroot, row.root, row.text) == (subroot, root, "".join(siblings))
        assert row.folded == root != row.forged


def test_row_digest_parts_values(spark):
    rows = spark.createDataFrame([(1, "é", None), (1, None, "é"), (None, "", "-")], "a long, b string, c string")
    assert [r[0] for r in rows.select(row_digest("a", "b", "c")).collect()] == [
        digest("1:12:é-"), digest("1:1-2:é"), digest("-0:1:-")]


def test_odd_tables(spark):
    schema = "doc_id long, source string, digest string, root string"
    single = manifest(spark.createDataFrame([(None, None, digest("a"), "x")], schema), "source", "doc_id").first()
    assert single.subroot == single.root == digest("a") and single.proof == []
    assert manifest(spark.createDataFrame([], schema), "source", "doc_id").count() == 0
    repeated = spark.createDataFrame([(1, "s", digest("a")), (1, "s", digest("a")), (1, "s", digest("b"))],
                                     "doc_id long, source string, digest string")
    roots = {digest("".join(sorted([digest("a"), digest("a"), digest("b")])))}
    assert {r.root for r in manifest(repeated, "source", "doc_id").collect()} == roots
