from ctrforge.operators import dimensions as DM
from ctrforge.operators import graph

CATEGORY_DDL = "ctgr_seq long, ctgr_seq_new long, ctgr_nm string, ctgr_dept int, user_tp_code string, hirnk_ctgr_seq long"


def tree(spark):
    rows = [
        (1, 11, "top", 1, "01", None), (2, 12, "mid", 2, "01", 11), (3, 13, "leaf", 3, "01", 12),
        (4, 14, "orphan leaf", 3, "01", 99),
        (5, 15, "media mid", 2, "02", 11), (6, 16, "leaf under media", 3, "01", 15),
    ]
    return spark.createDataFrame(rows, CATEGORY_DDL)


def test_paths_need_three_advertiser_levels(spark):
    got = [tuple(r) for r in DM.category_tree_paths(tree(spark)).collect()]
    assert got == [(3, 13, "leaf", 12, "mid", 11, "top")]


def test_advertiser_keeps_smallest_path(spark):
    rows = [(1, 11, "t", 1, "01", None), (2, 12, "m", 2, "01", 11), (3, 13, "a", 3, "01", 12),
            (7, 10, "b", 3, "01", 12)]
    cats = spark.createDataFrame(rows, CATEGORY_DDL)
    adv = spark.createDataFrame([("x", 3), ("x", 7), ("y", 4)], "user_id string, ctgr_seq long")
    got = [tuple(r) for r in DM.advertiser_snapshot_rows(adv, cats).collect()]
    assert got == [("x", "10", "b", "12", "m", "11", "t")]


def test_size_codes_keep_null_id_and_drop_unusable(spark):
    codes = spark.createDataFrame([
        ("MEDIA_SIZE_CODE", "01", "300_250"), ("MEDIA_SIZE_CODE", "99", "ETC"), ("MEDIA_SIZE_CODE", "16", "0_0"),
        ("MEDIA_SIZE_CODE", None, "320_50"), ("media_size_code", "02", "1_1")],
        "code_tp_id string, code_id string, code_val string")
    got = sorted((r.media_size_code or "", r.width) for r in DM.media_size_codes(codes).collect())
    assert got == [("", 320), ("01", 300)]


def test_ancestor_closure_with_cycle(spark):
    rows = [(1, 11, "a", 1, "01", None), (2, 12, "b", 2, "01", 11), (3, 13, "c", 3, "01", 12),
            (4, 14, "d", 1, "01", 15), (5, 15, "e", 1, "01", 14)]
    got = sorted(tuple(r) for r in graph.ancestor_closure(spark.createDataFrame(rows, CATEGORY_DDL)).collect())
    assert got == [(2, 1, 1), (3, 1, 2), (3, 2, 1), (4, 4, 2), (4, 5, 1), (5, 4, 1), (5, 5, 2)]


def test_null_codes_match_in_properties_but_not_in_snapshot(spark):
    products = spark.createDataFrame([("a1", None, 1), ("a1", "p1", 1)], "adver_id string, product_code string, adver_cate_no long")
    standard = spark.createDataFrame([(1, "f", "s", None)], "no long, first_cate string, second_cate string, third_cate string")
    shop = spark.createDataFrame([("a1", None, "n0", 10), ("a1", "p1", "n1", 70000), ("a1", "p1", "n1b", None)],
                                 "userid string, pcode string, pnm string, price long")
    props = sorted(((r.pcode, r.pnm) for r in DM.product_property(products, standard, shop).collect()),
                   key=lambda t: (t[0] or "", t[1]))
    assert props == [(None, "n0"), ("p1", "n1"), ("p1", "n1b")]
    snap = sorted(((r.pcode, r.pnm, r.product_cate_no, r.price) for r in
                   DM.product_snapshot_rows(products, standard, shop).collect()), key=lambda t: t[1])
    assert snap == [("p1", "n1", "1", 70000), ("p1", "n1b", "1", None)]


def test_media_sizes_match_null_codes(spark):
    media = spark.createDataFrame([("1", None), ("2", "01"), ("3", "99")], "media_script_no string, media_size_code string")
    for c in DM.MEDIA_COLUMNS:
        if c not in media.columns:
            media = media.withColumn(c, media["media_script_no"])
    sizes = spark.createDataFrame([(None, "320_50", 320, 50, 6.4), ("01", "300_250", 300, 250, 1.2)],
                                  "media_size_code string, code_val string, width int, height int, size_ratio double")
    got = sorted((r.media_script_no, r.width) for r in DM.media_with_sizes(media.select(*DM.MEDIA_COLUMNS), sizes).collect())
    assert got == [("1", 320), ("2", 300)]
