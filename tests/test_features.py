from ctrforge.operators import features as FE
from ctrforge.schemas import ENRICHED_COLUMNS


def enriched_rows(spark, rows):
    base = {"stats_dttm": 20260310, "stats_hh": 5, "stats_minute": 7, "media_script_no": "100",
            "advrts_prdt_code": "01", "advrts_tp_code": "AD", "adver_id": "adv1", "pltfom_tp_code": "01",
            "browser_code": "", "os_code": "AND", "click_yn": 1, "mediasite_no": "5000", "script_tp_code": "14",
            "media_size_code": "01", "media_cate_info": "3", "width": 300, "height": 250, "size_ratio": 1.2,
            "ctgr_seq_3": "13", "ctgr_seq_2": "12", "ctgr_seq_1": "11"}
    ddl = ", ".join(f"{c} {t}" for c, t in zip(ENRICHED_COLUMNS, [
        "int", "int", "int", "string", "string", "string", "string", "string", "string", "string", "int",
        "string", "string", "string", "string", "int", "int", "double", "string", "string", "string"]))
    return spark.createDataFrame([tuple({**base, **r}[c] for c in ENRICHED_COLUMNS) for r in rows], ddl)


def test_rare_device_filter(spark):
    rows = [{"os_code": "A"}] * 9 + [{"os_code": "B"}] * 10 + [{"os_code": None}] * 10
    out = FE.rare_device_filter(enriched_rows(spark, rows)).collect()
    assert len(out) == 10 and {r.os_code for r in out} == {"B"}
    assert {r.browser_code for r in out} == {"vacant"}


def test_complete_rows_keep_empty_and_null_text(spark):
    rows = [{"os_code": "null"}, {"browser_code": ""}, {"ctgr_seq_2": None}]
    assert FE.complete_rows(enriched_rows(spark, rows)).count() == 2


def test_feature_vector_layout(spark):
    out = FE.assemble(enriched_rows(spark, [{}])).first()
    v = out.features
    assert len(v) == FE.FEATURE_WIDTH == 284
    # 2026-03-10 is a Tuesday; days 10-20 of a month are phase 3
    assert v[0:3] == [0.0, 0.0, 1.0]
    assert v[3:10] == [0.0, 0.0, 0.0, 0.0, 0.0, 1.0, 0.0]
    assert v[10:34].index(1.0) == 5 and v[34:36] == [1.0, 0.0]
    assert sum(v[36:281]) == 4.0
    assert v[281:] == [0.3, 0.25, 1.2]
    assert out.label == 1


def test_unknown_platform_gives_zero_block(spark):
    v = FE.assemble(enriched_rows(spark, [{"pltfom_tp_code": "null"}])).first().features
    assert v[34:36] == [0.0, 0.0]


def test_vocabularies_sort_numbers_as_numbers(spark):
    rows = [{"stats_hh": h} for h in (10, 9, 2)] + [{"stats_hh": 2, "script_tp_code": "03"}]
    vocab = {(r.column_name, r.value): r.position for r in FE.fit_vocabularies(enriched_rows(spark, rows)).collect()}
    assert [vocab[("stats_hh", str(h))] for h in (2, 9, 10)] == [0, 1, 2]
    assert vocab[("script_tp_code", "03")] == 0 and ("script_tp_code", "14") not in vocab


def test_vocabulary_misses_count_unknown_platforms(spark):
    rows = [{"pltfom_tp_code": "null"}] * 3 + [{}]
    got = [tuple(r) for r in FE.vocabulary_misses(enriched_rows(spark, rows)).collect()]
    assert got == [(20260310, "pltfom_tp_code", "null", 3)]
