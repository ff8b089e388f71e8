from pyspark.sql import functions as F

from ctrforge.functions import codes as C
from ctrforge.functions import time as TM
from ctrforge.functions.hashing import md5_bucket

from helpers import utc


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_report_zone_parts_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(utc(2024, 1, 1, 15, 0),)], "ts timestamp")
    for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        row = df.select(TM.local_day_number("ts").alias("d"), TM.local_hour("ts").alias("h"),
                        TM.local_minute("ts").alias("m"), TM.hour_key(TM.utc_hour("ts")).alias("k")).first()
        assert (row.d, row.h, row.m, row.k) == (20240102, 0, 0, "2024010115")
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hour_key_shift_crosses_year_end(spark):
    df = spark.createDataFrame([(utc(2025, 12, 31, 23, 30),), (utc(2026, 3, 15, 23, 5),)], "ts timestamp")
    got = {r.k: r.n for r in df.select(TM.hour_key(TM.utc_hour("ts")).alias("k"),
                                       TM.hour_key(TM.shift_hours(TM.utc_hour("ts"), 1)).alias("n")).collect()}
    assert got == {"2025123123": "2026010100", "2026031523": "2026031600"}
    assert TM.next_hour_key("2025123123") == "2026010100"


def test_platform_and_product_codes(spark):
    got = dict(one_col(spark, ["W", "M", "Web", "", "web"]).select("v", C.platform_code("v")).collect())
    assert got == {"W": "01", "M": "02", "Web": "null", "": "null", "web": "01"}
    got = dict(one_col(spark, ["mba", "MBA", "sky_m", "scn", "pnt", " mba"]).select("v", C.product_code("v")).collect())
    assert got == {"mba": "01", "MBA": "null", "sky_m": "02", "scn": "04", "pnt": "07", " mba": "null"}


def test_browser_code_keeps_quotes(spark):
    cases = {'{"code":"12"}': '"12"', '{"code":12}': "12", "{}": "", "": "", '{"code":""}': '""',
             "null": "", '{"code":"3"': '"3"', '{"ver":"1","code":"05","x":{"code":"9"}}': '"05"'}
    got = dict(one_col(spark, list(cases)).select("v", C.browser_code("v")).collect())
    assert got == cases


def test_first_ip(spark):
    cases = {"1.2.3.4, 5.6.7.8": "1.2.3.4", "::1": "", "1234567": "1234567", "": "", "unknown": ""}
    got = dict(one_col(spark, list(cases)).select("v", C.first_ip("v")).collect())
    assert got == cases


def test_ipv4_number(spark):
    cases = {"1.2.3.4": 16909060, "255.255.255.255": 4294967295, "256.1.1.1": None, "1234567": None, "": None}
    got = dict(one_col(spark, list(cases)).select("v", C.ipv4_to_long("v")).collect())
    assert got == cases


def test_month_phase_and_minute_bins(spark):
    days = one_col(spark, [9, 10, 20, 21], "v int")
    assert [r[0] for r in days.select(TM.month_phase(F.col("v"))).collect()] == [1, 3, 3, 2]
    minutes = one_col(spark, [0, 8, 9, 19, 58, 59], "v int")
    assert [r[0] for r in minutes.select(TM.minute_bin(F.col("v"))).collect()] == [0, 0, 1, 2, 5, None]


def test_sizes(spark):
    df = one_col(spark, ["300_250", "300", "320x50", "728_", "0_0", "1_2_3"])
    w, h = C.size_width("v"), C.size_height("v")
    got = {r.v: (r.w, r.h, r.r) for r in df.select("v", w.alias("w"), h.alias("h"), C.size_ratio(w, h).alias("r")).collect()}
    assert got["300_250"] == (300, 250, 1.2)
    assert got["300"] == (300, None, None)
    assert got["320x50"] == (None, None, None)
    assert got["728_"] == (728, None, None)
    assert got["0_0"] == (0, 0, None)
    assert got["1_2_3"] == (1, None, None)


def test_md5_buckets_known_values(spark):
    df = one_col(spark, ["1", "03", "adv1_10", ""])
    got = {r.v: (r.a, r.b, r.c) for r in df.select(
        "v", md5_bucket("v", 20).alias("a"), md5_bucket("v", 25).alias("b"), md5_bucket("v", 100).alias("c")).collect()}
    assert got == {"1": (11, 11, 11), "03": (2, 17, 42), "adv1_10": (0, 15, 40), "": (6, 16, 66)}


def test_md5_buckets_match_python(spark):
    import hashlib
    values = [f"adv{i}_{i * 7}" for i in range(200)] + ["홍길동", " x "]
    df = one_col(spark, values)
    for r in df.select("v", md5_bucket("v", 100).alias("b")).collect():
        assert r.b == int(hashlib.md5(r.v.encode("utf-8")).hexdigest(), 16) % 100


def test_hour_keys_apply_start_hour_to_every_day():
    keys = TM.hour_keys_for_days(20251231, 20260101, 22)
    assert keys == ["2025123122", "2025123123", "2026010122", "2026010123"]
