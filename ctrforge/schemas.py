"""Declared schemas of the source, fact and dimension tables."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DecimalType(13, 2)

#: The raw view/click log, 26 columns. The first 17 (media_id .. created_date)
#: are required; the rest may be NULL.
RAW_LOG_SCHEMA = T.StructType([
    T.StructField("media_id", _S, False),
    T.StructField("inventory_id", _S, False),
    T.StructField("frame_id", _S, False),
    T.StructField("log_type", _S, False),
    T.StructField("ad_type", _S, False),
    T.StructField("ad_product", _S, False),
    T.StructField("ad_campaign", _S, False),
    T.StructField("adver_id", _S, False),
    T.StructField("product_code", _S, False),
    T.StructField("cpoint", _D, False),
    T.StructField("mpoint", _D, False),
    T.StructField("auid", _S, False),
    T.StructField("remote_ip", _S, False),
    T.StructField("platform", _S, False),
    T.StructField("device", _S, False),
    T.StructField("browser", _S, False),
    T.StructField("created_date", T.TimestampType(), False),
    T.StructField("freq_log", _S, True),
    T.StructField("t_time", _S, True),
    T.StructField("kno", _S, True),
    T.StructField("kwrd_seq", _S, True),
    T.StructField("gender", _S, True),
    T.StructField("age", _S, True),
    T.StructField("os_code", _S, True),
    T.StructField("price", _D, True),
    T.StructField("frame_combi_key", _S, True),
])

RAW_LOG_COLUMNS = [f.name for f in RAW_LOG_SCHEMA.fields]
RAW_LOG_REQUIRED = [f.name for f in RAW_LOG_SCHEMA.fields if not f.nullable]

#: Normalised view columns, in stored order (without the label and random key).
NORMALISED_VIEW_COLUMNS = [
    "log_dttm", "stats_dttm", "stats_hh", "stats_minute", "media_script_no",
    "advrts_tp_code", "advrts_prdt_code", "pltfom_tp_code", "site_code", "adver_id",
    "pcode", "remote_ip", "browser_code", "freqlog", "t_time", "kwrd_seq", "gender",
    "age", "os_code", "frame_combi_key", "batch_dttm",
]

#: The labelled log, new layout.
LABELLED_COLUMNS = NORMALISED_VIEW_COLUMNS + ["click_yn", "random_sample"]

LABELLED_SCHEMA = T.StructType(
    [T.StructField("log_dttm", T.TimestampType())]
    + [T.StructField(c, T.IntegerType()) for c in ("stats_dttm", "stats_hh", "stats_minute")]
    + [T.StructField(c, _S) for c in NORMALISED_VIEW_COLUMNS[4:20]]
    + [T.StructField("batch_dttm", T.TimestampType()),
       T.StructField("click_yn", T.IntegerType()),
       T.StructField("random_sample", T.DoubleType())]
)

#: Enriched model-input rows (after media and advertiser joins).
ENRICHED_COLUMNS = [
    "stats_dttm", "stats_hh", "stats_minute", "media_script_no", "advrts_prdt_code",
    "advrts_tp_code", "adver_id", "pltfom_tp_code", "browser_code", "os_code", "click_yn",
    "mediasite_no", "script_tp_code", "media_size_code", "media_cate_info", "width",
    "height", "size_ratio", "ctgr_seq_3", "ctgr_seq_2", "ctgr_seq_1",
]

BILLING_COLUMNS = [
    "stats_dttm", "stats_hh", "pltfom_tp_code", "advrts_prdt_code", "advrts_tp_code",
    "site_code", "itl_tp_code", "adver_id", "media_script_no", "tot_eprs_cnt",
    "par_eprs_cnt", "click_cnt",
]

CODE_COLUMNS = ["code_tp_id", "code_id", "code_val", "use_yn", "code_desc"]
