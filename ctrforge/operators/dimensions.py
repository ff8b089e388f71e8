"""Dimension builders: products, advertiser category paths, media and banner sizes.

Dimension sources are small next to the log, but none is assumed to fit a
broadcast: joins are written plainly and adaptive execution broadcasts a side
only once its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrforge.functions import codes as C

#: User type of the advertiser category tree.
ADVERTISER_TREE = "01"
#: Evaluated placement type.
EVALUATED_PLACEMENT = "04"
#: Site category sort numbers that carry a media category.
MEDIA_CATEGORY_RANGE = (1, 17)
#: Code type of banner sizes, and size codes that carry no usable size.
SIZE_CODE_TYPE = "MEDIA_SIZE_CODE"
UNUSABLE_SIZE_CODES = ["99", "16"]


def decimal_text(c) -> F.Column:
    """A bigint as decimal text (no grouping, no exponent)."""
    return F.col(c).cast("string") if isinstance(c, str) else c.cast("string")


# ------------------------------------------------------------------ products

def product_standard_categories(product_category: DataFrame, standard_category: DataFrame) -> DataFrame:
    """Each categorised product with its three standard category names (inner)."""
    p = product_category.alias("p")
    s = standard_category.alias("s")
    return p.join(s, F.col("s.no") == F.col("p.adver_cate_no"), "inner").select(
        F.col("p.adver_id").alias("adver_id"), F.col("p.product_code").alias("pcode"),
        F.col("p.adver_cate_no").alias("product_cate_no"),
        F.col("s.first_cate").alias("first_cate"), F.col("s.second_cate").alias("second_cate"),
        F.col("s.third_cate").alias("third_cate"))


def product_property(product_category: DataFrame, standard_category: DataFrame,
                     shop_data: DataFrame, null_safe: bool = True) -> DataFrame:
    """Categorised products with catalogue name and price.

    ``null_safe`` matches NULL codes to each other (as the catalogue export
    did); the stored snapshot uses plain equality, where NULL matches nothing.
    """
    psc = product_standard_categories(product_category, standard_category).alias("c")
    shop = shop_data.alias("d")
    if null_safe:
        cond = (F.col("d.userid").eqNullSafe(F.col("c.adver_id"))
                & F.col("d.pcode").eqNullSafe(F.col("c.pcode")))
    else:
        cond = (F.col("d.userid") == F.col("c.adver_id")) & (F.col("d.pcode") == F.col("c.pcode"))
    return psc.join(shop, cond, "inner").select(
        "c.adver_id", "c.pcode", "c.product_cate_no", "c.first_cate", "c.second_cate",
        "c.third_cate", F.col("d.pnm").alias("pnm"), F.col("d.price").alias("price"))


def product_snapshot_rows(product_category: DataFrame, standard_category: DataFrame,
                          shop_data: DataFrame) -> DataFrame:
    """Rows of the product dimension snapshot, before stamping."""
    return product_property(product_category, standard_category, shop_data, null_safe=False).select(
        "adver_id", "pcode", decimal_text("product_cate_no").alias("product_cate_no"),
        "first_cate", "second_cate", "third_cate", "pnm", "price")


def distinct_advertisers(product_category: DataFrame) -> DataFrame:
    return product_category.select("adver_id").distinct()


def category_price_stats(products: DataFrame) -> DataFrame:
    """Listings, advertisers and price statistics per first and second standard category."""
    return products.groupBy("first_cate", "second_cate").agg(
        F.count(F.lit(1)).alias("products"),
        F.countDistinct("adver_id").alias("advertisers"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"))


# ------------------------------------------------------------------ advertisers

def category_tree_paths(category_info: DataFrame, user_type: str = ADVERTISER_TREE) -> DataFrame:
    """One path per depth-3 leaf: leaf -> parent -> grandparent, all of ``user_type``."""
    tree = category_info.where(F.col("user_tp_code") == user_type)
    c3 = tree.where(F.col("ctgr_dept") == 3).alias("c3")
    c2 = tree.where(F.col("ctgr_dept") == 2).alias("c2")
    c1 = tree.where(F.col("ctgr_dept") == 1).alias("c1")
    return (c3.join(c2, F.col("c3.hirnk_ctgr_seq") == F.col("c2.ctgr_seq_new"), "inner")
            .join(c1, F.col("c2.hirnk_ctgr_seq") == F.col("c1.ctgr_seq_new"), "inner")
            .select(F.col("c3.ctgr_seq").alias("leaf_seq"),
                    F.col("c3.ctgr_seq_new").alias("ctgr_seq_3"), F.col("c3.ctgr_nm").alias("ctgr_nm_3"),
                    F.col("c2.ctgr_seq_new").alias("ctgr_seq_2"), F.col("c2.ctgr_nm").alias("ctgr_nm_2"),
                    F.col("c1.ctgr_seq_new").alias("ctgr_seq_1"), F.col("c1.ctgr_nm").alias("ctgr_nm_1")))


PATH_COLUMNS = ["ctgr_seq_3", "ctgr_nm_3", "ctgr_seq_2", "ctgr_nm_2", "ctgr_seq_1", "ctgr_nm_1"]


def advertiser_categories(advertiser_category: DataFrame, category_info: DataFrame) -> DataFrame:
    """Advertisers joined to the path of their leaf, matched on the leaf's old id."""
    paths = category_tree_paths(category_info)
    return advertiser_category.join(paths, advertiser_category["ctgr_seq"] == paths["leaf_seq"], "inner") \
        .select(F.col("user_id").alias("adver_id"), *PATH_COLUMNS)


def advertiser_snapshot_rows(advertiser_category: DataFrame, category_info: DataFrame) -> DataFrame:
    """One path per advertiser: the one with the smallest (c3, c2, c1) ids, as text.

    A struct minimum per advertiser is an ordinary aggregation, combined
    map-side, so an advertiser with many rows never lands whole in one task.
    """
    rows = advertiser_categories(advertiser_category, category_info)
    best = rows.groupBy("adver_id").agg(F.min(F.struct(
        "ctgr_seq_3", "ctgr_seq_2", "ctgr_seq_1", "ctgr_nm_3", "ctgr_nm_2", "ctgr_nm_1")).alias("b"))
    return best.select(
        "adver_id",
        decimal_text(F.col("b.ctgr_seq_3")).alias("ctgr_seq_3"), F.col("b.ctgr_nm_3").alias("ctgr_nm_3"),
        decimal_text(F.col("b.ctgr_seq_2")).alias("ctgr_seq_2"), F.col("b.ctgr_nm_2").alias("ctgr_nm_2"),
        decimal_text(F.col("b.ctgr_seq_1")).alias("ctgr_seq_1"), F.col("b.ctgr_nm_1").alias("ctgr_nm_1"))


# ------------------------------------------------------------------ media

def media_dimension(media_script: DataFrame, media_site: DataFrame, media_category: DataFrame,
                    category_info: DataFrame, placement: DataFrame) -> DataFrame:
    """Inventories with site, site category, category name and evaluated placement (all inner)."""
    lo, hi = MEDIA_CATEGORY_RANGE
    s = media_script.alias("s")
    t = media_site.where(F.col("scate").between(lo, hi)).alias("t")
    m = media_category.alias("m")
    c = category_info.alias("c")
    p = placement.where(F.col("par_evlt_tp_code") == EVALUATED_PLACEMENT).alias("p")
    joined = (s.join(t, F.col("t.no") == F.col("s.mediasite_no"), "inner")
              .join(m, F.col("m.ctgr_sort_no") == F.col("t.scate"), "inner")
              .join(c, F.col("c.ctgr_seq_new") == F.col("m.ctgr_seq"), "inner")
              .join(p, F.col("p.par_seq") == F.col("s.no"), "inner"))
    return joined.select(
        decimal_text(F.col("s.no")).alias("media_script_no"),
        decimal_text(F.col("s.mediasite_no")).alias("mediasite_no"),
        F.col("s.userid").alias("media_id"),
        F.col("p.script_tp_code").alias("script_tp_code"),
        F.col("p.media_size_code").alias("media_size_code"),
        F.col("s.product_type").alias("ending_type"),
        F.col("s.m_bacon_yn").alias("m_bacon_yn"),
        F.col("s.advrts_stle_tp_code").alias("advrts_stle_tp_code"),
        decimal_text(F.col("t.scate")).alias("media_cate_info"),
        F.col("c.ctgr_nm").alias("media_cate_name"))


MEDIA_COLUMNS = ["media_script_no", "mediasite_no", "media_id", "script_tp_code", "media_size_code",
                 "ending_type", "m_bacon_yn", "advrts_stle_tp_code", "media_cate_info", "media_cate_name"]


def media_size_codes(code_table: DataFrame) -> DataFrame:
    """Banner size codes parsed into width, height and ratio; a NULL code id is kept."""
    codes = code_table.where(
        (F.col("code_tp_id") == SIZE_CODE_TYPE)
        & (F.col("code_id").isNull() | ~F.col("code_id").isin(*UNUSABLE_SIZE_CODES)))
    w = C.size_width("code_val")
    h = C.size_height("code_val")
    return codes.select(F.col("code_id").alias("media_size_code"), "code_val",
                        w.alias("width"), h.alias("height"), C.size_ratio(w, h).alias("size_ratio"))


def media_with_sizes(media: DataFrame, sizes: DataFrame) -> DataFrame:
    """Media with banner width, height and ratio; NULL size codes match each other."""
    m = media.alias("m")
    z = sizes.alias("z")
    return m.join(z, F.col("m.media_size_code").eqNullSafe(F.col("z.media_size_code")), "inner").select(
        *[F.col(f"m.{c}") for c in MEDIA_COLUMNS], "z.width", "z.height", "z.size_ratio")


# ------------------------------------------------------------------ stamping and snapshots

def stamp(df: DataFrame, snapshot_id: str) -> DataFrame:
    """Prefix the rows with the snapshot id column ``stats_dttm``."""
    return df.select(F.lit(str(snapshot_id)).alias("stats_dttm"), *df.columns)


def latest_snapshot_id(snapshots: DataFrame) -> DataFrame:
    """The largest snapshot id read as an integer; NULL for an empty table."""
    return snapshots.agg(F.max(F.col("stats_dttm").cast("long")).alias("latest_id"))


def keep_latest(snapshots: DataFrame) -> DataFrame:
    """Rows of the newest snapshot id (ids compared as integers)."""
    latest = latest_snapshot_id(snapshots)
    # one row
    return snapshots.join(F.broadcast(latest), F.col("stats_dttm").cast("long") == F.col("latest_id"),
                          "left_semi")
