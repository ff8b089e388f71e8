"""Allowing and blocking URLs by a list of hosts and paths.

A listed entry covers its host and all subdomains, and all paths that start with
its own. Every URL therefore stands for several canonical URLs that might be
listed: the ends of its host combined with the beginnings of its path. A blocked
Bloom filter of the list passes the possible ones, so that only those leave the
scan; an exact hash join with the list then removes
the false positives, and the longest listed entry decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrforge.llm.bloom import flag_possible
from ctrforge.llm.tables import salted_lookup
from ctrforge.sources.store import stage

def url_host(url: Column) -> Column:
    """What follows the first :// up to /, ?, # or the end, in small letters; else empty."""
    return _small_letters(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ?, # or the end; empty where there is no host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _small_letters(text: Column) -> Column:
    """A-Z in small letters; other alphabets stay."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _listed(rules: DataFrame) -> DataFrame:
    """One row per entry of the list, with its number of host labels and its path's length."""
    entry = F.concat(_small_letters(F.col("host")), F.col("path"))
    return (rules.where("host is not null and path is not null and verdict is not null")
            .groupBy(entry.alias("entry"), F.size(F.split("host", r"\.")).alias("labels"),
                     F.char_length("path").alias("path_length")).agg(F.max("verdict").alias("verdict")))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               unlisted: str = "allow") -> DataFrame:
    """(id, host, path, rule, verdict) for every row of `pages`.

    `rules` has the columns host, path (empty, or from its / on) and verdict. The
    longest entry that covers a URL decides (of equally long ones, that with the
    longer host), and `rule` is its host and path; of entries repeated with
    different verdicts the largest text counts, so "block" beats "allow". Without one, `rule` is null and the verdict `unlisted`. URLs
    that are null or lack :// have an empty host and path. Repeated rows stay.
    Each URL is looked up once for every shape (host labels, path length) that
    the list has.
    """
    rules = stage(_listed(rules))
    shapes = rules.groupBy("labels", "path_length").count().collect()  # bounded by the longest host and path
    address = F.concat("host", "path")
    rows = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path")).withColumn("address", address)
    if not shapes:
        return rows.select("id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(unlisted).alias("verdict"))
    part = lambda labels, length: F.when(
        (F.size(F.split("host", r"\.")) >= labels) & (F.char_length("path") >= length),
        F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)))
    parts = F.array_compact(F.array(*(part(shape["labels"], shape["path_length"]) for shape in shapes)))
    possible = flag_possible(rows.select("address", F.explode(parts).alias("entry")), rules, ["entry"])
    possible = stage(possible.where("possible").select("address", "entry").distinct())
    met = possible.select("entry").distinct().join(rules.select("entry", "verdict"), "entry")
    longest = F.max_by(F.struct(F.col("entry").alias("rule"), "verdict"),
                       F.struct(F.char_length("entry"), F.char_length(F.substring_index("entry", "/", 1))))
    judged = (salted_lookup(possible, met, "entry", F.col("address")).where("verdict is not null")
              .groupBy("address").agg(longest.alias("found")))
    return salted_lookup(rows, judged, "address", F.col("id")).select(
        "id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(unlisted)).alias("verdict"))
