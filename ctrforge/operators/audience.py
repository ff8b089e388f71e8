"""Cookies across campaigns and advertisers: repeated clicks and shared audiences."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrforge.sources.store import stage


def paid_clicks(clicks: DataFrame, who: list[str], hours: int = 24) -> DataFrame:
    """(*who, created_date, cpoint): the clicks that are paid, at most one per ``hours``.

    The first click of a cookie on a campaign is paid, then the first one at
    least ``hours`` after it, and so on. Of several clicks at one instant the
    dearest counts. Each round finds the next paid click of every pair at once and
    drops the clicks it covers, so most rows are gone after the first round and
    there are at most as many rounds as the log has periods. The minimum is
    combined before the shuffle and no pair's clicks are ever gathered.
    """
    left = stage(clicks.groupBy(*who, "created_date").agg(F.max("cpoint").alias("cpoint")))
    rounds = []
    while not rounds or not rounds[-1].isEmpty():
        first = stage(left.groupBy(*who).agg(F.min(F.struct("created_date", "cpoint")).alias("paid")))
        rounds.append(first)
        free = first.select(*who, (F.col("paid.created_date") + F.make_dt_interval(hours=F.lit(hours))).alias("free"))
        left = stage(left.join(free, who).where("created_date >= free").drop("free"))
    return reduce(DataFrame.unionByName, rounds).select(*who, "paid.*")


def audience_overlap(views: DataFrame, owner: str, cookie: str) -> DataFrame:
    """(a, b, cookies_a, cookies_b, shared_cookies): every pair of owners with a common cookie, a < b.

    Cookies that saw the same owners are counted together first, so pairs are
    made once per distinct set of owners and not once per cookie. A set holds
    at most as many entries as there are owners.
    """
    seen = views.select(owner, cookie).distinct()
    sets = stage(seen.groupBy(cookie).agg(F.sort_array(F.collect_set(owner)).alias("owners"))
                 .groupBy("owners").agg(F.count("*").alias("n")))
    sizes = sets.select(F.explode("owners").alias("owner"), "n").groupBy("owner").agg(F.sum("n").alias("cookies"))
    shared = (sets.where(F.size("owners") > 1).select("n", "owners", F.posexplode("owners").alias("i", "a"))
              .select("n", "a", F.explode(F.expr("slice(owners, i + 2, size(owners))")).alias("b"))
              .groupBy("a", "b").agg(F.sum("n").alias("shared_cookies")))
    return (shared.join(sizes.select(F.col("owner").alias("a"), F.col("cookies").alias("cookies_a")), "a")
            .join(sizes.select(F.col("owner").alias("b"), F.col("cookies").alias("cookies_b")), "b")
            .select("a", "b", "cookies_a", "cookies_b", "shared_cookies"))
