"""What was known at an instant: running totals that never look ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ctrforge.functions import time as TM


def known_totals(labelled: DataFrame, who: list[str]) -> DataFrame:
    """(*who, log_dttm, rows, clicks): labelled rows of the same ``who`` known before each view time.

    A row is known from the later of its view time and the time it was labelled.
    Running totals go over the hours of a key first and then over the instants
    within each hour, so the rows of a hot inventory spread over many tasks.
    """
    clicked = (F.col("click_yn") == 1).cast("long")
    entry = lambda at, n, clicks: F.struct(at.alias("at"), n.alias("n"), clicks.alias("c"))
    instants = (labelled.select(*who, F.inline(F.array(
                    entry(F.greatest("log_dttm", "batch_dttm"), F.lit(1).cast("long"), clicked),
                    entry(F.col("log_dttm"), F.lit(0).cast("long"), F.lit(0).cast("long")))))
                .groupBy(*who, "at").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))
                .withColumn("hour", TM.utc_hour("at")))

    def before(column: str, by: list[str], order: str):
        window = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(window), F.lit(0))
    hours = (instants.groupBy(*who, "hour").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))
             .select(*who, "hour", before("n", who, "hour").alias("rows"), before("c", who, "hour").alias("clicks")))
    within = instants.select(*who, "hour", "at", before("n", [*who, "hour"], "at").alias("n"),
                             before("c", [*who, "hour"], "at").alias("c"))
    return within.join(hours, [*who, "hour"]).select(
        *who, F.col("at").alias("log_dttm"), (F.col("n") + F.col("rows")).alias("rows"),
        (F.col("c") + F.col("clicks")).alias("clicks"))


def with_past_rates(labelled: DataFrame, name: str, who: list[str]) -> DataFrame:
    """Add ``<name>_rows``, ``<name>_clicks`` and ``<name>_ctr``, the known past of each row's ``who``.

    ``labelled`` keeps all its rows, repeated ones included. The rate is NULL
    without a past.
    """
    rows, clicks = f"{name}_rows", f"{name}_clicks"
    past = known_totals(labelled, who).withColumnsRenamed({"rows": rows, "clicks": clicks})
    return (labelled.join(past, [*who, "log_dttm"], "left").fillna(0, subset=[rows, clicks])
            .withColumn(f"{name}_ctr", F.when(F.col(rows) > 0, F.col(clicks) / F.col(rows))))
