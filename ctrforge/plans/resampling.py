"""Jobs that balance the training rows of the stored labelled log, hour by hour and media category by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrforge.operators import resampling as R
from ctrforge.plans import defaults as D
from ctrforge.plans import labelling as P
from ctrforge.plans import training as TR
from ctrforge.sources import store

#: Rows are only compared, and labels only balanced, within these.
BLOCK = ["stats_dttm", "stats_hh", "media_cate_info"]


def block_rows(spark: SparkSession, labelled: str, dimensions: str, local_hours: list[tuple[int, int]],
               targeting: str = TR.DEFAULT_TARGETING) -> DataFrame:
    """Training rows of stored labelled hours with their media category, staged."""
    rows = TR.training_rows(P.read_labelled(spark, labelled, local_hours), *TR.stored_dimensions(spark, dimensions),
                            targeting, keep=("media_cate_info",))
    return store.stage(rows.select(*BLOCK, "features", "label"))


def resample_hours(spark: SparkSession, labelled: str, dimensions: str, target: str, local_hours: list[tuple[int, int]],
                   version: str = TR.DEFAULT_VERSION, seed: int = 0) -> DataFrame:
    """Balance and clean the training rows of the given hours, and store the rows that are kept.

    Stored hours are replaced on a rerun, like those of ``build_training_sets``.
    Returns every row with ``synthetic`` and ``kept``.
    """
    balanced = R.oversample(block_rows(spark, labelled, dimensions, local_hours), BLOCK, seed=seed)
    rows = store.stage(R.flag_tomek_links(balanced, BLOCK))
    kept = rows.where("kept").select("features", "label", F.lit(version).alias("version"), "stats_dttm", "stats_hh")
    store.replace_covered(kept, target, TR.TRAINING_PARTITIONS, [(version, int(d), int(h)) for d, h in local_hours])
    return rows


# ------------------------------------------------------------------ entry points

def smote_oversample_blocked(spark: SparkSession, root: str) -> DataFrame:
    """Every training row of the stored labelled log, and the synthetic rows that balance its block."""
    labelled, dimensions = TR.stored_log(spark, root)
    rows = block_rows(spark, labelled, dimensions, TR.stored_hours(spark, labelled))
    return R.oversample(rows, BLOCK, seed=D.SEED)


def resample_training_sets(spark: SparkSession, root: str) -> DataFrame:
    """Balanced training rows of the stored labelled log, marked where Tomek links remove them."""
    labelled, dimensions = TR.stored_log(spark, root)
    return resample_hours(spark, labelled, dimensions, D.output_path(spark, root, "resampled_sets"),
                          TR.stored_hours(spark, labelled), seed=D.SEED)
