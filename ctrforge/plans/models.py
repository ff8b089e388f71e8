"""Choosing a click model by walking forward through the days of stored training rows.

Below one folder lie ``models/<candidate>/<day>``, each trained on the days before
``day``, their ``scores``, and ``chosen``: the name of the best candidate and the model
of its kind trained on all days, which is the one to score new views with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrforge.operators import model as MD
from ctrforge.plans import defaults as D
from ctrforge.plans import training as TR
from ctrforge.sources import store

#: Candidates by name: the L2 penalty of a logistic regression, or None for the plain click rate.
CANDIDATES: dict[str, float | None] = {"base": None, "logistic": 0.01, "logistic_strict": 0.3}
#: Probabilities stay this far from 0 and 1 in the log loss.
MARGIN = 1e-15
SCORES = "row_id bigint, label int, p_click double, model string, stats_dttm int"


def fit_and_score(train: DataFrame, rows: DataFrame, penalty: float | None, path: str) -> DataFrame:
    """Store a model of ``train`` at ``path`` and return (row_id, label, p_click) of ``rows``."""
    if penalty is None:
        rate = train.agg(F.avg(F.col("label").cast("double")).alias("p_click"))
        rate.write.mode("overwrite").parquet(path)
        return rows.select("row_id", "label", F.lit(rate.first()[0]).alias("p_click"))
    fitted = MD.fit_ctr_model(train, penalty)
    fitted.write().overwrite().save(path)
    return MD.score(fitted, rows, ["row_id", "label"])


def log_losses(scores: DataFrame) -> DataFrame:
    """(model, loss): the mean log loss of each model over all its rows."""
    p = F.least(F.greatest("p_click", F.lit(MARGIN)), F.lit(1 - MARGIN))
    return scores.groupBy("model").agg(F.avg(-F.log(F.when(F.col("label") == 1, p).otherwise(1 - p))).alias("loss"))


def walk_forward(rows: DataFrame, folder: str, candidates: dict[str, float | None] | None = None) -> DataFrame:
    """Score every day but the first with models that only saw earlier days, and choose the best candidate.

    ``rows`` has row_id, stats_dttm, features and label, and is read once per day
    and candidate, so callers stage it. The lowest mean log loss wins, ties going
    to the first name. Returns all scores, with ``chosen`` true for the winner's.
    Fewer than two days give no scores and choose nothing.
    """
    spark, candidates = rows.sparkSession, candidates or CANDIDATES
    days = sorted(r[0] for r in rows.select("stats_dttm").distinct().collect())
    if len(days) < 2:
        return spark.createDataFrame([], SCORES).select("model", "row_id", "stats_dttm", "label", "p_click", F.lit(False).alias("chosen"))
    for name, penalty in candidates.items():
        for day in days[1:]:
            scored = fit_and_score(rows.where(F.col("stats_dttm") < day), rows.where(F.col("stats_dttm") == day), penalty,
                                   f"{folder}/models/{name}/{day}")
            store.overwrite_partitions(scored.withColumns({"model": F.lit(name), "stats_dttm": F.lit(day)}),
                                       f"{folder}/scores", ["model", "stats_dttm"])
    scores = store.read_stored(spark, f"{folder}/scores").where(F.col("model").isin(*candidates) & F.col("stats_dttm").isin(days[1:]))
    best = log_losses(scores).orderBy("loss", "model").first()
    fit_and_score(rows, rows.limit(0), candidates[best["model"]], f"{folder}/chosen/model")
    spark.createDataFrame([(best["model"], best["loss"], days[-1])], "model string, loss double, trained_through int") \
        .coalesce(1).write.mode("overwrite").parquet(f"{folder}/chosen/name")
    return scores.select("model", "row_id", "stats_dttm", "label", "p_click", (F.col("model") == best["model"]).alias("chosen"))


def select_ctr_model(spark: SparkSession, root: str) -> DataFrame:
    """Candidates judged day by day on the training rows of the stored labelled log."""
    rows = store.stage(TR.stored_log_training_sets(spark, root).withColumn("row_id", F.monotonically_increasing_id()))
    return walk_forward(rows, D.output_path(spark, root, "click_models"))
