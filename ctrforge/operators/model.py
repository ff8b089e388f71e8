"""A click-through-rate model on stored training sets (Spark ML logistic regression).

Training runs distributed over the rows (tree-aggregated gradients); the
feature arrays become ML vectors with built-in converters, not Python code.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_ctr_model(train: DataFrame, reg_param: float = 0.01, max_iter: int = 100) -> LogisticRegressionModel:
    """Fit on (features array, label) rows."""
    rows = train.select(array_to_vector("features").alias("fv"), F.col("label").cast("double").alias("label"))
    lr = LogisticRegression(featuresCol="fv", labelCol="label", regParam=reg_param, elasticNetParam=0.0,
                            maxIter=max_iter, standardization=True)
    return lr.fit(rows)


def score(model: LogisticRegressionModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``p_click``, the predicted click probability."""
    vectors = rows.select(*keep, array_to_vector("features").alias("fv"))
    scored = model.setFeaturesCol("fv").transform(vectors)
    return scored.select(*keep, vector_to_array("probability")[1].alias("p_click"))
