"""Streaming entry points, each a function of (spark, source folder).

Each reads the raw log of ``root`` as a file stream to the end of the input
(``availableNow``), keeping its progress and per-batch tables below the shared
checkpoint folder, and returns the final result as a batch DataFrame. Running
an entry point again resumes from its checkpoint and returns the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ctrforge.operators import labeling as L
from ctrforge.plans import defaults as D
from ctrforge.sources.tables import table_path
from ctrforge.streaming import hourly as H


def stream_active_inventories(spark: SparkSession, root: str, min_clicks: int = L.MIN_CLICKS) -> DataFrame:
    state = H.run_hourly_counts(spark, table_path(root, "ad_log"), D.output_path(spark, root, "stream_hourly_counts"),
                                files_per_trigger=None)
    return H.active_from_counts(H.final_counts(state), min_clicks)


def stream_hourly_ctr(spark: SparkSession, root: str) -> DataFrame:
    state = H.run_hourly_counts(spark, table_path(root, "ad_log"), D.output_path(spark, root, "stream_hourly_counts"),
                                files_per_trigger=None)
    return H.ctr_from_counts(H.final_counts(state))


def label_views_stream(spark: SparkSession, root: str) -> DataFrame:
    state = H.run_labelling_stream(spark, table_path(root, "ad_log"), D.output_path(spark, root, "stream_labels"),
                                    files_per_trigger=None)
    return H.current_labels(state)
