"""Every time series of the analyses in one table, rebuilt from the written stage tables."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verscope.operators.snapshots import STUDY_END, STUDY_START, ts
from verscope.plans import edges, releases, stages
from verscope.session import ensure_checkpoint_dir

#: Each analysis with the column of its periods and those of its series.
SERIES = {
    releases.monthly_growth: ("month", ["new_packages", "releases"]),
    releases.zero_prevalence: ("instant", ["share"]),
    releases.created_zero_monthly: ("month", ["share"]),
    releases.initial_version_monthly: ("month", ["one_share", "zero_one_share"]),
    releases.activity_evolution: ("instant", ["active_ratio", "active_pre_ratio"]),
    releases.zero_release_monthly: ("month", ["zero_share"]),
    edges.permissiveness_monthly: ("month", ["minor", "patch"]),
}


def series(spark: SparkSession, folder: str) -> DataFrame:
    """All series over the study range, each value with the one before and its place from the end.

    The value before is taken from the whole series, so the first period in range has one too.
    """
    parts = []
    for analysis, (period, columns) in SERIES.items():
        values = F.array(*(F.struct(F.lit(f"{analysis.__name__}.{c}").alias("series"), F.col(c).cast("double").alias("value"))
                           for c in columns))
        parts.append(analysis(spark, folder).select(
            "ecosystem", F.col(period).cast("timestamp_ntz").alias("period"), F.inline(values)))
    one = Window.partitionBy("ecosystem", "series")
    rows = reduce(DataFrame.unionByName, parts).withColumn("previous", F.lag("value").over(one.orderBy("period")))
    return rows.where(F.col("period").between(ts(STUDY_START), ts(STUDY_END))).select(
        "ecosystem", "series", "period", "value", "previous",
        F.row_number().over(one.orderBy(F.col("period").desc())).cast("bigint").alias("from_last"))


def study_series(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Convert the dump once, to a new folder beside the checkpoints, and build all series from there."""
    folder = os.path.join(ensure_checkpoint_dir(spark), f"stages-{uuid.uuid4().hex}")
    stages.run_stages(spark, dump_dir, folder)
    return series(spark, folder)
