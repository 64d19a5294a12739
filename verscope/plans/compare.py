"""Comparisons of per-phase metrics: rank tests, box-plot numbers, approximate quartiles.

All metrics are stacked into one long table `(metric, ecosystem, phase, value)`,
so each statistic is one grouped job over every metric at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verscope.functions import stats
from verscope.plans import edges as ep
from verscope.plans import releases as rp
from verscope.plans import repositories as rr
from verscope.sources.dump import ECOSYSTEMS


def _long(df: DataFrame, metric: str, value: str) -> DataFrame:
    return df.select(F.lit(metric).alias("metric"), "ecosystem", "phase",
                     F.col(value).cast("double").alias("value"))


def phase_metrics(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Every per-phase metric value with its ecosystem and phase."""
    delays = rp.release_delays(spark, dump_dir)
    repo = rr.repository_metrics(spark, dump_dir).filter(F.col("phase").isNotNull())
    parts = [
        _long(rp.phase_ages(spark, dump_dir), "age", "age"),
        _long(ep.dependents_per_age(spark, dump_dir), "dependents_per_age", "ratio"),
        _long(delays, "delay", "delay"),
        _long(delays, "releases", "nb"),
        _long(ep.dependents_by_phase(spark, dump_dir), "dependents", "dependents"),
        repo.select("metric", "ecosystem", "phase", "value"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("value").isNotNull())


def phase_tests(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Mann-Whitney U and Cliff's delta of 0.y.z against >=1.0.0 per metric and ecosystem."""
    m = phase_metrics(spark, dump_dir).withColumn("is_a", F.col("phase") == "0.y.z")
    return stats.rank_tests(m, ["metric", "ecosystem"], "is_a", "value")


def paired(rows: DataFrame) -> DataFrame:
    """Each row once for every pair of ecosystems that its `group` belongs to (a fixed fan-out)."""
    pairs = [(a, b) for i, a in enumerate(ECOSYSTEMS) for b in ECOSYSTEMS[i + 1:]]
    mine = F.filter(F.array(*(F.struct(F.lit(a).alias("group_a"), F.lit(b).alias("group_b")) for a, b in pairs)),
                    lambda pair: (pair.group_a == F.col("group")) | (pair.group_b == F.col("group")))
    return rows.select("*", F.inline(mine)).withColumn("is_a", F.col("group") == F.col("group_a"))


def survival_tests(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Log-rank tests: time to 1.0.0 between ecosystems, and time to the last release between phases."""
    one = rp.time_to_one_sample(spark, dump_dir).withColumn("group", F.col("ecosystem"))
    between = paired(one.withColumn("sample", F.lit("one")).union(one.where("date_zero IS NOT NULL").withColumn("sample", F.lit("one_from_zero"))))
    phase = lambda name: F.concat_ws(" ", "ecosystem", F.lit(name))
    inactive = rp.inactivity_sample(spark, dump_dir).select(
        F.lit("inactivity").alias("sample"), phase("0.y.z").alias("group_a"), phase(">=1.0.0").alias("group_b"),
        (F.col("phase") == "0.y.z").alias("is_a"), "duration", "observed")
    rows = inactive.unionByName(between.select(inactive.columns))
    return stats.log_rank(rows, ["sample", "group_a", "group_b"], "is_a", "duration", "observed")


def ecosystem_pair_tests(spark: SparkSession, dump_dir: str) -> DataFrame:
    """The same tests for each pair of ecosystems, on delay and the repository metrics."""
    delays = rp.release_delays(spark, dump_dir).select(
        F.lit("delay").alias("metric"), "ecosystem", F.col("delay").alias("value"))
    repo = rr.repository_metrics(spark, dump_dir).select("metric", "ecosystem", "value")
    values = delays.unionByName(repo).filter(F.col("value").isNotNull())
    expanded = paired(values.withColumn("group", F.col("ecosystem"))).select(
        "metric", F.col("group_a").alias("ecosystem_a"), F.col("group_b").alias("ecosystem_b"), "value", "is_a")
    return stats.rank_tests(expanded, ["metric", "ecosystem_a", "ecosystem_b"], "is_a", "value")


def compare_boxes(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Box-plot numbers of every per-phase metric."""
    return stats.box_summary(phase_metrics(spark, dump_dir), ["metric", "ecosystem", "phase"], "value")


def letter_values(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Median, fourths, eighths and so on of every per-phase metric, far into both tails."""
    return stats.letter_values(phase_metrics(spark, dump_dir), ["metric", "ecosystem", "phase"], "value")


def approx_compare_quantiles(spark: SparkSession, dump_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles of every per-phase metric, rank error at most n / accuracy.

    Greenwald-Khanna summaries merge across partitions, so memory per group stays
    bounded by the accuracy however large the group is.
    """
    return stats.approx_quartiles(phase_metrics(spark, dump_dir), ["metric", "ecosystem", "phase"],
                                  "value", accuracy)
