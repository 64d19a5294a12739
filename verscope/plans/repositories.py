"""Analyses of repositories: coverage, popularity per phase, and unused packages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verscope.functions import stats
from verscope.plans import releases as rp
from verscope.plans import tables

# Repository metrics compared between phases and ecosystems; size is turned into MB.
REPOSITORY_METRICS = ["stars", "forks", "contributors", "dependent_projects", "issues", "size"]


def extract_repositories(spark: SparkSession, dump_dir: str) -> DataFrame:
    """GitHub repositories of packages with version records."""
    return tables.extract_repositories(spark, dump_dir)


def convert_repositories(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Complete repository rows of converted packages."""
    return tables.convert_repositories(spark, dump_dir)


def _phases(spark: SparkSession, dump_dir: str) -> DataFrame:
    return rp._last(spark, dump_dir).select("ecosystem", "package", "phase")


def repository_metrics(spark: SparkSession, dump_dir: str) -> DataFrame:
    """One row per repository and metric, with the package's last phase (null if none)."""
    repo = convert_repositories(spark, dump_dir).join(_phases(spark, dump_dir),
                                                      ["ecosystem", "package"], "left")
    value = lambda m: (F.col(m) / 1024.0) if m == "size" else F.col(m).cast("double")
    return repo.select("ecosystem", "package", "phase", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), value(m).alias("value")) for m in REPOSITORY_METRICS
    ])).alias("x")).select("ecosystem", "package", "phase", "x.metric", "x.value")


def repository_coverage(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Share of packages with a repository, per phase of the last release and overall."""
    phases = _phases(spark, dump_dir)
    repo = convert_repositories(spark, dump_dir).select("ecosystem", "package", "repository")
    m = phases.join(repo, ["ecosystem", "package"], "full").filter(F.col("phase").isNotNull())
    agg = (m.rollup("ecosystem", "phase")
           .agg(F.count(F.lit(1)).cast("bigint").alias("packages"),
                F.count("repository").cast("bigint").alias("with_repo"))
           .filter(F.col("ecosystem").isNotNull())
           .withColumn("phase", F.coalesce("phase", F.lit("all"))))
    return agg.withColumn("share", F.col("with_repo") / F.col("packages"))


def repository_profile(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Mean and median of repository metrics per ecosystem and last phase."""
    m = repository_metrics(spark, dump_dir).filter(F.col("phase").isNotNull())
    return stats.mean_median(m, ["ecosystem", "phase", "metric"], "value")


def _usage(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Whether each package is used; one with several repositories has a row for each."""
    last = rp._last(spark, dump_dir).select("ecosystem", "package", "phase", "releases")
    users = (tables.convert_dependencies(spark, dump_dir)
             .groupBy("ecosystem", F.col("target").alias("package"))
             .agg(F.count_distinct("source").alias("dependent_packages")))
    projects = convert_repositories(spark, dump_dir).select("ecosystem", "package", "dependent_projects")
    u = (last.join(users, ["ecosystem", "package"], "left")
         .join(projects, ["ecosystem", "package"], "left"))
    used = (F.coalesce("dependent_packages", F.lit(0)) + F.coalesce("dependent_projects", F.lit(0))) > 0
    return u.withColumn("used", used)


def unused_packages(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Share of packages used by other packages or by repositories, per last phase."""
    agg = (_usage(spark, dump_dir).groupBy("ecosystem", "phase")
           .agg(F.count(F.lit(1)).cast("bigint").alias("packages"),
                F.count_if("used").cast("bigint").alias("used")))
    return (agg.withColumn("used_share", F.col("used") / F.col("packages"))
            .withColumn("unused_share", 1 - F.col("used_share")))


def unused_release_medians(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Package count and median release count for used and unused packages."""
    return (_usage(spark, dump_dir).groupBy("ecosystem", "used")
            .agg(F.count(F.lit(1)).cast("bigint").alias("packages"),
                 F.percentile(F.col("releases").cast("double"), F.lit(0.5)).alias("median_releases")))
