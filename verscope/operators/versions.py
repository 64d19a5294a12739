"""Convert stage for releases: parse, clean, deduplicate and rank version histories.

A version is `(major, minor, patch)` plus an optional suffix. Only versions without
a suffix are stable releases. Each package history gets two orders: `rank` by
version and `rank_date` by publication date (ties broken by `rank`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verscope.operators.cleaning import drop_spam

# A version wholly matches: optional v/V, three dot-separated runs of ASCII digits,
# then an optional non-empty suffix (prerelease tag, build tag, extra parts, spaces).
VERSION_PATTERN = r"(?s)^[vV]?([0-9]+)\.([0-9]+)\.([0-9]+)(.+)?\z"

# Releases dated before this instant are implausible and left out of the analyses.
PLAUSIBLE_SINCE = "1990-01-01 00:00:00"


def split_versions(df: DataFrame, column: str = "version") -> DataFrame:
    """Add `major, minor, patch, misc` and `compliant` parsed from a version string.

    A part that does not fit in a signed 64-bit integer makes the version
    non-compliant. `misc` is the suffix, null when there is none.
    """
    v = F.col(column)
    matched = v.rlike(VERSION_PATTERN)
    part = lambda i: F.when(matched, F.regexp_extract(v, VERSION_PATTERN, i).try_cast("bigint"))
    return (df
            .withColumn("major", part(1))
            .withColumn("minor", part(2))
            .withColumn("patch", part(3))
            .withColumn("misc", F.when(matched, F.nullif(F.regexp_extract(v, VERSION_PATTERN, 4),
                                                         F.lit(""))))
            .withColumn("compliant", matched & F.col("major").isNotNull()
                        & F.col("minor").isNotNull() & F.col("patch").isNotNull()))


def dated_not_spam(releases: DataFrame) -> DataFrame:
    """Extracted releases with a publication date, spam packages removed."""
    return drop_spam(releases.filter(F.col("date").isNotNull()))


def rank_releases(releases: DataFrame) -> DataFrame:
    """Number each package history by version (`rank`) and by date (`rank_date`).

    Both windows share one partitioning by package, so Spark shuffles once.
    """
    by_package = Window.partitionBy("ecosystem", "package")
    with_rank = releases.withColumn(
        "rank", F.row_number().over(by_package.orderBy("major", "minor", "patch")).cast("bigint"))
    return with_rank.withColumn(
        "rank_date", F.row_number().over(by_package.orderBy("date", "rank")).cast("bigint"))


def convert_releases(releases: DataFrame) -> DataFrame:
    """Stable, deduplicated and ranked releases of every package.

    Drops null dates, spam, non-compliant versions and any suffixed version. Of the
    rows that share `(package, major, minor, patch)` the latest-dated one stays,
    ties going to the greater version string. One hash partitioning by package
    serves both the deduplicating aggregate (whose keys contain it) and the two
    ranking windows, so the stage shuffles once.
    """
    stable = (split_versions(dated_not_spam(releases))
              .filter(F.col("compliant") & F.col("misc").isNull())
              .repartition("ecosystem", "package"))
    latest = (stable
              .groupBy("ecosystem", "package", "major", "minor", "patch")
              .agg(F.max(F.struct("date", "version")).alias("pick"))
              .select("ecosystem", "package", "major", "minor", "patch",
                      F.col("pick.date").alias("date"), F.col("pick.version").alias("version")))
    return rank_releases(latest).select(
        "ecosystem", "package", "version", "major", "minor", "patch", "rank", "date", "rank_date")


def plausible(releases: DataFrame) -> DataFrame:
    """Converted releases dated on or after 1990; ranks are kept as they are."""
    return releases.filter(F.col("date") >= F.lit(PLAUSIBLE_SINCE).cast("timestamp_ntz"))


def version_deltas(releases: DataFrame) -> DataFrame:
    """Part-wise difference from the previous version, and the release type it implies."""
    w = Window.partitionBy("ecosystem", "package").orderBy("rank")
    d = lambda c: F.col(c) - F.lag(c).over(w)
    return (releases
            .select("ecosystem", "package", "rank", "version",
                    d("major").alias("d_major"), d("minor").alias("d_minor"),
                    d("patch").alias("d_patch"))
            .withColumn("release_type",
                        F.when(F.col("rank") == 1, "initial")
                        .when(F.col("d_major") != 0, "major")
                        .when(F.col("d_minor") != 0, "minor")
                        .otherwise("patch")))


def prerelease_order(releases: DataFrame) -> DataFrame:
    """Dense order of a full history, prereleases included.

    A suffixed version sorts before the plain one and suffixes compare by code
    point, which is Spark's binary string order.
    """
    parsed = (split_versions(dated_not_spam(releases))
              .filter(F.col("compliant"))
              .select("ecosystem", "package", "major", "minor", "patch", "misc")
              .distinct())
    w = (Window.partitionBy("ecosystem", "package")
         .orderBy("major", "minor", "patch", F.col("misc").asc_nulls_last()))
    return parsed.withColumn("order_rank", F.dense_rank().over(w).cast("bigint"))


def phase(major: F.Column) -> F.Column:
    """Phase label of a release: '0.y.z' below 1.0.0, else '>=1.0.0'."""
    return F.when(major == 0, F.lit("0.y.z")).otherwise(F.lit(">=1.0.0"))
