"""Analyses of release histories: prevalence of 0.y.z, activity, reaching 1.0.0, cadence.

Every function takes a Spark session and the dump directory and returns a lazy
DataFrame. Per-package facts come from hash aggregates (map-side combined), so a
package with a huge history is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verscope.functions import stats
from verscope.operators import snapshots as snap
from verscope.operators import versions as ver
from verscope.plans import tables
from verscope.sources.dump import ECOSYSTEMS

ACTIVE_SINCE = "2019-01-01 00:00:00"
# Month marks at which the time-to-1.0.0 survival curves are read.
TIME_TO_ONE_MARKS = [0, 1, 3, 6, 12, 18, 24, 36, 48, 60]
FROM_ZERO_MARKS = [1, 3, 6, 12, 18, 24, 36, 48, 60]


def _share(num: F.Column, den: F.Column) -> F.Column:
    return F.when(den != 0, num / den)


def _bucket(n: F.Column) -> F.Column:
    return F.when(n >= 5, F.lit("5+")).otherwise(n.cast("string"))


# -- stage views ------------------------------------------------------------

def convert_releases(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Stable, deduplicated, ranked releases (no date cut)."""
    return tables.convert_releases(spark, dump_dir)


def version_deltas(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Difference from the previous version and the release type."""
    return ver.version_deltas(tables.convert_releases(spark, dump_dir))


def release_type_mix(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Share of major, minor and patch releases per ecosystem and phase; first releases are left out."""
    phase = F.when(F.col("version").rlike(r"^[vV]?0+\."), "0.y.z").otherwise(">=1.0.0").alias("phase")
    later = version_deltas(spark, dump_dir).where("release_type != 'initial'")
    share = lambda kind: (F.count_if(F.col("release_type") == kind) / F.count("*")).alias(kind)
    return later.groupBy("ecosystem", phase).agg(F.count("*").alias("releases"), *map(share, ("major", "minor", "patch")))


def prerelease_order(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Full history order with prereleases before their plain version."""
    return ver.prerelease_order(tables.extract_releases(spark, dump_dir))


def boundary_releases(spark: SparkSession, dump_dir: str) -> DataFrame:
    """First and last release per package by version and by date."""
    return snap.boundary_releases(tables.releases(spark, dump_dir))


def asof_snapshots(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Highest known version of every package at each of 30 instants."""
    return snap.asof_snapshots(tables.releases(spark, dump_dir))


def barrier(spark: SparkSession, dump_dir: str) -> DataFrame:
    """First release by date in 0.y.z and in >=1.0.0 per package."""
    return snap.barrier(tables.releases(spark, dump_dir))


# -- overview ---------------------------------------------------------------

def barrier_classes(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Packages with only >=1.0.0, only 0.y.z, or both kinds of release."""
    b = barrier(spark, dump_dir)
    agg = b.groupBy("ecosystem").agg(
        F.count_if(F.col("date_zero").isNull()).cast("bigint").alias("only_one"),
        F.count_if(F.col("date_zero").isNotNull() & F.col("date_nonzero").isNull())
        .cast("bigint").alias("only_zero"),
        F.count_if(F.col("date_zero").isNotNull() & F.col("date_nonzero").isNotNull())
        .cast("bigint").alias("both_kinds"))
    total = F.col("only_one") + F.col("only_zero") + F.col("both_kinds")
    return agg.select("ecosystem", "only_one", "only_zero", "both_kinds",
                      (F.col("only_one") / total).alias("only_one_share"),
                      (F.col("only_zero") / total).alias("only_zero_share"),
                      (F.col("both_kinds") / total).alias("both_share"))


def monthly_growth(spark: SparkSession, dump_dir: str) -> DataFrame:
    """New packages (by lowest-ranked release) and releases per calendar month."""
    return monthly_growth_of(tables.releases(spark, dump_dir))


def monthly_growth_of(rel: DataFrame) -> DataFrame:
    """Monthly growth of a releases table, every month from first to last included."""
    month = F.last_day("date").alias("month")
    releases = rel.groupBy("ecosystem", month).agg(F.count(F.lit(1)).alias("releases"))
    created = (snap.first_release(rel).groupBy("ecosystem", month)
               .agg(F.count(F.lit(1)).alias("new_packages")))
    return (snap.monthly(releases, ["ecosystem"])
            .join(created, ["ecosystem", "month"], "left")
            .select("ecosystem", "month",
                    F.coalesce("new_packages", F.lit(0)).cast("bigint").alias("new_packages"),
                    F.coalesce("releases", F.lit(0)).cast("bigint").alias("releases")))


def release_count_buckets(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Packages per release-count bucket, per ecosystem and pooled as 'all'."""
    per_pkg = (tables.releases(spark, dump_dir).groupBy("ecosystem", "package")
               .agg(F.count(F.lit(1)).alias("n")).withColumn("bucket", _bucket(F.col("n"))))
    counts = (per_pkg.rollup("bucket", "ecosystem").agg(F.count(F.lit(1)).alias("packages"))
              .filter(F.col("bucket").isNotNull())
              .withColumn("ecosystem", F.coalesce("ecosystem", F.lit("all"))))
    w = Window.partitionBy("ecosystem")
    return counts.select("ecosystem", "bucket", F.col("packages").cast("bigint").alias("packages"),
                         (F.col("packages") / F.sum("packages").over(w)).alias("share"))


def phase_mix(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Single- and multi-release packages: phase combinations and release shares."""
    per_pkg = (tables.releases(spark, dump_dir).groupBy("ecosystem", "package")
               .agg(F.count_if(F.col("major") == 0).alias("pre"),
                    F.count_if(F.col("major") > 0).alias("post")))
    per_pkg = per_pkg.withColumn("n", F.col("pre") + F.col("post")).withColumn(
        "size_class", F.when(F.col("n") == 1, "1").otherwise("2+"))
    agg = per_pkg.groupBy("ecosystem", "size_class").agg(
        F.count(F.lit(1)).alias("packages"),
        F.count_if(F.col("post") == 0).alias("oz"), F.count_if(F.col("pre") == 0).alias("oo"),
        F.count_if((F.col("pre") > 0) & (F.col("post") > 0)).alias("bk"),
        F.sum("pre").alias("spre"), F.sum("post").alias("spost"), F.sum("n").alias("sn"))
    return agg.select("ecosystem", "size_class",
                      (F.col("oz") / F.col("packages")).alias("only_zero_share"),
                      (F.col("oo") / F.col("packages")).alias("only_one_share"),
                      (F.col("bk") / F.col("packages")).alias("both_share"),
                      (F.col("spre") / F.col("sn")).alias("zero_release_share"),
                      (F.col("spost") / F.col("sn")).alias("one_release_share"))


# -- prevalence of 0.y.z ----------------------------------------------------

def zero_prevalence(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Share of packages whose highest known version is 0.y.z at each instant."""
    snaps = asof_snapshots(spark, dump_dir)
    counts = snaps.groupBy("ecosystem", "instant").agg(
        F.count(F.lit(1)).alias("packages"), F.count_if(F.col("major") == 0).alias("zero"))
    grid = snap.ecosystem_instants(spark, ECOSYSTEMS)
    return (grid.join(counts, ["ecosystem", "instant"], "left")
            .select("ecosystem", "instant",
                    F.coalesce("packages", F.lit(0)).cast("bigint").alias("packages"),
                    F.coalesce("zero", F.lit(0)).cast("bigint").alias("zero"))
            .withColumn("share", _share(F.col("zero"), F.col("packages"))))


def zero_prevalence_summary(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Last value, mean, deviation and median of the 0.y.z share series."""
    series = zero_prevalence(spark, dump_dir)
    last = F.max_by("share", "instant")
    return series.groupBy("ecosystem").agg(
        last.alias("last_share"), F.avg("share").alias("mean_share"),
        F.stddev_samp("share").alias("std_share"),
        F.percentile("share", F.lit(0.5)).alias("median_share"))


def _creations(spark: SparkSession, dump_dir: str) -> DataFrame:
    return snap.first_release(tables.releases(spark, dump_dir))


def created_zero_monthly(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Monthly share of new packages whose first version is below 1.0.0."""
    c = _creations(spark, dump_dir)
    agg = c.groupBy("ecosystem", F.last_day("date").alias("month")).agg(
        F.count(F.lit(1)).alias("created"), F.count_if(F.col("major") == 0).alias("zero"))
    return (snap.monthly(agg, ["ecosystem"])
            .select("ecosystem", "month",
                    F.coalesce("created", F.lit(0)).cast("bigint").alias("created"),
                    F.coalesce("zero", F.lit(0)).cast("bigint").alias("zero"))
            .withColumn("share", _share(F.col("zero"), F.col("created"))))


def created_zero_since(spark: SparkSession, dump_dir: str, since: str = ACTIVE_SINCE) -> DataFrame:
    """Share of packages created since a date whose first version is below 1.0.0."""
    c = _creations(spark, dump_dir)
    recent = F.col("date") >= snap.ts(since)
    return (c.groupBy("ecosystem")
            .agg(F.count_if(recent).cast("bigint").alias("created"),
                 F.count_if(recent & (F.col("major") == 0)).cast("bigint").alias("zero"))
            .withColumn("share", _share(F.col("zero"), F.col("created"))))


def _is(major, minor, patch):
    return (F.col("major") == major) & (F.col("minor") == minor) & (F.col("patch") == patch)


def initial_version_monthly(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Monthly shares of new packages starting at exactly 1.0.0 and 0.1.0."""
    c = _creations(spark, dump_dir)
    agg = c.groupBy("ecosystem", F.last_day("date").alias("month")).agg(
        F.count(F.lit(1)).alias("created"), F.count_if(_is(1, 0, 0)).alias("one"),
        F.count_if(_is(0, 1, 0)).alias("zero_one"))
    full = snap.monthly(agg, ["ecosystem"])
    created = F.coalesce("created", F.lit(0)).cast("bigint")
    return full.select("ecosystem", "month", created.alias("created"),
                       _share(F.col("one"), F.col("created")).alias("one_share"),
                       _share(F.col("zero_one"), F.col("created")).alias("zero_one_share"))


def initial_version_mix(spark: SparkSession, dump_dir: str, year: int = 2019) -> DataFrame:
    """Which first versions the packages created in a year start with."""
    c = _creations(spark, dump_dir).filter(F.year("date") == year)
    zero = F.col("major") == 0
    agg = c.groupBy("ecosystem").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_is(1, 0, 0)).alias("a"), F.count_if(_is(0, 1, 0)).alias("b"),
        F.count_if(_is(0, 0, 1)).alias("c"), F.count_if(_is(0, 0, 0)).alias("d"),
        F.count_if(zero & ~_is(0, 1, 0) & ~_is(0, 0, 1) & ~_is(0, 0, 0)).alias("e"),
        F.count_if((F.col("major") > 0) & ~_is(1, 0, 0)).alias("f"))
    t = F.col("total")
    return agg.select("ecosystem", t.cast("bigint").alias("total"),
                      (F.col("a") / t).alias("s_1_0_0"), (F.col("b") / t).alias("s_0_1_0"),
                      (F.col("c") / t).alias("s_0_0_1"), (F.col("d") / t).alias("s_0_0_0"),
                      (F.col("e") / t).alias("other_zero"), (F.col("f") / t).alias("other_one"))


def initial_version_top(spark: SparkSession, dump_dir: str, ecosystem: str = "NPM",
                        year: int = 2013) -> DataFrame:
    """First-version classes of one ecosystem's packages created in a year."""
    c = (_creations(spark, dump_dir).filter((F.col("ecosystem") == ecosystem)
                                            & (F.year("date") == year)))
    cls = (F.when(_is(1, 0, 0), "1.0.0").when(_is(0, 1, 0), "0.1.0")
           .when(_is(0, 0, 1), "0.0.1").when(_is(0, 0, 0), "0.0.0").otherwise("other"))
    counts = c.groupBy(cls.alias("class")).agg(F.count(F.lit(1)).alias("packages"))
    return counts.select("class", F.col("packages").cast("bigint").alias("packages"),
                         (F.col("packages") / F.sum("packages").over(Window.partitionBy()))
                         .alias("share"))


# -- activity ---------------------------------------------------------------

def _last(spark: SparkSession, dump_dir: str, since: str = ACTIVE_SINCE) -> DataFrame:
    last = snap.last_release(tables.releases(spark, dump_dir))
    return (last.withColumn("phase", ver.phase(F.col("major")))
            .withColumn("active", F.col("date") >= snap.ts(since)))


def _activity_counts(df: DataFrame, by: list[str]) -> DataFrame:
    return (df.groupBy(*by)
            .agg(F.count_if(~F.col("active")).cast("bigint").alias("inactive"),
                 F.count_if(F.col("active")).cast("bigint").alias("active"))
            .withColumn("share", F.col("active") / (F.col("active") + F.col("inactive"))))


def activity_by_phase(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Share of packages active in 2019 per phase of their last release."""
    return _activity_counts(_last(spark, dump_dir), ["ecosystem", "phase"])


def activity_overall(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Share of packages active in 2019 per ecosystem."""
    return _activity_counts(_last(spark, dump_dir), ["ecosystem"])


def phase_by_activity(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Share of 0.y.z packages among active and among inactive packages."""
    return (_last(spark, dump_dir).groupBy("ecosystem", "active")
            .agg(F.count_if(F.col("major") > 0).cast("bigint").alias("one"),
                 F.count_if(F.col("major") == 0).cast("bigint").alias("zero"))
            .withColumn("share", F.col("zero") / (F.col("zero") + F.col("one"))))


def activity_phase_test(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Fisher exact test of activity against the phase of the last release."""
    last = _last(spark, dump_dir)
    cells = last.groupBy("ecosystem").agg(
        F.count_if(~F.col("active") & (F.col("major") > 0)).cast("bigint").alias("a"),
        F.count_if(~F.col("active") & (F.col("major") == 0)).cast("bigint").alias("b"),
        F.count_if(F.col("active") & (F.col("major") > 0)).cast("bigint").alias("c"),
        F.count_if(F.col("active") & (F.col("major") == 0)).cast("bigint").alias("d"))
    return stats.fisher_exact(cells, ["ecosystem"])


def activity_evolution(spark: SparkSession, dump_dir: str, days: int = 365) -> DataFrame:
    """Package, phase and activity counts at each instant, with their ratios."""
    snaps = asof_snapshots(spark, dump_dir)
    act = F.col("date") >= F.col("instant") - F.expr(f"INTERVAL {days} DAYS")
    pre = F.col("major") == 0
    counts = snaps.groupBy("ecosystem", "instant").agg(
        F.count(F.lit(1)).alias("packages"), F.count_if(pre).alias("pre"),
        F.count_if(~pre).alias("post"), F.count_if(act).alias("active"),
        F.count_if(act & pre).alias("a_pre"), F.count_if(act & ~pre).alias("a_post"))
    grid = snap.ecosystem_instants(spark, ECOSYSTEMS)
    cols = ["packages", "pre", "post", "active", "a_pre", "a_post"]
    out = grid.join(counts, ["ecosystem", "instant"], "left").select(
        "ecosystem", "instant", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])
    return (out.withColumn("active_ratio", _share(F.col("active"), F.col("packages")))
            .withColumn("pre_ratio", _share(F.col("pre"), F.col("packages")))
            .withColumn("active_pre_ratio", _share(F.col("a_pre"), F.col("active"))))


def inactivity_sample(spark: SparkSession, dump_dir: str, cutoff: str = ACTIVE_SINCE,
                      censor: str = snap.CENSOR_DATE) -> DataFrame:
    """Each package's time from first to last release, with the phase of its last one.

    A history counts as finished (observed) when its first release predates the
    cut-off (the default definition, kept as a parameter); others are censored
    at the dump date.
    """
    rel = tables.releases(spark, dump_dir)
    per = (rel.groupBy("ecosystem", "package")
           .agg(F.min_by("date", "rank").alias("first"),
                F.max_by(F.struct("date", "major"), "rank").alias("l")))
    observed = F.col("first") < snap.ts(cutoff)
    end = F.when(observed, F.col("l.date")).otherwise(snap.ts(censor))
    return per.select("ecosystem", ver.phase(F.col("l.major")).alias("phase"),
                      snap.months_between_micros(end, F.col("first")).alias("duration"),
                      observed.alias("observed"))


def inactivity_survival(spark: SparkSession, dump_dir: str, cutoff: str = ACTIVE_SINCE,
                        censor: str = snap.CENSOR_DATE) -> DataFrame:
    """Kaplan-Meier curve of time from first to last release, per last phase."""
    return stats.kaplan_meier(inactivity_sample(spark, dump_dir, cutoff, censor), ["ecosystem", "phase"], "duration", "observed")


def zero_release_monthly(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Monthly share of releases in each phase, with the monthly total."""
    rel = tables.releases(spark, dump_dir)
    agg = rel.groupBy("ecosystem", F.last_day("date").alias("month")).agg(
        F.count(F.lit(1)).alias("releases"), F.count_if(F.col("major") == 0).alias("zero"))
    full = snap.monthly(agg, ["ecosystem"])
    n = F.coalesce("releases", F.lit(0)).cast("bigint")
    return full.select("ecosystem", "month", n.alias("releases"),
                       _share(F.col("zero"), F.col("releases")).alias("zero_share"),
                       _share(F.col("releases") - F.col("zero"), F.col("releases")).alias("one_share"))


def release_recency(spark: SparkSession, dump_dir: str, censor: str = snap.CENSOR_DATE) -> DataFrame:
    """Distribution of days from each package's last release to the dump date."""
    last = snap.last_release(tables.releases(spark, dump_dir))
    since = last.select("ecosystem", snap.days_between_micros(snap.ts(censor), F.col("date"))
                        .alias("since_days"))
    return stats.describe(since, ["ecosystem"], "since_days")


# -- phase metrics ----------------------------------------------------------

def phase_ages(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Months from first to last release (by rank) within each phase, kept if > 0."""
    rel = tables.releases(spark, dump_dir).withColumn("phase", ver.phase(F.col("major")))
    per = rel.groupBy("ecosystem", "package", "phase").agg(
        F.min_by("date", "rank").alias("first"), F.max_by("date", "rank").alias("last"))
    return (per.select("ecosystem", "package", "phase",
                       snap.months_between_micros(F.col("last"), F.col("first")).alias("age"))
            .filter(F.col("age") > 0))


def phase_age_summary(spark: SparkSession, dump_dir: str) -> DataFrame:
    """How long packages stay in each phase, summarised."""
    return stats.describe(phase_ages(spark, dump_dir), ["ecosystem", "phase"], "age")


def release_delays(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Per package and phase with more than one release: nb and days per release."""
    rel = tables.releases(spark, dump_dir).withColumn("phase", ver.phase(F.col("major")))
    per = rel.groupBy("ecosystem", "package", "phase").agg(
        F.count(F.lit(1)).alias("nb"), F.min("date").alias("first"), F.max("date").alias("last"))
    return (per.filter(F.col("nb") > 1)
            .select("ecosystem", "package", "phase", F.col("nb").cast("bigint").alias("nb"),
                    (snap.days_between_micros(F.col("last"), F.col("first")) / F.col("nb"))
                    .alias("delay")))


def release_delay_summary(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Average days between releases per package and phase, summarised."""
    return stats.describe(release_delays(spark, dump_dir), ["ecosystem", "phase"], "delay")


def releases_per_phase_summary(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Releases per package and phase (phases with 2+ releases), pooled per ecosystem."""
    return stats.describe(release_delays(spark, dump_dir), ["ecosystem"], "nb")


def frequency_ratio(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Release delay before 1.0.0 divided by delay after it, per package."""
    d = release_delays(spark, dump_dir)
    per = (d.groupBy("ecosystem", "package")
           .agg(F.max(F.when(F.col("phase") == "0.y.z", F.col("delay"))).alias("pre"),
                F.max(F.when(F.col("phase") == ">=1.0.0", F.col("delay"))).alias("post"))
           .filter((F.col("pre") > 0) & (F.col("post") > 0))
           .withColumn("ratio", F.col("pre") / F.col("post")))
    shares = per.groupBy("ecosystem").agg(
        (F.count_if(F.col("ratio") >= 1) / F.count(F.lit(1))).alias("share_ge1"),
        (F.count_if(F.col("ratio") < 1) / F.count(F.lit(1))).alias("share_lt1"))
    return stats.describe(per, ["ecosystem"], "ratio").join(shares, ["ecosystem"])


# -- reaching 1.0.0 ---------------------------------------------------------

def time_to_one_sample(spark: SparkSession, dump_dir: str, censor: str = snap.CENSOR_DATE) -> DataFrame:
    """Each package's months from its first 0.y.z release to its first later one; 0 if it had none in 0.y.z."""
    b = barrier(spark, dump_dir)
    observed = F.col("date_nonzero").isNotNull()
    end = F.coalesce(F.col("date_nonzero"), snap.ts(censor))
    duration = F.when(F.col("date_zero").isNull(), F.lit(0.0)).otherwise(
        snap.months_between_micros(end, F.col("date_zero")))
    return b.select("ecosystem", "date_zero", duration.alias("duration"), observed.alias("observed"))


def time_to_one(spark: SparkSession, dump_dir: str, censor: str = snap.CENSOR_DATE) -> DataFrame:
    """Survival until the first >=1.0.0 release, read at fixed month marks."""
    sample = time_to_one_sample(spark, dump_dir, censor)
    curve = stats.kaplan_meier(sample, ["ecosystem"], "duration", "observed")
    return stats.survival_at(curve, ["ecosystem"], TIME_TO_ONE_MARKS)


def time_to_one_from_zero(spark: SparkSession, dump_dir: str,
                          censor: str = snap.CENSOR_DATE) -> DataFrame:
    """Survival until 1.0.0 for packages with a 0.y.z release: censored and crossers only."""
    sample = time_to_one_sample(spark, dump_dir, censor).filter(F.col("date_zero").isNotNull())
    cohorts = (sample.withColumn("curve", F.lit("censored"))
               .unionByName(sample.filter(F.col("observed")).withColumn("curve", F.lit("uncensored"))))
    curve = stats.kaplan_meier(cohorts, ["ecosystem", "curve"], "duration", "observed")
    return stats.survival_at(curve, ["ecosystem", "curve"], FROM_ZERO_MARKS)


def _crossings(spark: SparkSession, dump_dir: str) -> DataFrame:
    b = barrier(spark, dump_dir).filter(F.col("date_zero").isNotNull()
                                        & F.col("date_nonzero").isNotNull())
    months = snap.months_between_micros(F.col("date_nonzero"), F.col("date_zero"))
    updates = (F.col("rank_nonzero") - F.col("rank_zero")).cast("double")
    return b.select("ecosystem", F.explode(F.array(
        F.struct(F.lit("months").alias("measure"), months.alias("value")),
        F.struct(F.lit("updates").alias("measure"), updates.alias("value")))).alias("x")
    ).select("ecosystem", "x.measure", "x.value")


def crossing_ecdf(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Cumulative distribution of months and of updates needed to reach 1.0.0."""
    e = stats.ecdf(_crossings(spark, dump_dir), ["ecosystem", "measure"], "value")
    return e.select("ecosystem", "measure", "value",
                    F.col("packages").cast("bigint").alias("packages"), "cum_share")


def crossing_summary(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Summary statistics of months and updates needed to reach 1.0.0."""
    return stats.describe(_crossings(spark, dump_dir), ["ecosystem", "measure"], "value")
