"""Per-package boundary releases, as-of snapshots and calendar-month series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Study range of the as-of series and the number of evenly spaced instants in it.
STUDY_START = "2013-01-01 00:00:00"
STUDY_END = "2020-01-01 00:00:00"
SNAPSHOTS = 30
# The dump date: durations of unfinished histories are censored here.
CENSOR_DATE = "2020-01-12 00:00:00"
# A month is exactly 30 days when durations are expressed in months.
MONTH_MICROS = 30 * 86_400_000_000
DAY_MICROS = 86_400_000_000


def ts(text: str) -> F.Column:
    """A timestamp_ntz literal."""
    return F.lit(text).cast("timestamp_ntz")


def micros(c: F.Column) -> F.Column:
    """Microseconds from 1970-01-01 to a timestamp_ntz, whatever the session's time zone."""
    seconds = F.unix_date(c.cast("date")).cast("bigint") * 86_400 + F.hour(c) * 3_600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint")


def instant(micros: F.Column) -> F.Column:
    """The timestamp_ntz so many microseconds after 1970-01-01."""
    seconds = (micros.cast("decimal(24,0)") / 1_000_000).cast("decimal(18,6)")
    return ts("1970-01-01 00:00:00") + F.make_dt_interval(secs=seconds)


def months_between_micros(later: F.Column, earlier: F.Column) -> F.Column:
    """(later - earlier) in 30-day months, from integer microseconds."""
    return (micros(later) - micros(earlier)) / F.lit(float(MONTH_MICROS))


def days_between_micros(later: F.Column, earlier: F.Column) -> F.Column:
    """(later - earlier) in days as a double, from integer microseconds."""
    return (micros(later) - micros(earlier)) / F.lit(float(DAY_MICROS))


def boundary_releases(rel: DataFrame) -> DataFrame:
    """First and last release per package, by version order and by date order."""
    vd = F.struct("version", "date")
    return (rel.groupBy("ecosystem", "package")
            .agg(F.min_by(vd, "rank").alias("f"), F.max_by(vd, "rank").alias("l"),
                 F.min_by(vd, "rank_date").alias("fd"), F.max_by(vd, "rank_date").alias("ld"))
            .select("ecosystem", "package",
                    F.col("f.version").alias("first_version"), F.col("f.date").alias("first_date"),
                    F.col("l.version").alias("last_version"), F.col("l.date").alias("last_date"),
                    F.col("fd.version").alias("first_by_date_version"),
                    F.col("fd.date").alias("first_by_date_date"),
                    F.col("ld.version").alias("last_by_date_version"),
                    F.col("ld.date").alias("last_by_date_date")))


def last_release(rel: DataFrame) -> DataFrame:
    """Each package's highest-ranked release: `rank, version, major, date`."""
    return (rel.groupBy("ecosystem", "package")
            .agg(F.max_by(F.struct("rank", "version", "major", "date"), "rank").alias("l"),
                 F.count(F.lit(1)).alias("releases"))
            .select("ecosystem", "package", F.col("l.rank").alias("rank"),
                    F.col("l.version").alias("version"), F.col("l.major").alias("major"),
                    F.col("l.date").alias("date"), "releases"))


def first_release(rel: DataFrame) -> DataFrame:
    """Each package's lowest-ranked release (its creation): version parts and date."""
    return (rel.groupBy("ecosystem", "package")
            .agg(F.min_by(F.struct("major", "minor", "patch", "date"), "rank").alias("f"))
            .select("ecosystem", "package", F.col("f.major").alias("major"),
                    F.col("f.minor").alias("minor"), F.col("f.patch").alias("patch"),
                    F.col("f.date").alias("date")))


def barrier(rel: DataFrame) -> DataFrame:
    """Rank and date of each package's first release by date in each phase."""
    zero = F.min(F.when(F.col("major") == 0, F.struct("rank_date", "rank", "date")))
    nonzero = F.min(F.when(F.col("major") > 0, F.struct("rank_date", "rank", "date")))
    return (rel.groupBy("ecosystem", "package")
            .agg(zero.alias("z"), nonzero.alias("nz"))
            .select("ecosystem", "package", F.col("z.rank").alias("rank_zero"),
                    F.col("z.date").alias("date_zero"), F.col("nz.rank").alias("rank_nonzero"),
                    F.col("nz.date").alias("date_nonzero")))


def instant_micros(k: F.Column, start: str = STUDY_START, end: str = STUDY_END,
                   periods: int = SNAPSHOTS) -> F.Column:
    """Microseconds of instant k: start + floor(k * span / (periods - 1))."""
    s = micros(ts(start))
    span = micros(ts(end)) - s
    return s + F.floor(k.cast("decimal(38,0)") * span / (periods - 1)).cast("bigint")


def asof_snapshots(rel: DataFrame, start: str = STUDY_START, end: str = STUDY_END,
                   periods: int = SNAPSHOTS) -> DataFrame:
    """Each package's highest-ranked release dated at or before each instant.

    In date order, only releases that raise the package's running maximum rank
    can be the answer; each is valid from its date until the next such release.
    Instead of joining instants to releases, every valid release expands into the
    instants its validity interval covers (an arithmetic range, then an exact
    check), so the as-of join needs no shuffle beyond the per-package window.
    """
    w = Window.partitionBy("ecosystem", "package").orderBy("rank_date")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    records = (rel.withColumn("best", F.max("rank").over(upto))
               .filter(F.col("rank") == F.col("best")))
    records = records.withColumn("next_date", F.lead("date").over(w))
    s = micros(ts(start))
    span = micros(ts(end)) - s
    t0 = micros(F.col("date"))
    t1 = F.coalesce(micros(F.col("next_date")), micros(ts(end)) + 1)
    k_lo = F.greatest(F.lit(0).cast("bigint"),
                      F.floor((t0 - s).cast("double") * (periods - 1) / span).cast("bigint"))
    k_hi = F.least(F.lit(periods - 1).cast("bigint"),
                   F.ceil((t1 - s).cast("double") * (periods - 1) / span).cast("bigint"))
    expanded = (records.filter(k_lo <= k_hi)
                .withColumn("k", F.explode(F.sequence(k_lo, k_hi)))
                .withColumn("im", instant_micros(F.col("k"), start, end, periods))
                .filter((F.col("im") >= t0) & (F.col("im") < t1)))
    return expanded.select(
        "ecosystem",
        instant(F.col("im")).alias("instant"),
        "package", "rank", "version", "major", "date")


def instants(spark, start: str = STUDY_START, end: str = STUDY_END,
             periods: int = SNAPSHOTS) -> DataFrame:
    """The evenly spaced instants of the study range as a small DataFrame."""
    return (spark.range(periods)
            .select(instant(instant_micros(F.col("id"), start, end, periods)).alias("instant")))


def ecosystem_instants(spark, ecosystems: list[str], start: str = STUDY_START,
                       end: str = STUDY_END, periods: int = SNAPSHOTS) -> DataFrame:
    """Every (ecosystem, instant) pair of the study grid."""
    names = F.array(*[F.lit(e) for e in ecosystems])
    return instants(spark, start, end, periods).select(F.explode(names).alias("ecosystem"), "instant")


def month_calendar(df: DataFrame, by: list[str], month: str = "month") -> DataFrame:
    """Every month-end label from each group's first to last month in `df`."""
    bounds = df.groupBy(*by).agg(F.min(month).alias("lo"), F.max(month).alias("hi"))
    starts = F.sequence(F.trunc("lo", "MM"), F.trunc("hi", "MM"), F.expr("interval 1 month"))
    return (bounds.select(*by, F.explode(starts).alias("start"))
            .select(*by, F.last_day("start").alias(month)))


def monthly(df: DataFrame, by: list[str], calendar_from: DataFrame | None = None) -> DataFrame:
    """Left-join the aggregated rows in `df` (keyed by `by + ['month']`) to a full
    calendar of months, so months without rows appear with nulls."""
    cal = month_calendar(calendar_from if calendar_from is not None else df, by)
    return cal.join(df, by + ["month"], "left")
