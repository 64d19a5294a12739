"""Grouped statistics as DataFrame transformations.

No sample is collected to the driver. Every statistic that needs an order first counts
the distinct values of a group, once, and keeps them as a checkpoint. Their running totals come
from `running_totals`, which splits a group into ranges of values that are about equally full, so a
group of any size is spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verscope.session import settled

#: Ranges of values that a group is split into.
RANGES = 64

SUMMARY_COLUMNS = ["n", "mean", "std", "min", "q25", "median", "q75", "max"]


def running_totals(rows: DataFrame, by: list[str], value: str, columns: list[str]) -> DataFrame:
    """Adds `upto_x` and `all_x` for each column x: its sum up to a row's value, and in the group.

    `rows` has one row per group and value, and is computed once. Approximate quantiles of a group's
    values cut it into ranges. Sums run inside each range; what the ranges before hold comes from a
    small table of one row per range. The cuts are computed once too: they depend on the order in which
    values arrive, and sums over ranges that were cut differently would not add up.
    """
    rows = settled(rows)
    cuts = settled(rows.groupBy(*by).agg(F.percentile_approx(value, [i / RANGES for i in range(1, RANGES)], 1000).alias("cuts")))
    ranged = rows.join(cuts, by).withColumn("range", F.size(F.filter("cuts", lambda cut: cut < F.col(value)))).drop("cuts")
    group, inside = Window.partitionBy(*by), Window.partitionBy(*by, "range").orderBy(value)
    totals = ranged.groupBy(*by, "range").agg(*(F.sum(c).alias(f"upto_{c}") for c in columns))
    totals = totals.select(
        *by, "range",
        *((F.sum(f"upto_{c}").over(group.orderBy("range")) - F.col(f"upto_{c}")).alias(f"before_{c}") for c in columns),
        *(F.sum(f"upto_{c}").over(group).alias(f"all_{c}") for c in columns))
    joined = ranged.join(totals, [*by, "range"])
    upto = {f"upto_{c}": F.col(f"before_{c}") + F.sum(c).over(inside) for c in columns}
    return joined.withColumns(upto).drop("range", *(f"before_{c}" for c in columns))


def counted(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """How often (`n`) each value (`v`, a double) occurs in its group; nulls are left out."""
    v = F.col(value).cast("double").alias("v")
    return df.filter(F.col(value).isNotNull()).groupBy(*by, v).agg(F.count(F.lit(1)).alias("n"))


def quantile(p: F.Column | float) -> F.Column:
    """Aggregate over counted values with running totals: linear interpolation at p(n - 1)."""
    place = p * (F.col("all_n") - 1)
    at = lambda i: F.max(F.when((F.col("upto_n") - F.col("n") <= i) & (i < F.col("upto_n")), F.col("v")))
    share = F.max(place - F.floor(place))
    return at(F.floor(place)) * (1 - share) + at(F.ceil(place)) * share


def describe(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles (linear interpolation), max."""
    values = counted(df, by, value).withColumn("s", F.col("v") * F.col("n"))
    mean = F.col("all_s") / F.col("all_n")
    square = F.sum(F.col("n") * (F.col("v") - mean) * (F.col("v") - mean))
    return (running_totals(values, by, "v", ["n", "s"])
            .groupBy(*by)
            .agg(F.max("all_n").alias("n"), F.max(mean).alias("mean"),
                 F.when(F.max("all_n") > 1, F.sqrt(square / (F.max("all_n") - 1))).alias("std"),
                 F.min("v").alias("min"), quantile(0.25).alias("q25"), quantile(0.5).alias("median"),
                 quantile(0.75).alias("q75"), F.max("v").alias("max")))


def letter_values(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Quantiles at 2^-k and 1 - 2^-k for each depth k with 2^k <= n; depth 1, the median, always."""
    values = running_totals(counted(df, by, value), by, "v", ["n"])
    # A value answers for the depths whose places it holds: few rows come out of each.
    depths = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(F.bin("all_n")) - 1))
    first, last = F.col("upto_n") - F.col("n"), F.col("upto_n") - 1
    holds = lambda place: (F.floor(place) <= last) & (F.ceil(place) >= first)
    low = lambda k: F.pow(F.lit(2.0), -k) * (F.col("all_n") - 1)
    high = lambda k: (1 - F.pow(F.lit(2.0), -k)) * (F.col("all_n") - 1)
    rows = values.withColumn("depth", F.explode(F.filter(depths, lambda k: holds(low(k)) | holds(high(k)))))
    p = F.pow(F.lit(2.0), -F.col("depth"))
    return rows.groupBy(*by, "depth").agg(
        F.max("all_n").alias("n"), quantile(p).alias("lower"), quantile(1 - p).alias("upper"))


def mean_median(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Count, mean and exact median (average of the two middle values)."""
    return describe(df, by, value).select(*by, "n", "mean", "median")


def ecdf(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Packages per distinct value and the cumulative share up to it."""
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("packages"))
    return running_totals(counts, by, value, ["packages"]).select(
        *by, value, "packages", (F.col("upto_packages") / F.col("all_packages")).alias("cum_share"))


def kaplan_meier(df: DataFrame, by: list[str], duration: str, observed: str) -> DataFrame:
    """Right-censored survival curve: one row per group and distinct duration.

    at_risk counts durations at or beyond t; survival is the running product of
    `1 - events / at_risk`, computed as a sum of logs. A factor is 0 only at a group's
    last duration, which then has no one left.
    """
    per_time = (df.groupBy(*by, F.col(duration).alias("t"))
                .agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col(observed)).cast("bigint").alias("events")))
    at_risk = F.col("all_n") - F.col("upto_n") + F.col("n")
    factor = 1 - F.col("events") / F.col("at_risk")
    risks = (running_totals(per_time, by, "t", ["n"])
             .select(*by, "t", "events", at_risk.alias("at_risk"))
             .withColumn("log", F.when(factor > 0, F.log(factor)).otherwise(0.0)))
    survival = F.when(F.col("events") == F.col("at_risk"), 0.0).otherwise(F.exp("upto_log"))
    return running_totals(risks, by, "t", ["log"]).select(*by, "t", "at_risk", "events", survival.alias("survival"))


def survival_at(curve: DataFrame, by: list[str], times: list[float]) -> DataFrame:
    """Value of each group's survival step function at the given times (1 before start).

    Curves never rise, so the value at a time is the lowest one up to it.
    """
    lowest = [F.min(F.when(F.col("t") <= t, F.col("survival"))) for t in times]
    marks = F.array(*(F.struct(F.lit(float(t)).alias("t"), F.coalesce(low, F.lit(1.0)).alias("survival"))
                      for t, low in zip(times, lowest)))
    return curve.groupBy(*by).agg(marks.alias("marks")).select(*by, F.inline("marks"))


def error_tail(x: F.Column) -> F.Column:
    """The complementary error function of x >= 0: by its series near 0, and by its continued fraction beyond."""
    step = lambda s, n: F.struct((s.term * 2 * x * x / (2 * n + 1)).alias("term"), (s.total + s.term).alias("total"))
    series = F.aggregate(F.sequence(F.lit(1), F.lit(60)), F.struct(x.alias("term"), F.lit(0.0).alias("total")), step, lambda s: s.total)
    fraction = F.aggregate(F.sequence(F.lit(100), F.lit(1)), x, lambda f, n: x + n / 2 / f)
    density = F.exp(-x * x) / math.sqrt(math.pi)
    return F.when(x < 2, 1 - 2 * density * series).otherwise(density / fraction)


def normal_tail(z: F.Column) -> F.Column:
    """Upper tail 1 - Phi(z) of the standard normal."""
    upper = error_tail(F.abs(z) / math.sqrt(2)) / 2
    return F.when(z >= 0, upper).otherwise(1.0 - upper)


def magnitude(delta: F.Column) -> F.Column:
    """Cliff's delta magnitude label by its absolute value."""
    a = F.abs(delta)
    return (F.when(delta.isNull(), F.lit(None))
            .when(a < 0.147, "negligible").when(a < 0.33, "small")
            .when(a < 0.474, "medium").otherwise("large"))


def rank_tests(df: DataFrame, by: list[str], side: str, value: str) -> DataFrame:
    """Mann-Whitney U (tie-corrected normal approximation) and Cliff's delta.

    `side` is a boolean column: true for sample A, false for sample B. Values are
    first counted per `(group, value)`, then a running sum over the distinct values
    gives, for each value, how many B values lie below it. Never builds pairs.
    """
    hist = (df.filter(F.col(value).isNotNull() & F.col(side).isNotNull())
            .groupBy(*by, F.col(value).cast("double").alias("v"))
            .agg(F.count_if(F.col(side)).cast("double").alias("a"),
                 F.count_if(~F.col(side)).cast("double").alias("b")))
    hist = running_totals(hist, by, "v", ["b"]).withColumn("b_below", F.col("upto_b") - F.col("b"))
    agg = (hist.groupBy(*by)
           .agg(F.sum("a").alias("m"), F.sum("b").alias("nb"),
                F.sum(F.col("a") * (F.col("b_below") + F.col("b") / 2.0)).alias("u_gt"),
                F.sum(F.col("a") * F.col("b_below")).alias("gt"),
                F.sum(F.col("a") * F.col("b")).alias("ties"),
                F.sum(F.pow(F.col("a") + F.col("b"), 3) - (F.col("a") + F.col("b"))).alias("tie_sum")))
    m, n = F.col("m"), F.col("nb")
    big_n = m + n
    mn = m * n
    sigma = F.sqrt(mn / 12.0 * (big_n + 1 - F.col("tie_sum") / (big_n * (big_n - 1))))
    ok = (m > 0) & (n > 0)
    # U of A counts pairs with a > b plus half the ties.
    u_a = F.col("u_gt")
    z = F.when(ok & (sigma > 0), (F.abs(u_a - mn / 2.0) - 0.5) / sigma)
    lt = mn - F.col("gt") - F.col("ties")
    delta = F.when(ok, (F.col("gt") - lt) / mn)
    return (agg
            .withColumn("z", z)
            .withColumn("p_one", normal_tail(F.col("z")))
            .select(*by, m.cast("bigint").alias("n_a"), n.cast("bigint").alias("n_b"),
                    F.when(ok, F.least(u_a, mn - u_a)).alias("u"),
                    "z", "p_one", F.when(F.col("z").isNotNull(), F.least(F.lit(1.0), 2 * F.col("p_one"))).alias("p_two"),
                    delta.alias("delta"))
            .withColumn("magnitude", magnitude(F.col("delta"))))


def log_rank(df: DataFrame, by: list[str], side: str, duration: str, observed: str) -> DataFrame:
    """Log-rank test of whether two groups' survival curves differ; `side` is true for group A.

    At each duration, A's expected events are its share of those still at risk. Groups that lack a
    side have no row; without any spread, chi2 and p_value are null.
    """
    per_time = df.groupBy(*by, F.col(duration).alias("t")).agg(
        F.count("*").alias("n"), F.count_if(side).alias("m"), F.count_if(observed).alias("d"), F.count_if(F.col(observed) & F.col(side)).alias("d_a"))
    at_risk = lambda c: F.col(f"all_{c}") - F.col(f"upto_{c}") + F.col(c)
    risks = running_totals(per_time, by, "t", ["n", "m"]).withColumns({"risk": at_risk("n"), "risk_a": at_risk("m")})
    share, d, n = F.col("risk_a") / F.col("risk"), F.col("d"), F.col("risk")
    spread = F.when(n > 1, d * share * (1 - share) * (n - d) / (n - 1)).otherwise(0.0)
    totals = risks.groupBy(*by).agg(
        F.sum("m").alias("n_a"), F.sum(F.col("n") - F.col("m")).alias("n_b"), F.sum("d_a").alias("events_a"), F.sum(d - F.col("d_a")).alias("events_b"),
        F.sum(d * share).alias("expected_a"), F.sum(spread).alias("w")).where("n_a > 0 AND n_b > 0")
    chi2 = F.when(F.col("w") > 0, F.pow(F.col("events_a") - F.col("expected_a"), 2) / F.col("w"))
    return totals.withColumn("chi2", chi2).drop("w").withColumn("p_value", F.when(F.col("chi2").isNotNull(), error_tail(F.sqrt(F.col("chi2") / 2))))


def log_factorial(n: F.Column) -> F.Column:
    """ln n! of a whole number: from a short table, and by Stirling's series from there on."""
    known = F.array(*(F.lit(math.lgamma(i + 1)) for i in range(17)))
    x = n.cast("double")
    series = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + 1 / (12 * x) - 1 / (360 * F.pow(x, 3)) + 1 / (1260 * F.pow(x, 5))
    return F.when(n < 17, F.get(known, n.cast("int"))).otherwise(series)


def fisher_exact(df: DataFrame, by: list[str]) -> DataFrame:
    """Odds ratio and two-sided Fisher exact p of 2x2 tables with cells a, b, c, d.

    Tables with the same margins are weighed against the likeliest one. Only those within 40
    standard deviations of it count; the others' weights are nothing beside theirs.
    """
    a, b, c, d = (F.col(name).cast("double") for name in "abcd")
    r1, r2, c1, c2 = a + b, c + d, a + c, b + d
    total = r1 + r2
    mode = F.floor((r1 + 1) * (c1 + 1) / (total + 2))
    width = F.ceil(40 * F.sqrt(F.when(total > 0, r1 / total * r2 / total * c1 / total * c2).otherwise(0.0))) + 50
    margins = df.withColumns({"r1": r1.cast("bigint"), "c1": c1.cast("bigint"), "rest": (r2 - c1).cast("bigint"), "mode": mode.cast("bigint"), "width": width.cast("bigint")})
    log_weight = lambda k: -sum((log_factorial(F.col("r1") - k), log_factorial(F.col("c1") - k), log_factorial(F.col("rest") + k)), log_factorial(k))
    margins = margins.withColumn("top", log_weight(F.col("mode")))
    weight = lambda k: F.exp(log_weight(k) - F.col("top"))
    cells = F.sequence(F.greatest(F.lit(0).cast("bigint"), -F.col("rest"), F.col("mode") - F.col("width")),
                       F.least("r1", "c1", F.col("mode") + F.col("width")))
    weighed = margins.select(*by, "a", "b", "c", "d", weight(F.col("a").cast("bigint")).alias("own"), F.transform(cells, weight).alias("weights"))
    added = lambda weights: F.aggregate(weights, F.lit(0.0), lambda s, w: s + w)
    p = added(F.filter("weights", lambda w: w <= F.col("own") * (1 + 1e-7))) / added(F.col("weights"))
    ad, bc = a * d, b * c
    odds = F.when(bc != 0, ad / bc).when(ad > 0, F.lit(float("inf"))).otherwise(F.lit(float("nan")))
    return weighed.select(*by, "a", "b", "c", "d", odds.alias("odds"), F.least(F.lit(1.0), p).alias("p_value"))


def box_summary(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Box-plot numbers: quartiles, 1.5 IQR whiskers and the count of outliers."""
    values = running_totals(counted(df, by, value), by, "v", ["n"])
    quartiles = values.groupBy(*by).agg(
        F.max("all_n").alias("total"), quantile(0.25).alias("q1"), quantile(0.5).alias("median"), quantile(0.75).alias("q3"))
    boxes = quartiles.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    outside = (F.col("v") < lo_fence) | (F.col("v") > hi_fence)
    return (values.join(boxes, by)
            .groupBy(*by, F.col("total").alias("n"), "q1", "median", "q3", "iqr")
            .agg(F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("whisker_lo"),
                 F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("whisker_hi"),
                 F.sum(F.when(outside, F.col("n")).otherwise(0)).alias("outliers")))


def approx_quartiles(df: DataFrame, by: list[str], value: str, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quartiles (Greenwald-Khanna sketch, rank error 1/accuracy)."""
    v = F.col(value).cast("double")
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return (df.filter(F.col(value).isNotNull()).groupBy(*by)
            .agg(F.count(v).alias("n"), q.alias("q"))
            .select(*by, "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))
