"""Analyses of dependency edges: constraint permissiveness and who depends on whom.

Picking "the latest edge" of a source or a pair is a grouped `max` over a struct of
the ordering keys, a hash aggregate with map-side combine, so a source or target
that holds a large share of all edges never lands whole in one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verscope.functions import stats
from verscope.operators import snapshots as snap
from verscope.operators import versions as ver
from verscope.operators.constraints import admits, admits_earlier, version_bound
from verscope.plans import releases as rp
from verscope.plans import tables
from verscope.sources.dump import ECOSYSTEMS

STUDY_FROM = "2013-01-01"
STUDY_TO = "2020-01-01"


def _edge_phase(i_dev: F.Column) -> F.Column:
    return F.when(i_dev, F.lit("0.y.z")).otherwise(F.lit(">=1.0.0"))


def _ecosystems(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(e,) for e in ECOSYSTEMS], "ecosystem string")


# -- stage views ------------------------------------------------------------

def convert_dependencies(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Edges between converted releases and packages with constraint intervals and flags."""
    return tables.convert_dependencies(spark, dump_dir)


def constraint_intervals(spark: SparkSession, dump_dir: str) -> DataFrame:
    """The constraint dimension of converted edges."""
    return tables.constraints(spark, dump_dir).drop("bounds")


def _dialect(spark: SparkSession, dump_dir: str, ecosystem: str) -> DataFrame:
    dimension = constraint_intervals(spark, dump_dir)
    return dimension.where(F.col("ecosystem") == ecosystem).drop("ecosystem")


def cargo_constraints(spark: SparkSession, dump_dir: str) -> DataFrame:
    return _dialect(spark, dump_dir, "Cargo")


def rubygems_constraints(spark: SparkSession, dump_dir: str) -> DataFrame:
    return _dialect(spark, dump_dir, "Rubygems")


def packagist_constraints(spark: SparkSession, dump_dir: str) -> DataFrame:
    return _dialect(spark, dump_dir, "Packagist")


def npm_constraints(spark: SparkSession, dump_dir: str) -> DataFrame:
    return _dialect(spark, dump_dir, "NPM")


# -- latest-edge picks ------------------------------------------------------

def latest_per_source(dep: DataFrame) -> DataFrame:
    """One edge per source: highest rank, then target, then constraint."""
    pick = F.max(F.struct("rank", "target", "constraint", "i_empty", "i_dev"))
    return (dep.groupBy("ecosystem", "source").agg(pick.alias("e"))
            .select("ecosystem", "source", "e.*"))


def latest_per_pair(dep: DataFrame) -> DataFrame:
    """One edge per (source, target): highest rank, then constraint."""
    pick = F.max(F.struct("rank", "constraint", "i_major", "i_minor", "i_patch", "i_dev"))
    return (dep.groupBy("ecosystem", "source", "target").agg(pick.alias("e"))
            .select("ecosystem", "source", "target", "e.*"))


def empty_constraint_rate(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Share of each source's latest edge whose constraint allows nothing."""
    latest = latest_per_source(convert_dependencies(spark, dump_dir))
    agg = (latest.rollup("ecosystem")
           .agg(F.count(F.lit(1)).alias("edges"), F.count_if("i_empty").alias("empty"))
           .withColumn("ecosystem", F.coalesce("ecosystem", F.lit("total"))))
    return agg.select("ecosystem", F.col("edges").cast("bigint"), F.col("empty").cast("bigint"),
                      (F.col("empty") / F.col("edges")).alias("share"))


def permissiveness_snapshot(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Exclusive major, else minor, else patch shares of latest pair edges per phase."""
    e = latest_per_pair(convert_dependencies(spark, dump_dir))
    agg = e.groupBy("ecosystem", _edge_phase(F.col("i_dev")).alias("phase")).agg(
        F.count(F.lit(1)).alias("edges"), F.count_if("i_major").alias("ma"),
        F.count_if(F.col("i_minor") & ~F.col("i_major")).alias("mi"),
        F.count_if(F.col("i_patch") & ~F.col("i_minor") & ~F.col("i_major")).alias("pa"))
    n = F.col("edges")
    return agg.select("ecosystem", "phase", n.cast("bigint").alias("edges"),
                      (F.col("ma") / n).alias("major"), (F.col("mi") / n).alias("minor"),
                      (F.col("pa") / n).alias("patch"))


def dependents_by_phase(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Dependents per target from each source's latest edge, split by edge phase."""
    latest = latest_per_source(convert_dependencies(spark, dump_dir))
    return (latest.groupBy("ecosystem", "target", _edge_phase(F.col("i_dev")).alias("phase"))
            .agg(F.count(F.lit(1)).alias("dependents")))


def dependents_by_phase_summary(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Summary of dependents per target and edge phase."""
    return stats.describe(dependents_by_phase(spark, dump_dir), ["ecosystem", "phase"], "dependents")


def last_release_edges(spark: SparkSession, dump_dir: str) -> DataFrame:
    """All edges of each source's highest-ranked release, with the source phase."""
    last = snap.last_release(tables.releases(spark, dump_dir)).select(
        "ecosystem", F.col("package").alias("source"), "rank",
        (F.col("major") == 0).alias("source_pre"))
    return convert_dependencies(spark, dump_dir).join(last, ["ecosystem", "source", "rank"])


def phase_edge_matrix(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Last-release edges as shares by source phase and constraint phase."""
    e = last_release_edges(spark, dump_dir)
    agg = e.groupBy("ecosystem", ver.phase(F.when(F.col("source_pre"), 0).otherwise(1))
                    .alias("source_phase"),
                    _edge_phase(F.col("i_dev")).alias("edge_phase")).agg(
        F.count(F.lit(1)).alias("edges"))
    return agg.select("ecosystem", "source_phase", "edge_phase",
                      F.col("edges").cast("bigint").alias("edges"),
                      (F.col("edges") / F.sum("edges").over(Window.partitionBy("ecosystem")))
                      .alias("share"))


def phase_package_matrix(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Sources and targets of last-release edges in four phase cells per ecosystem."""
    e = last_release_edges(spark, dump_dir)
    sources = (e.groupBy("ecosystem", "source")
               .agg(F.first("source_pre").alias("sp"), F.bool_or("i_dev").alias("tp")))
    targets = (e.groupBy("ecosystem", "target")
               .agg(F.bool_and("source_pre").alias("sp"),
                    F.min_by("i_dev", F.struct("source", "constraint")).alias("tp")))
    s_cells = sources.groupBy("ecosystem", "sp", "tp").agg(F.count(F.lit(1)).alias("sources"))
    t_cells = targets.groupBy("ecosystem", "sp", "tp").agg(F.count(F.lit(1)).alias("targets"))
    cells = F.explode(F.array(*[F.struct(F.lit(a).alias("sp"), F.lit(b).alias("tp"))
                                for a in (True, False) for b in (True, False)]))
    grid = _ecosystems(spark).select("ecosystem", cells.alias("c")).select("ecosystem", "c.*")
    out = (grid.join(s_cells, ["ecosystem", "sp", "tp"], "left")
           .join(t_cells, ["ecosystem", "sp", "tp"], "left")
           .select("ecosystem", "sp", "tp",
                   F.coalesce("sources", F.lit(0)).cast("bigint").alias("sources"),
                   F.coalesce("targets", F.lit(0)).cast("bigint").alias("targets")))
    w = Window.partitionBy("ecosystem")
    label = lambda c: F.when(c, F.lit("0.y.z")).otherwise(F.lit(">=1.0.0"))
    return out.select("ecosystem", label(F.col("sp")).alias("source_phase"),
                      label(F.col("tp")).alias("target_phase"), "sources",
                      rp._share(F.col("sources"), F.sum("sources").over(w)).alias("p_sources"),
                      "targets",
                      rp._share(F.col("targets"), F.sum("targets").over(w)).alias("p_targets"))


# -- required packages ------------------------------------------------------

def _highest_rank_bucket(spark: SparkSession, dump_dir: str) -> DataFrame:
    return (tables.releases(spark, dump_dir).groupBy("ecosystem", "package")
            .agg(F.max("rank").alias("top"))
            .select("ecosystem", "package", rp._bucket(F.col("top")).alias("bucket")))


def _targets(spark: SparkSession, dump_dir: str) -> DataFrame:
    return (convert_dependencies(spark, dump_dir)
            .select("ecosystem", F.col("target").alias("package")).distinct())


def required_share_by_bucket(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Per bucket of highest rank, the share of packages that some edge requires."""
    b = _highest_rank_bucket(spark, dump_dir)
    req = _targets(spark, dump_dir).withColumn("req", F.lit(True))
    agg = (b.join(req, ["ecosystem", "package"], "left").groupBy("ecosystem", "bucket")
           .agg(F.count(F.lit(1)).cast("bigint").alias("packages"),
                F.count_if(F.col("req").isNotNull()).cast("bigint").alias("required")))
    return agg.withColumn("share", F.col("required") / F.col("packages"))


def required_bucket_mix(spark: SparkSession, dump_dir: str) -> DataFrame:
    """How required packages spread over buckets of their highest rank."""
    t = _targets(spark, dump_dir).join(_highest_rank_bucket(spark, dump_dir), ["ecosystem", "package"])
    agg = t.groupBy("ecosystem", "bucket").agg(F.count(F.lit(1)).alias("targets"))
    return agg.select("ecosystem", "bucket", F.col("targets").cast("bigint").alias("targets"),
                      (F.col("targets") / F.sum("targets").over(Window.partitionBy("ecosystem")))
                      .alias("share"))


def required_activity(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Active share of required packages per phase of their last release and overall."""
    dep = convert_dependencies(spark, dump_dir)
    per_release = (dep.groupBy("ecosystem", "source", "rank")
                   .agg(F.max(F.struct("target", "constraint")).alias("e"))
                   .select("ecosystem", F.col("e.target").alias("package")).distinct())
    last = rp._last(spark, dump_dir)
    req = last.join(per_release, ["ecosystem", "package"], "left_semi")
    counts = (req.rollup("ecosystem", "phase")
              .agg(F.count_if(~F.col("active")).cast("bigint").alias("inactive"),
                   F.count_if(F.col("active")).cast("bigint").alias("active"))
              .filter(F.col("ecosystem").isNotNull())
              .withColumn("phase", F.coalesce("phase", F.lit("all"))))
    return counts.withColumn("share", F.col("active") / (F.col("active") + F.col("inactive")))


def dependents_before_after(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Targets with dependents through both phases: counts, difference, dominance."""
    d = (convert_dependencies(spark, dump_dir)
         .select("ecosystem", "source", "target", "i_dev").distinct())
    per = (d.groupBy("ecosystem", "target")
           .agg(F.count_if("i_dev").alias("pre"), F.count_if(~F.col("i_dev")).alias("post"))
           .filter((F.col("pre") > 0) & (F.col("post") > 0)))
    measures = per.select("ecosystem", F.explode(F.array(
        F.struct(F.lit("pre").alias("measure"), F.col("pre").cast("double").alias("value")),
        F.struct(F.lit("post").alias("measure"), F.col("post").cast("double").alias("value")),
        F.struct(F.lit("diff").alias("measure"), (F.col("pre") - F.col("post")).cast("double").alias("value")),
        F.struct(F.lit("more_pre").alias("measure"),
                 (F.col("pre") > F.col("post")).cast("double").alias("value")))).alias("m"))
    return stats.describe(measures.select("ecosystem", "m.*"), ["ecosystem", "measure"], "value")


def dependents_per_age(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Distinct dependents per month of phase age, per (package, phase)."""
    ages = rp.phase_ages(spark, dump_dir)
    sources = (convert_dependencies(spark, dump_dir)
               .groupBy("ecosystem", F.col("target").alias("package"),
                        _edge_phase(F.col("i_dev")).alias("phase"))
               .agg(F.count_distinct("source").alias("sources")))
    return (ages.join(sources, ["ecosystem", "package", "phase"])
            .filter(F.col("sources") > 0)
            .withColumn("ratio", F.col("sources") / F.col("age")))


def dependents_per_age_summary(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Summary of distinct dependents per month of phase age."""
    return stats.describe(dependents_per_age(spark, dump_dir), ["ecosystem", "phase"], "ratio")


# -- permissiveness over time -----------------------------------------------

def permissiveness_monthly(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Monthly sources, edges and minor/patch shares of constraints on 0.y.z targets."""
    dep = convert_dependencies(spark, dump_dir).filter(F.col("i_dev"))
    dated = tables.releases(spark, dump_dir).select(
        "ecosystem", F.col("package").alias("source"), "rank", "date")
    e = dep.join(dated, ["ecosystem", "source", "rank"])
    per = (e.groupBy("ecosystem", "source", "target", F.last_day("date").alias("month"))
           .agg(F.max(F.struct("date", "rank", "constraint", "i_minor", "i_patch")).alias("e")))
    agg = per.groupBy("ecosystem", "month").agg(
        F.count_distinct("source").alias("sources"), F.count(F.lit(1)).alias("edges"),
        F.count_if("e.i_minor").alias("mi"), F.count_if("e.i_patch").alias("pa"))
    full = snap.monthly(agg, ["ecosystem"])
    edges = F.coalesce("edges", F.lit(0)).cast("bigint")
    return full.select("ecosystem", "month",
                       F.coalesce("sources", F.lit(0)).cast("bigint").alias("sources"),
                       edges.alias("edges"),
                       rp._share(F.col("mi"), F.col("edges")).alias("minor"),
                       rp._share(F.col("pa"), F.col("edges")).alias("patch"))


def permissiveness_summary(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Distribution of the monthly minor and patch shares over the study range."""
    m = permissiveness_monthly(spark, dump_dir).filter(
        F.col("month").between(F.lit(STUDY_FROM).cast("date"), F.lit(STUDY_TO).cast("date")))
    long = m.select("ecosystem", F.explode(F.array(
        F.struct(F.lit("minor").alias("measure"), F.col("minor").alias("value")),
        F.struct(F.lit("patch").alias("measure"), F.col("patch").alias("value")))).alias("x")
    ).select("ecosystem", "x.*")
    d = stats.describe(long, ["ecosystem", "measure"], "value")
    grid = _ecosystems(spark).select(
        "ecosystem", F.explode(F.array(F.lit("minor"), F.lit("patch"))).alias("measure"))
    return (grid.join(d, ["ecosystem", "measure"], "left")
            .withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
            .select("ecosystem", "measure", *stats.SUMMARY_COLUMNS))


def dependency_changes(spark: SparkSession, dump_dir: str) -> DataFrame:
    """How many dependencies a release adds, removes or constrains anew, by release type and phase.

    Each release's targets, with their constraints, meet those of the release before it.
    """
    deltas = ver.version_deltas(tables.convert_releases(spark, dump_dir).withColumn("version", ver.phase(F.col("major"))))
    later = deltas.where("rank > 1").select("ecosystem", F.col("package").alias("source"), "rank", F.col("version").alias("phase"), "release_type")
    needs = (tables.converted_edges(spark, dump_dir).groupBy("ecosystem", "source", "rank", "target")
             .agg(F.array_sort(F.collect_set("constraint")).alias("constraints")))
    sides = needs.select("*", F.inline(F.array(F.struct(F.col("rank").alias("at"), F.lit(True).alias("new")), F.struct((F.col("rank") + 1).alias("at"), F.lit(False).alias("new")))))
    side = lambda new: F.max(F.when(F.col("new") == new, F.col("constraints")))
    now, before = F.col("now"), F.col("before")
    targets = (sides.groupBy("ecosystem", "source", F.col("at").alias("rank"), "target").agg(side(True).alias("now"), side(False).alias("before"))
               .groupBy("ecosystem", "source", "rank").agg(F.count_if(before.isNull()).alias("added"), F.count_if(now.isNull()).alias("removed"), F.count_if(now != before).alias("changed")))
    count = lambda c: F.coalesce(c, F.lit(0))
    rows = later.join(targets, ["ecosystem", "source", "rank"], "left")
    altered = count(F.col("added")) + count(F.col("removed")) + count(F.col("changed")) > 0
    return rows.groupBy("ecosystem", "phase", "release_type").agg(
        F.count("*").alias("releases"), (F.count_if(altered) / F.count("*")).alias("altered"), *(F.avg(count(F.col(c))).alias(c) for c in ("added", "removed", "changed")))


# -- what constraints admit -------------------------------------------------

def rank_ranges(rel: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Which ranks of its target each interval admits: those above `n_lo`, up to `n_hi`.

    `wanted` has distinct rows of ecosystem, target, the key and `bounds`. Ranks follow version order,
    so the counts of releases below both ends are all it takes. One window per target over its
    releases and the bounds (sorted together) gives these counts in a single pass; no constraint is
    paired with every release of its target. Intervals that admit no release are left out.
    """
    ends = F.explode(F.array(F.struct(F.lit(True).alias("is_lo"), F.col("b.lo").alias("k")), F.struct(F.lit(False).alias("is_lo"), F.col("b.hi").alias("k"))))
    bounds = (wanted.select("ecosystem", "target", key, F.posexplode("bounds").alias("i", "b"))
              .select("ecosystem", "target", key, "i", ends.alias("end")).select("ecosystem", "target", key, "i", "end.*", F.lit(0).alias("kind")))
    rels = rel.select("ecosystem", F.col("package").alias("target"), version_bound().alias("k"), F.lit(1).alias("kind"))
    order = Window.partitionBy("ecosystem", "target").orderBy("k", "kind").rowsBetween(Window.unboundedPreceding, -1)
    counted = bounds.unionByName(rels, allowMissingColumns=True).withColumn("below", F.coalesce(F.sum("kind").over(order), F.lit(0)))
    return (counted.where("kind = 0").groupBy("ecosystem", "target", key, "i")
            .agg(F.max(F.when(F.col("is_lo"), F.col("below"))).alias("n_lo"), F.max(F.when(~F.col("is_lo"), F.col("below"))).alias("n_hi"))
            .where("n_hi > n_lo").drop("i"))


def admitted(spark: SparkSession, dump_dir: str, rel: DataFrame) -> DataFrame:
    """For each target and constraint that admits any release: how many, and the highest rank."""
    pairs = tables.converted_edges(spark, dump_dir).select("ecosystem", "target", "constraint").distinct()
    known = tables.declared_constraints(spark, dump_dir).select("ecosystem", "constraint", "bounds")
    return (rank_ranges(rel, pairs.join(known, ["ecosystem", "constraint"]), "constraint").groupBy("ecosystem", "target", "constraint")
            .agg(F.sum(F.col("n_hi") - F.col("n_lo")).alias("allowed"), F.max("n_hi").alias("top")))


def allowed_releases(spark: SparkSession, dump_dir: str) -> DataFrame:
    """How many of the target's stable releases each constraint admits, and the highest."""
    rel = tables.convert_releases(spark, dump_dir)
    pairs = tables.converted_edges(spark, dump_dir).select("ecosystem", "target", "constraint").distinct()
    names = rel.select("ecosystem", F.col("package").alias("target"), F.col("rank").alias("top"), F.col("version").alias("highest"))
    return (pairs.join(admitted(spark, dump_dir, rel), ["ecosystem", "target", "constraint"], "left")
            .join(names, ["ecosystem", "target", "top"], "left")
            .select("ecosystem", "target", "constraint", F.coalesce("allowed", F.lit(0)).cast("bigint").alias("allowed"), "highest"))


def outdated_dependencies(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Dependencies that shut out the current release of their target but admit earlier versions.

    Sources are counted per (instant, target, constraint) before the targets' releases are
    looked up, so a target that everyone requires brings few rows to that join.
    """
    snaps = rp.asof_snapshots(spark, dump_dir)
    edges = tables.converted_edges(spark, dump_dir).select("ecosystem", "source", "rank", "target", "constraint").distinct()
    sources = snaps.select("ecosystem", F.col("package").alias("source"), "rank", "instant")
    uses = (edges.join(sources, ["ecosystem", "source", "rank"])
            .groupBy("ecosystem", "instant", "target", "constraint").agg(F.count("*").alias("uses")))
    targets = ver.split_versions(snaps.select("ecosystem", F.col("package").alias("target"), "instant", "version")).select(
        "ecosystem", "target", "instant", ver.phase(F.col("major")).alias("phase"),
        version_bound().alias("current"))
    allowed = tables.declared_constraints(spark, dump_dir).where("not i_empty").select("ecosystem", "constraint", "bounds")
    outdated = admits_earlier("bounds", "current") & ~admits(F.col("bounds"), F.col("current"))
    return (uses.join(targets, ["ecosystem", "target", "instant"]).join(allowed, ["ecosystem", "constraint"])
            .groupBy("ecosystem", "instant", "phase")
            .agg(F.sum("uses").alias("dependencies"), F.sum(F.when(outdated, F.col("uses")).otherwise(0)).alias("outdated"))
            .withColumn("share", F.col("outdated") / F.col("dependencies")))


# -- overview and profiles --------------------------------------------------

def dataset_overview(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Packages, releases, edges, repositories and first release date per ecosystem."""
    rel = tables.releases(spark, dump_dir).groupBy("ecosystem").agg(
        F.count_distinct("package").alias("packages"), F.count(F.lit(1)).alias("releases"),
        F.min("date").alias("first_date"))
    dep = convert_dependencies(spark, dump_dir).groupBy("ecosystem").agg(
        F.count(F.lit(1)).alias("dependencies"))
    repo = tables.convert_repositories(spark, dump_dir).groupBy("ecosystem").agg(
        F.count(F.lit(1)).alias("repositories"))
    per = (_ecosystems(spark).join(rel, "ecosystem", "left").join(dep, "ecosystem", "left")
           .join(repo, "ecosystem", "left")
           .select("ecosystem",
                   *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                     for c in ("packages", "releases", "dependencies", "repositories")],
                   "first_date"))
    total = per.agg(F.lit("total").alias("ecosystem"),
                    F.sum("packages").cast("bigint").alias("packages"),
                    F.sum("releases").cast("bigint").alias("releases"),
                    F.sum("dependencies").cast("bigint").alias("dependencies"),
                    F.lit(None).cast("bigint").alias("repositories"),
                    F.lit(None).cast("timestamp_ntz").alias("first_date"))
    return per.unionByName(total)


def package_profile(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Per package: creation, first >=1.0.0 date, last release, phase counts and degrees."""
    rel = tables.releases(spark, dump_dir)
    prof = rel.groupBy("ecosystem", "package").agg(
        F.min("date").alias("created"),
        F.min(F.when(F.col("major") > 0, F.col("date"))).alias("reached"),
        F.max_by("date", "rank_date").alias("last_release"),
        F.count_if(F.col("major") == 0).cast("bigint").alias("pre1"),
        F.count_if(F.col("major") > 0).cast("bigint").alias("post1"))
    kept = latest_per_pair(convert_dependencies(spark, dump_dir))
    dependents = (kept.groupBy("ecosystem", F.col("target").alias("package"))
                  .agg(F.count(F.lit(1)).cast("bigint").alias("dependents")))
    own = (kept.groupBy("ecosystem", F.col("source").alias("package"))
           .agg(F.nullif(F.count_if("i_dev"), F.lit(0)).cast("bigint").alias("pre1deps"),
                F.nullif(F.count_if(~F.col("i_dev")), F.lit(0)).cast("bigint").alias("post1deps")))
    return (prof.join(dependents, ["ecosystem", "package"], "left")
            .join(own, ["ecosystem", "package"], "left")
            .select("ecosystem", "package", "created", "reached", "last_release", "pre1",
                    "post1", "dependents", "pre1deps", "post1deps"))


def _shortlist(profile: DataFrame, cond: F.Column, columns: list[str], k: int) -> DataFrame:
    totals = profile.groupBy("ecosystem").agg(F.count(F.lit(1)).alias("packages"))
    cands = profile.filter(F.coalesce(cond, F.lit(False)))
    counts = cands.groupBy("ecosystem").agg(F.count(F.lit(1)).cast("bigint").alias("candidates"))
    w = Window.partitionBy("ecosystem").orderBy(F.col("dependents").desc(), F.col("package").asc())
    top = cands.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k)
    return (top.join(counts, "ecosystem").join(totals, "ecosystem")
            .withColumn("share", F.col("candidates") / F.col("packages"))
            .select("ecosystem", "position", *columns, "candidates", "share"))


def crossed_candidates(spark: SparkSession, dump_dir: str, k: int = 5) -> DataFrame:
    """Recently active, used packages that reached 1.0.0 within the last year."""
    p = package_profile(spark, dump_dir)
    c = snap.ts(snap.CENSOR_DATE)
    day = lambda n: c - F.expr(f"INTERVAL {n} DAYS")
    cond = ((F.col("last_release") >= day(365)) & (F.col("dependents") >= 5)
            & (F.col("pre1deps") >= 1) & (F.col("post1deps") >= 1)
            & (F.col("created") <= day(365)) & F.col("reached").between(day(364), day(15))
            & (F.col("pre1") >= 2) & (F.col("post1") >= 2))
    cols = ["package", "created", "reached", "last_release", "pre1", "post1", "dependents",
            "pre1deps", "post1deps"]
    return _shortlist(p, cond, cols, k)


def zero_candidates(spark: SparkSession, dump_dir: str, k: int = 5) -> DataFrame:
    """Recently active, heavily used packages that never reached 1.0.0."""
    p = package_profile(spark, dump_dir)
    c = snap.ts(snap.CENSOR_DATE)
    day = lambda n: c - F.expr(f"INTERVAL {n} DAYS")
    cond = ((F.col("last_release") >= day(365)) & (F.col("dependents") >= 50)
            & (F.col("pre1deps") >= 1) & (F.col("created") <= day(365))
            & F.col("reached").isNull() & (F.col("pre1") >= 20))
    cols = ["package", "created", "last_release", "pre1", "dependents", "pre1deps", "post1deps"]
    return _shortlist(p, cond, cols, k)
