"""Edge analyses against brute-force versions and their stated laws, on sf0.01."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from verscope.operators.constraints import version_bound
from verscope.plans import edges, releases, tables


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_allowed_releases_matches_pairwise_check(spark, sf):
    fast = edges.allowed_releases(spark, sf)
    rel = tables.convert_releases(spark, sf)
    dim = tables.constraints(spark, sf).select("ecosystem", "constraint", "bounds")
    pairs = tables.converted_edges(spark, sf).select("ecosystem", "target", "constraint").distinct()
    brute = (pairs.join(dim, ["ecosystem", "constraint"])
             .join(rel.withColumnRenamed("package", "target"), ["ecosystem", "target"], "left")
             .withColumn("v", version_bound())
             .withColumn("ok", F.exists("bounds", lambda b: (b.lo <= F.col("v")) & (F.col("v") < b.hi)))
             .groupBy("ecosystem", "target", "constraint")
             .agg(F.count_if("ok").cast("bigint").alias("allowed"),
                  F.max_by(F.when(F.col("ok"), F.col("version")),
                           F.when(F.col("ok"), F.col("rank"))).alias("highest")))
    assert fast.exceptAll(brute).count() == 0
    assert brute.exceptAll(fast).count() == 0
    counts = rel.groupBy("ecosystem", F.col("package").alias("target")).agg(F.count(F.lit(1)).alias("n"))
    assert fast.join(counts, ["ecosystem", "target"]).filter(F.col("allowed") > F.col("n")).count() == 0


def test_edge_matrix_shares_sum_to_one(spark, sf):
    rows = edges.phase_edge_matrix(spark, sf).groupBy("ecosystem").agg(F.sum("share").alias("s")).collect()
    assert rows and all(abs(r.s - 1) < 1e-9 for r in rows)


def test_snapshot_shares_bounded(spark, sf):
    for r in edges.permissiveness_snapshot(spark, sf).collect():
        assert r.major + r.minor + r.patch <= 1 + 1e-9


def test_outdated_dependencies_match_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    parts = lambda version: tuple(int(p) for p in version.lstrip("vV").split("."))
    known = defaultdict(dict)
    for r in releases.asof_snapshots(spark, folder).collect():
        known[r.ecosystem, r.instant][r.package] = r.rank, parts(r.version)
    edges_of = defaultdict(set)
    for r in edges.convert_dependencies(spark, folder).where("not i_empty").collect():
        spans = tuple((parts(i.lo), i.lo_closed, i.hi and parts(i.hi), i.hi_closed) for i in r.intervals)
        edges_of[r.ecosystem, r.source, r.rank].add((r.target, r.constraint, spans))

    def holds(span, version):
        lo, lo_closed, hi, hi_closed = span
        return (lo < version or lo_closed and lo == version) and (hi is None or version < hi or hi_closed and version == hi)

    want = defaultdict(lambda: [0, 0])
    for (ecosystem, instant), packages in known.items():
        for source, (rank, _) in packages.items():
            for target, _, spans in edges_of[ecosystem, source, rank]:
                if target in packages:
                    version = packages[target][1]
                    first = [lo if closed else (*lo[:2], lo[2] + 1) for lo, closed, _, _ in spans]
                    earlier = any(v < version and holds(span, v) for v, span in zip(first, spans))
                    cell = want[ecosystem, instant, ">=1.0.0" if version[0] else "0.y.z"]
                    cell[0] += 1
                    cell[1] += earlier and not any(holds(span, version) for span in spans)
    got = {(r.ecosystem, r.instant, r.phase): [r.dependencies, r.outdated] for r in edges.outdated_dependencies(spark, folder).collect()}
    assert got == dict(want) and any(outdated for _, outdated in got.values())


def test_no_task_sorts_all_edges_of_a_popular_target(spark, data_dir):
    """Known packages and releases are hashed, and edges stream past them."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as with tables too large to broadcast
    try:
        plan = tables.converted_edges(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
