"""Version parsing, cleaning, deduplication and the two ranks of a history."""

import datetime as dt

from pyspark.sql import functions as F

from verscope.plans import releases, tables
from verscope.operators import snapshots, versions

D = dt.datetime


def _rel(spark, rows):
    return spark.createDataFrame(rows, "ecosystem string, package string, version string, date timestamp_ntz")


def test_history_ranks(spark):
    rows = [("NPM", "p", v, d) for v, d in [
        ("0.1.0", D(2018, 1, 1)), ("v0.1.0", D(2018, 1, 2)), ("0.9.0", D(2018, 3, 1)),
        ("0.10.0", D(2018, 3, 1)), ("1.0.0-rc.1", D(2018, 5, 1)), ("1.0.0", D(2018, 6, 1)),
        ("0.10.1", D(2019, 7, 1)), ("1.1", D(2019, 8, 1)), ("1.1.0.1", D(2019, 8, 2)),
        ("1.1.0+build", D(2019, 8, 3))]]
    out = versions.convert_releases(_rel(spark, rows)).orderBy("rank").collect()
    assert [(r.version, r.rank, r.rank_date) for r in out] == [
        ("v0.1.0", 1, 1), ("0.9.0", 2, 2), ("0.10.0", 3, 3), ("0.10.1", 4, 5), ("1.0.0", 5, 4)]
    b = snapshots.barrier(versions.convert_releases(_rel(spark, rows))).collect()[0]
    assert (b.rank_zero, b.rank_nonzero) == (1, 5)


def test_cleaning_rules(spark):
    rows = [("NPM", "cool-thing", "1.0.0", D(2019, 1, 1)),
            ("NPM", "ghost-12", "1.0.0", D(2019, 1, 1)),
            ("NPM", "ghost-12a", "1.0.0", D(2019, 1, 1)),
            ("NPM", "x-cdn", "1.0.0", D(2019, 1, 1)),
            ("Packagist", "acme/watch-it", "1.0.0", D(2019, 1, 1)),
            ("Cargo", "cool-crate", "1.0.0", D(2019, 1, 1)),
            ("Cargo", "nodate", "1.0.0", None),
            ("Cargo", "big", "99999999999999999999.0.0", D(2019, 1, 1)),
            ("Cargo", "space", " 1.0.0", D(2019, 1, 1)),
            ("Cargo", "trail", "1.0.0 ", D(2019, 1, 1)),
            ("Cargo", "zeros", "01.02.003", D(2019, 1, 1))]
    out = {r.package: r for r in versions.convert_releases(_rel(spark, rows)).collect()}
    assert set(out) == {"ghost-12a", "cool-crate", "zeros"}
    assert (out["zeros"].major, out["zeros"].minor, out["zeros"].patch) == (1, 2, 3)


def test_duplicate_tie_takes_greater_string(spark):
    rows = [("NPM", "p", "1.0.0", D(2019, 1, 1)), ("NPM", "p", "v1.0.0", D(2019, 1, 1))]
    out = versions.convert_releases(_rel(spark, rows)).collect()
    assert [r.version for r in out] == ["v1.0.0"]


def test_prerelease_order(spark):
    rows = [("NPM", "p", v, D(2019, 1, 1)) for v in
            ["1.0.0", "1.0.0-beta", "1.0.0-alpha", "0.9.0", "v0.9.0", "1.0.1"]]
    out = versions.prerelease_order(_rel(spark, rows)).orderBy("order_rank").collect()
    assert [(r.major, r.minor, r.patch, r.misc, r.order_rank) for r in out] == [
        (0, 9, 0, None, 1), (1, 0, 0, "-alpha", 2), (1, 0, 0, "-beta", 3),
        (1, 0, 0, None, 4), (1, 0, 1, None, 5)]


def test_version_deltas(spark):
    rows = [("NPM", "p", v, D(2019, 1, i + 1)) for i, v in enumerate(["0.1.0", "0.2.0", "0.2.3", "2.0.0"])]
    out = versions.version_deltas(versions.convert_releases(_rel(spark, rows))).orderBy("rank").collect()
    assert [r.release_type for r in out] == ["initial", "minor", "patch", "major"]
    assert out[3].d_major == 2 and out[3].d_minor == -2


def test_asof_matches_naive_join(spark):
    rows = [("NPM", "p", v, d) for v, d in [
        ("0.1.0", D(2012, 5, 1)), ("0.2.0", D(2014, 2, 1)), ("1.0.0", D(2015, 3, 3)),
        ("0.2.1", D(2016, 1, 1)), ("2.0.0", D(2019, 12, 31))]] + [
        ("Cargo", "q", "1.0.0", D(2013, 1, 1)), ("Cargo", "q", "0.5.0", D(2013, 1, 1)),
        ("Cargo", "r", "3.0.0", D(2020, 1, 1))]
    rel = versions.convert_releases(_rel(spark, rows))
    fast = {tuple(r) for r in snapshots.asof_snapshots(rel)
            .select("ecosystem", "instant", "package", "rank").collect()}
    inst = snapshots.instants(spark)
    naive = (rel.join(inst, F.col("date") <= F.col("instant"))
             .groupBy("ecosystem", "instant", "package").agg(F.max("rank").alias("rank")))
    assert fast == {tuple(r) for r in naive.collect()}
    assert inst.count() == 30
    last = inst.agg(F.max("instant")).collect()[0][0]
    assert last == D(2020, 1, 1)


def test_release_type_mix_equals_a_count_by_major_part(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    expected, last = {}, {}
    for r in tables.convert_releases(spark, folder).orderBy("ecosystem", "package", "rank").collect():
        before = last.get((r.ecosystem, r.package))
        last[r.ecosystem, r.package] = r
        if before:
            kind = "major" if r.major != before.major else "minor" if r.minor != before.minor else "patch"
            counts = expected.setdefault((r.ecosystem, "0.y.z" if r.major == 0 else ">=1.0.0"), {"major": 0, "minor": 0, "patch": 0})
            counts[kind] += 1
    found = {(r.ecosystem, r.phase): r for r in releases.release_type_mix(spark, folder).collect()}
    assert found.keys() == expected.keys()
    for key, counts in expected.items():
        assert found[key].releases == sum(counts.values())
        assert all(abs(found[key][kind] - n / found[key].releases) < 1e-12 for kind, n in counts.items())
