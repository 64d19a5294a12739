"""Dependents through chains, exposure to 0.y.z, reach of releases and acceptance of 1.0.0, by brute force."""

import datetime
import os
import random
from collections import defaultdict

import pytest
from verscope.plans import edges, releases, tables


@pytest.fixture(scope="module")
def dump(spark, data_dir):
    """Releases and edges of the smallest tables as plain rows."""
    folder = os.path.join(data_dir, "sf0.001")
    rel, dep = tables.convert_releases(spark, folder).collect(), edges.convert_dependencies(spark, folder).collect()
    return folder, rel, dep


def parts(version):
    return tuple(int(p) for p in version.lstrip("vV").split("."))


def admits(edge, version):
    return any((parts(i.lo) < version or i.lo_closed and parts(i.lo) == version)
               and (i.hi is None or version < parts(i.hi) or i.hi_closed and version == parts(i.hi)) for i in edge.intervals)


def test_dependency_changes(spark, dump):
    folder, rel, dep = dump
    needs = defaultdict(lambda: defaultdict(set))
    for d in dep:
        needs[d.ecosystem, d.source, d["rank"]][d.target].add(d.constraint)
    kinds = {(r.ecosystem, r.package, r["rank"]): r.release_type for r in releases.version_deltas(spark, folder).collect()}
    want = defaultdict(list)
    for r in rel:
        if r["rank"] > 1:
            now, before = (needs[r.ecosystem, r.package, rank] for rank in (r["rank"], r["rank"] - 1))
            changes = len(now.keys() - before), len(before.keys() - now), sum(now[t] != before[t] for t in now.keys() & before)
            want[r.ecosystem, "0.y.z" if r.major == 0 else ">=1.0.0", kinds[r.ecosystem, r.package, r["rank"]]].append(changes)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in edges.dependency_changes(spark, folder).collect()}
    assert set(got) == set(want)
    for key, rows in want.items():
        means = [sum(column) / len(rows) for column in zip(*rows)]
        assert got[key] == pytest.approx((len(rows), sum(any(row) for row in rows) / len(rows), *means))
