"""Queries against their DuckDB statements, over the dump tables at sf0.01 and odd rows."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from verscope.plans import edges, oracle, releases

QUERIES = {
    "barrier": releases.barrier,
    "barrier_classes": releases.barrier_classes,
    "release_count_buckets": releases.release_count_buckets,
    "activity_overall": releases.activity_overall,
    "activity_by_phase": releases.activity_by_phase,
    "monthly_growth": releases.monthly_growth,
    "version_deltas": releases.version_deltas,
    "release_recency": releases.release_recency,
    "phase_age_summary": releases.phase_age_summary,
    "created_zero_since": releases.created_zero_since,
    "phase_mix": releases.phase_mix,
    "required_share_by_bucket": edges.required_share_by_bucket,
    "required_bucket_mix": edges.required_bucket_mix,
    "dataset_overview": edges.dataset_overview,
}


def _norm(v):
    if isinstance(v, float):
        # Compare to 8 significant digits: the engines sum in different orders.
        return None if math.isnan(v) else float(f"{v:.8g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for t in ["dump_versions", "dump_dependencies", "dump_projects"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, duck, tables_dir, name):
    got = QUERIES[name](spark, tables_dir)
    want = duck.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in got.columns)} "
                        f"FROM ({oracle.ORACLE_SQL[name]})").fetchall()
    assert _bag(got.collect()) == _bag(want)


def test_empty_constraint_rate_bounds(spark, tables_dir):
    rows = edges.empty_constraint_rate(spark, tables_dir).collect()
    assert {r.ecosystem for r in rows} >= {"total"}
    assert all(0 <= r.share <= 1 for r in rows)
