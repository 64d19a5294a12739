"""Grouped statistics against worked examples and brute-force counts."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from verscope.functions import stats
from verscope.operators.snapshots import instant, micros


def _sample(spark, a, b):
    rows = [("g", True, float(x)) for x in a] + [("g", False, float(x)) for x in b]
    return spark.createDataFrame(rows, "g string, side boolean, v double")


def test_mann_whitney_and_cliffs_delta(spark):
    r = stats.rank_tests(_sample(spark, [1, 2, 2, 3, 5], [2, 3, 4, 4, 6, 7]), ["g"], "side", "v").collect()[0]
    assert r.u == pytest.approx(6.5)
    assert r.z == pytest.approx(1.480928, abs=1e-6)
    assert r.p_one == pytest.approx(0.069313, abs=1e-6)
    assert r.delta == pytest.approx(-0.566667, abs=1e-6)
    assert r.magnitude == "large"


def test_cliffs_delta_equals_all_pairs(spark):
    a = [1, 5, 5, 9, 2, 2, 2, 7]
    b = [5, 3, 3, 8, 1, 10]
    r = stats.rank_tests(_sample(spark, a, b), ["g"], "side", "v").collect()[0]
    more = sum(1 for x, y in itertools.product(a, b) if x > y)
    less = sum(1 for x, y in itertools.product(a, b) if x < y)
    assert r.delta == pytest.approx((more - less) / (len(a) * len(b)))


def test_identical_and_empty_samples(spark):
    r = stats.rank_tests(_sample(spark, [1, 2, 3], [1, 2, 3]), ["g"], "side", "v").collect()[0]
    assert r.delta == 0 and r.magnitude == "negligible"
    r = stats.rank_tests(_sample(spark, [1, 2], []), ["g"], "side", "v").collect()[0]
    assert r.u is None and r.z is None and r.delta is None


def test_fisher_exact(spark):
    cells = spark.createDataFrame([("x", 8, 2, 1, 5), ("y", 3, 1, 1, 3), ("z", 0, 3, 0, 4)],
                                  "e string, a bigint, b bigint, c bigint, d bigint")
    out = {r.e: r for r in stats.fisher_exact(cells, ["e"]).collect()}
    assert out["x"].odds == pytest.approx(20) and out["x"].p_value == pytest.approx(0.034965, abs=1e-6)
    assert out["y"].odds == pytest.approx(9) and out["y"].p_value == pytest.approx(0.485714, abs=1e-6)
    assert math.isnan(out["z"].odds)


def test_kaplan_meier_and_readout(spark):
    df = spark.createDataFrame([("g", float(t), o) for t, o in
                                [(1, True), (2, True), (2, False), (3, False), (4, True)]],
                               "g string, d double, o boolean")
    curve = stats.kaplan_meier(df, ["g"], "d", "o")
    got = {r.t: r.survival for r in curve.collect()}
    assert got == pytest.approx({1.0: 0.8, 2.0: 0.6, 3.0: 0.6, 4.0: 0.0})
    read = {r.t: r.survival for r in stats.survival_at(curve, ["g"], [0, 2.5, 9]).collect()}
    assert read == pytest.approx({0.0: 1.0, 2.5: 0.6, 9.0: 0.0})


def test_describe_and_ecdf(spark):
    df = spark.createDataFrame([("g", float(x)) for x in [1, 2, 3, 10]], "g string, v double")
    r = stats.describe(df, ["g"], "v").collect()[0]
    assert (r.n, r.mean, r.q25, r.median, r.q75) == (4, 4.0, 1.75, 2.5, 4.75)
    assert r.std == pytest.approx(4.082483, abs=1e-6)
    one = stats.describe(df.limit(1), ["g"], "v").collect()[0]
    assert one.std is None
    e = stats.ecdf(spark.createDataFrame([("g", float(x)) for x in [1, 1, 5, 14, 20]], "g string, v double"),
                   ["g"], "v")
    at = e.filter(F.col("v") >= 12).orderBy("v").first()
    assert at.cum_share == pytest.approx(0.8)


def test_box_summary(spark):
    vals = [1, 2, 3, 4, 5, 6, 7, 8, 100]
    df = spark.createDataFrame([("g", float(x)) for x in vals], "g string, v double")
    r = stats.box_summary(df, ["g"], "v").collect()[0]
    assert (r.q1, r.median, r.q3) == (3.0, 5.0, 7.0)
    assert (r.whisker_lo, r.whisker_hi, r.outliers) == (1.0, 8.0, 1)


@pytest.mark.parametrize("values", [[(True, 1.0), (True, 2.0)], [(True, 3.0), (False, 3.0), (False, 3.0)]])
def test_rank_test_without_spread_has_no_p_value(spark, values):
    rows = spark.createDataFrame([("g", a, v) for a, v in values], "g string, a boolean, v double")
    row = stats.rank_tests(rows, ["g"], "a", "v").first()
    assert row.z is None and row.p_one is None and row.p_two is None


def test_durations_do_not_depend_on_the_time_zone(spark):
    rows = spark.sql("select timestamp_ntz'2019-03-10 01:30:00.25' a, timestamp_ntz'2019-03-10 03:31:00.25' b, timestamp_ntz'1985-05-05 00:00:01' c")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = rows.select((micros(F.col("b")) - micros(F.col("a"))).alias("d"), instant(micros(F.col("c"))).alias("c")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.d == 121 * 60 * 1_000_000 and str(row.c) == "1985-05-05 00:00:01"


def test_letter_values(spark):
    rows = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 4, 10)] + [("b", 5.0)], "g string, v double")
    got = {(r.g, r.depth): (r.n, r.lower, r.upper) for r in stats.letter_values(rows, ["g"], "v").collect()}
    assert got == {("a", 1): (5, 3.0, 3.0), ("a", 2): (5, 2.0, 4.0), ("b", 1): (1, 5.0, 5.0)}


def test_summaries_of_a_dominant_group(spark):
    """Values of both signs and many sizes, so that they fall into many ranges."""
    import numpy as np

    values = np.round(np.random.default_rng(3).normal(0, 1, 4000) ** 5, 3)
    rows = spark.createDataFrame([("big", float(v)) for v in values] + [("small", 2.0), ("small", None)], "g string, v double")
    got = {r.g: r for r in stats.describe(rows, ["g"], "v").collect()}
    want = [len(values), values.mean(), values.std(ddof=1), values.min(), *np.quantile(values, [0.25, 0.5, 0.75]), values.max()]
    assert np.allclose(got["big"][1:], want, rtol=1e-9, atol=1e-12)
    assert tuple(got["small"][1:]) == (1, 2.0, None, 2.0, 2.0, 2.0, 2.0, 2.0)
    shares = {r.v: r.cum_share for r in stats.ecdf(rows.where("g = 'big'"), ["g"], "v").collect()}
    assert all(abs(share - (values <= v).mean()) < 1e-12 for v, share in shares.items())


def test_log_rank_worked_example(spark):
    rows = [("a", 1.0, True), ("a", 2.0, True), ("a", 4.0, False), ("b", 2.0, False), ("b", 3.0, True), ("b", 5.0, True)]
    df = spark.createDataFrame([("x", g == "a", t, o) for g, t, o in rows] + [("one side", True, 1.0, True)], "by string, is_a boolean, t double, seen boolean")
    row, = stats.log_rank(df, ["by"], "is_a", "t", "seen").collect()
    assert (row.n_a, row.n_b, row.events_a, row.events_b) == (3, 3, 2, 2)
    assert row.expected_a == pytest.approx(1.2333333333)
    assert row.chi2 == pytest.approx(0.825273, abs=1e-6) and row.p_value == pytest.approx(math.erfc(math.sqrt(row.chi2 / 2)), abs=1e-12)


def test_error_tail(spark):
    df = spark.createDataFrame([(i / 16,) for i in range(200)], "x double")
    for row in df.select("x", stats.error_tail(F.col("x")).alias("tail")).collect():
        assert row.tail == pytest.approx(math.erfc(row.x), rel=1e-9, abs=1e-15)


def test_fisher_by_listing_tables(spark):
    rng = random.Random(5)
    rows = [tuple(rng.randrange(limit) for _ in range(4)) for limit in (2, 5, 30, 90) for _ in range(15)] + [(0, 0, 0, 0)]
    df = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "i int, a long, b long, c long, d long")
    for row in stats.fisher_exact(df, ["i"]).collect():
        r1, r2, c1 = row.a + row.b, row.c + row.d, row.a + row.c
        chances = {k: math.comb(r1, k) * math.comb(r2, c1 - k) for k in range(max(0, c1 - r2), min(r1, c1) + 1)}
        want = sum(w for w in chances.values() if w <= chances[row.a] * (1 + 1e-7)) / sum(chances.values())
        assert row.p_value == pytest.approx(want, rel=1e-9)


def test_fisher_with_large_margins(spark):
    df = spark.createDataFrame([(1, 5_001_000, 4_999_000, 4_999_000, 5_001_000), (2, 10**7, 5, 5, 10**7)], "i int, a long, b long, c long, d long")
    near, far = sorted(stats.fisher_exact(df, ["i"]).collect())
    assert 0 < near.p_value < 1 and near.p_value == pytest.approx(math.erfc((1000 - 0.5) / math.sqrt(10**7 / 8) / math.sqrt(2)), rel=0.01)
    assert far.p_value == 0


def test_ranges_are_cut_once(spark):
    """Approximate quantiles differ from one computation to the next, so no plan may hold them."""
    rows = spark.range(1000).selectExpr("id % 2 AS g", "id AS v", "1 AS n")
    totals = stats.running_totals(rows, ["g"], "v", ["n"])
    assert "percentile_approx" not in totals._jdf.queryExecution().optimizedPlan().toString()
    assert totals.where("upto_n != (v - g) / 2 + 1 OR all_n != 500").isEmpty()
