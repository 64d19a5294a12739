"""Proportional hazards against sums over every event's risk set, and the traits against loops."""

import math
from datetime import datetime

import numpy as np
import pytest

from verscope.functions.hazards import proportional_hazards


def test_coefficients_maximise_the_likelihood(spark):
    rng = np.random.default_rng(4)
    rows = [(g, int(rng.integers(1, 25)), bool(rng.random() < p), float(rng.normal()), float(rng.normal(3, 2))) for g, p in (("a", 0.6), ("b", 0.3), ("none", 0.0)) for _ in range(150)]
    found = proportional_hazards(spark.createDataFrame(rows, "g string, t long, seen boolean, x double, z double"), "g", "t", "seen", ["x", "z"]).collect()
    assert len(found) == 6
    for group in ("a", "b", "none"):
        own = [r for r in found if r.g == group]
        b = np.array([r.coefficient for r in own])
        members = [row for row in rows if row[0] == group]
        slope, information = -b, np.eye(2)
        for _, time, seen, *x in members:
            if seen:
                risk = np.array([other[3:] for other in members if other[1] >= time])
                weight = np.exp(risk @ b) / np.exp(risk @ b).sum()
                mean = weight @ risk
                slope = slope + x - mean
                information = information + (risk - mean).T @ (weight[:, None] * (risk - mean))
        assert slope == pytest.approx([0, 0], abs=1e-6)
        assert [r.std_error for r in own] == pytest.approx(np.sqrt(np.diag(np.linalg.inv(information))))
        assert {(r.n, r.events) for r in own} == {(150, sum(row[2] for row in members))}
    assert [(r.coefficient, r.std_error) for r in found if r.g == "none"] == [(0, 1)] * 2
