"""Exact percentiles: both methods agree with a direct computation."""

from __future__ import annotations

import random

import numpy as np
import pytest

from keelson.operators import quantiles, ranking


def _direct(values, p):
    xs = sorted(values)
    h = (len(xs) - 1) * p
    lo = int(np.floor(h))
    hi = min(lo + 1, len(xs) - 1)
    return xs[lo] + (h - lo) * (xs[hi] - xs[lo])


@pytest.mark.parametrize("method", ["in_memory", "distributed"])
def test_percentiles_match_direct(spark, method, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 50)
    monkeypatch.setattr(quantiles, "VALUES_PER_BUCKET", 40)
    rng = random.Random(3)
    rows = [(g, float(rng.randint(0, 300)), rng.random() * 1e12 if rng.random() < 0.9 else None)
            for g in ("a", "b", "c") for _ in range(257)]
    rows += [("a", 7.0, 5.0)] * 300
    df = spark.createDataFrame(rows, "g string, x double, y double")
    probs = [0.25, 0.5, 0.75, 1.0]
    fn = quantiles.percentiles_in_memory if method == "in_memory" else quantiles.percentiles_distributed
    got = {(r.g, r.column_name): r for r in fn(df, ["x", "y"], probs, ["g"]).collect()}
    for g in ("a", "b", "c"):
        for c, idx in (("x", 1), ("y", 2)):
            vals = [row[idx] for row in rows if row[0] == g and row[idx] is not None]
            r = got[(g, c)]
            assert r.n == len(vals)
            for i, p in enumerate(probs):
                assert abs(r[f"q{i}"] - _direct(vals, p)) <= 1e-9 * max(1.0, abs(_direct(vals, p)))


def test_chooser_routes_wide_columns(spark):
    rows = [(float(i), float(i % 3)) for i in range(500)]
    df = spark.createDataFrame(rows, "wide double, narrow double")
    out = quantiles.exact_percentiles(df, ["wide", "narrow"], [0.5], bound=100)
    got = {r.column_name: r.q0 for r in out.collect()}
    assert got == {"wide": 249.5, "narrow": 1.0}
