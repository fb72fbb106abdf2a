"""Profile operators on small tables built here, including degenerate columns."""

from __future__ import annotations

import numpy as np

from keelson.operators import profile


def test_correlation_with_constant_column_is_null(spark):
    rows = [(float(i), 3.0, float(i * 2) if i % 4 else None) for i in range(20)]
    df = spark.createDataFrame(rows, "a double, c double, b double")
    got = {(r.col_a, r.col_b): r.r for r in profile.correlation_pairs(df, ["a", "c", "b"]).collect()}
    assert got[("c", "a")] is None and got[("b", "c")] is None
    assert abs(got[("b", "a")] - 1.0) < 1e-12


def test_histogram_edges(spark):
    rows = [(0, float(v)) for v in (1.0, 2.0, 4.0, 31.0)] + [(1, 31.0)]
    out = {(r.Survived, r.bin): r["count"] for r in profile.histogram(
        spark.createDataFrame(rows, "Survived int, Age double")).collect()}
    assert len(out) == 60 and out[(0, 29)] == 1 and out[(1, 29)] == 1
    assert (out[(0, 0)], out[(0, 1)], out[(0, 2)], out[(0, 3)]) == (1, 1, 0, 1)
    same = spark.createDataFrame([(0, 5.0), (1, 5.0)], "Survived int, Age double")
    counts = {(r.Survived, r.bin): r["count"] for r in profile.histogram(same).collect()}
    assert counts[(0, 0)] == 1 and counts[(1, 0)] == 1 and sum(counts.values()) == 2


def test_describe_degenerate_columns(spark):
    df = spark.createDataFrame([(None, 7.0), (None, None)], "empty double, single double")
    got = {r.column_name: r for r in profile.describe(df, ["empty", "single"]).collect()}
    assert got["empty"]["count"] == 0 and got["empty"].mean is None and got["empty"].p50 is None
    assert got["single"]["count"] == 1 and got["single"].std is None and got["single"].p75 == 7.0


def test_kde_skips_single_value_group(spark):
    rows = [(0, float(v)) for v in (20, 25, 30, 41, 50)] + [(1, 33.0)]
    out = profile.kde_curve(spark.createDataFrame(rows, "Survived int, Age double")).collect()
    assert {r.Survived for r in out} == {0} and len(out) == 200


def test_box_whiskers_match_direct(spark):
    fares = [0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 50.0, 7.0, 8.0]
    df = spark.createDataFrame([(1, 0, f) for f in fares], "Pclass int, Survived int, Fare double")
    r = profile.box_stats(df).first()
    q1, q3 = np.percentile(fares, [25, 75])
    iqr = q3 - q1
    inside = [f for f in fares if q1 - 1.5 * iqr <= f <= q3 + 1.5 * iqr]
    assert (r.q1, r.q3) == (q1, q3)
    assert (r.whisker_low, r.whisker_high) == (min(inside), max(inside))
    assert r.outliers == len(fares) - len(inside)
