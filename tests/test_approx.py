"""The approximate medians and quartiles meet their stated rank error on real tables."""

from __future__ import annotations

import bisect

import pytest

from keelson.plans import cleaning, profiling


def _rank_ok(values, v, target):
    """v is present, and one of its 1-based positions lies within 0.001 * n of target."""
    lo = bisect.bisect_left(values, v)
    hi = bisect.bisect_right(values, v)
    if lo == hi:
        return False
    tol = 0.001 * len(values)
    return lo + 1 - tol <= target <= hi + tol


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fill_values_approx_rank_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = {r.table: r for r in cleaning.table_fill_values_approx(spark, data_dir).collect()}
    exact = {r.table: r for r in cleaning.table_fill_values(spark, data_dir).collect()}
    for table in ("manifest", "holdout"):
        t = spark.read.parquet(f"{data_dir}/{table}.parquet")
        for col, field in (("Age", "age_median"), ("Fare", "fare_median")):
            values = sorted(r[0] for r in t.where(f"{col} IS NOT NULL").select(col).collect())
            assert _rank_ok(values, rows[table][field], len(values) / 2)
        assert rows[table].embarked_mode == exact[table].embarked_mode


def test_describe_approx_rank_error(spark, sf01):
    got = {r.column_name: r for r in profiling.describe_approx(spark, sf01).collect()}
    m = spark.read.parquet(f"{sf01}/manifest.parquet")
    for col in ("Age", "Fare", "PassengerId", "SibSp"):
        values = sorted(float(r[0]) for r in m.where(f"{col} IS NOT NULL").select(col).collect())
        for p, field in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(values, got[col][field], p * len(values)), (col, field)
