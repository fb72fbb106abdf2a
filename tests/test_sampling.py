"""Stratified splits and folds: exact counts, balance, independence from partitioning."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keelson.operators import sampling


def _labelled(spark, sizes, copies_of_first=1):
    rows = []
    for label, n in sizes.items():
        rows += [(label * 100000 + i, label, float(i % 7)) for i in range(n)]
    rows += [rows[0]] * (copies_of_first - 1)
    return spark.createDataFrame(rows, "id bigint, y int, x double")


def test_quota_arithmetic():
    assert sampling.split_quotas({0: 549, 1: 342}, 0.2) == {0: 439, 1: 273}
    with pytest.raises(ValueError):
        sampling.split_quotas({0: 10, 1: 1}, 0.2)


def test_split_counts_are_exact(spark):
    df = _labelled(spark, {0: 549, 1: 342})
    got = Counter((r.y, r.split) for r in sampling.stratified_split(df, "y", 42, 0.2).collect())
    assert got == {(0, "train"): 439, (1, "train"): 273, (0, "test"): 110, (1, "test"): 69}


def test_split_ignores_partitioning_and_order(spark):
    df = _labelled(spark, {0: 300, 1: 200, 2: 101})
    a = sampling.stratified_split(df, "y", 7, 0.2)
    b = sampling.stratified_split(df.repartition(5).orderBy(F.rand(3)), "y", 7, 0.2)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    c = sampling.stratified_split(df, "y", 8, 0.2)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))


def test_heavy_group_of_copies(spark):
    # One row repeated far beyond a chunk, as a hot group of identical rows.
    df = _labelled(spark, {0: 400, 1: 300}, copies_of_first=sampling.CHUNK * 2 + 17)
    n = df.count()
    out = sampling.stratified_split(df, "y", 42, 0.2)
    counts = Counter((r.y, r.split) for r in out.select("y", "split").collect())
    assert sum(counts.values()) == n
    n_test = math.ceil(0.2 * n)
    assert counts[(0, "test")] + counts[(1, "test")] == n_test
    quotas = sampling.split_quotas({0: 400 + sampling.CHUNK * 2 + 16, 1: 300}, 0.2)
    assert counts[(0, "train")] == quotas[0] and counts[(1, "train")] == quotas[1]
    assert out.where(F.col("id") == 0).count() == sampling.CHUNK * 2 + 17


def test_folds_balanced(spark):
    df = _labelled(spark, {0: 523, 1: 311}, copies_of_first=40)
    out = sampling.stratified_folds(df, "y", 42, 5).collect()
    assert len(out) == df.count()
    per_fold = Counter(r.fold for r in out)
    assert set(per_fold) == {1, 2, 3, 4, 5}
    assert max(per_fold.values()) - min(per_fold.values()) <= 1
    for label in (0, 1):
        c = Counter(r.fold for r in out if r.y == label)
        assert max(c.values()) - min(c.values()) <= 1


def test_manifest_split_counts(spark, sf01):
    m = spark.read.parquet(f"{sf01}/manifest.parquet")
    counts = {r.Survived: r["count"] for r in m.groupBy("Survived").count().collect()}
    quotas = sampling.split_quotas(counts, 0.2)
    got = Counter((r.Survived, r.split) for r in sampling.stratified_split(m, "Survived", 42, 0.2)
                  .select("Survived", "split").collect())
    for c, q in quotas.items():
        assert got[(c, "train")] == q and got[(c, "test")] == counts[c] - q


def test_cutoff_among_copies(spark):
    # Two classes that are each one repeated row, so both cutoffs fall among copies.
    rows = [(1, 0, None)] * 50 + [(2, 1, 0.5)] * 25_003
    out = sampling.stratified_split(spark.createDataFrame(rows, "id bigint, y int, x double"), "y", 42, 0.2)
    quotas = sampling.split_quotas({0: 50, 1: 25_003}, 0.2)
    got = Counter((r.y, r.split) for r in out.collect())
    assert got == {(0, "train"): quotas[0], (0, "test"): 50 - quotas[0],
                   (1, "train"): quotas[1], (1, "test"): 25_003 - quotas[1]}
