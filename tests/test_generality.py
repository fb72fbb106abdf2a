"""The profile, split and metric operators on tables other than passengers."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from keelson.operators import metrics, profile, sampling
from tests.compare import assert_same_rows
from tests.conftest import duck


def test_describe_lineitem(spark, sf01):
    li = spark.read.parquet(f"{sf01}/lineitem.parquet")
    cols = ["l_quantity", "l_extendedprice", "l_discount", "l_orderkey"]
    got = profile.describe(li, cols).collect()
    sql = " UNION ALL ".join(
        f"SELECT '{c}', count({c}), avg({c}), stddev_samp({c}), CAST(min({c}) AS DOUBLE), "
        f"quantile_cont({c}, 0.25), quantile_cont({c}, 0.5), quantile_cont({c}, 0.75), CAST(max({c}) AS DOUBLE) "
        f"FROM read_parquet('{sf01}/lineitem.parquet')" for c in cols)
    assert_same_rows(got, duck(sf01).execute(sql).fetchall(), rel=1e-7)


def test_split_and_folds_on_labels(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    counts = {r.quality: r["count"] for r in labels.groupBy("quality").count().collect()}
    split = sampling.stratified_split(labels, "quality", 42, 0.2)
    got = Counter((r.quality, r.split) for r in split.collect())
    n = sum(counts.values())
    assert got[(0, "test")] + got[(1, "test")] == math.ceil(0.2 * n)
    quotas = sampling.split_quotas(counts, 0.2)
    assert all(got[(c, "train")] == q for c, q in quotas.items())
    folds = Counter(r.fold for r in sampling.stratified_folds(labels, "quality", 42, 5).collect())
    assert max(folds.values()) - min(folds.values()) <= 1


def test_metrics_on_labels(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select(
        F.lit("toxic_as_guess").alias("model"), F.col("quality").alias("Survived"),
        F.col("toxic").alias("prediction"), F.col("toxic").cast("double").alias("score"))
    rates = metrics.with_rates(metrics.confusion(labels, ["model"])).first()
    rows = labels.collect()
    tp = sum(1 for r in rows if r.prediction == 1 and r.Survived == 1)
    fp = sum(1 for r in rows if r.prediction == 1 and r.Survived == 0)
    assert (rates.tp, rates.fp) == (tp, fp)
    auc = metrics.roc_auc(labels, ["model"]).first()
    pos = [r.score for r in rows if r.Survived == 1]
    neg = [r.score for r in rows if r.Survived == 0]
    brute = sum((1.0 if p > q else 0.5 if p == q else 0.0) for p in pos for q in neg) / (len(pos) * len(neg))
    assert abs(auc.roc_auc - brute) < 1e-12


def test_missing_and_rates_on_events(spark, sf01):
    ev = spark.read.parquet(f"{sf01}/events.parquet")
    miss = {r.column_name: r.missing for r in profile.missing_counts(ev).collect()}
    direct = ev.select([F.count_if(F.col(c).isNull()).alias(c) for c in ev.columns]).first().asDict()
    assert miss == {k: v for k, v in direct.items() if v > 0}
