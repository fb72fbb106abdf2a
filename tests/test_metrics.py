"""Metrics against a published confusion matrix and brute-force definitions."""

from __future__ import annotations

import random

from keelson.operators import metrics


def _rows(spark, counts):
    rows = []
    for (y, p), n in counts.items():
        rows += [("m", y, p, 0.9 if p else 0.1)] * n
    return spark.createDataFrame(rows, "model string, Survived int, prediction int, score double")


def test_golden_report(spark):
    df = _rows(spark, {(0, 0): 95, (0, 1): 15, (1, 0): 20, (1, 1): 49})
    rec = metrics.evaluation_record(df, ["model"], score=None).first()
    assert (rec.accuracy, rec.precision, rec.recall, rec.f1_score) == (0.8045, 0.7656, 0.7101, 0.7368)
    rep = rec.classification_report
    assert [round(rep["0"][k], 4) for k in ("precision", "recall", "f1-score")] == [0.8261, 0.8636, 0.8444]
    assert [round(rep["macro avg"][k], 4) for k in ("precision", "recall", "f1-score")] == [0.7959, 0.7869, 0.7906]
    assert [round(rep["weighted avg"][k], 4) for k in ("precision", "recall", "f1-score")] == [0.8028, 0.8045, 0.8030]
    assert rep["0"]["support"] == 110 and rep["1"]["support"] == 69 and rep["macro avg"]["support"] == 179


def test_no_positive_predictions(spark):
    df = _rows(spark, {(0, 0): 5, (1, 0): 3})
    r = metrics.with_rates(metrics.confusion(df, ["model"])).first()
    assert (r.precision, r.recall, r.f1_score) == (0.0, 0.0, 0.0)


def _auc_brute(ys, ss):
    pos = [s for y, s in zip(ys, ss) if y == 1]
    neg = [s for y, s in zip(ys, ss) if y == 0]
    if not pos or not neg:
        return None
    total = sum((1.0 if p > n else 0.5 if p == n else 0.0) for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_auc_matches_pairwise_count(spark):
    rng = random.Random(5)
    rows = []
    for g in ("a", "b"):
        for _ in range(400):
            rows.append((g, rng.randint(0, 1), rng.randint(0, 40) / 40.0))
    df = spark.createDataFrame(rows, "model string, Survived int, score double")
    got = {r.model: r.roc_auc for r in metrics.roc_auc(df, ["model"]).collect()}
    for g in ("a", "b"):
        ys = [y for m, y, _ in rows if m == g]
        ss = [s for m, _, s in rows if m == g]
        assert abs(got[g] - _auc_brute(ys, ss)) < 1e-12


def test_auc_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(metrics, "SCORES_PER_BUCKET", 7)
    rng = random.Random(9)
    rows = [("m", rng.randint(0, 1), rng.random()) for _ in range(300)]
    rows += [("m", 1, 0.5)] * 20 + [("m", 0, 0.5)] * 15
    df = spark.createDataFrame(rows, "model string, Survived int, score double")
    got = metrics.roc_auc(df, ["model"]).first().roc_auc
    assert abs(got - _auc_brute([r[1] for r in rows], [r[2] for r in rows])) < 1e-12


def test_auc_edge_cases(spark):
    tied = spark.createDataFrame([("m", 0, 0.3), ("m", 1, 0.3)], "model string, Survived int, score double")
    assert metrics.roc_auc(tied, ["model"]).first().roc_auc == 0.5
    one = spark.createDataFrame([("m", 1, 0.3), ("m", 1, 0.7)], "model string, Survived int, score double")
    assert metrics.roc_auc(one, ["model"]).first().roc_auc is None


def test_auc_with_a_hot_score(spark, monkeypatch):
    # A third of the rows share one score; buckets must still give the exact answer.
    monkeypatch.setattr(metrics, "SCORES_PER_BUCKET", 5)
    rng = random.Random(11)
    rows = [("m", rng.randint(0, 1), round(rng.random(), 3)) for _ in range(400)]
    rows += [("m", i % 2, 0.42) for i in range(200)]
    df = spark.createDataFrame(rows, "model string, Survived int, score double")
    got = metrics.roc_auc(df, ["model"]).first().roc_auc
    assert abs(got - _auc_brute([r[1] for r in rows], [r[2] for r in rows])) < 1e-12
