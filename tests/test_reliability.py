"""Calibration, confidence intervals and exchanged features against plain versions."""

from __future__ import annotations

import numpy as np
import pytest
from keelson.operators.calibration import calibrate
from keelson.operators.intervals import metric_intervals


def plain_monotone(scores, labels):
    xs = np.unique(scores)
    blocks = []
    for x in xs:
        y = labels[scores == x]
        blocks.append([y.sum(), len(y), 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            s, n, k = blocks.pop()
            blocks[-1] = [blocks[-1][0] + s, blocks[-1][1] + n, blocks[-1][2] + k]
    return xs, np.repeat([s / n for s, n, _ in blocks], [k for *_, k in blocks])


def test_calibration_is_the_monotone_fit(spark):
    rng, known, rows = np.random.default_rng(4), [], []
    for model in ("one", "two"):
        score = np.round(rng.random(800), 2 if model == "one" else 6)
        known += [(model, float(s), int(rng.random() < s * s)) for s in score]
        rows += [(model, float(s), None) for s in [0.0, 1.0, *rng.random(50), *score[:50]]]
    rows.append(("new", 0.5, None))
    schema = "model string, score double, Survived int"
    got = calibrate(spark.createDataFrame(known, schema).repartition(5), spark.createDataFrame(rows, schema)).collect()
    assert len(got) == len(rows)
    for model in ("one", "two"):
        own = [(s, y) for m, s, y in known if m == model]
        xs, fit = plain_monotone(np.array([s for s, _ in own]), np.array([y for _, y in own]))
        for r in got:
            if r.model == model:
                assert abs(r.calibrated_score - np.interp(r.score, xs, fit)) < 1e-9
    assert [r.calibrated_score for r in got if r.model == "new"] == [None]


def test_intervals_agree_with_plain_resampling(spark):
    rng, n = np.random.default_rng(6), 400
    y = rng.random(n) < 0.4
    score = np.round(np.clip(rng.normal(0.4 + 0.2 * y, 0.2), 0, 1), 2)
    rows = [("m", int(a), int(s > 0.5), float(s)) for a, s in zip(y, score)] + [("one label", 1, 1, 0.5)] * 3
    df = spark.createDataFrame(rows, "model string, Survived int, prediction int, score double")
    got = {(r.model, r.metric): r for r in metric_intervals(df).collect()}
    again = {(r.model, r.metric): r for r in metric_intervals(df.orderBy("score").repartition(3)).collect()}
    assert got == again and len(got) == 4
    draws = {"accuracy": [], "roc_auc": []}
    for _ in range(3000):
        i = rng.integers(0, n, n)
        a, s = y[i], score[i]
        draws["accuracy"].append(np.mean(a == (s > 0.5)))
        pos, neg = np.sort(s[a]), np.sort(s[~a])
        draws["roc_auc"].append((np.searchsorted(neg, pos).sum() + np.searchsorted(neg, pos, "right").sum()) / 2 / len(pos) / len(neg))
    for metric, values in draws.items():
        r, ends = got["m", metric], np.percentile(values, [2.5, 97.5])
        assert r.n == n and r.low <= r.value <= r.high
        assert abs(np.array([r.low, r.high]) - ends).max() < 0.1 * (ends[1] - ends[0])
    assert got["one label", "roc_auc"][3:] == (None, None, None) and got["one label", "accuracy"][3:] == (1.0, 1.0, 1.0)
