"""Confidence intervals of accuracy and ROC AUC by resampling, all resamples in one pass.

A resample gives every row a Poisson weight, which is how often large draws with
replacement take it.  Rows with the same score and label share one weight, drawn from a generator that
their values seed, so neither partitions nor row order matter.  Scores are dealt into
ordered buckets; a bucket counts its own pairs of survivors and others, and adds up for
the pairs with lower buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import q
from keelson.operators.metrics import confusion, roc_auc, with_rates
from keelson.operators.ranking import quantile_buckets

RESAMPLES = 1000
SCORES_PER_BUCKET = 5_000


def _weights(key: int, n: int, resamples: int) -> np.ndarray:
    return np.random.Generator(np.random.Philox(key=key & (1 << 64) - 1)).poisson(n, resamples).astype(float)


def _bucket_sums(resamples: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        pos, neg, right, pairs = np.zeros((4, resamples))
        for _, tied in rows.sort_values(["_score", "_key"]).groupby("_score", sort=True):
            p, n = np.zeros((2, resamples))
            for key, count, y, ok in zip(tied["_key"], tied["_n"], tied["_y"], tied["_ok"]):
                w = _weights(key, count, resamples)
                right += w * ok
                if y:
                    p += w
                else:
                    n += w
            pairs += p * (neg + n / 2)
            pos += p
            neg += n
        return pd.DataFrame({"_model": rows["_model"][:1], "_bucket": rows["_bucket"][:1], "pos": [pos], "neg": [neg],
                             "right": [right], "pairs": [pairs]})
    return run


def _ends(level: float):
    tails = [50 * (1 - level), 50 * (1 + level)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, pos = None, None

        def ends() -> pd.DataFrame:
            with np.errstate(divide="ignore", invalid="ignore"):
                found = {"accuracy": right / (pos + neg), "roc_auc": pairs / (pos * neg)}
            usable = {m: v[np.isfinite(v)] for m, v in found.items()}
            lows = [np.percentile(v, tails) if len(v) else [None, None] for v in usable.values()]
            return pd.DataFrame({"_model": model, "metric": list(found), "low": [x[0] for x in lows], "high": [x[1] for x in lows]})

        for batch in batches:
            for r in batch.itertuples(index=False):
                if r[0] != model or pos is None:
                    if pos is not None:
                        yield ends()
                    model, pos, neg, right, pairs = r[0], 0.0, 0.0, 0.0, 0.0
                pairs = pairs + r[5] + r[2] * neg
                pos, neg, right = pos + r[2], neg + r[3], right + r[4]
        if pos is not None:
            yield ends()
    return run


def metric_intervals(scored: DataFrame, model: str = "model", label: str = "Survived", pred: str = "prediction",
                     score: str = "score", level: float = 0.95, resamples: int = RESAMPLES, seed: int = 42) -> DataFrame:
    """One row per model and metric (accuracy, roc_auc): n, value, low and high.

    AUC is null for a model whose rows all have one label, and so are its ends.
    """
    y, ok = F.col(q(label)).cast("int"), (F.col(q(label)) == F.col(q(pred))).cast("int")
    counts = scored.groupBy(F.col(q(model)).alias("_model"), F.col(q(score)).alias("_score"), y.alias("_y"), ok.alias("_ok")) \
        .agg(F.count(F.lit(1)).alias("_n")).withColumn("_key", F.xxhash64(F.lit(seed), "_model", "_score", "_y", "_ok"))
    n_buckets = min(1 << 16, counts.count() // SCORES_PER_BUCKET + 1)
    dealt = quantile_buckets(counts, "_score", "_bucket", n_buckets)
    vectors = "pos array<double>, neg array<double>, `right` array<double>, pairs array<double>"
    sums = dealt.groupBy("_model", "_bucket").applyInPandas(_bucket_sums(resamples), f"_model string, _bucket double, {vectors}")
    ends = sums.repartition("_model").sortWithinPartitions("_model", "_bucket") \
        .mapInPandas(_ends(level), "_model string, metric string, low double, high double")
    rates = with_rates(confusion(scored, [q(model)], label, pred)).select(F.col(q(model)).alias("_model"), "n", "accuracy")
    auc = roc_auc(scored, [model], label, score).select(F.col(q(model)).alias("_model"), "roc_auc")
    values = rates.join(auc, "_model").select("_model", "n", F.explode(F.create_map(
        F.lit("accuracy"), "accuracy", F.lit("roc_auc"), "roc_auc")).alias("metric", "value"))
    known = F.col("value").isNotNull()
    return values.join(ends, ["_model", "metric"], "left").select(
        F.col("_model").alias(model), "metric", "n", "value", *[F.when(known, F.col(c)).alias(c) for c in ("low", "high")])
