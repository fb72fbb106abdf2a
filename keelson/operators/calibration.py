"""Scores corrected so that they can be read as probabilities."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import q


def calibrate(known: DataFrame, rows: DataFrame, model: str = "model", label: str = "Survived", score: str = "score",
              out: str = "calibrated_score") -> DataFrame:
    """``rows`` with ``out``: each model's monotone least-squares fit of label on score, learned from ``known``.

    Between two known scores the fit is a straight line, beyond them it is constant.  A model
    without known rows gets null.  One fit per model; equal scores are merged before it.
    """
    merged = known.groupBy(q(model), F.col(q(score)).alias("_x")).agg(F.avg(q(label)).alias("_y"), F.count(F.lit(1)).cast("double").alias("_w"))
    names = sorted(r[0] for r in merged.select(q(model)).distinct().collect())
    parts = [rows.where(~F.coalesce(F.col(q(model)).isin(names), F.lit(False))).withColumn(out, F.lit(None).cast("double"))]
    for name in names:
        fitted = IsotonicRegression(featuresCol="_x", labelCol="_y", weightCol="_w", predictionCol="_fit") \
            .fit(merged.where(F.col(q(model)) == name))
        scored = fitted.transform(rows.where(F.col(q(model)) == name).withColumn("_x", F.col(q(score))))
        parts.append(scored.withColumn(out, F.least(F.greatest("_fit", F.lit(0.0)), F.lit(1.0))).drop("_x", "_fit"))
    return reduce(DataFrame.unionByName, parts)
