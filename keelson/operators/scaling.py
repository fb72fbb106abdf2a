"""Standardisation fitted on training rows: centre, divide by population deviation.

MLlib's StandardScaler does not centre by default and uses the sample
deviation, so the fit is two aggregations and the transform a projection.  A
constant feature keeps a scale of 1.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import q

# Sums of parts below this stay exact for eight thousand million rows.
PART = 2 ** 30


@dataclass(frozen=True)
class ScalerParams:
    features: tuple
    means: tuple
    stds: tuple

    @property
    def scales(self) -> tuple:
        return tuple(1.0 if (s is None or s == 0.0) else s for s in self.stds)

    def as_dict(self) -> dict:
        return {"features": list(self.features), "means": list(self.means), "stds": list(self.stds)}

    @staticmethod
    def from_dict(d: dict) -> "ScalerParams":
        return ScalerParams(tuple(d["features"]), tuple(d["means"]), tuple(d["stds"]))


def _whole_parts(unit: Column) -> tuple[Column, Column]:
    """A number from 0 to 1 as two whole ones: unit * PART, and what that leaves, times PART again."""
    first = F.floor(unit * F.lit(float(PART)))
    return first, F.floor((unit * F.lit(float(PART)) - first) * F.lit(float(PART)))


def fit_scaler(df: DataFrame, features) -> ScalerParams:
    """Mean and population deviation of every feature, the same for any row order.

    Values are mapped to 0..1 between the feature's extremes and summed as whole numbers, since
    sums of doubles depend on their order.  Two aggregations over the rows.
    """
    values = [F.col(q(c)).cast("double") for c in features]
    ends = df.agg(*[F.struct(F.min(x).alias("lo"), F.max(x).alias("hi")) for x in values]).first()
    exprs = []
    for x, end in zip(values, ends):
        width = (end["hi"] - end["lo"] if end["lo"] is not None else 0.0) or 1.0
        unit = (x - F.lit(end["lo"])) / F.lit(width)
        exprs += [F.sum(part) for y in (unit, unit * unit) for part in _whole_parts(y)] + [F.count(x)]
    sums = df.agg(*exprs).first()
    means, stds = [], []
    for i, end in enumerate(ends):
        *parts, n = sums[5 * i:5 * i + 5]
        if not n:
            means.append(None)
            stds.append(None)
            continue
        total, squares = (Fraction(parts[j] * PART + parts[j + 1], PART * PART) for j in (0, 2))
        unit_mean = total / n
        spread = max(squares / n - unit_mean * unit_mean, Fraction(0))
        means.append(float(Fraction(end["lo"]) + unit_mean * Fraction(end["hi"] - end["lo"])))
        stds.append(math.sqrt(spread) * (end["hi"] - end["lo"]))
    return ScalerParams(tuple(features), tuple(means), tuple(stds))


def scaler_frame(spark: SparkSession, params: ScalerParams) -> DataFrame:
    """The fitted parameters as rows: feature, position, mean, std, scale."""
    rows = [
        (f, i + 1, params.means[i], params.stds[i], params.scales[i])
        for i, f in enumerate(params.features)
    ]
    return spark.createDataFrame(
        rows, "feature string, position int, mean double, std double, scale double"
    )


def scale_expressions(params: ScalerParams) -> dict:
    """Column expressions (value - mean) / scale, as doubles."""
    out = {}
    for f, m, s in zip(params.features, params.means, params.scales):
        out[f] = (F.col(q(f)).cast("double") - F.lit(float(m))) / F.lit(float(s))
    return out


def scale_sql(params: ScalerParams) -> list[str]:
    """The same expressions as SQL text, for a saved SQLTransformer stage."""
    out = []
    for f, m, s in zip(params.features, params.means, params.scales):
        out.append(f"(CAST({q(f)} AS DOUBLE) - CAST({float(m)!r} AS DOUBLE)) / CAST({float(s)!r} AS DOUBLE) AS {q(f)}")
    return out


def apply_scaler(df: DataFrame, params: ScalerParams) -> DataFrame:
    return df.withColumns(scale_expressions(params))
