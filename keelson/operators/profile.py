"""Profiles of a table: shape, summaries, gaps, distributions, rates, correlations.

Each profile is one aggregation (or two, where a statistic of the whole
table feeds a second pass), returned as a tidy table rather than a chart.
Wide one-row aggregates are turned into rows with ``inline`` on that single
row, never by collecting data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions import q
from keelson.operators.cleaning import numeric_columns
from keelson.operators.quantiles import (
    DISTINCT_IN_MEMORY,
    exact_percentiles,
    percentiles_distributed,
    percentiles_in_memory,
)

HIST_BINS = 30
KDE_POINTS = 200


def table_info(df: DataFrame) -> DataFrame:
    """position, column_name, data_type, non_null and rows for every column."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.col(q(c))).alias(f"_nn{i}") for i, c in enumerate(df.columns)
    ]
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"), F.col("_rows").alias("rows"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def missing_counts(df: DataFrame) -> DataFrame:
    """column_name and missing for every column with at least one NULL."""
    aggs = [F.count_if(F.col(q(c)).isNull()).alias(f"_m{i}") for i, c in enumerate(df.columns)]
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing"))
        for i, c in enumerate(df.columns)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*entries))).where(F.col("missing") > 0)


def _nan_to_null(c: str):
    x = F.col(q(c)).cast("double")
    return F.when(~F.isnan(x), x)


def describe(df: DataFrame, columns: list | None = None, approx_accuracy: int | None = None) -> DataFrame:
    """count, mean, sample std, min, quartiles, max per numeric column.

    Exact quartiles interpolate linearly at (count - 1) * p and stay exact at
    any number of distinct values (:mod:`keelson.operators.quantiles`).
    ``approx_accuracy`` uses ``percentile_approx`` instead, whose rank error
    is at most count / accuracy.
    """
    if columns is None:
        columns = [name for _, name in numeric_columns(df.schema)]
    if not columns:
        return df.sparkSession.createDataFrame(
            [], "column_name string, count bigint, mean double, std double, min double, p25 double, "
                "p50 double, p75 double, max double")
    aggs = []
    for i, c in enumerate(columns):
        x = _nan_to_null(c)
        aggs += [
            F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"),
        ]
        if approx_accuracy:
            aggs.append(F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)),
                                            F.lit(approx_accuracy)).alias(f"qs{i}"))
    entries = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
            F.col(f"mean{i}").cast("double").alias("mean"),
            F.when(F.col(f"n{i}") >= 2, F.col(f"sd{i}")).cast("double").alias("std"),
            F.col(f"min{i}").cast("double").alias("min"),
            *([F.col(f"qs{i}")[k].cast("double").alias(f"p{k}") for k in range(3)] if approx_accuracy else []),
            F.col(f"max{i}").cast("double").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    if approx_accuracy:
        stats = df.agg(*aggs).select(F.inline(F.array(*entries)))
        return stats.select("column_name", "count", "mean", "std", "min",
                            F.col("p0").alias("p25"), F.col("p1").alias("p50"), F.col("p2").alias("p75"), "max")
    # One pass gives the statistics and the distinct estimates that pick the
    # quartile method; the quartiles are a second pass.
    row = df.agg(*aggs, *[F.approx_count_distinct(_nan_to_null(c)).alias(f"d{i}")
                          for i, c in enumerate(columns)]).first()
    small = [c for i, c in enumerate(columns) if row[f"d{i}"] <= DISTINCT_IN_MEMORY]
    large = [c for c in columns if c not in small]
    parts = []
    if small:
        parts.append(percentiles_in_memory(df, small, [0.25, 0.5, 0.75]))
    if large:
        parts.append(percentiles_distributed(df, large, [0.25, 0.5, 0.75]))
    quart = parts[0]
    for p in parts[1:]:
        quart = quart.unionByName(p)
    quart = quart.select("column_name", F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"))

    def num(v):
        return None if v is None else float(v)

    stat_rows = [
        (c, int(row[f"n{i}"]), num(row[f"mean{i}"]),
         num(row[f"sd{i}"]) if row[f"n{i}"] >= 2 else None, num(row[f"min{i}"]), num(row[f"max{i}"]))
        for i, c in enumerate(columns)
    ]
    stats = df.sparkSession.createDataFrame(
        stat_rows, "column_name string, count bigint, mean double, std double, min double, max double")
    return stats.join(F.broadcast(quart), "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def class_balance(df: DataFrame, label: str = "Survived") -> DataFrame:
    """Rows and percent of the non-NULL total per label value, keyed by value."""
    counts = df.where(F.col(q(label)).isNotNull()).groupBy(q(label)).agg(F.count(F.lit(1)).alias("passengers"))
    # The window runs over the aggregated table: one row per label value.
    total = F.sum("passengers").over(Window.partitionBy())
    return counts.withColumn("percent", 100.0 * F.col("passengers") / total)


def rate_by_groups(df: DataFrame, keys: list, label: str = "Survived") -> DataFrame:
    """Mean label per value of each key separately, in one scan: grouping, key,
    passengers, survival_rate.  NULL keys are left out of their grouping only."""
    pairs = F.array(*[
        F.struct(F.lit(k).alias("grouping"), F.col(q(k)).cast("int").alias("key")) for k in keys
    ])
    exploded = df.select(F.col(q(label)).alias("_y"), F.explode(pairs).alias("_g")).where(F.col("_g.key").isNotNull())
    return exploded.groupBy(F.col("_g.grouping").alias("grouping"), F.col("_g.key").alias("key")).agg(
        F.count(F.lit(1)).alias("passengers"), F.avg("_y").alias("survival_rate")
    )


def correlation_pairs(df: DataFrame, columns: list) -> DataFrame:
    """Pearson r for every pair (col_a later than col_b) over rows where both are
    present; NULL for fewer than 2 rows or a column constant on those rows.

    Rows are grouped by their pattern of NULLs (at most 2^k groups for k
    nullable columns, usually a handful).  Per group one aggregation sums the
    centred values, their squares and cross products, and keeps minima and
    maxima; a pair then adds up the groups where both of its columns are
    present.  The work per row is a fixed set of multiply-adds in generated
    code, and only the small per-group table reaches the driver.
    """
    spark = df.sparkSession
    xs = {c: _nan_to_null(c) for c in columns}
    centres = df.agg(*[F.avg(x).alias(f"a{i}") for i, x in enumerate(xs.values())]).first()
    shift = [centres[f"a{i}"] if centres[f"a{i}"] is not None else 0.0 for i in range(len(columns))]
    centred = [F.coalesce(xs[c] - F.lit(shift[i]), F.lit(0.0)) for i, c in enumerate(columns)]
    mask = F.concat(*[F.when(xs[c].isNull(), F.lit("0")).otherwise(F.lit("1")) for c in columns])
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(columns):
        aggs += [F.sum(centred[i]).alias(f"s{i}"), F.min(xs[c]).alias(f"lo{i}"), F.max(xs[c]).alias(f"hi{i}")]
        for j in range(i + 1):
            aggs.append(F.sum(centred[i] * centred[j]).alias(f"p{i}_{j}"))
    groups = df.groupBy(mask.alias("mask")).agg(*aggs).collect()

    rows = []
    for a_i, a in enumerate(columns):
        for b_i in range(a_i):
            b = columns[b_i]
            part = [g for g in groups if g["mask"][a_i] == "1" and g["mask"][b_i] == "1"]
            n = sum(g["n"] for g in part)
            r = None
            if n >= 2:
                lo_a, hi_a = min(g[f"lo{a_i}"] for g in part), max(g[f"hi{a_i}"] for g in part)
                lo_b, hi_b = min(g[f"lo{b_i}"] for g in part), max(g[f"hi{b_i}"] for g in part)
                if lo_a != hi_a and lo_b != hi_b:
                    sa = sum(g[f"s{a_i}"] for g in part) / n
                    sb = sum(g[f"s{b_i}"] for g in part) / n
                    cov = sum(g[f"p{a_i}_{b_i}"] for g in part) / n - sa * sb
                    va = sum(g[f"p{a_i}_{a_i}"] for g in part) / n - sa * sa
                    vb = sum(g[f"p{b_i}_{b_i}"] for g in part) / n - sb * sb
                    if va > 0 and vb > 0:
                        r = max(-1.0, min(1.0, cov / math.sqrt(va * vb)))
            rows.append((a, b, r))
    return spark.createDataFrame(rows, "col_a string, col_b string, r double")


def _range(df: DataFrame, col: str):
    row = df.agg(F.min(_nan_to_null(col)).alias("lo"), F.max(_nan_to_null(col)).alias("hi")).first()
    return row["lo"], row["hi"]


def histogram(df: DataFrame, col: str = "Age", label: str = "Survived", bins: int = HIST_BINS) -> DataFrame:
    """Equal-width bins shared by all labels; the maximum falls in the last bin and
    empty bins count 0.  Rows: label, bin, bin_start, bin_end, count."""
    x = _nan_to_null(col)
    present = df.where(x.isNotNull())
    lo, hi = _range(present, col)
    if lo is None:
        return present.select(
            F.col(q(label)), F.lit(0).alias("bin"), F.lit(0.0).alias("bin_start"),
            F.lit(0.0).alias("bin_end"), F.lit(0).cast("long").alias("count")).limit(0)
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))
    else:
        b = F.lit(0)
    counts = present.groupBy(F.col(q(label)).alias("_y"), b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = present.select(F.col(q(label)).alias("_y")).distinct().select(
        "_y", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, on=["_y", "bin"], how="left")
    return out.select(
        F.col("_y").alias(label), F.col("bin").cast("int").alias("bin"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_start"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def kde_curve(df: DataFrame, col: str = "Age", label: str = "Survived",
              points: int = KDE_POINTS, bins: int = HIST_BINS) -> DataFrame:
    """Gaussian density per label on a shared grid, scaled to histogram counts.

    Bandwidth h = s * n^(-1/5) per label (s the sample deviation).  Values are
    first reduced to distinct (label, value, count); each distinct value then
    adds its contribution to every grid point, so work is distinct values
    times grid points and partial sums combine map-side.
    """
    x = _nan_to_null(col)
    present = df.where(x.isNotNull()).select(F.col(q(label)).alias("_y"), x.alias("_x"))
    lo, hi = _range(present.withColumnRenamed("_x", col), col)
    if lo is None:
        return present.select(F.col("_y").alias(label), F.lit(0).alias("point"),
                              F.lit(0.0).alias("age"), F.lit(0.0).alias("value")).limit(0)
    step = (hi - lo) / (points - 1)
    width = (hi - lo) / bins
    stats = present.groupBy("_y").agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_x").alias("_s"))
    stats = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0)).withColumn(
        "_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    values = present.groupBy("_y", "_x").agg(F.count(F.lit(1)).alias("_c"))
    joined = values.join(F.broadcast(stats.select("_y", "_h")), on="_y", how="inner")
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    grid_x = F.lit(lo) + F.col("point") * F.lit(step)
    z = (grid_x - F.col("_x")) / F.col("_h")
    contrib = joined.select("_y", "_h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"), "_x", "_c") \
        .select("_y", "_h", "point", (F.col("_c") * F.exp(-0.5 * z * z) * F.lit(norm)).alias("_k"))
    dens = contrib.groupBy("_y", "_h", "point").agg(F.sum("_k").alias("_sum"))
    return dens.select(
        F.col("_y").alias(label), F.col("point").cast("int").alias("point"),
        (F.lit(lo) + F.col("point") * F.lit(step)).alias("age"),
        (F.col("_sum") / F.col("_h") * F.lit(width)).alias("value"),
    )


def box_stats(df: DataFrame, value: str = "Fare", keys: tuple = ("Pclass", "Survived")) -> DataFrame:
    """Quartiles, IQR, whiskers (most extreme values within 1.5 IQR) and outlier
    count per key group.  Quartiles per group (small), then one conditional pass."""
    x = _nan_to_null(value)
    present = df.where(x.isNotNull()).select(*[F.col(q(k)) for k in keys], x.alias("_v"))
    quart = exact_percentiles(present, ["_v"], [0.25, 0.5, 0.75], list(keys)).select(
        *[q(k) for k in keys], "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = quart.select(
        *[q(k) for k in keys],
        (F.col("q1") - 1.5 * F.col("iqr")).alias("_lo_fence"),
        (F.col("q3") + 1.5 * F.col("iqr")).alias("_hi_fence"),
    )
    # A row lies below the lower whisker exactly when it lies below the lower
    # fence (and likewise above), so whiskers and outliers take one pass.
    with_f = present.join(F.broadcast(fences), on=list(keys), how="inner")
    whiskers = with_f.groupBy(*[q(k) for k in keys]).agg(
        F.min(F.when(F.col("_v") >= F.col("_lo_fence"), F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= F.col("_hi_fence"), F.col("_v"))).alias("whisker_high"),
        F.count_if((F.col("_v") < F.col("_lo_fence")) | (F.col("_v") > F.col("_hi_fence"))).alias("outliers"),
    )
    return quart.join(whiskers, on=list(keys), how="inner").select(
        *[q(k) for k in keys], "n", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "outliers")


def head(df: DataFrame, order_col: str, n: int = 5) -> DataFrame:
    """The n rows with the smallest ``order_col`` (a top-k, not a full sort)."""
    return df.orderBy(F.col(q(order_col)).asc_nulls_last()).limit(n)


def schema_numeric_table(spark, schema: T.StructType) -> DataFrame:
    rows = numeric_columns(schema)
    return spark.createDataFrame(rows, "position int, column_name string")
