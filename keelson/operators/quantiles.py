"""Exact, interpolated percentiles that stay exact at any number of distinct values.

Spark's ``percentile`` keeps every distinct value of a group in one buffer.
That is fine for ages or fares, not for an id column.  ``exact_percentiles``
first estimates distinct counts; groups within the bound use ``percentile``,
larger ones take a distributed path: values are reduced to (value, count),
ordered buckets come from approximate quantiles, a running total gives
each distinct value the range of 0-based ranks it occupies, and only the
few rows holding the wanted ranks are kept.

The percentile p of n sorted values is x[floor(h)] + (h - floor(h)) *
(x[floor(h) + 1] - x[floor(h)]) with h = (n - 1) * p.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import q
from keelson.operators.ranking import quantile_buckets, running_total_before

# Distinct values a single aggregation buffer may hold.
DISTINCT_IN_MEMORY = 1_000_000
VALUES_PER_BUCKET = 500_000


def _value(c: str):
    x = F.col(q(c)).cast("double")
    return F.when(~F.isnan(x), x)


def _long(df: DataFrame, columns, group_cols) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), _value(c).alias("_v")) for c in columns])
    return df.select(*[F.col(q(g)) for g in group_cols], F.explode(entries).alias("_e")).select(
        *[F.col(q(g)) for g in group_cols], F.col("_e.column_name").alias("column_name"), F.col("_e._v").alias("_v")
    ).where(F.col("_v").isNotNull())


def _interpolated(lo: str, hi: str, frac: str):
    return F.col(lo) + F.col(frac) * (F.col(hi) - F.col(lo))


def percentiles_in_memory(df: DataFrame, columns, probs, group_cols=()) -> DataFrame:
    """Rows: group columns, column_name, n, q0..q{k-1}, using ``percentile``."""
    long = _long(df, columns, group_cols)
    keys = [F.col(q(g)) for g in group_cols] + [F.col("column_name")]
    arr = F.percentile("_v", F.array(*[F.lit(float(p)) for p in probs]))
    out = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), arr.alias("_qs"))
    return out.select(*keys, "n", *[F.col("_qs")[i].alias(f"q{i}") for i in range(len(probs))])


def percentiles_distributed(df: DataFrame, columns, probs, group_cols=()) -> DataFrame:
    """Same result as :func:`percentiles_in_memory`, with no group held in one task."""
    long = _long(df, columns, group_cols)
    part = [*group_cols, "column_name"]
    keys = [F.col(q(c)) for c in part]
    counts = long.groupBy(*keys, F.col("_v")).agg(F.count(F.lit(1)).alias("_c"))
    sizes = counts.agg(F.count(F.lit(1)).alias("d"), F.count_distinct(*keys).alias("g")).first()
    n_buckets = max(1, min(1 << 16, sizes["d"] // VALUES_PER_BUCKET + 1))
    bucketed = quantile_buckets(counts, "_v", "_b", n_buckets)
    ranked = running_total_before(bucketed, part, "_b", ["_v"], "_c", "_before",
                                  n_buckets_bound=n_buckets * max(1, sizes["g"]))
    totals = counts.groupBy(*keys).agg(F.sum("_c").alias("n"))
    targets = {}
    for i, p in enumerate(probs):
        h = (F.col("n") - 1) * F.lit(float(p))
        targets[f"_lo{i}"] = F.floor(h)
        targets[f"_hi{i}"] = F.least(F.floor(h) + 1, F.col("n") - 1)
        targets[f"_fr{i}"] = h - F.floor(h)
    wanted = totals.withColumns(targets)
    hit_cols = [c for i in range(len(probs)) for c in (f"_lo{i}", f"_hi{i}")]
    joined = ranked.join(F.broadcast(wanted) if sizes["g"] <= 100_000 else wanted, on=part, how="inner")
    inside = F.lit(False)
    for c in hit_cols:
        inside = inside | ((F.col("_before") <= F.col(c)) & (F.col(c) < F.col("_before") + F.col("_c")))
    picked = joined.where(inside)
    aggs = [F.first("n").alias("n")]
    for c in hit_cols:
        holds = (F.col("_before") <= F.col(c)) & (F.col(c) < F.col("_before") + F.col("_c"))
        aggs.append(F.min(F.when(holds, F.col("_v"))).alias(f"x{c}"))
    for i in range(len(probs)):
        aggs.append(F.first(f"_fr{i}").alias(f"_fr{i}"))
    values = picked.groupBy(*keys).agg(*aggs)
    return values.select(
        *keys, "n", *[_interpolated(f"x_lo{i}", f"x_hi{i}", f"_fr{i}").alias(f"q{i}") for i in range(len(probs))]
    )


def exact_percentiles(df: DataFrame, columns, probs, group_cols=(), bound: int = DISTINCT_IN_MEMORY) -> DataFrame:
    """Exact percentiles per group and column, choosing the method by distinct count."""
    columns = list(columns)
    if not columns:
        raise ValueError("no columns")
    est = df.groupBy(*[F.col(q(g)) for g in group_cols]).agg(
        *[F.approx_count_distinct(_value(c)).alias(f"d{i}") for i, c in enumerate(columns)]
    )
    per_col = est.agg(*[F.max(f"d{i}").alias(f"d{i}") for i in range(len(columns))]).first()
    small = [c for i, c in enumerate(columns) if (per_col[f"d{i}"] or 0) <= bound]
    large = [c for c in columns if c not in small]
    parts = []
    if small:
        parts.append(percentiles_in_memory(df, small, probs, group_cols))
    if large:
        parts.append(percentiles_distributed(df, large, probs, group_cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
