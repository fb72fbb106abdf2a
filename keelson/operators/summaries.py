"""Mergeable column summaries: profile each part of a table once, then any union of parts.

A part's summary holds counts, extremes and sums of every column, a sketch of its
distinct values, and for numeric columns values at evenly spaced ranks.  Merging adds
them up, so the profile of all parts never reads the rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions import q
from keelson.operators.ranking import quantile_buckets, running_total_before

# 8 KB a sketch: the distinct count is within 5% with a chance above 99.99%.
SKETCH_BITS = 13
# Values kept at evenly spaced ranks: the median's rank is off by 0.4% of the rows at most.
RANKS = 128
MEDIAN_BUCKET_ROWS = 500_000

SUMMARY = ("column_name string, rows bigint, nulls bigint, sketch binary, min double, max double, "
           "total decimal(38,10), rest double, ranks array<double>")


def _summary(field: T.StructField) -> Column:
    x = F.col(q(field.name))
    sketch = F.hll_sketch_agg(x.cast("string"), F.lit(SKETCH_BITS))
    common = [F.lit(field.name), F.count(F.lit(1)), F.count_if(x.isNull()), sketch]
    if not isinstance(field.dataType, T.NumericType):
        return F.struct(*common, *[F.lit(None)] * 5)
    number = F.nanvl(x.cast("double"), F.lit(None).cast("double"))
    # Decimal sums don't depend on the order of rows; only huge values are summed as doubles.
    exact = number.try_cast("decimal(28,10)")
    points = F.array(*[F.lit((i + 0.5) / RANKS) for i in range(RANKS)])
    return F.struct(*common, F.min(number), F.max(number), F.sum(exact), F.sum(F.when(exact.isNull(), number)),
                    F.percentile_approx(number, points, 10_000))


def summarize(df: DataFrame, part: str, columns) -> DataFrame:
    """One row per value of ``part``, with the summaries of ``columns`` in the array ``summary``."""
    found = F.array(*[_summary(df.schema[c]).cast(f"struct<{SUMMARY}>") for c in columns])
    return df.groupBy(q(part)).agg(found.alias("summary"))


def _medians(summaries: DataFrame) -> DataFrame:
    """Per column, the kept value at which half of the rows are reached."""
    weighted = summaries.where(F.size("ranks") > 0).select(
        "column_name", F.explode("ranks").alias("v"), (F.col("rows") - F.col("nulls")).alias("w"))
    values = weighted.groupBy("column_name", "v").agg(F.sum("w").alias("w"))
    size = values.agg(F.count(F.lit(1)), F.count_distinct("column_name")).first()
    buckets = 1 + size[0] // MEDIAN_BUCKET_ROWS
    ranked = running_total_before(quantile_buckets(values, "v", "b", buckets), ["column_name"], "b", ["v"], "w", "before",
                                  n_buckets_bound=buckets * max(1, size[1]))
    half = values.groupBy("column_name").agg((F.sum("w") / 2).alias("half"))
    return ranked.join(half, "column_name").where(F.col("before") + F.col("w") >= F.col("half")) \
        .groupBy("column_name").agg(F.min("v").alias("median"))


def merge_summaries(parts: DataFrame, columns) -> DataFrame:
    """Profile of all parts together, one row per column: rows, nulls, distinct_values (within
    5%), and min, max, mean and median (an occurring value whose rank is within 1% of the
    rows) of numeric columns.  Without parts every column has 0 rows."""
    each = parts.select(F.inline("summary"))
    total = F.sum("total").cast("double") + F.coalesce(F.sum("rest"), F.lit(0.0))
    numbers = F.sum(F.when(F.col("min").isNotNull(), F.col("rows") - F.col("nulls")))
    merged = each.groupBy("column_name").agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_values"),
        F.min("min").alias("min"), F.max("max").alias("max"), (total / numbers).alias("mean"))
    names = parts.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(merged, "column_name", "left").join(_medians(each), "column_name", "left") \
        .fillna(0, ["rows", "nulls", "distinct_values"])
