"""Exact running totals over a global order, without a single-task window.

A window ordered over a whole class (two tasks for a binary label) or over
a whole model's scores does not scale.  Instead rows are placed in ordered
buckets, bucket totals are summed on a small table, and the running total
inside a bucket comes from a window partitioned by the bucket.  Buckets are
balanced by construction: either a uniform hash decides the order, or the
bucket edges are approximate quantiles of the (already distinct) keys.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions import q

# Rows a bucket should hold at most; the bucket count grows with the data.
ROWS_PER_BUCKET = 1_000_000
MAX_BUCKET_BITS = 16
# Small tables up to this many rows are broadcast; the bound is known in advance.
BROADCAST_ROWS = 2_000_000


def bucket_bits(n_rows: int) -> int:
    """Number of hash bits so that each bucket expects at most ROWS_PER_BUCKET rows."""
    if n_rows <= ROWS_PER_BUCKET:
        return 0
    return min(MAX_BUCKET_BITS, math.ceil(math.log2(n_rows / ROWS_PER_BUCKET)))


def null_mask(cols) -> Column:
    """A bit per column telling whether it is NULL, so NULLs hash apart from values."""
    bits = [F.when(F.col(q(c)).isNull(), F.lit(1 << (i % 62))).otherwise(F.lit(0)) for i, c in enumerate(cols)]
    return F.aggregate(F.array(*bits), F.lit(0).cast("long"), lambda a, b: a + b) if bits else F.lit(0)


def hash_order(cols, seed: int) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of the row content; together a seeded total order."""
    mask = null_mask(cols)
    values = [F.col(q(c)) for c in cols]
    h1 = F.xxhash64(F.lit(seed), F.lit("order-1"), mask, *values)
    h2 = F.xxhash64(F.lit(seed), F.lit("order-2"), mask, *values)
    return h1, h2


def hash_bucket(h: Column, bits: int) -> Column:
    """Order-preserving bucket of a signed 64-bit hash: its top ``bits`` bits."""
    if bits == 0:
        return F.lit(0).cast("long")
    return F.shiftright(h, 64 - bits)


def quantile_buckets(df: DataFrame, col: str, out: str, n_buckets: int) -> DataFrame:
    """Order-preserving bucket index from approximate quantile edges of ``col``.

    The edges' rank error is a tenth of a bucket, so more buckets are smaller ones.
    """
    if n_buckets <= 1:
        return df.withColumn(out, F.lit(0.0))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    edges = sorted(set(df.approxQuantile(col, probs, min(1e-3, 0.1 / n_buckets))))
    splits = [-math.inf] + [e for e in edges if math.isfinite(e)] + [math.inf]
    return Bucketizer(splits=splits, inputCol=col, outputCol=out, handleInvalid="keep").transform(df)


def running_total_before(
    df: DataFrame,
    group_cols: list,
    bucket_col: str,
    order_cols: list,
    value_col: str,
    out_col: str,
    n_buckets_bound: int,
) -> DataFrame:
    """Add ``out_col``: sum of ``value_col`` over rows of the same group that come
    strictly earlier in the order (bucket, order_cols...).

    Column names are plain (not back-quoted); group columns must not be NULL.
    ``n_buckets_bound`` bounds the number of distinct buckets per group; with
    the number of groups it bounds the size of the broadcast bucket table.
    """
    gcols = [F.col(q(c)) for c in group_cols]
    totals = df.groupBy(*gcols, F.col(bucket_col)).agg(F.sum(value_col).alias("_bucket_total"))
    w_bucket = (
        Window.partitionBy(*gcols).orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.withColumn(
        "_bucket_start", F.coalesce(F.sum("_bucket_total").over(w_bucket), F.lit(0))
    ).drop("_bucket_total")
    if n_buckets_bound <= BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    w_in = (
        Window.partitionBy(*gcols, F.col(bucket_col)).orderBy(*[F.col(q(c)) for c in order_cols])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within = df.withColumn("_in_bucket", F.coalesce(F.sum(value_col).over(w_in), F.lit(0)))
    joined = within.join(offsets, on=[*group_cols, bucket_col], how="inner")
    return joined.withColumn(out_col, F.col("_bucket_start") + F.col("_in_bucket")).drop(
        "_bucket_start", "_in_bucket"
    )
