"""Distance between the distribution a model learned from and what it is asked about."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import q
from keelson.operators.ranking import quantile_buckets, running_total_before

VALUES_PER_BUCKET = 500_000


def _value_counts(df: DataFrame, features, group_cols=()) -> DataFrame:
    """Rows per group, feature and value."""
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(q(f)).cast("double").alias("value")) for f in features])
    return df.select(*group_cols, F.inline(entries)).groupBy(*group_cols, "feature", "value") \
        .agg(F.count(F.lit(1)).alias("n"))


def _count_below(counts: DataFrame, group_cols: list, out: str) -> DataFrame:
    """Add how many rows of the group have a smaller value; no task holds a whole group."""
    sizes = counts.agg(F.count(F.lit(1)).alias("d"), F.count_distinct(*group_cols).alias("g")).first()
    buckets = max(1, min(1 << 16, sizes["d"] // VALUES_PER_BUCKET + 1))
    return running_total_before(quantile_buckets(counts, "value", "_b", buckets), group_cols, "_b", ["value"], "n", out,
                                n_buckets_bound=buckets * max(1, sizes["g"])).drop("_b")


def distribution_distance(reference: DataFrame, samples: DataFrame, group: str, features) -> DataFrame:
    """Per group of ``samples`` and feature: rows, both means and the Kolmogorov-Smirnov distance.

    The distance is the largest difference between the two cumulative shares, and
    is exact.  A group's share only changes at its own values, so the difference
    is largest at one of these or just before it, and the reference's share is needed
    nowhere else.  No feature may be null.  Without reference rows, its mean and the
    distance are null.
    """
    known = _value_counts(reference, features)
    asked = _value_counts(samples, features, [group])
    merged = known.unionByName(asked.select("feature", "value", F.lit(0).cast("long").alias("n"))) \
        .groupBy("feature", "value").agg(F.sum("n").alias("n"))
    shares = _count_below(merged, ["feature"], "known_below").withColumnRenamed("n", "known_here")
    mean = F.sum(F.col("value") * F.col("n")) / F.sum("n")
    totals = known.groupBy("feature").agg(F.sum("n").alias("known"), mean.alias("reference_mean"))
    placed = _count_below(asked, [group, "feature"], "below").join(shares, ["feature", "value"]) \
        .join(F.broadcast(totals), "feature", "left")  # one row per feature
    sizes = asked.groupBy(group, "feature").agg(F.sum("n").alias("rows"), mean.alias("sample_mean"))
    rows = placed.join(sizes, [group, "feature"])
    before = F.abs(F.col("known_below") / F.col("known") - F.col("below") / F.col("rows"))
    here = F.abs((F.col("known_below") + F.col("known_here")) / F.col("known")
                 - (F.col("below") + F.col("n")) / F.col("rows"))
    return rows.groupBy(group, "feature").agg(
        *[F.first(c).alias(c) for c in ("rows", "reference_mean", "sample_mean")],
        F.max(F.greatest(before, here)).alias("distance"))
