"""Outcome rates of a group as a feature, without a row's own outcome in it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import q


def group_rate_encoding(train: DataFrame, test: DataFrame, key: str, label: str, id_col: str, seed: int = 42,
                        k: int = 5) -> DataFrame:
    """Every row of both tables with the mean label of other training rows that have the same key.

    Training ids are dealt into ``k`` folds by a seeded hash, and a row sees the rows of
    the other folds; a test row sees all.  Columns: split, id, key, fold (null for test), n (rows
    seen with the key) and rate.  Without a key, or where none is seen, n is 0 and the
    rate is that of all rows seen.  A key held by a large share of the rows is spread over
    the folds, and adaptive execution splits it further.
    """
    fold = (F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(k)) + 1).cast("int")
    rows = train.select(F.lit("train").alias("split"), q(id_col), q(key), fold.alias("fold"), F.col(q(label)).alias("_y")) \
        .unionByName(test.select(F.lit("test").alias("split"), q(id_col), q(key), F.lit(0).alias("fold"),
                                 F.lit(None).cast("int").alias("_y")))
    held = rows.where("fold > 0").groupBy(F.col(q(key)).alias("_key"), "fold") \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("_y").alias("s"))

    def others(grouped: DataFrame, *keys: str) -> DataFrame:
        """Totals of the other folds for each fold, and of all for fold 0."""
        totals = grouped.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.map_from_entries(
            F.collect_list(F.struct("fold", F.struct("n", "s")))).alias("by"))
        own = F.try_element_at("by", F.col("_fold"))
        return totals.select("*", F.explode(F.sequence(F.lit(0), F.lit(k))).alias("_fold")).select(
            *keys, "_fold", (F.col("n") - F.coalesce(own["n"], F.lit(0))).alias("n"), (F.col("s") - F.coalesce(own["s"], F.lit(0))).alias("s"))

    whole = others(held.groupBy("fold").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))) \
        .select(F.col("_fold").alias("fold"), F.try_divide("s", "n").alias("_mean"))
    seen = others(held.where("_key IS NOT NULL"), "_key").where("n > 0")
    joined = rows.join(seen, (F.col(q(key)) == F.col("_key")) & (F.col("fold") == F.col("_fold")), "left")
    # One row per fold.
    return joined.join(F.broadcast(whole), "fold", "left").select(
        "split", q(id_col), q(key), F.when(F.col("fold") > 0, F.col("fold")).alias("fold"),
        F.coalesce("n", F.lit(0)).alias("n"), F.coalesce(F.try_divide("s", "n"), "_mean").cast("double").alias("rate"))
