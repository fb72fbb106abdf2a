"""Linking records that belong together, directly or through others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.operators.joins import join_groups
from keelson.sources.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for links (a, b) of comparable ids; component is the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  Each round is
    a grouped minimum and a join, and its result is a stored table.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                   .distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("hi", "lo")).alias("x")).first()
        if state == seen or state["n"] == 0:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        seen = state
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count(F.lit(1)).alias("n"))
        large = join_groups(both, least, ["u"]).where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").select(F.explode(F.array(
            F.struct("hi", F.col("m").alias("lo")),
            F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e")).select("e.*")
        edges = stored(small.where("hi <> lo").distinct(), "links")


def linked_groups(df: DataFrame, id_col: str, keys: list[Column], id_name: str = "group_id",
                  size_name: str = "group_size") -> DataFrame:
    """One row per distinct id: its group (the smallest id in it) and the group's size.

    Two ids are linked when rows of theirs share an element of the same entry of ``keys``, each
    an array of strings per row; null arrays, null and empty elements link nobody.
    A key links each of its ids to its smallest one, so one that a tenth of the rows share
    makes as many links as rows, not pairs.
    """
    ids = df.select(F.col(id_col).alias("id")).where("id IS NOT NULL").distinct()

    def tagged(kind: int, values: Column) -> Column:
        return F.transform(F.coalesce(values, F.array().cast("array<string>")), lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("key")))

    held = df.select(F.col(id_col).alias("id"), F.explode(F.concat(*[tagged(i, k) for i, k in enumerate(keys)])).alias("k")).where("id IS NOT NULL AND k.key <> ''") \
        .select("id", "k.kind", "k.key").distinct()
    least = held.groupBy("kind", "key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = join_groups(held, least, ["kind", "key"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
    components = connected_components(links)
    grouped = stored(ids.join(components, ids["id"] == components["node"], "left")
                     .select("id", F.coalesce("component", "id").alias(id_name)), "linked-groups")
    sizes = grouped.groupBy(id_name).agg(F.count(F.lit(1)).alias("n"))
    return join_groups(grouped, sizes, [id_name]).select(F.col("id").alias(id_col), id_name, F.col("n").alias(size_name))
