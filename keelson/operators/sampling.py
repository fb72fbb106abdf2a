"""Exact, seeded, stratified splits and folds that do not depend on partitioning.

The order of a class's rows is that of a seeded hash of their content; identical
rows are interchangeable.

Splits need only the hash at which a class's train quota ends.  Narrow counts
find it, and then every row knows its split by itself.

Folds need each row's rank.  Rows are first collapsed to distinct rows with a copy
count (map-side combined, so a group of copies holding a large share of the
table never lands whole in one task).  A row with more than CHUNK copies is cut
into chunks of at most CHUNK copies, each hashed with its number, so the chunks of
one hot row scatter over buckets and tasks; a chunk's rank comes from exact running
totals (see :mod:`keelson.operators.ranking`).  Each chunk then carries how many
of its copies go to each fold.  Learners take those counts as weights;
``expand_copies`` turns them back into one row per input row, at most
CHUNK rows from any one input row.

Definitions (per class c with n_c rows, rank r from 0):

* split: n_test = ceil(share * n), n_train = n - n_test; a class's train
  quota is floor(n_c * n_train / n), remaining places go to the largest
  remainders, ties to the smaller label; rank < quota is train.
* folds: fold = (rows in smaller classes + r) mod k, plus 1.  Consecutive
  ranks cycle through the folds, so fold sizes differ by at most one, both
  overall and within each class.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions import map_literal, q
from keelson.operators.ranking import bucket_bits, hash_bucket, hash_order, running_total_before

COPIES = "_copies"
CHUNK = 10_000


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per label value (a tiny aggregate)."""
    rows = df.groupBy(q(label)).count().collect()
    counts = {r[0]: r["count"] for r in rows}
    if None in counts:
        raise ValueError(f"label {label} has NULL values")
    return counts


def in_chunks(counted: DataFrame) -> DataFrame:
    """Rows with a copy count, cut into numbered chunks (``_chunk``) of at most CHUNK copies."""
    total = F.col(COPIES)
    numbers = F.sequence(F.lit(0).cast("long"), F.floor((total - 1) / CHUNK))
    return counted.withColumn("_chunk", F.explode(numbers)) \
        .withColumn(COPIES, F.least(F.lit(CHUNK).cast("long"), total - F.col("_chunk") * CHUNK))


def ranked_distinct(df: DataFrame, label: str, seed: int, counts: dict) -> DataFrame:
    """Chunks of distinct rows with their copy count (at most CHUNK) and the 0-based
    rank of their first copy within the class (column ``_start``)."""
    cols = df.columns
    n = sum(counts.values())
    bits = bucket_bits(n)
    chunked = in_chunks(df.groupBy(*[F.col(q(c)) for c in cols]).agg(F.count(F.lit(1)).alias(COPIES)))
    h1, h2 = hash_order([*cols, "_chunk"], seed)
    keyed = chunked.withColumns({"_h1": h1, "_h2": h2}).withColumn("_bucket", hash_bucket(F.col("_h1"), bits))
    ranked = running_total_before(
        keyed, [label], "_bucket", ["_h1", "_h2"], COPIES, "_start",
        n_buckets_bound=(1 << bits) * len(counts),
    )
    return ranked.drop("_h1", "_h2", "_bucket", "_chunk")


def split_quotas(counts: dict, test_share: float) -> dict:
    """Train quota per class: floors of the proportional share, then largest remainders."""
    small = [c for c, k in counts.items() if k < 2]
    if small:
        raise ValueError(f"classes with fewer than 2 rows cannot be stratified: {small}")
    n = sum(counts.values())
    n_test = math.ceil(test_share * n)
    n_train = n - n_test
    if n_train <= 0 or n_test <= 0:
        raise ValueError(f"cannot split {n} rows with test share {test_share}")
    quotas = {c: (k * n_train) // n for c, k in counts.items()}
    left = n_train - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-((counts[c] * n_train) % n), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def split_cutoffs(hashed: DataFrame, label: str, quotas: dict) -> dict:
    """Per class, where its train quota ends in hash order: (hash, copies there that
    go to train, copies there).  ``hashed`` has the label and ``_h1``.

    Each pass fixes more leading bits of the hash.  The first two bring at most 2**16 counts
    per class to the driver, the last one the few hashes that share 32 bits.
    """
    left, found, h = dict(quotas), {}, F.col("_h1")
    for known, bits in ((0, 16), (16, 32), (32, 64)):
        rows = hashed
        if known:
            rows = hashed.where(F.shiftright(h, 64 - known) == _per_class({c: f[0] for c, f in found.items()}, label))
        top = h if bits == 64 else F.shiftright(h, 64 - bits)
        counts: dict = {c: [] for c in quotas}
        for r in rows.groupBy(F.col(q(label)).alias("c"), top.alias("top")).agg(F.count(F.lit(1)).alias("n")).collect():
            counts[r["c"]].append((r["top"], r["n"]))
        for c, tops in counts.items():
            for top_bits, n in sorted(tops):
                found[c] = (top_bits, left[c], n)
                if n >= left[c]:
                    break
                left[c] -= n
    return found


def _per_class(values: dict, label: str) -> Column:
    return F.try_element_at(F.create_map(*[x for c, v in values.items() for x in (F.lit(c), F.lit(v).cast("long"))]),
                            F.col(q(label)))


def fold_pieces(df: DataFrame, label: str, seed: int, k: int, fold_col: str = "fold") -> DataFrame:
    """Distinct rows, each with a fold (1..k) and the copies that fall in it."""
    counts = class_counts(df, label)
    below, acc = {}, 0
    for c in sorted(counts):
        below[c] = acc
        acc += counts[c]
    ranked = ranked_distinct(df, label, seed, counts)
    first = (F.try_element_at(map_literal(below), F.col(q(label))) + F.col("_start")) % k
    pieces = []
    for j in range(k):
        d = (F.lit(j) - first + k) % k
        n_j = F.when(d < F.col(COPIES), F.floor((F.col(COPIES) - 1 - d) / k) + 1).otherwise(0)
        pieces.append(F.struct(F.lit(j + 1).alias("f"), n_j.cast("long").alias("n")))
    keep = [q(c) for c in df.columns]
    return (
        ranked.select(*keep, F.explode(F.array(*pieces)).alias("_p"))
        .where(F.col("_p.n") > 0)
        .select(*keep, F.col("_p.f").cast("int").alias(fold_col), F.col("_p.n").alias(COPIES))
    )


def expand_copies(pieces: DataFrame, count_col: str = COPIES) -> DataFrame:
    """One output row per copy.  Pieces made here hold at most CHUNK copies, so no
    task expands more than that from one input row."""
    keep = [q(c) for c in pieces.columns if c != count_col]
    n = F.col(count_col).cast("long")
    return pieces.select(*keep, F.explode(F.sequence(F.lit(1).cast("long"), n)).alias("_i")).drop("_i")


def stratified_split(df: DataFrame, label: str, seed: int = 42, test_share: float = 0.2,
                     split_col: str = "split") -> DataFrame:
    """Every input row once, with ``split_col`` 'train' or 'test'.

    Rows are not shuffled: each compares its hash with its class's cutoff.  Only where
    the cutoff falls among copies of one row are these counted and dealt out.
    """
    quotas = split_quotas(class_counts(df, label), test_share)
    h1, h2 = hash_order(df.columns, seed)
    cutoffs = split_cutoffs(df.select(F.col(q(label)), h1.alias("_h1")), label, quotas)
    cut = _per_class({c: f[0] for c, f in cutoffs.items()}, label)
    whole = _per_class({c: int(k == n) for c, (_, k, n) in cutoffs.items()}, label) == 1
    split = F.when((h1 < cut) | ((h1 == cut) & whole), "train").otherwise("test")
    shared = {c: k for c, (_, k, n) in cutoffs.items() if 0 < k < n}
    if not shared:
        return df.withColumn(split_col, split)
    on_cut = (h1 == cut) & F.col(q(label)).isin(*shared)
    keep = [q(c) for c in df.columns]
    # Usually one distinct row per class; others would need the same 64-bit hash.
    before = Window.partitionBy(q(label)).orderBy(h2).rowsBetween(Window.unboundedPreceding, -1)
    distinct = df.where(on_cut).groupBy(*keep).agg(F.count(F.lit(1)).alias(COPIES)) \
        .withColumn("_start", F.coalesce(F.sum(COPIES).over(before), F.lit(0)))
    n_train = F.greatest(F.lit(0), F.least(F.col(COPIES), _per_class(shared, label) - F.col("_start")))
    sides = F.array(F.struct(F.lit("train").alias(split_col), n_train.alias(COPIES)),
                    F.struct(F.lit("test").alias(split_col), (F.col(COPIES) - n_train).alias(COPIES)))
    dealt = in_chunks(distinct.select(*keep, F.inline(sides)).where(F.col(COPIES) > 0)).repartition("_chunk").drop("_chunk")
    return df.where(~on_cut).withColumn(split_col, split).unionByName(expand_copies(dealt))


def stratified_folds(df: DataFrame, label: str, seed: int = 42, k: int = 5,
                     fold_col: str = "fold") -> DataFrame:
    """Every input row once, with a fold from 1 to k."""
    return expand_copies(fold_pieces(df, label, seed, k, fold_col=fold_col))
