"""Columns that determine another column, alone or in pairs.

The search goes level by level: what a column determines alone is not asked of the
pairs it is in.  Two rows that contradict a candidate do so wherever they are seen, so
candidates are first tested on few rows, then on all rows of few determining values.

Those left are tested on every row.  Only a value that occurs again can support or contradict
anything; a bitmap tells which do, so rows with a value of their own are not shuffled.
"""

from __future__ import annotations

import json
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions import q

# Rows that the first tests take of the table: any rows, then all rows of some determining values.
FEW_ROWS = 20_000
MORE_ROWS = 60_000
# The bitmap has 2**27 bits (16 MB).  Over 100 million repeated values fill it; then more rows are shuffled.
BITMAP_BITS = 27
# Dependent columns that are compared in one row of the last test.
AT_ONCE = 4

Candidate = tuple[int, int, int]  # columns i and j determine d; a column alone has i = j


def _listed(rows: list[dict]) -> Column:
    fields = ", ".join(f"{name}: int" for name in rows[0])
    return F.explode(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>"))


def _not_refuted(hashed: DataFrame, width: int, candidates: set[Candidate], rows: Column, values: Column) -> set[Candidate]:
    """The candidates without an exception among some rows, and some determining values (columns a and b)."""
    if not candidates:
        return candidates
    sets = _listed([{"i": i, "j": j} for i, j in sorted({c[:2] for c in candidates})])
    asked = hashed.where(rows).select("h", sets.alias("s")).select("s", "h", F.col("h")[F.col("s.i")].alias("a"), F.col("h")[F.col("s.j")].alias("b")) \
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & values)
    ends = asked.groupBy("s", "a", "b").agg(*[f(F.col("h")[d]).alias(f"{end}{d}") for d in range(width) for end, f in (("lo", F.min), ("hi", F.max))])
    found = ends.groupBy("s").agg(*[F.count_if(F.col(f"lo{d}") != F.col(f"hi{d}")) for d in range(width)]).collect()
    exceptions = {tuple(r[0]): r[1:] for r in found}
    return {c for c in candidates if c[:2] not in exceptions or not exceptions[c[:2]][c[2]]}


def _repeated(hashed: DataFrame):
    """Function of an array of codes: which of them occur more than once in the table (sometimes true for another one)."""
    slot = F.shiftrightunsigned("code", 64 - BITMAP_BITS)
    again = hashed.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    words = again.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 AS int))")).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    bitmap[words["at"].to_numpy()] = words["bits"].to_numpy()
    shared = hashed.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))

    @F.arrow_udf("array<boolean>")
    def repeated(codes: pa.Array) -> pa.Array:
        at = codes.flatten().to_numpy().view(np.uint64) >> np.uint64(64 - BITMAP_BITS)
        hit = shared.value[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)
        return pa.ListArray.from_arrays(codes.offsets.to_numpy() - codes.offsets[0].as_py(), pa.array(hit.astype(bool)))

    return repeated


def _evidence(plain: DataFrame, distinct: DataFrame, candidates: set[Candidate]) -> dict[Candidate, int]:
    """The candidates without an exception among all rows, with the number of rows that agree with another one."""
    asked, sets = [], {}
    for i, j, d in sorted(candidates):
        sets.setdefault((i, j), []).append(d)
    for (i, j), dependents in sets.items():
        for at in range(0, len(dependents), AT_ONCE):
            asked.append((i, j, dependents[at:at + AT_ONCE]))
    if not asked:
        return {}
    each = range(AT_ONCE)
    # Position -1 stands for no column.
    listed = _listed([{"g": g, "i": i, "j": j, **{f"d{k}": ds[k] if k < len(ds) else -1 for k in each}} for g, (i, j, ds) in enumerate(asked)])
    at = lambda name: F.get("h", F.col(f"c.{name}"))
    rows = distinct.select("h", "again", listed.alias("c")) \
        .where(F.get("again", F.col("c.i")) & F.get("again", F.col("c.j")) & at("i").isNotNull() & at("j").isNotNull()) \
        .select("c.g", F.xxhash64(at("i"), at("j")).alias("key"), *[at(f"d{k}").alias(f"v{k}") for k in each])
    # Rows of one value are counted before they are dealt out, so a common one is no burden.
    groups = rows.groupBy("g", "key").agg(*[f(f"v{k}").alias(f"{name}{k}") for k in each for name, f in (("lo", F.min), ("hi", F.max), ("n", F.count))])
    found = {r["g"]: r for r in groups.groupBy("g").agg(
        *[F.count_if(F.col(f"lo{k}") != F.col(f"hi{k}")).alias(f"exceptions{k}") for k in each],
        *[F.sum(F.when(F.col(f"n{k}") > 1, F.col(f"n{k}")).otherwise(0)).alias(f"evidence{k}") for k in each]).collect()}
    out = {}
    for g, (i, j, dependents) in enumerate(asked):
        for k, d in enumerate(dependents):
            if g not in found or not found[g][f"exceptions{k}"]:
                out[i, j, d] = found[g][f"evidence{k}"] if g in found else 0
    # Without evidence, there must still be a row that has all the values.
    bare = [c for c, n in out.items() if not n]
    if bare:
        c = plain.select("h", _listed([{"i": i, "j": j, "d": d} for i, j, d in bare]).alias("c"))
        held = {tuple(r[0]) for r in c.where(at("i").isNotNull() & at("j").isNotNull() & at("d").isNotNull()).select("c").distinct().collect()}
        out = {c: n for c, n in out.items() if n or c in held}
    return out


def column_dependencies(df: DataFrame) -> DataFrame:
    """One row per set of one or two columns and a column that it determines: determinants, dependent, evidence.

    A set determines a column if, among the rows where all of them have a value, rows that agree on the
    set agree on the column; one such row must exist.  A pair is listed only if neither
    of its columns does so alone.  ``evidence`` counts the rows that agree on the set with another one;
    rows equal in every column count once.  Values are compared by 64-bit hashes.

    The table is read several times, not stored.
    """
    names = df.columns
    width = len(names)
    values = [F.when(F.col(q(c)).isNotNull(), F.xxhash64(q(c))) for c in names]
    plain = df.select(F.array(*values).alias("h"))
    # The last code is the whole row's.
    codes = [*[F.xxhash64(F.lit(i), q(c)) for i, c in enumerate(names)], F.xxhash64(*map(q, names))]
    hashed = df.select(F.array(*values).alias("h"), F.array(*codes).alias("codes"))
    total, *filled = df.agg(F.count(F.lit(1)), *[F.count(q(c)) for c in names]).first()
    used = [i for i in range(width) if filled[i]]
    repeated = _repeated(hashed)
    marked = hashed.select("h", repeated("codes").alias("again"))
    copied = F.col("again")[width]
    distinct = marked.where(~copied).unionByName(marked.where(copied).distinct())

    def holding(candidates: set[Candidate]) -> dict[Candidate, int]:
        one_in = lambda code, n: F.pmod(code, F.lit(max(1, total // n))) == 0
        candidates = _not_refuted(plain, width, candidates, one_in(F.xxhash64("h"), FEW_ROWS), F.lit(True))
        for n in (FEW_ROWS, MORE_ROWS):
            candidates = _not_refuted(plain, width, candidates, F.lit(True), one_in(F.xxhash64("a", "b"), n))
        return _evidence(plain, distinct, candidates)

    single = holding({(i, i, d) for i in used for d in used if i != d})
    pairs = holding({(i, j, d) for i, j in combinations(used, 2) for d in used
                     if d not in (i, j) and (i, i, d) not in single and (j, j, d) not in single})
    rows = [(",".join(names[k] for k in dict.fromkeys((i, j))), names[d], n) for (i, j, d), n in sorted({**single, **pairs}.items())]
    return df.sparkSession.createDataFrame(rows, "determinants string, dependent string, evidence long")
