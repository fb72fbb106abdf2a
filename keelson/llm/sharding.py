"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Keys and the shards' virtual nodes lie on a ring of fixed cells; a key belongs to
the next virtual node clockwise.  A shard takes keys up to its capacity, and
what is over continues clockwise to the next shard with room.  How many rows a
cell holds is all that decides, so this plan is made on at most ``CELLS`` counts
and each row finds its shard from its rank within its cell.
"""

from __future__ import annotations

from bisect import bisect_left

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 16
CELLS = 1 << CELL_BITS
VIRTUAL_NODES = 64


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(cell, shard) of the virtual nodes, clockwise; of two in one cell the lower shard's counts."""
    found: dict[int, int] = {}
    for shard in range(shards):
        for k in range(virtual_nodes):
            found.setdefault(xxhash.xxh64_intdigest(f"{shard}/{k}") >> (64 - CELL_BITS), shard)
    return sorted(found.items())


def deal(counts: dict[int, int], capacity: list[int], virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int, int, int, int]]:
    """(cell, first rank, end rank, shard, first slot) for the rows of every cell."""
    nodes = ring(len(capacity), virtual_nodes)
    at = [cell for cell, _ in nodes]
    used, pieces, over = [0] * len(capacity), [], []

    def take(cell: int, rank: int, left: int, shard: int) -> int:
        n = min(left, capacity[shard] - used[shard])
        if n:
            pieces.append((cell, rank, rank + n, shard, used[shard]))
            used[shard] += n
        return n

    for cell, n in sorted(counts.items()):
        node = bisect_left(at, cell) % len(nodes)
        got = take(cell, 0, n, nodes[node][1])
        if got < n:
            over.append((cell, got, n, node))
    for cell, rank, end, node in over:
        while rank < end:
            node = (node + 1) % len(nodes)
            rank += take(cell, rank, end - rank, nodes[node][1])
    return pieces


def assign_shards(rows: DataFrame, key: str, shards: int, slack: float = 0.0, spread: list[str] | None = None,
                  virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """The rows with shard (0 to ``shards`` - 1) and slot (gapless from 0 in each shard).

    No shard holds more than ``1 + slack`` times its even share, rounded up; without
    slack the row counts differ by one at most.  More slack moves fewer rows when
    the number of shards changes.  ``spread`` names columns that place rows without
    a key and order rows that share one; rows equal in all of them are interchangeable.
    Columns of the rows that are already named shard or slot are replaced.
    """
    rows = rows.drop("shard", "slot")
    spread = spread or []
    place = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(F.lit("no key"), *spread))
    cells = rows.withColumns({"_place": place, "_cell": F.shiftrightunsigned(place, 64 - CELL_BITS).cast("int")})
    counts = {r["_cell"]: r["n"] for r in cells.groupBy("_cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    if slack:
        capacity = [int(-(-total * (1 + slack) // shards))] * shards
    else:
        capacity = [total // shards + (s < total % shards) for s in range(shards)]
    # One line per piece of a cell: at most CELLS pieces and one more per overflow into a shard.
    lines = ",".join(" ".join(map(str, p)) for p in deal(counts, capacity, virtual_nodes))
    p = F.split("_line", " ")
    names = ["_cell", "_from", "_end", "shard", "_slot"]
    plan = rows.sparkSession.range(1).select(F.explode(F.split(F.lit(lines), ",")).alias("_line")).where("_line <> ''") \
        .select(*[p[k].cast("int" if n in ("_cell", "shard") else "long").alias(n) for k, n in enumerate(names)])
    rank = F.row_number().over(Window.partitionBy("_cell").orderBy("_place", key, *spread)) - 1
    ranked = cells.withColumn("_rank", rank.cast("long"))
    found = ranked.join(F.broadcast(plan), "_cell").where("_rank >= _from AND _rank < _end")
    return found.select(*[F.col(f"`{c}`") for c in rows.columns], "shard", (F.col("_slot") + F.col("_rank") - F.col("_from")).alias("slot"))
