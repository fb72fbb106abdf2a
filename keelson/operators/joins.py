"""Joins that broadcast only what is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a lookup side that are always safe to copy to every task.
BROADCAST_MAX_ROWS = 200_000
# Rows of one group that a single task may well take.
GROUP_ROWS = 100_000


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "inner",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` with a lookup table, broadcasting the lookup only when a count
    shows it is within ``max_rows``; otherwise a shuffle join (which adaptive
    execution can still split where keys are skewed)."""
    n = small.count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on=on, how=how)


def join_groups(rows: DataFrame, groups: DataFrame, on: list[str]) -> DataFrame:
    """Join ``rows`` with one row per group of theirs, whose column ``n`` counts the group's rows.

    Groups of over GROUP_ROWS rows are broadcast, so their rows stay where they are instead of
    meeting in one task.  There is at most one such group for every GROUP_ROWS rows.
    """
    large = F.broadcast(groups.where(F.col("n") > GROUP_ROWS))
    others = rows.join(large.select(*on), on, "left_anti").join(groups.where(F.col("n") <= GROUP_ROWS), on)
    return rows.join(large, on).unionByName(others)
