"""Best-fit packing of tokenised documents into sequences of fixed length.

Only how many pieces there are of each length decides the packing, and a
sequence of ``capacity`` tokens has at most ``capacity`` different lengths.  So
Spark counts them, the plan is made on these few counts, and every piece finds
its place from its rank among the pieces of its length:

* pieces above a third of the capacity pair at most twice per sequence: the
  longest one left takes the longest partner that still fits;
* smaller pieces, longest first, go where the remaining gap fits best.
"""

from __future__ import annotations

import base64
import bisect
import json
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.common import stored
from keelson.operators.ranking import BROADCAST_ROWS

CAPACITY = 2048
END_TOKEN = 0
RANKS, VOCABULARY = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
# Pieces of one length are ranked in groups, so that a common length has no single task: in
# LEAST_GROUPS of them, and in one more for every GROUP_PIECES pieces.
LEAST_GROUPS = 64
GROUP_PIECES = 1 << 14

# How the byte-level vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder fails on runs of white space near a million characters; texts with a run this long go without it.
LONG_RUN = 100_000
LONG_SPACE = re.compile(rf"(?<!\s)\s{{{LONG_RUN}}}")


@lru_cache(2)
def exact_tokenizer(path: str):
    """The vocabulary's own, slower tokenizer, which takes runs of any length."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@lru_cache(2)
def tokenizer(folder: str) -> Callable[[str], np.ndarray]:
    """Gives a text's token ids in the byte-level vocabulary in ``folder``; its added tokens are single ids."""
    import tiktoken

    with open(os.path.join(folder, RANKS), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    with open(os.path.join(folder, VOCABULARY), encoding="utf-8") as f:
        added = {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}
    fast = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)

    def encode(text: str) -> np.ndarray:
        if len(text) >= LONG_RUN and LONG_SPACE.search(text):
            exact = exact_tokenizer(os.path.join(folder, VOCABULARY))
            return np.array(exact.encode(text, add_special_tokens=False).ids, np.uint32)
        return fast.encode_to_numpy(text, allowed_special="all")

    return encode


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
                 tokenizer_dir: str | None = None) -> DataFrame:
    """(id, piece, start, length, ids): each document's tokens and a closing END_TOKEN.

    ``ids`` holds little-endian unsigned 32-bit token ids.  Only documents longer
    than ``capacity`` are cut, into full pieces after a first one that may be
    shorter.  A null text is empty.  ``tokenizer_dir`` defaults to TOKENIZER_DIR and
    must exist on every machine.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(folder)
        names = ["id", "piece", "start", "length", "ids"]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            rows = []
            for i, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.append(encode(text or ""), END_TOKEN).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                rows += [(i, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, kinds)], names)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, piece int, start long, length long, ids binary") \
        .withColumnRenamed("id", id_col)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Where pieces go: (length, first rank, first sequence, offset), each up to the next entry of its length."""
    left = dict(sorted((k, n) for k, n in counts.items() if n))
    ranks: dict[int, int] = defaultdict(int)
    placed, gaps, bins = [], {}, 0  # gaps: remaining room -> [(first sequence, sequences)]
    large = [k for k in left if 3 * k > capacity]

    def place(length: int, first: int, n: int, room: int) -> None:
        placed.append((length, ranks[length], first, capacity - room))
        ranks[length] += n
        left[length] -= n
        if room > length:
            gaps.setdefault(room - length, []).append((first, n))

    while large:
        a = large[-1]
        fits = bisect.bisect_right(large, capacity - a)
        b = large[fits - 1] if fits else None
        n = left[a] if b is None else left[a] // 2 if b == a else min(left[a], left[b])
        if b == a and left[a] == 1:
            # The last one of its length pairs with the next shorter one.
            b = large[fits - 2] if fits > 1 else None
            n = 1
        first, bins = bins, bins + n
        placed.append((a, ranks[a], first, 0))
        ranks[a] += n
        left[a] -= n
        if b is None:
            if a < capacity:
                gaps.setdefault(capacity - a, []).append((first, n))
        else:
            place(b, first, n, capacity - a)
        large = [k for k in large if left[k]]

    rooms = sorted(gaps)
    for length in sorted((k for k in left if left[k]), reverse=True):
        while left[length]:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                n = -(-left[length] // (capacity // length))
                gaps[capacity] = [(bins, n)]
                rooms.append(capacity)
                bins += n
            room = rooms[at]
            first, n = gaps[room].pop()
            if n > left[length]:
                gaps[room].append((first + left[length], n - left[length]))
                n = left[length]
            if not gaps[room]:
                del gaps[room], rooms[at]
            place(length, first, n, room)
            if room > length and rooms[(k := bisect.bisect_left(rooms, room - length)):k + 1] != [room - length]:
                rooms.insert(k, room - length)
    return sorted(placed)


def pack_pieces(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """The pieces with sequence_id and offset; sequences are filled without gaps.

    ``pieces`` has a ``length`` from 1 to ``capacity``; ``order`` names columns that
    tell its rows apart (rows equal in them are interchangeable).  Columns that the
    packing doesn't need are carried along, so drop large ones that aren't wanted.
    """
    rows = stored(pieces, "pieces")
    counts = {r["length"]: r["n"] for r in rows.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    groups = F.split(F.lit(",".join(str(LEAST_GROUPS + counts.get(k, 0) // GROUP_PIECES) for k in range(1, capacity + 1))), ",")
    rows = rows.withColumn("_group", F.pmod(F.xxhash64(*order), F.element_at(groups, F.col("length").cast("int")).cast("long")))
    sizes = rows.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_group"))
    offsets = sizes.select("length", "_group", (before - F.col("_n")).alias("_before"))
    if sum(counts.values()) <= BROADCAST_ROWS * GROUP_PIECES:  # at most a row per group
        offsets = F.broadcast(offsets)
    steps = np.array(plan(counts, capacity), np.int64).reshape(-1, 4)
    # One ascending key for (length, rank): lengths stand 2**48 apart.
    keys = (steps[:, 0] << 48) + steps[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def locate(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy() << 48) + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": steps[at, 2] + rank.to_numpy() - steps[at, 1], "offset": steps[at, 3]})

    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order)) - 1
    ranked = rows.withColumn("_rank", within.cast("long")).join(offsets, ["length", "_group"])
    placed = ranked.withColumn("_place", locate(F.col("length"), F.col("_rank") + F.col("_before")))
    return placed.select(*[F.col(f"`{c}`") for c in pieces.columns], "_place.*")


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise and pack: (id, piece, start, length, ids, sequence_id, offset)."""
    return pack_pieces(token_pieces(docs, id_col, text_col, capacity, tokenizer_dir), [id_col, "piece"], capacity)
