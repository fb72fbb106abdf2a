"""SimHash near-duplicates: fingerprints, BK-trees per shard, and their components.

Every document gets a 64-bit fingerprint of its word shingles.  Two
fingerprints within the radius differ in few of eight 8-bit blocks, so they
agree in all the others: each set of blocks that may agree gives a shard key,
and any close pair meets in a shard.  With radius 2 a shard's fingerprints share
48 bits, so a shard never has more than 65,536 members however large the
corpus is.  Its task builds a BK-tree (children keyed by the Hamming distance
to their parent) and follows only the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.common import connected_components, stored, text_key, texts

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BLOCKS, BLOCK_BITS = 8, 8


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """Bit i is set when over half of the shingles' hashes have it set; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [words]
    else:
        shingles = zip(*(words[i:] for i in range(shingle_words)))
    n = max(1, len(words) - shingle_words + 1)
    h = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in map(b" ".join, shingles)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(h, n // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS, seed: int = SEED) -> DataFrame:
    """(id, text_key, fingerprint) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = [fingerprint(t, shingle_words, seed) for t in texts(b["text"])]
            yield pa.RecordBatch.from_arrays([b["id"], b["text_key"], pa.array(prints, pa.int64())],
                                             ["id", "text_key", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_key(text_col).alias("text_key"),
                       F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, text_key long, fingerprint long")


class BKTree:
    """Fingerprints by Hamming distance; ``near`` visits only branches that can hold a match."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        at, new = 0, len(self.values)
        self.values.append(value)
        self.children.append({})
        while new:
            d = (self.values[at] ^ value).bit_count()
            nxt = self.children[at].setdefault(d, new)
            if nxt == new:
                return
            at = nxt

    def near(self, value: int, radius: int) -> Iterator[int]:
        """Positions of the values within ``radius``."""
        todo = [0] if self.values else []
        while todo:
            at = todo.pop()
            d = (self.values[at] ^ value).bit_count()
            if d <= radius:
                yield at
            todo += [c for k, c in self.children[at].items() if d - radius <= k <= d + radius]


def shard_links(ids: list[int], prints: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join a shard's members as all close pairs would, at most one per member."""
    tree, root = BKTree(), list(range(len(ids)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, value in enumerate(prints):
        for j in tree.near(value, radius):
            a, b = top(i), top(j)
            if a != b:
                root[a] = b
                yield ids[i], ids[j]
        tree.add(value)


def _link_shards(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = [np.empty(0, t) for t in (np.int8, np.int64, np.int64, np.int64)]

        def linked(cols: list[np.ndarray]) -> pa.RecordBatch:
            found: list[tuple[int, int]] = []
            if len(cols[0]):
                new = np.flatnonzero((cols[0][1:] != cols[0][:-1]) | (cols[1][1:] != cols[1][:-1])) + 1
                lo, hi = np.r_[0, new], np.r_[new, len(cols[0])]
                for a, b in zip(lo[hi - lo > 1].tolist(), hi[hi - lo > 1].tolist()):
                    found += shard_links(cols[3][a:b].tolist(), cols[2][a:b].view(np.uint64).tolist(), radius)
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

        for batch in batches:
            cols = [np.concatenate([x, batch[k].to_numpy(zero_copy_only=False)]) for k, x in enumerate(left)]
            if not len(cols[0]):
                continue
            # The last shard may go on in the next batch.
            cut = int(np.flatnonzero((cols[0] == cols[0][-1]) & (cols[1] == cols[1][-1]))[0])
            left = [c[cut:] for c in cols]
            yield linked([c[:cut] for c in cols])
        yield linked(left)
    return run


def near_links(classes: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between the ids of fingerprints that differ in at most ``radius`` bits.

    ``classes`` has one (id, fingerprint) row per different fingerprint.
    """
    masks = [sum(((1 << BLOCK_BITS) - 1) << (BLOCK_BITS * b) for b in kept)
             for kept in combinations(range(BLOCKS), BLOCKS - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = classes.select("id", "fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("mask", "shard"))
    rows = shards.select(F.col("mask").cast("byte").alias("mask"), "shard", "fingerprint", "id") \
        .repartition("mask", "shard").sortWithinPartitions("mask", "shard")
    return rows.mapInArrow(_link_shards(radius), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS, seed: int = SEED) -> DataFrame:
    """One row per document: id, text_key, fingerprint (16 hex digits) and component_id.

    component_id is the smallest id reachable over links between fingerprints
    that differ in at most ``radius`` bits; documents with the same fingerprint
    are always together.  Null and blank texts have fingerprint 0.  A null id
    never names a component: it is null only where no linked row has an id.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words, seed), "fingerprints")
    # Fingerprints are the nodes, so those whose rows lack an id link others too.
    classes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "fingerprint-classes")
    components = connected_components(near_links(classes.select(F.col("fingerprint").alias("id"), "fingerprint"), radius))
    joined = classes.join(components, F.col("fingerprint") == F.col("node"), "left") \
        .select("fingerprint", "id", F.coalesce("component", "fingerprint").alias("component"))
    least = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    named = joined.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col), "text_key", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS, seed: int = SEED) -> DataFrame:
    """The documents, all columns, with the smallest id of each component left; rows without an id stay.

    Of rows that share an id, those whose text belongs to another component stay.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, radius, seed)
    gone = found.where(F.col(id_col) != F.col("component_id")) \
        .select(F.col(id_col).alias("_gone"), F.col("text_key").alias("_gone_key")).distinct()
    return docs.join(gone, (F.col(id_col).cast("long") == F.col("_gone")) & (text_key(text_col) == F.col("_gone_key")), "left_anti")
