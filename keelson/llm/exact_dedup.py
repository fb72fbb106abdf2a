"""Exact deduplication with an extendible-hash index kept in shared storage.

The 64-bit hash of a text is its key.  A directory maps the key's leading
bits to a bucket; it starts with one bucket, splits any bucket that holds more
text than one task should read, and doubles whenever a split needs another
bit.  One owner task per bucket reads its key range in key order, chains
different texts that share a key, and compares bytes to find equal ones.
What the owners find is written as the index: one row per different text.

Copies are collapsed inside each batch before the shuffle, so a text that
fills a third of the corpus reaches its owner once per batch, not per row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.common import stored, text_key, texts

# Text that one bucket should hold.
BUCKET_BYTES = 32 << 20
# The key space is weighed in slices, four or more for each bucket; the most are enough for 128 TB of text.
LEAST_SLICE_BITS, MOST_SLICE_BITS = 12, 24


def directory(weights: np.ndarray | list[int], capacity: int) -> list[int]:
    """Bucket of each directory entry, after splitting buckets heavier than ``capacity``.

    ``weights`` are the loads of equal slices of the key space (a power of two of
    them).  A bucket that is a single slice can't be split and may stay overfull.
    """
    before = np.concatenate([[0], np.cumsum(weights)]).tolist()
    slots, depth = [0], [0]
    first, load, check = [0], [before[-1]], [0]
    while check:
        b = check.pop()
        if load[b] <= capacity or len(weights) >> depth[b] == 1:
            continue
        if len(slots) == 1 << depth[b]:
            slots = [x for x in slots for _ in range(2)]
        depth[b] += 1
        half, new = len(weights) >> depth[b], len(depth)
        depth.append(depth[b])
        first.append(first[b] + half)
        load.append(before[first[new] + half] - before[first[new]])
        load[b] -= load[new]
        span = len(slots) >> depth[b]
        at = first[new] * len(slots) // len(weights)
        slots[at:at + span] = [new] * span
        check += [b, new]
    return slots


def slice_bits(size: int, capacity: int) -> int:
    """Leading bits of the keys by which ``size`` bytes of text are weighed."""
    return min(max((4 * size // capacity).bit_length(), LEAST_SLICE_BITS), MOST_SLICE_BITS)


def _larger(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else max(a, b)


ENTRY = "key long, text string, keep_id long, n long"


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry per different text of a batch."""
    for batch in batches:
        found: dict[bytes, list] = {}
        for key, text, i in zip(batch["key"].to_pylist(), texts(batch["text"]), batch["id"].to_pylist()):
            e = found.setdefault(text, [key, i, 0])
            e[1], e[2] = _larger(e[1], i), e[2] + 1
        yield pa.RecordBatch.from_arrays([
            pa.array([e[0] for e in found.values()], pa.int64()),
            pa.array(list(found), pa.binary()).cast(pa.string()),
            pa.array([e[1] for e in found.values()], pa.int64()),
            pa.array([e[2] for e in found.values()], pa.int64())], ["key", "text", "keep_id", "n"])


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the texts of each key; entries arrive in key order."""
    at, chain = None, []

    def rows(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([r[0] for r in done], pa.int64()), pa.array([r[1] for r in done], pa.binary()),
            pa.array([r[2] for r in done], pa.int64()), pa.array([r[3] for r in done], pa.int64())],
            ["key", "digest", "keep_id", "group_size"])

    def closed() -> list:
        return [(at, hashlib.sha256(text).digest(), i, n) for text, i, n in chain]

    for batch in batches:
        done = []
        for key, text, i, n in zip(batch["key"].to_pylist(), texts(batch["text"]), batch["keep_id"].to_pylist(),
                                   batch["n"].to_pylist()):
            if key != at:
                done += closed()
                at, chain = key, []
            for link in chain:
                if link[0] == text:
                    link[1], link[2] = _larger(link[1], i), link[2] + n
                    break
            else:
                chain.append([text, i, n])
        yield rows(done)
    yield rows(closed())


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")) \
        .withColumn("key", text_key("text"))


def text_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The stored index: key, digest (SHA-256), keep_id and group_size per different text.

    keep_id is the largest id among the copies.  A null text counts as empty; a
    null id loses to any other and is kept only when the whole group lacks ids.
    """
    keyed = _keyed(docs, id_col, text_col)
    distinct = stored(keyed.groupBy("key").agg(F.max(F.octet_length("text")).cast("long").alias("bytes")), "text-sizes")
    weighed = slice_bits(distinct.agg(F.sum("bytes")).first()[0] or 0, bucket_bytes)
    sums = distinct.groupBy(F.shiftrightunsigned("key", 64 - weighed).alias("s")).agg(F.sum("bytes").alias("bytes")).toArrow()
    weights = np.zeros(1 << weighed, np.int64)
    weights[sums["s"].to_numpy()] = sums["bytes"].to_numpy()
    slots = directory(weights, bucket_bytes)
    bits = len(slots).bit_length() - 1
    entry = F.shiftrightunsigned("key", 64 - bits).cast("int") if bits else F.lit(0)
    bucket = F.element_at(F.split(F.lit(",".join(map(str, slots))), ","), entry + 1).cast("int")
    owned = keyed.select("key", "text", "id").mapInArrow(_collapse, ENTRY) \
        .repartitionById(max(slots) + 1, bucket).sortWithinPartitions("key")
    return stored(owned.mapInArrow(_own, "key long, digest binary, keep_id long, group_size long"), "text-index")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and text_sha256.

    Texts are equal when their bytes are; of equal texts the row with the largest
    id stays.  Rows that repeat both id and text of the one that stays are all
    marked as kept; :func:`drop_exact_duplicates` leaves a single one.
    """
    index = text_index(docs, id_col, text_col, bucket_bytes)
    rows = _keyed(docs, id_col, text_col).select("id", "key", F.unhex(F.sha2("text", 256)).alias("digest"))
    return rows.join(index, ["key", "digest"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The documents, all columns, with one row left of each group of equal texts."""
    index = text_index(docs, id_col, text_col, bucket_bytes).select(
        F.col("key").alias("_key"), F.col("digest").alias("_digest"), F.col("keep_id").alias("_keep"))
    plain = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.withColumns({"_text_key": F.xxhash64(plain), "_text_digest": F.unhex(F.sha2(plain, 256))})
    same = (F.col("_text_key") == F.col("_key")) & (F.col("_text_digest") == F.col("_digest")) \
        & F.col(id_col).cast("long").eqNullSafe(F.col("_keep"))
    return keyed.join(index, same).dropDuplicates(["_key", "_digest"]).select(*[F.col(f"`{c}`") for c in docs.columns])
