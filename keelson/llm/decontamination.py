"""Benchmark decontamination: a prefix-filtered join of documents with item windows.

An item is cut into windows of consecutive words (a shorter item is one
window).  A document contains a window only if it contains every word shingle
of it, so it is enough to join on one: the shingle that the corpus has least
often.  A match must leave room for the window's other words on both sides
(length and position), and then its words are compared one by one.

Documents are read twice: to count the items' shingles over the whole corpus,
and to look for the rarest ones.  Both times a filter of fixed size, built from
the shingles that matter, keeps all other shingles out of the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.common import stored, text_key, texts, word_codes
from keelson.llm.substring_dedup import rolling_codes

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
FILTER_BITS = 22

# A-Z become a-z; every other ASCII character but digits and a-z separates words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words: runs of digits, letters and non-ASCII characters."""
    return (text or b"").translate(LETTERS).split()


def shingle_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """Code of every shingle of ``size`` words; other sizes get other codes."""
    return (rolling_codes(codes, size) + np.uint64(size)) * np.uint64(0xD6E8FEB86659FD93)


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _item_windows(width: int, shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"].to_pylist(), texts(batch["text"])):
                words = words_of(text)
                n = min(width, len(words))
                for at in range(len(words) - n + 1 if n else 0):
                    own = words[at:at + n]
                    codes = shingle_codes(word_codes(own), min(shingle_words, n)).view(np.int64)
                    rows += [(item, b" ".join(own).decode(), n, min(shingle_words, n), k, c)
                             for k, c in enumerate(codes.tolist())]
            cols = list(zip(*rows)) or [()] * 6
            kinds = [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, kinds)],
                                             ["item_id", "window", "size", "shingle", "place", "code"])
    return run


def _filter(shingles: DataFrame) -> dict[int, np.ndarray]:
    """Per shingle size, a table of the slots in use.  At most 2**FILTER_BITS rows for
    each of a few sizes come to the driver, whatever the number of items."""
    slot = F.shiftrightunsigned("code", 64 - FILTER_BITS).cast("int").alias("slot")
    found = shingles.select("shingle", slot).distinct().toPandas()
    tables = {}
    for size, own in found.groupby("shingle"):
        tables[int(size)] = np.zeros(1 << FILTER_BITS, bool)
        tables[int(size)][own["slot"].to_numpy()] = True
    return {k: np.packbits(v) for k, v in tables.items()}


def _hits(tables: dict[int, np.ndarray], codes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shingle size, positions, codes) of the document's shingles that pass the filter."""
    for size, table in tables.items():
        own = shingle_codes(codes, size)
        slots = _slots(own)
        at = np.flatnonzero(table[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1)
        yield size, at, own[at]


def _count(tables):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [c for text in texts(batch["text"]) for _, _, c in _hits(tables, word_codes(words_of(text)))]
            codes, n = np.unique(np.concatenate(found or [np.empty(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n.astype(np.int64))],
                                             ["code", "n"])
    return run


def _candidates(tables, width: int):
    """A row per document, and one per place where a rare shingle may be, with the words around it."""
    names = ["id", "text_key", "n_words", "code", "at", "before", "around"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, key, text in zip(batch["id"].to_pylist(), batch["text_key"].to_pylist(), texts(batch["text"])):
                words = words_of(text)
                # The document's own row joins nothing; its text's hash spreads such rows.
                rows.append((i, key, len(words), key, None, None, None))
                for size, places, codes in _hits(tables, word_codes(words)):
                    for at, code in zip(places.tolist(), codes.view(np.int64).tolist()):
                        lo = max(0, at + size - width)
                        rows.append((i, key, len(words), code, at, at - lo, b" ".join(words[lo:at + width]).decode()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 7, kinds)], names)
    return run


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", width: int = WINDOW_WORDS,
                       shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: id, text_key, n_words, n_hit, items (sorted ids) and contaminated.

    A word is hit when it lies in any occurrence of an item's window; ``items``
    lists those with occurring windows.  Null and wordless texts of either table
    have no windows.  Rows that repeat both id and text count as one document;
    items that repeat an id count as one item, and items without an id are left out.
    """
    shingles = stored(items.where(F.col(item_col).isNotNull()).select(
        F.col(item_col).cast("string").alias("item_id"), F.col(item_text_col).alias("text"))
        .mapInArrow(_item_windows(width, shingle_words),
                    "item_id string, window string, size int, shingle int, place int, code long"), "item-windows")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_key(text_col).alias("text_key"),
                       F.col(text_col).alias("text"))
    counts = rows.select("text").mapInArrow(_count(_filter(shingles)), "code long, n long") \
        .groupBy("code").agg(F.sum("n").alias("n"))
    rarest = stored(
        shingles.join(counts, "code", "left").groupBy("item_id", "window", "size")
        .agg(F.min_by(F.struct("shingle", "place", "code"), F.struct(F.coalesce("n", F.lit(0)), "code", "place"))
             .alias("r")).select("item_id", "window", "size", "r.*"), "item-prefixes")
    found = rows.mapInArrow(
        _candidates(_filter(rarest), width),
        "id long, text_key long, n_words long, code long, at int, before int, around string")
    # Position and length bounds, then the words themselves.
    begin = F.col("before") - F.col("place")
    whole = F.when(begin >= 0, F.array_join(F.slice(F.split("around", " "), begin + 1, F.col("size")), " ")
                   == F.col("window"))
    at = F.when(whole, F.col("at") - F.col("place"))
    joined = found.join(rarest, "code", "left").select(
        "id", "text_key", "n_words", F.when(whole, F.col("item_id")).alias("item"),
        F.when(at.isNotNull(), F.struct(at.alias("lo"), (at + F.col("size")).alias("hi"))).alias("span"))
    grouped = joined.groupBy("id", "text_key").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.collect_set("item")).alias("items"),
        F.array_sort(F.collect_set("span")).alias("spans"))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, s: F.struct(
        (a["n"] + F.greatest(s["hi"] - F.greatest(s["lo"], a["end"]), F.lit(0))).alias("n"),
        F.greatest(s["hi"], a["end"]).alias("end")), lambda a: a["n"].cast("long"))
    return grouped.select(F.col("id").alias(id_col), "text_key", "n_words", covered.alias("n_hit"), "items",
                          (F.size("spans") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **settings) -> DataFrame:
    """The documents, all columns, without those that hold any item's window."""
    bad = find_contamination(docs, items, id_col, text_col, **settings).where("contaminated") \
        .select(F.col(id_col).alias("_bad"), F.col("text_key").alias("_bad_key"))
    return docs.join(bad, F.col(id_col).cast("long").eqNullSafe(F.col("_bad"))
                     & (text_key(text_col) == F.col("_bad_key")), "left_anti")
