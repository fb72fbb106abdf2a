"""Substring deduplication: remove passages whose word windows start earlier in the corpus.

Every window of ``width`` consecutive words gets a Rabin-Karp code, and Spark
brings equal windows together.  A window goes to the part that the smallest
word-4-gram code inside it names: equal windows agree on it, and neighbouring
windows mostly do too, so a run of windows travels as one packed row of codes.
A 4-gram that names more windows than a part should hold is found by a count
beforehand; its windows spread over several parts by their own codes, on which
equal windows agree as well.  A window counts as repeated when its 64-bit code occurs earlier in its part.

Each task first compares its own windows and sends one of each kind, so a
passage that fills a third of the corpus reaches its part once per batch.
Repeated windows merge into maximal intervals of words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.common import texts, word_codes

WINDOW_WORDS = 20
# Text whose windows one task compares, and the words it codes at a time.
PART_BYTES = 24 << 20
BATCH_WORDS = 500_000
# Text that comes with one window, generously.
WINDOW_BYTES = 8
# Distinct 4-grams that one task counts before it reports the frequent ones.
COUNTED_GRAMS = 2_000_000
GRAM_WORDS = 4
BASE = 0x9E3779B97F4A7C15
FIRST = -(1 << 63)  # stands for a null id, before every other

PACKED = "part int, id long, lo int, hi int, codes binary, ids binary, starts binary, sizes binary"


@lru_cache(None)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2**64; asked for in powers of two only."""
    inverse = np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    powers = np.full(n, BASE, np.uint64)
    powers[0] = inverse[0] = 1
    return np.cumprod(powers), np.cumprod(inverse)


def rolling_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp code of every ``width`` neighbouring word codes, modulo 2**64."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    powers, inverse = _powers(1 << (len(codes) - 1).bit_length())
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers[:len(codes)])])
    return (total[width:] - total[:n]) * inverse[:n]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def later_than_first(codes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window: is it the first place of its code, and does it start later than that."""
    order = np.argsort(codes, kind="stable")
    same = np.r_[False, codes[order][1:] == codes[order][:-1]]
    first, later = np.ones(len(codes), bool), np.zeros(len(codes), bool)
    own = order[same | np.r_[same[1:], False]]  # windows that share their code
    if len(own):
        own = own[np.lexsort((starts[own], ids[own], codes[own]))]
        new = np.r_[True, codes[own][1:] != codes[own][:-1]]
        head = own[np.maximum.accumulate(np.where(new, np.arange(len(own)), 0))]
        first[own] = new
        later[own] = (ids[own] != ids[head]) | (starts[own] != starts[head])
    return first, later


def _runs(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where a run of neighbouring windows of one document begins."""
    return np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (starts[1:] != starts[:-1] + 1)])


def _intervals(ids: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents and word intervals that the given windows cover; windows come in order."""
    at = _runs(ids, starts) if len(ids) else np.empty(0, np.int64)
    end = np.r_[at[1:], len(ids)][:len(at)] - 1
    return ids[at], starts[at], starts[end] + width


def _coded(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Documents of at least ``width`` words as (id, word codes), in lists of about BATCH_WORDS words."""
    docs, held = [], 0
    for batch in batches:
        for i, text in zip(batch["id"].to_pylist(), texts(batch["text"])):
            words = (text or b"").split()
            if len(words) < width:
                continue
            docs.append((i, word_codes(words)))
            held += len(words)
            if held >= BATCH_WORDS:
                yield docs
                docs, held = [], 0
    if docs:
        yield docs


def _windows(docs: list[tuple[int, np.ndarray]], width: int) -> tuple[np.ndarray, ...]:
    """Code, smallest 4-gram code, document and start of every window, in order of documents."""
    docs.sort(key=lambda d: d[0])
    sizes = np.array([len(c) for _, c in docs])
    codes = np.concatenate([c for _, c in docs])
    begin = np.repeat(np.cumsum(sizes) - sizes, sizes)
    starts = np.arange(len(codes)) - begin
    ids = np.repeat(np.array([i for i, _ in docs], np.int64), sizes)
    inside = np.flatnonzero((starts <= np.repeat(sizes, sizes) - width)[:max(0, len(codes) - width + 1)])
    grams = min(GRAM_WORDS, width)
    least = sliding_min(rolling_codes(codes, grams), width - grams + 1)[inside]
    return rolling_codes(codes, width)[inside], least, ids[inside], starts[inside].astype(np.int32)


def _frequent_grams(width: int, parts: int):
    """4-grams with the windows they name, left out where they name less than one in ``parts``
    of the windows counted together: what is left out of a 4-gram adds up to one part at most."""
    def report(grams: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        gram, at = np.unique(np.concatenate(grams), return_inverse=True)
        n = np.bincount(at, np.concatenate(counts)).astype(np.int64)
        often = n * parts >= n.sum()
        return pa.RecordBatch.from_arrays([pa.array(gram[often].view(np.int64)), pa.array(n[often])], ["gram", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts, held = [], [], 0
        for docs in _coded(batches, width):
            window, least, *_ = _windows(docs, width)
            gram, n = np.unique(least[np.unique(window, return_index=True)[1]], return_counts=True)
            grams.append(gram)
            counts.append(n)
            held += len(gram)
            if held >= COUNTED_GRAMS:
                yield report(grams, counts)
                grams, counts, held = [], [], 0
        if grams:
            yield report(grams, counts)
    return run


def hot_grams(rows: DataFrame, width: int, parts: int, part_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """4-grams that name more windows than a part should hold, ascending, and the number of
    parts each one needs.  A part holds one window for WINDOW_BYTES of its text, so at 6 bytes
    a word fewer than two 4-grams a part can be hot: 32 bytes for every ``part_bytes`` of text."""
    full = max(1, part_bytes // WINDOW_BYTES)
    found = rows.mapInArrow(_frequent_grams(width, parts), "gram long, n long") \
        .groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") > full).toArrow()
    gram, n = found["gram"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(gram)
    return gram[order], np.minimum(-(-n[order] // full), parts).astype(np.uint64)


def part_of(least: np.ndarray, window: np.ndarray, hot: tuple[np.ndarray, np.ndarray], parts: int) -> np.ndarray:
    """Part of each window: its 4-gram's own, or for a hot one a place among its parts by the window's code."""
    part = (least * np.uint64(BASE)) >> np.uint64(32)
    grams, spread = hot
    if len(grams):
        at = np.minimum(np.searchsorted(grams, least), len(grams) - 1)
        split = np.where(grams[at] == least, spread[at], np.uint64(1))
        part += ((window * np.uint64(BASE)) >> np.uint64(32)) % split
    return (part % np.uint64(parts)).astype(np.uint32)


def _pack(width: int, parts: int, hot: tuple[np.ndarray, np.ndarray]):
    """Rows for the parts, from batches of (id, text): packed runs of windows, and
    intervals that are already known to repeat earlier text of the same batch."""
    def flush(docs: list[tuple[int, np.ndarray]]) -> Iterator[dict]:
        window, least, ids, starts = _windows(docs, width)
        first, later = later_than_first(window, ids, starts)
        for k, (i, lo, hi) in enumerate(zip(*(x.tolist() for x in _intervals(ids[later], starts[later], width)))):
            yield {"part": k % parts, "id": i, "lo": lo, "hi": hi}
        window, ids, starts = window[first], ids[first], starts[first]
        part = part_of(least[first], window, hot, parts)
        order = np.argsort(part, kind="stable")
        part, window, ids, starts = part[order], window[order], ids[order], starts[order]
        cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else []
        for a, b in zip(cuts, [*cuts[1:], len(part)]):
            at = _runs(ids[a:b], starts[a:b])
            yield {"part": int(part[a]), "codes": window[a:b].tobytes(), "ids": ids[a:b][at].tobytes(),
                   "starts": starts[a:b][at].tobytes(), "sizes": np.diff(np.r_[at, b - a]).astype(np.int32).tobytes()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int32()), ("id", pa.int64()), ("lo", pa.int32()), ("hi", pa.int32()),
                            *[(c, pa.binary()) for c in ("codes", "ids", "starts", "sizes")]])
        for docs in _coded(batches, width):
            yield pa.RecordBatch.from_pylist(list(flush(docs)), schema)
    return run


def _repeats(width: int):
    """Intervals of repeated windows of one part; all its rows come to one task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "lo", "hi"]
        codes, ids, starts = [], [], []
        for batch in batches:
            known = batch.filter(batch["id"].is_valid())
            yield pa.RecordBatch.from_arrays([known[n] for n in names], names)
            for c, i, s, n in zip(*(batch[k].to_pylist() for k in ("codes", "ids", "starts", "sizes"))):
                if c is None:
                    continue
                n = np.frombuffer(n, np.int32)
                codes.append(np.frombuffer(c, np.uint64))
                ids.append(np.repeat(np.frombuffer(i, np.int64), n))
                starts.append(np.repeat(np.frombuffer(s, np.int32) - np.cumsum(n, dtype=np.int32) + n, n)
                              + np.arange(n.sum(), dtype=np.int32))
        if codes:
            code, doc, start = np.concatenate(codes), np.concatenate(ids), np.concatenate(starts)
            del codes, ids, starts
            _, later = later_than_first(code, doc, start)
            doc, start = doc[later], start[later]
            order = np.lexsort((start, doc))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _intervals(doc[order], start[order], width)], names)
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's intervals and drop their words."""
    for batch in batches:
        n_words, spans, kept = [], [], []
        for text, found in zip(texts(batch["text"]), batch["found"].to_pylist()):
            words = (text or b"").split()
            merged: list[list[int]] = []
            for lo, hi in sorted((f["lo"], min(f["hi"], len(words))) for f in found or []):
                if merged and lo <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], hi)
                elif lo < hi:
                    merged.append([lo, hi])
            left, at = [], 0
            for lo, hi in merged:
                left += words[at:lo]
                at = hi
            n_words.append(len(words))
            spans.append([{"lo": lo, "hi": hi} for lo, hi in merged])
            kept.append(b" ".join(left + words[at:] if merged else words))
        yield pa.RecordBatch.from_arrays([
            batch["id"], pa.array(n_words, pa.int64()),
            pa.array(spans, pa.list_(pa.struct([("lo", pa.int32()), ("hi", pa.int32())]))),
            pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             width: int = WINDOW_WORDS, part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per document: id, n_words, removed (word intervals [lo, hi)) and kept_text.

    A word goes when a window of ``width`` words covers it whose words also start
    earlier: in a document with a smaller id, or further ahead in the same one.
    Windows are judged on the input.  Words are what white space separates; the
    kept ones are joined by one space.  A null text has no words.  A null id
    counts as smaller than any other.  Rows that share an id are versions of one
    document: none makes the other's text repeated at the same place, and all
    lose the words found repeated in any of them.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(FIRST)).alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // part_bytes
    packed = rows.mapInArrow(_pack(width, parts, hot_grams(rows, width, parts, part_bytes)), PACKED).repartitionById(parts, "part")
    found = packed.mapInArrow(_repeats(width), "id long, lo int, hi int").groupBy("id") \
        .agg(F.collect_list(F.struct("lo", "hi")).alias("found"))
    cut = rows.join(found.hint("shuffle_hash"), "id", "left").select("id", "text", "found").mapInArrow(
        _cut, "id long, n_words long, removed array<struct<lo: int, hi: int>>, kept_text string")
    return cut.withColumn("id", F.nullif("id", F.lit(FIRST))).withColumnRenamed("id", id_col)
