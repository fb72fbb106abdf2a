"""Spelling variants: words one edit apart, found in a reduced alphabet.

Every letter is hashed to one of a few symbols.  Two words one edit apart are
then equal or one edit apart as symbol strings, so each word generates the whole
one-edit neighbourhood of its reduced form and joins the reduced vocabulary.
With few symbols a neighbourhood stays small (17 codes a letter with eight of them, whatever the
alphabet); the pairs it suggests are verified on the words themselves.

Symbol strings travel as 64-bit polynomial codes.  Equal strings have equal
codes, so no pair is missed, and a chance match fails the verification.  A bitmap
of fixed size tells which codes the vocabulary can have; others aren't shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.common import stored

SYMBOLS = 8
MIN_LETTERS = 5
MIN_COUNT = 3
BASE = 0x9E3779B97F4A7C15
# Codes that a task makes at a time.
BATCH_CODES = 1 << 21
# The bitmap has 2**26 bits (8 MB).  A vocabulary of over 100 million words fills it; then more codes are shuffled.
BITMAP_BITS = 26


def reduced(letters: np.ndarray, symbols: int = SYMBOLS) -> np.ndarray:
    """Symbol (1 to ``symbols``) of each code point."""
    mixed = letters.astype(np.uint64) * np.uint64(BASE)
    return (mixed >> np.uint64(40)) % np.uint64(symbols) + np.uint64(1)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, BASE, np.uint64)])


def word_codes(letters: np.ndarray, symbols: int = SYMBOLS) -> np.ndarray:
    """Code of each reduced word; ``letters`` holds words of one length as rows."""
    return (reduced(letters, symbols) * _powers(letters.shape[1])[:-1]).sum(1, dtype=np.uint64)


def neighbour_codes(letters: np.ndarray, symbols: int = SYMBOLS) -> np.ndarray:
    """Codes of every reduced word with one symbol inserted, deleted or replaced, and of the word itself."""
    s, n = reduced(letters, symbols), letters.shape[1]
    power = _powers(n + 1)
    terms = s * power[:n]
    before = np.concatenate([np.zeros((len(s), 1), np.uint64), np.cumsum(terms, axis=1)], axis=1)
    total = before[:, -1:]
    after = total - before
    left = np.uint64(pow(BASE, -1, 1 << 64))
    deleted = before[:, :-1] + after[:, 1:] * left
    each = np.arange(1, symbols + 1, dtype=np.uint64)[:, None, None]
    replaced = (total - terms) + each * power[:n]
    inserted = before + after * np.uint64(BASE) + each * power[:n + 1]
    return np.concatenate([total, deleted, *replaced, *inserted], axis=1)


def _by_length(batch: pa.RecordBatch, symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of the batch and their letters, for words of one length at a time."""
    words = batch["word"].to_pylist()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        step = max(1, BATCH_CODES // int((2 * symbols + 2) * (n + 1)))
        for at in range(0, len(rows), step):
            part = rows[at:at + step]
            text = "".join(words[i] for i in part)
            yield part, np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(part), n)


def _coded(symbols: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros(batch.num_rows, np.uint64)
            for rows, letters in _by_length(batch, symbols):
                codes[rows] = word_codes(letters, symbols)
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(codes.view(np.int64))], ["word", "n", "code"])
    return run


def _bitmap(vocabulary: DataFrame) -> np.ndarray:
    """One bit for each value that the leading bits of the vocabulary's codes take."""
    slot = F.shiftrightunsigned("code", 64 - BITMAP_BITS)
    bit = F.expr("shiftleft(1L, cast(slot & 63 AS int))")
    words = vocabulary.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at")) \
        .agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    bitmap[words["at"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _neighbours(symbols: int, bitmap: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy(zero_copy_only=False)
            for rows, letters in _by_length(batch, symbols):
                codes = neighbour_codes(letters, symbols)
                slot = codes >> np.uint64(64 - BITMAP_BITS)
                row, at = np.nonzero(bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1))
                code, own = codes[row, at], ids[rows[row]]
                order = np.lexsort((code, own))
                code, own = code[order], own[order]
                new = np.r_[True, (code[1:] != code[:-1]) | (own[1:] != own[:-1])][:len(code)]
                yield pa.RecordBatch.from_arrays([pa.array(code[new].view(np.int64)), pa.array(own[new])], ["code", "from"])
    return run


def near_words(vocabulary: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """Pairs one edit apart, in both directions: from, word, n of the one, and near, near_n of the other.

    ``vocabulary`` has a unique id, the word, its count n and its code.
    """
    # Long words have thousands of neighbours, so these carry an id and the words join again.
    near = vocabulary.select("id", "word").mapInArrow(_neighbours(symbols, _bitmap(vocabulary)), "code long, from long")
    other = vocabulary.select("code", F.col("id").alias("to"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = near.join(other, "code").where(F.col("from") != F.col("to")).drop("code")
    own = vocabulary.select(F.col("id").alias("from"), "word", "n")
    return found.join(own, "from").where(F.levenshtein("word", "near", 1) == 1)


def spelling_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = 2,
                      symbols: int = SYMBOLS) -> DataFrame:
    """One row per word: word, form, root, n, n_near and form_n.

    ``words`` has words with counts n, repeats allowed; null words, those shorter
    than ``min_letters`` code points and those rarer than ``min_count`` are left out.
    Near words are one inserted, deleted or replaced code point apart.  ``form`` is
    the near word of largest count (of equal ones the smallest by code points) if
    it occurs at least ``ratio`` times as often, else null.  ``root`` ends the chain
    of forms, which always reaches commoner words: it is the word itself without a form.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, so that forms never run in a circle")
    counted = words.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.sum("n").alias("n")) \
        .where(F.col("n") >= min_count)
    coded = counted.mapInArrow(_coded(symbols), "word string, n long, code long")
    vocabulary = stored(coded.withColumn("id", F.monotonically_increasing_id()), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("word"), F.col("to").alias("id")))
    chosen = near_words(vocabulary, symbols).groupBy("from").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    joined = vocabulary.join(chosen, F.col("id") == F.col("from"), "left")
    has_form = -F.col("best.rank") >= ratio * F.col("n")
    forms = stored(joined.select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.word")).alias("form"),
        F.when(has_form, -F.col("best.rank")).alias("form_n"), F.when(has_form, F.col("best.id")).alias("next")), "word-forms")
    roots = follow_links(forms.where("next is not null").select("id", "next"))
    named = roots.join(vocabulary.select(F.col("id").alias("end"), F.col("word").alias("root")), "end").drop("end")
    return forms.join(named, "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def follow_links(links: DataFrame) -> DataFrame:
    """(id, end) for links (id, next) without circles: where the chain from each id ends.

    Every round doubles how far a link reaches, so a chain of 30 takes five.
    """
    at = links.select("id", F.col("next").alias("end"))
    while True:
        onward = at.select(F.col("id").alias("end"), F.col("end").alias("far"))
        step = stored(at.join(onward, "end", "left").select(
            "id", F.coalesce("far", "end").alias("end"), F.col("far").isNotNull().alias("moved")), "word-roots")
        at = step.select("id", "end")
        if step.where("moved").isEmpty():
            return at


def word_counts(docs: DataFrame, pattern: bytes, id_col: str = "doc_id", text_col: str = "text",
                change=None, min_bytes: int = MIN_LETTERS) -> DataFrame:
    """(word, n): how often the texts hold each match of ``pattern`` in UTF-8, with A-Z in lower case.

    ``change(id, word)`` may replace a word of a document.  Words of fewer than ``min_bytes`` bytes
    are left out.  Counts are partial, several per word; a null text has no words.
    """
    find = re.compile(pattern, re.DOTALL).findall

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()).cast(pa.string()),
                                           pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for i, text in zip(batch["id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                found = Counter(find((text or b"").lower()))
                counts.update(change(i, found) if change else found)
                if len(counts) > 500_000:
                    yield table(Counter({w: n for w, n in counts.items() if len(w) >= min_bytes}))
                    counts = Counter()
        yield table(Counter({w: n for w, n in counts.items() if len(w) >= min_bytes}))

    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "word string, n long")
