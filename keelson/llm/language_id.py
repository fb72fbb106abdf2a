"""Language identification by nearest centroid over character n-grams.

A text becomes a normalised TF-IDF vector of its letter bigrams and trigrams,
hashed into a fixed number of slots.  Each language is described by several
centroids, the clusters of a bounded sample of its labelled texts, and a
document gets the language of the centroid with the largest cosine.  A text
that is farther from that centroid than nearly all texts of its language with
as many different n-grams are, judged by centroids that were learned without
them, is marked as rejected.

Document frequencies are counted over all labelled texts; only the clustering
works on a sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.common import text_key

SLOTS = 4096
CENTROIDS = 4
SAMPLE_PER_LANGUAGE = 300
SAMPLE_PARTS = 64
# A language's limit is this share of this quantile of its held-out cosines: odd or mislabelled
# samples don't lower it, and most odd texts of the language still pass.
REJECT_SHARE, REJECT_QUANTILE = 0.7, 0.05
HELD_OUT_PARTS = 5
MOST_GRAMS = 1 << 14  # of a text, for the limits
UNKNOWN = "und"
CHUNK = 256


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


def gram_counts(text: str | None) -> np.ndarray | None:
    """Bigrams and trigrams per slot; words are padded by a space.  None without any letter."""
    chars = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[chars]
    if not letter.any():
        return None
    chars = np.where(letter, chars, np.uint32(32))
    two = chars[:-1] * np.uint32(0x9E3779B1) + chars[1:]
    three = (two[:-1] ^ (two[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + chars[2:]
    slots = [(c * np.uint32(0xC2B2AE35) >> np.uint32(20))[use]
             for c, use in ((two, letter[:-1] | letter[1:]), (three, letter[1:-1]))]
    return np.bincount(np.concatenate(slots), minlength=SLOTS)


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    weights: np.ndarray  # inverse document frequencies
    least: np.ndarray  # cosine below which a centroid's language is rejected, by the text's number of used slots

    def vectors(self, counts: list[np.ndarray]) -> np.ndarray:
        return tf_idf(counts, self.weights)


def tf_idf(counts: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Unit vectors of log-scaled counts times their weights."""
    v = np.log1p(np.array(counts, np.float32).reshape(-1, SLOTS)) * weights
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Unit centroids of up to ``k`` clusters by cosine, started from points far apart."""
    chosen = [vectors.sum(0)]
    for _ in range(min(k, len(vectors))):
        near = np.max(vectors @ np.array(chosen).T / np.linalg.norm(chosen, axis=1), axis=1)
        chosen.append(vectors[int(near.argmin())])
    centroids = np.array(chosen[1:])
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(1)
        sums = np.array([vectors[own == c].sum(0) if (own == c).any() else centroids[c] for c in range(len(centroids))])
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def shortened(counts: np.ndarray, rng: np.random.Generator) -> dict[int, np.ndarray]:
    """Counts of random parts of a text that use 2, 4, 8, ... slots."""
    counts = rng.binomial(counts.astype(np.int64), min(1.0, MOST_GRAMS / counts.sum()))
    grams = rng.permutation(np.repeat(np.arange(SLOTS), counts))
    ends = np.sort(np.unique(grams, return_index=True)[1]) + 1
    return {1 << k: np.bincount(grams[:ends[(1 << k) - 1]], minlength=SLOTS) for k in range(1, len(ends).bit_length())}


def least_cosines(counts: list[np.ndarray], weights: np.ndarray, k: int) -> np.ndarray:
    """Limit of a language for each number of used slots, from its sampled texts; NaN if none can be held out."""
    vectors, rng = tf_idf(counts, weights), np.random.default_rng(0)
    found: dict[int, list[float]] = {}
    for part in range(min(HELD_OUT_PARTS, len(counts)) if len(counts) > 1 else 0):
        held_out = np.arange(len(counts)) % HELD_OUT_PARTS == part
        centroids = cluster(vectors[~held_out], k)
        for i in np.flatnonzero(held_out):
            parts = shortened(counts[i], rng)
            if parts:
                for size, cosine in zip(parts, (tf_idf(list(parts.values()), weights) @ centroids.T).max(1)):
                    found.setdefault(size, []).append(float(cosine))
    if not found:
        return np.full(SLOTS + 1, np.nan)
    sizes = sorted(found)
    limits = [REJECT_SHARE * np.quantile(found[size], REJECT_QUANTILE) for size in sizes]
    return np.interp(np.log2(np.maximum(np.arange(SLOTS + 1), 1)), np.log2(sizes), limits)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task, in how many texts each slot occurs; slot -1 counts the texts."""
    total = np.zeros(SLOTS + 1, np.int64)
    for batch in batches:
        for text in batch["text"].to_pylist():
            counts = gram_counts(text)
            if counts is not None:
                total[1:] += counts > 0
                total[0] += 1
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, SLOTS)), pa.array(total)], ["slot", "n"])


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", centroids: int = CENTROIDS,
                  sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from labelled texts; rows without a label or without a letter teach nothing.

    At most ``sample`` different texts per language are clustered, those with the smallest hashes.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()) \
        .select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    counted = rows.select("text").mapInArrow(_document_frequencies, "slot long, n long") \
        .groupBy("slot").agg(F.sum("n").alias("n")).collect()
    df = np.zeros(SLOTS + 1)
    for r in counted:
        df[r["slot"] + 1] = r["n"]
    weights = (np.log((1 + df[0]) / (1 + df[1:])) + 1).astype(np.float32)

    keys = rows.select("lang", text_key("text").alias("key")).distinct()
    chosen = keys.withColumn("_part", F.pmod("key", F.lit(SAMPLE_PARTS)))
    for group in (["lang", "_part"], ["lang"]):  # within parts first, so no task ranks a language's texts of all tasks
        chosen = chosen.withColumn("_n", F.row_number().over(Window.partitionBy(*group).orderBy("key"))).where(F.col("_n") <= sample)
    chosen = F.broadcast(chosen.select("lang", "key"))
    texts = rows.withColumn("key", text_key("text")).join(chosen, ["lang", "key"]).groupBy("lang", "key") \
        .agg(F.first("text").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [(lang, c.astype(np.float32).tobytes()) for lang, text in zip(b["lang"].to_pylist(), b["text"].to_pylist())
                     if (c := gram_counts(text)) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                              pa.array([x[1] for x in found], pa.binary())], ["lang", "counts"])

    by: dict[str, list[np.ndarray]] = {}
    for r in texts.mapInArrow(run, "lang string, counts binary").orderBy("lang", "counts").toLocalIterator():
        by.setdefault(r["lang"], []).append(np.frombuffer(r["counts"], np.float32))
    languages, rows_of, least = [], [np.empty((0, SLOTS), np.float32)], []
    for lang, counts in by.items():
        vectors = tf_idf(counts, weights)
        own = cluster(vectors, centroids)
        rows_of.append(own)
        languages += [lang] * len(own)
        least += [least_cosines(counts, weights, centroids)] * len(own)
    limits = np.array(least, np.float32).reshape(-1, SLOTS + 1)
    # A language with a single text takes the lowest limit of the others.
    lowest = np.min(limits, axis=0, initial=1.0, where=~np.isnan(limits)) if not np.isnan(limits).all() else 0.0
    limits = np.where(np.isnan(limits), lowest, limits).astype(np.float32)
    return LanguageModel(languages, np.concatenate(rows_of).astype(np.float32), weights, limits)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, text_key, lang_pred, score (cosine, 0 to 1) and rejected.

    A text that is null or has no letter, and any text when nothing was learned,
    is ``und`` with score 0 and rejected.  Ties go to the first language by name.
    """
    def judge(found: list[str | None]) -> tuple[list[str], list[float], list[bool]]:
        counts = [gram_counts(t) for t in found]
        have = [k for k, c in enumerate(counts) if c is not None]
        langs, scores, rejected = [UNKNOWN] * len(found), [0.0] * len(found), [True] * len(found)
        if have and model.languages:
            cosines = model.vectors([counts[k] for k in have]) @ model.centroids.T
            used = [np.count_nonzero(counts[k]) for k in have]
            for k, best, row, n in zip(have, cosines.argmax(1).tolist(), cosines, used):
                langs[k], scores[k] = model.languages[best], min(1.0, max(0.0, float(row[best])))
                rejected[k] = scores[k] < float(model.least[best, n])
        return langs, scores, rejected

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                b = batch.slice(at, CHUNK)
                langs, scores, rejected = judge(b["text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [b["id"], b["text_key"], pa.array(langs), pa.array(scores), pa.array(rejected)],
                    ["id", "text_key", "lang_pred", "score", "rejected"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_key(text_col).alias("text_key"),
                       F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, text_key long, lang_pred string, score double, rejected boolean") \
        .withColumnRenamed("id", id_col)


def drop_unidentified(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns, without those whose language is rejected."""
    gone = identify_languages(docs, model, id_col, text_col).where("rejected") \
        .select(F.col(id_col).alias("_gone"), F.col("text_key").alias("_gone_key")).distinct()
    return docs.join(gone, F.col(id_col).cast("long").eqNullSafe(F.col("_gone"))
                     & (text_key(text_col) == F.col("_gone_key")), "left_anti")
