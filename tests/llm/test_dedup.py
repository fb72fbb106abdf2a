"""Exact, near and substring deduplication against brute-force versions."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash

from keelson.llm import exact_dedup, simhash, substring_dedup

SCHEMA = "doc_id long, text string, key long, id string, part int"


def corpus(seed: int, n: int = 60, vocabulary: int = 12) -> list[tuple]:
    """Made-up documents with copies, shared passages, blanks, nulls and non-ASCII spaces."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(vocabulary)] + ["É é", "Ω"]
    shared = [" ".join(rng.choices(words, k=30)) for _ in range(3)]
    texts: list[str | None] = [None, "", " \t\n", "one", "a b", "x " * 700]
    while len(texts) < n:
        own = [" ".join(rng.choices(words, k=rng.randint(1, 60))), rng.choice(shared)]
        texts.append(rng.choice(texts) if rng.random() < 0.3 else rng.choice(["\n", " ", "\x0b"]).join(own))
    ids = rng.sample(range(-50, 10 * n), len(texts))
    return [(i, t, rng.randint(0, 3), "x", 1) for i, t in zip(ids, texts)]


def words_of(text):
    return (text or "").encode().split()


def brute_substring(rows, width):
    seen, out = set(), {}
    for i, text, *_ in sorted(rows):
        words, gone = words_of(text), set()
        for at in range(len(words) - width + 1):
            window = tuple(words[at:at + width])
            if window in seen:
                gone.update(range(at, at + width))
            seen.add(window)
        out[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    return out


@pytest.mark.parametrize("seed,width,batch,part", [(1, 20, 500_000, 1 << 24), (2, 5, 200, 2000), (3, 2, 50, 900), (4, 1, 90, 900)])
def test_substring_matches_brute_force(spark, monkeypatch, seed, width, batch, part):
    monkeypatch.setattr(substring_dedup, "BATCH_WORDS", batch)
    rows = corpus(seed)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r["doc_id"]: (r["n_words"], sum(s["hi"] - s["lo"] for s in r["removed"]), r["kept_text"])
           for r in substring_dedup.remove_repeated_passages(docs, width=width, part_bytes=part).collect()}
    assert got == brute_substring(rows, width)


def test_passages_around_a_common_phrase_spread_over_parts(spark):
    """Made-up documents that all hold one phrase between words of their own."""
    rng = random.Random(6)
    rows = [(i, " ".join([*(f"a{rng.randrange(10**6)}" for _ in range(9)), "as stated above by", *(
        f"b{rng.randrange(10**6)}" for _ in range(9))])) for i in range(3000)]
    rows += [(5000 + i, rows[7 * i][1]) for i in range(200)]
    docs = spark.createDataFrame(rows, "id long, text string").repartition(4)
    coded = [(i, substring_dedup.word_codes(t.encode().split())) for i, t in rows[:3000]]
    window, least, *_ = substring_dedup._windows(coded, 20)
    phrase = substring_dedup.rolling_codes(substring_dedup.word_codes(b"as stated above by".split()), 4)[0]
    least[:] = np.where(np.arange(len(least)) % 2, phrase, least)  # half of the windows are named by the phrase
    largest = []
    for parts in (4, 16, 64):
        hot = (np.array([phrase]), np.array([parts], np.uint64))
        largest.append(np.bincount(substring_dedup.part_of(least, window, hot, parts)).max())
    assert largest[0] > 2.5 * largest[1] > 5 * largest[2]
    grams, spread = substring_dedup.hot_grams(docs, 20, 50, 800)
    assert phrase in grams and spread[list(grams).index(phrase)] > 1
    got = {r["doc_id"]: (r["n_words"], sum(s["hi"] - s["lo"] for s in r["removed"]), r["kept_text"])
           for r in substring_dedup.remove_repeated_passages(docs.withColumnRenamed("id", "doc_id"), part_bytes=800).collect()}
    assert got == brute_substring(rows, 20)


def test_substring_odd_rows(spark):
    text = " ".join(f"v{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (9, text), (None, None)], "doc_id long, text string")
    got = substring_dedup.remove_repeated_passages(docs).collect()
    assert sorted((r["doc_id"] or -1, r["kept_text"]) for r in got) == [(-1, ""), (-1, text), (5, ""), (5, ""), (9, "")]
    assert substring_dedup.remove_repeated_passages(docs.where("false")).count() == 0
    only = docs.where("doc_id = 5")
    assert [r["kept_text"] for r in substring_dedup.remove_repeated_passages(only).collect()] == [text, text]


def test_directory_splits_overfull_buckets():
    weights = [0] * 64
    weights[5], weights[6], weights[40] = 90, 60, 30
    slots = exact_dedup.directory(weights, 100)
    load = {}
    for s, w in enumerate(weights):
        b = slots[s * len(slots) // len(weights)]
        load[b] = load.get(b, 0) + w
    assert max(load.values()) <= 100 and len(slots) == 32
    assert exact_dedup.directory([0] * 64, 100) == [0]
    assert len(exact_dedup.directory([500] + [0] * 63, 100)) == 64  # a single slice can't be split


def test_slices_grow_with_the_text():
    rng = random.Random(8)
    weights = [rng.randrange(200) for _ in range(1 << exact_dedup.slice_bits(100 * (1 << 16), 400))]
    slots = exact_dedup.directory(weights, 400)
    load = [0] * (max(slots) + 1)
    for s, w in enumerate(weights):
        load[slots[s * len(slots) // len(weights)]] += w
    assert len(weights) >= 1 << 16 and max(load) <= 400 and len(load) > 1 << 12


@pytest.mark.parametrize("bucket", [32 << 20, 100])
def test_exact_matches_brute_force(spark, bucket):
    rows = corpus(5)
    groups: dict[str, list[int]] = {}
    for i, text, *_ in rows:
        groups.setdefault(text or "", []).append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs, bucket_bytes=bucket).collect()} == want
    left = exact_dedup.drop_exact_duplicates(docs, bucket_bytes=bucket)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {max(g) for g in groups.values()} and left.count() == len(groups)


def test_exact_chains_texts_that_share_a_key():
    import pyarrow as pa
    rows = [(1, "a", 4, 1), (1, "b", 9, 2), (1, "a", 7, 3), (2, "a", 1, 1)]  # key 1 collides
    batches = [pa.RecordBatch.from_pylist([dict(zip(("key", "text", "keep_id", "n"), r)) for r in part])
               for part in (rows[:2], rows[2:])]
    got = {(r["key"], r["keep_id"], r["group_size"]) for b in exact_dedup._own(iter(batches)) for r in b.to_pylist()}
    assert got == {(1, 7, 4), (1, 9, 2), (2, 1, 1)}


def test_exact_odd_rows(spark):
    docs = spark.createDataFrame([(None, "t"), (3, "t"), (3, "t"), (None, "n"), (None, "n"), (1, None), (2, "")],
                                 "doc_id long, text string")
    got = exact_dedup.exact_duplicates(docs).collect()
    assert len(got) == 7 and {tuple(r)[:4] for r in got} == {
        (1, 2, 2, False), (2, 2, 2, True), (3, 3, 3, True), (None, 3, 3, False), (None, None, 2, True)}
    assert exact_dedup.drop_exact_duplicates(docs).count() == 3
    assert exact_dedup.exact_duplicates(docs.where("false")).count() == 0


def brute_fingerprint(text, k=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def components_of(prints, radius):
    ids = list(prints)
    comp = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= radius and comp[b] < comp[a]:
                    comp[a], changed = comp[b], True
    return comp


def test_near_duplicates_match_brute_force(spark):
    rows = corpus(7, n=90, vocabulary=300)
    rng = random.Random(7)
    for i in range(1000, 1100):  # near copies: a long text with a word or two changed
        words = [f"n{k}" for k in range(400)]
        words[rng.randrange(400)] = "changed"
        rows.append((i, " ".join(words), 0, "x", 1))
    prints = {r[0]: brute_fingerprint(r[1]) for r in rows}
    want = components_of(prints, 2)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        i: (f"{p:016x}", want[i]) for i, p in prints.items()}
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == set(want.values())


def test_components_over_close_fingerprints(spark):
    rng = random.Random(3)
    prints = {}
    for c in range(30):
        at = rng.getrandbits(64)
        for _ in range(12):
            at ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
            prints[rng.randrange(10**9)] = at
    distinct = {p: i for i, p in sorted(prints.items(), reverse=True)}
    rows = [(i, p - (1 << 64) if p >> 63 else p) for p, i in distinct.items()]
    links = simhash.near_links(spark.createDataFrame(rows, "id long, fingerprint long"), 2)
    got = {r["node"]: r["component"] for r in simhash.connected_components(links).collect()}
    want = components_of({i: p for p, i in distinct.items()}, 2)
    assert {i: got.get(i, i) for i in want} == want


def test_near_duplicates_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (4, ""), (4, ""), (7, "  "), (None, "a b c d"), (8, "q")],
                                 "doc_id long, text string")
    got = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {(None, 4), (4, 4), (7, 4), (None, None), (8, 8)}
    assert simhash.near_duplicates(docs.where("false")).count() == 0
    assert simhash.drop_near_duplicates(docs).count() == 5


def test_rows_that_share_an_id_keep_their_own_text(spark):
    long = [f"n{k}" for k in range(300)]
    docs = spark.createDataFrame([(3, " ".join(long)), (5, " ".join(long)), (5, "a text of its own"), (None, "x y z"), (9, "x y z")],
                                 "doc_id long, text string")
    left = {tuple(r) for r in simhash.drop_near_duplicates(docs).collect()}
    assert left == {(3, " ".join(long)), (5, "a text of its own"), (None, "x y z"), (9, "x y z")}


def test_fingerprints_without_an_id_link_others(spark, monkeypatch):
    # Made-up fingerprints: the row without an id lies between two that are too far apart.
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, *_: docs)
    rows = spark.createDataFrame([(1, 10, 0b0000), (None, 11, 0b0011), (7, 12, 0b1111)], "id long, text_key long, fingerprint long")
    assert {r["component_id"] for r in simhash.near_duplicates(rows, id_col="id").collect()} == {1}
