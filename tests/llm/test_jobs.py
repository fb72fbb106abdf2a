"""Digest columns of the corpus jobs, and the whole pipeline, against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from keelson.llm import jobs


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: own texts, copies, a shared passage, and passages of benchmark items."""
    rng = random.Random(11)
    shared, items = prose(rng, 25), {"q-2": prose(rng, 12), "q-10": prose(rng, 10), "q-3": prose(rng, 4), "q-4": None}
    texts = [prose(rng, rng.randint(30, 90)) for _ in range(30)]
    texts += [texts[3], texts[3], texts[8], None, None, "", prose(rng, 3) + "\n" + shared, shared + "  É " + prose(rng, 40)]
    texts += [f"{prose(rng, 9)} {items['q-2'].upper()}, {items['q-10']}!", f"x {items['q-3']} {prose(rng, 20)}", prose(rng, 3000)]
    docs = [(7 * i + 1, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long") \
        .repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, {d[0]: d[1] for d in docs}, items


def items_in(text, items):
    """Words, positions covered by item windows, and the items found."""
    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, passage in items.items():
        own = split(passage)
        size = min(10, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return words, hit, found


def test_repeated_passages(spark, folder):
    path, docs, _ = folder
    seen, want = set(), set()
    for i, text in sorted(docs.items()):
        words, gone = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        want.add((i, len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone))))
    assert {tuple(r) for r in jobs.substring_dedup_report(spark, path).collect()} == want
    assert sum(r[2] > 0 for r in want) == 4


def test_contamination(spark, folder):
    path, docs, items = folder
    want = set()
    for i, text in docs.items():
        words, hit, found = items_in(text, items)
        want.add((i, len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)))
    assert {tuple(r) for r in jobs.contamination_report(spark, path).collect()} == want
    assert sorted(r[3] for r in want if r[5]) == [1, 2]


def token_ids(text):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return tokenizers.Tokenizer.from_file(vocabulary).encode(text or "", add_special_tokens=False).ids + [0]


def check_packed(rows, docs):
    """Pieces rebuild their documents' tokens, and fill sequences without gaps."""
    places: dict = {}
    for i, text in docs.items():
        ids, start = token_ids(text), 0
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(len(own))) and (len(own) == 1) == (len(ids) <= 2048)
        for r in own:
            assert r["start"] == start
            part = np.array(ids[start:start + r["length"]], "<u4").tobytes()
            if "ids_crc32" in r:
                assert r["ids_crc32"] == zlib.crc32(part)
            start += r["length"]
            places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert start == len(ids)
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048


def test_packed_pieces(spark, folder):
    path, docs, _ = folder
    rows = [r.asDict() for r in jobs.packed_pieces(spark, path).collect()]
    assert {r["doc_id"] for r in rows} == set(docs) and "ids_crc32" in rows[0]
    check_packed(rows, docs)


def test_languages_and_shards(spark, folder):
    path, docs, _ = folder
    got = {r["doc_id"]: r for r in jobs.document_languages(spark, path).collect()}
    assert {i: r["held_out"] for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in docs}
    assert {i for i, r in got.items() if r["lang_pred"] == "und"} == {i for i, t in docs.items() if not t}
    shards = {r["doc_id"]: r for r in jobs.row_shards(spark, path).collect()}
    assert {i: (r["size"], r["text_crc32"]) for i, r in shards.items()} == {
        i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in docs.items()}


def test_pipeline_keeps_clean_documents_once(spark, folder):
    path, docs, items = folder
    rows = [r.asDict() for r in corpus_pipeline.run(spark, path).collect()]
    left = {r["doc_id"] for r in rows}
    last = {t: i for i, t in sorted(docs.items())}  # of equal texts the largest id stays
    clean = {i for t, i in last.items() if t and not items_in(t, items)[1]}
    assert left == clean
    check_packed(rows, {i: docs[i] for i in left})
