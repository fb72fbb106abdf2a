"""Packing: token round trip, gapless sequences and a close to optimal count."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from keelson.llm import packing
from keelson.llm.packing import pack_documents, plan, token_pieces


def sequences(counts, capacity):
    """Every sequence's pieces as (offset, length), from the plan."""
    out: dict[int, list] = {}
    steps = plan(counts, capacity)
    for k, (length, rank, first, offset) in enumerate(steps):
        last = k + 1 == len(steps) or steps[k + 1][0] != length
        for i in range((counts[length] if last else steps[k + 1][1]) - rank):
            out.setdefault(first + i, []).append((offset, length))
    return out


def test_plan_places_every_piece_without_gaps():
    rng = random.Random(1)
    for _ in range(200):
        capacity = rng.choice([1, 5, 30, 100])
        counts: dict[int, int] = {}
        for _ in range(rng.randint(0, 150)):
            k = rng.randint(1, capacity)
            counts[k] = counts.get(k, 0) + 1
        found = sequences(counts, capacity)
        assert sum(map(len, found.values())) == sum(counts.values())
        for own in found.values():
            at = 0
            for offset, length in sorted(own):
                assert offset == at
                at += length
            assert at <= capacity


def test_plan_is_close_to_the_lower_bound():
    rng = random.Random(2)
    counts: dict[int, int] = {}
    for _ in range(20_000):
        k = min(2048, int(rng.lognormvariate(6, 1)) + 1)
        counts[k] = counts.get(k, 0) + 1
    needed = -(-sum(k * n for k, n in counts.items()) // 2048)
    assert len(sequences(counts, 2048)) <= 1.002 * needed + 1


def test_packed_tokens_round_trip(spark):
    # Made-up texts, among them a control string and characters of several scripts.
    texts = [None, "", " ", "<|endoftext|> it's 42\r\n\t x", "a  <|endoftext|><|endoftext|> b <|endoftext",
             "été 漢字 🙂", "long text " * 1500, "tie", "tie"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1)],
                                 "doc_id long, text string, length int").repartition(3)
    rows = pack_documents(docs, capacity=64).collect()
    tokens = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in [*enumerate(texts), (None, "no id")]:
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in own]).tolist()
        assert ids == tokens.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r["start"] for r in own] == [sum(p["length"] for p in own[:k]) for k in range(len(own))]
        assert all(r["length"] == 64 for r in own[1:]) and all(len(r["ids"]) == 4 * r["length"] for r in own)
    places: dict[int, list] = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 64
    assert pack_documents(docs.where("false")).count() == 0


def test_long_runs_of_white_space(spark):
    # Made-up texts with runs of over a million characters.
    texts = ["a" + " " * 1_100_000 + "b <|endoftext|>", "\n" * 1_100_000, "short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokens = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = token_pieces(docs, capacity=1 << 21).collect()
    assert {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in rows} \
        == {i: tokens.encode(t, add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}


def test_common_length_is_ranked_in_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 9)
    pieces = spark.range(300).selectExpr("id AS doc_id", "CAST(IF(id % 3 = 0, id % 40 + 1, 25) AS long) AS length")
    places: dict[int, list] = {}
    for r in packing.pack_pieces(pieces, ["doc_id"], 64).collect():
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(map(len, places.values())) == 300
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 64
