"""Benchmark decontamination against a brute-force version."""

from __future__ import annotations

import random
import re

from keelson.llm.decontamination import drop_contaminated, find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items, width):
    out = {}
    for i, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, own in items:
            own = words_of(own)
            n = min(width, len(own))
            for at in range(len(own) - n + 1 if n else 0):
                for k in range(len(words) - n + 1):
                    if words[k:k + n] == own[at:at + n]:
                        hit.update(range(k, k + n))
                        found.add(str(item))
        out[i] = (len(words), len(hit), sorted(found), bool(hit))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(9)] + ["É-é", "the,", "A"]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 2, 3, 6, 12, 25])))) for i in range(12)]
    items += [(90, None), (91, " .,! "), (92, items[3][1]), (93, "Zebra")]
    docs = [(0, None), (1, ""), (2, "zebra"), (3, "nothing here"), (4, "w1 " * 300)]
    for i in range(5, 60):
        text = " ".join(rng.choices(words, k=rng.randint(0, 40)))
        if rng.random() < 0.5:
            text += "; " + items[rng.randrange(12)][1].upper() + " " + text
        docs.append((i, text))
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    for width in (10, 4):
        want = brute(docs, items, width)
        got = find_contamination(frame, bench, width=width).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in got} == want
    left = drop_contaminated(frame.selectExpr("*", "1 AS code", "2 AS id"), bench)
    assert left.columns == ["doc_id", "text", "code", "id"]
    assert {r["doc_id"] for r in left.collect()} == {i for i, r in brute(docs, items, 10).items() if not r[3]}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "c"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    bench = spark.createDataFrame([("i,1", "b"), ("i,1", "c d"), (None, "c")], "item_id string, text string")
    got = sorted((str(r["doc_id"]), r["n_hit"], r["items"]) for r in find_contamination(docs, bench).collect())
    assert got == [("1", 1, ["i,1"]), ("None", 0, []), ("None", 1, ["i,1"])]
    assert drop_contaminated(docs, bench).count() == 1
    assert drop_contaminated(docs, bench.where("false")).count() == 4
    assert find_contamination(docs.where("false"), bench).count() == 0
