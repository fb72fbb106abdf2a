"""The prefix trie against conversations that are rebuilt and compared in full."""

from __future__ import annotations

import hashlib
import random

import pytest

from keelson.llm import prefix_trie as pt

TURNS = "conv_id long, turn int, role string, text string, depth int"
FORKS = "conv_id long, base_id long, head int"


def plain(rows, forks):
    convs: dict = {}
    for c, turn, role, text, _ in rows:
        if c is not None:
            convs.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(ts)] for c, ts in convs.items()}
    whole = dict(convs)
    for c, base, head in forks:
        if c in convs:
            whole[c] = convs.get(base, [])[:head] + convs[c][head:]
    members: dict = {}
    for c, ts in whole.items():
        for d in range(len(ts) + 1):
            members.setdefault(tuple(ts[:d]), []).append(c)
    out = set()
    for node, found in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) > len(n) and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in found if len(whole[c]) == len(node))))
        out.add((min(found), len(node), min(members[node[:-1]]) if node else None, len(found), len(children), len(leaves), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("seed,slice_", [(1, 1 << 16), (2, 2)])
def test_trie_equals_rebuilt_conversations(spark, monkeypatch, seed, slice_):
    # Small slices stand for conversations that are too long for one task.
    monkeypatch.setattr(pt, "SLICE", slice_)
    monkeypatch.setattr(pt, "LIST_IDS", 3)
    rng = random.Random(seed)
    rows = []
    for c in range(-3, 45):
        for turn in range(rng.choice([1, 2, 3, 5, 9])):
            # Made-up turns from few different texts, so that many beginnings are shared.
            rows.append((c, None if rng.random() < 0.05 else turn, rng.choice(["user", None]), rng.choice(["a", "é", "", None]), 7))
    rows += [(None, 1, "user", "nobody's", 7), (50, 1, "user", "x" * 50_000, 7), (51, 1, "user", "x" * 50_000, 7)]
    rows += [(60, t, "user", "long" if t % 3 else "er", 7) for t in range(40)] + [(61, t, "user", "long" if t % 3 else "er", 7) for t in range(35)]
    forks = [(c, rng.choice([c - c % 5, 60, 999]), rng.randint(0, 9)) for c in range(-3, 40)] + [(777, 1, 2)]
    # Equal turn numbers are in a fixed but open order; the comparison needs unique ones.
    seen, unique = set(), []
    for r in rows:
        if (r[0], r[1]) not in seen:
            seen.add((r[0], r[1]))
            unique.append(r)
    got = pt.prefix_trie(spark.createDataFrame(unique, TURNS).repartition(7), spark.createDataFrame(forks, FORKS)).collect()
    expected = plain(unique, forks)
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_no_conversations(spark):
    assert pt.prefix_trie(spark.createDataFrame([], TURNS), spark.createDataFrame([], FORKS)).collect() == []


def test_copies_are_one_path(spark):
    rows = [(c, t, "user", "hi", 0) for c in range(20) for t in range(2)]
    got = pt.prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([], FORKS)).orderBy("depth").collect()
    assert [(r.conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in got] == \
        [(0, 20, 1, 1, 76), (0, 20, 1, 1, 76), (0, 20, 0, 1, 38)]
