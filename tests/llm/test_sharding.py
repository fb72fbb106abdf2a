"""Ring sharding: exact balance, gapless slots, and few moved rows with slack."""

from __future__ import annotations

import random

from keelson.llm.sharding import assign_shards, deal, ring


def test_deal_keeps_capacity_and_loses_nothing():
    rng = random.Random(1)
    counts = {rng.randrange(65536): rng.randint(1, 30) for _ in range(400)} | {7: 5000}  # one hot cell
    total = sum(counts.values())
    capacity = [total // 7 + (s < total % 7) for s in range(7)]
    pieces = deal(counts, capacity)
    for cell, n in counts.items():
        own = sorted(p[1:3] for p in pieces if p[0] == cell)
        assert own[0][0] == 0 and own[-1][1] == n and all(a[1] == b[0] for a, b in zip(own, own[1:]))
    for shard, n in enumerate(capacity):
        slots = sorted((p[4], p[4] + p[2] - p[1]) for p in pieces if p[3] == shard)
        assert slots[0][0] == 0 and slots[-1][1] == n and all(a[1] == b[0] for a, b in zip(slots, slots[1:]))


def test_new_shard_takes_virtual_nodes_only_into_itself():
    before, after = dict(ring(24)), dict(ring(25))
    assert all(after[c] == s for c, s in before.items()) and set(after.values()) - set(before.values()) == {24}


def test_rows_differ_by_one_at_most(spark):
    rows = [(i, f"t{i % 50}", "x") for i in range(500)] + [(None, "a", "x")] * 30 + [(3, "t3", "x")] * 20
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string, other string"), "doc_id", 24,
                        spread=["text"]).collect()
    by: dict[int, list[int]] = {}
    for r in got:
        by.setdefault(r["shard"], []).append(r["slot"])
    assert len(got) == len(rows) and set(by) == set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in by.values())
    assert {len(s) for s in by.values()} <= {len(rows) // 24, len(rows) // 24 + 1}
    assert sorted(map(str, (r[:3] for r in got))) == sorted(map(str, map(tuple, rows)))


def test_slack_limits_movement(spark):
    docs = spark.range(4000).withColumnRenamed("id", "doc_id")
    before, after = ({r["doc_id"]: r["shard"] for r in assign_shards(docs, "doc_id", n, slack=0.3).collect()} for n in (10, 11))
    moved = sum(before[i] != after[i] for i in before)
    assert moved < 0.2 * len(before)
    assert assign_shards(docs.where("false"), "doc_id", 5).count() == 0


def test_columns_of_an_earlier_sharding_are_replaced(spark):
    docs = spark.range(60).selectExpr("id AS doc_id", "'old' AS shard", "id AS slot")
    got = assign_shards(docs, "doc_id", 4)
    assert got.columns == ["doc_id", "shard", "slot"]
    assert sorted(r["slot"] for r in got.collect() if r["shard"] == 2) == list(range(15))
