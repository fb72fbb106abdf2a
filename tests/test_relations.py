"""Parties, column dependencies and group rates against plain versions."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from keelson.operators import dependencies, joins, linking
from keelson.operators.dependencies import column_dependencies
from keelson.operators.encoding import group_rate_encoding
from keelson.plans import relations


def plain_parties(rows):
    root = {r.PassengerId: r.PassengerId for r in rows}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    first: dict = {}
    for r in rows:
        keys = [("t", r.Ticket)] if r.Ticket else []
        surname = r.Name.split(",")[0].strip() if r.Name and "," in r.Name else ""
        keys += [("c", surname, c) for c in (r.Cabin or "").split()] if surname else []
        for k in keys:
            a, b = top(first.setdefault(k, r.PassengerId)), top(r.PassengerId)
            root[max(a, b)] = min(a, b)
    party = {i: top(i) for i in root}
    sizes: dict = {}
    for p in party.values():
        sizes[p] = sizes.get(p, 0) + 1
    return {(i, p, sizes[p]) for i, p in party.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parties_equal_union_find(spark, data_root, folder):
    got = relations.travelling_parties(spark, f"{data_root}/{folder}").collect()
    rows = spark.read.parquet(f"{data_root}/{folder}/manifest.parquet").select("PassengerId", "Name", "Ticket", "Cabin").collect()
    expected = plain_parties(rows)
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_rows_of_a_large_group_are_not_brought_together(spark, monkeypatch):
    monkeypatch.setattr(joins, "GROUP_ROWS", 100)
    keys = [None if i % 50 == 0 else "common" if i % 2 else f"k{i % 40}" for i in range(2000)]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, k string")
    joined = joins.join_groups(rows, rows.groupBy("k").agg(F.min("id").alias("first"), F.count("*").alias("n")), ["k"])
    assert {(r.id, r.first, r.n) for r in joined.collect()} == {(i, keys.index(k), keys.count(k)) for i, k in enumerate(keys) if k}
    # One ticket holds a third of the passengers, and chains of two link others to them.
    seen, plain = [], joins.join_groups

    def watched(rows, groups, on):
        seen.append(groups.agg(F.max("n")).first()[0])
        return plain(rows, groups, on)

    monkeypatch.setattr(linking, "join_groups", watched)
    tickets = {i: ["all"] if i % 3 == 0 else [f"t{i // 7}"] for i in range(900)} | {i: ["all", f"t{i // 7}"] for i in (0, 300, 600)}
    people = spark.createDataFrame([Row(PassengerId=i, Ticket=t, Name="", Cabin=None) for i, ts in tickets.items() for t in ts],
                                   "PassengerId long, Ticket string, Name string, Cabin string")
    got = linking.linked_groups(people, "PassengerId", [F.array("Ticket")], "party_id", "party_size").collect()
    assert {tuple(r) for r in got} == plain_parties(people.collect()) and len(got) == 900
    assert len(seen) >= 3 and max(seen) > joins.GROUP_ROWS


def plain_dependencies(rows, names):
    rows, single, out = set(rows), set(), set()
    for size in (1, 2):
        for key in combinations(range(len(names)), size):
            for d in set(range(len(names))) - set(key):
                if size == 2 and ((key[0], d) in single or (key[1], d) in single):
                    continue
                groups: dict = {}
                for r in rows:
                    if all(r[i] is not None for i in (*key, d)):
                        groups.setdefault(tuple(r[i] for i in key), []).append(r[d])
                if groups and all(len(set(g)) == 1 for g in groups.values()):
                    if size == 1:
                        single.add((key[0], d))
                    out.add((",".join(names[i] for i in key), names[d], sum(len(g) for g in groups.values() if len(g) > 1)))
    return out


def test_dependencies_equal_plain_search(spark):
    rng, rows = random.Random(1), []
    for i in range(3000):
        a, b = rng.randrange(40), rng.randrange(30)
        rows.append((i, a, b, f"{a * 7 % 40}", (a * b) % 11 if rng.random() < 0.9 else None, "" if a % 2 else " ", None,
                     rng.choice([1.5, 2.5]) if i != 5 else None))
    rows += rows[:50]
    df = spark.createDataFrame(rows, "id int, a int, b int, copy string, product int, odd string, empty int, noise double")
    got = column_dependencies(df).collect()
    expected = plain_dependencies(rows, df.columns)
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert ("a,b", "product") in {(r.determinants, r.dependent) for r in got}
    assert column_dependencies(df.limit(0)).collect() == []


def test_dependencies_shuffle_few_rows(spark):
    """Rows whose values occur once are left where they are: the tests after the bitmap see few of 40,000 rows."""
    rows = spark.range(40_000).selectExpr("id", "id * 3 AS triple", "concat('n', id) AS name", "id % 3 AS class", "(id % 3) * 2 AS copy")
    seen, plain = [], dependencies._evidence

    def counted(table, distinct, candidates):
        seen.append(distinct.where("again[0] OR again[1] OR again[2]").count())
        return plain(table, distinct, candidates)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dependencies, "_evidence", counted)
        got = {tuple(r) for r in column_dependencies(rows.union(rows.limit(10))).collect()}
    unique = {(a, b, 0) for a in ("id", "triple", "name") for b in rows.columns if a != b}
    assert got == unique | {("class", "copy", 40_000), ("copy", "class", 40_000)}
    assert max(seen) < 100


def test_manifest_copies_of_the_label_are_found(spark, data_root):
    found = {(r.determinants, r.dependent) for r in relations.manifest_dependencies(spark, f"{data_root}/sf0.001").collect()}
    assert {("alive", "Survived"), ("Survived", "alive"), ("Pclass", "class_name"), ("Cabin", "deck"), ("PassengerId", "Fare")} <= found


def test_group_rates_leave_the_own_fold_out(spark):
    rng = random.Random(2)
    train = [(i % 900, rng.choice(["A", "A", "A", "b", "c ", "c", None, f"single {i}"]), rng.randint(0, 1)) for i in range(1000)]
    test = [(5000 + i, k, None) for i, k in enumerate(["A", None, "nowhere", "c ", "c "])]
    schema = "id long, t string, y int"
    got = group_rate_encoding(spark.createDataFrame(train, schema), spark.createDataFrame(test, schema), "t", "y", "id").collect()
    assert len(got) == len(train) + len(test)
    fold = {r.id: r.fold for r in got}
    assert set(fold[i] for i, *_ in train) == {1, 2, 3, 4, 5} and {r.fold for r in got if r.split == "test"} == {None}
    for r in got:
        seen = [(k, y) for i, k, y in train if r.fold is None or fold[i] != r.fold]
        own = [y for k, y in seen if k == r.t and k is not None]
        rate = sum(own) / len(own) if own else sum(y for _, y in seen) / len(seen)
        assert r.n == len(own) and abs(r.rate - rate) < 1e-12
