"""Toxicity: the term automaton against edit distances, and accuracy on texts that nothing was learned from.

All texts here are made up for the test, insults included.
"""

from __future__ import annotations

import random

from keelson.llm.toxicity import TermMatcher, edits_allowed, is_quoted, score_toxicity

DOCS = "doc_id long, text string, label int, features int"
FILLER = "garden river table window paper coffee music number summer letter market forest bridge window".split()


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_finds_what_edit_distances_allow():
    rng = random.Random(3)
    terms = sorted({"".join(rng.choices("abc", k=rng.randint(2, 9))) for _ in range(60)})
    matcher = TermMatcher(terms)
    for _ in range(3000):
        word = "".join(rng.choices("abcd", k=rng.randint(1, 10)))
        near = {distance(word, t) for t in terms if distance(word, t) <= edits_allowed(len(t))}
        found = matcher.match(word)
        assert (found[1] if found else None) == min(near, default=None)
        assert found is None or distance(word, found[0]) == found[1]


def test_stems_match_inflected_words_exactly():
    matcher = TermMatcher(["scoundrel*", "knave"])
    assert matcher.match("scoundrels") == ("scoundrel*", 0) and matcher.match("scoundrol") is None
    assert matcher.match("knavee") == ("knave", 1)


def test_quotation_is_not_address():
    assert is_quoted('he said the word " knave " in the play'.split(), 5)
    assert not is_quoted("you are a knave and your friends know it".split(), 3)


def _corpus(spark):
    rng, rows = random.Random(5), []
    for i in range(600):
        words = rng.choices(FILLER, k=rng.randint(8, 60))
        kind = i % 6
        if kind == 0:
            for _ in range(3):
                term = rng.choice(["scoundrel", "blockhead", "nincompoop"])
                at = rng.randrange(len(term))
                # Half of the texts not learned from misspell their insults.
                words.insert(rng.randrange(len(words)), term[:at] + term[at + 1:] if i >= 400 and i % 12 else term)
            words.insert(0, "you")
        elif kind == 1:
            at = rng.randrange(len(words))
            words[at:at] = ["she", "said", '"', "blockhead", '"', "quote"]
        rows.append((i, " ".join(words), int(kind == 0), 0))
    return rows


def test_accuracy_on_held_out_texts(spark):
    rows = _corpus(spark) + [(1000, None, 0, 0), (1001, "", 0, 0), (None, "nobody knows", 0, 0), (1002, "!" * 100_000, 0, 0)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = docs.where("doc_id < 400").selectExpr("doc_id", "label AS toxic", "'x' AS text")
    got = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in got.values())
    held_out = [r for r in rows if r[0] is not None and r[0] >= 400]
    wrong = [r[0] for r in held_out if got[r[0]].predicted != r[2]]
    assert len(wrong) <= 0.03 * len(held_out), wrong
    assert got[1000].score == got[1001].score < 0.5


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", 0, 0)], DOCS)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [tuple(r) for r in score_toxicity(docs, none).collect()] == [(1, 0.0, 0)]
    assert score_toxicity(docs.limit(0), none).collect() == []
    one_kind = spark.createDataFrame([(1, 1), (1, None), (7, 5)], "doc_id long, toxic int")
    assert [tuple(r) for r in score_toxicity(docs, one_kind).collect()] == [(1, 1.0, 1)]
