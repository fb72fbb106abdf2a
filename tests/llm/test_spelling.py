"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from keelson.llm.spelling import follow_links, neighbour_codes, spelling_variants, word_codes, word_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(counts: dict[str, int]) -> set:
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((v for v in words if one_edit(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: v[0] if v and words[v[0]] >= 2 * words[w] else None for w, v in near.items()}

    def root(w):
        return w if form[w] is None else root(form[w])
    return {(w, form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


@pytest.mark.parametrize("symbols", [2, 8])
def test_variants_equal_a_comparison_of_all_pairs(spark, symbols):
    rng = random.Random(symbols)
    counts = {"".join(rng.choices("abé😀", k=rng.randint(4, 8))): rng.choice([2, 3, 4, 7, 9, 20, 50]) for _ in range(400)}
    counts |= {"x" * 3000: 9, "x" * 2999: 4, "x" * 2998 + "y": 3}
    rows = [(w, n - 1) for w, n in counts.items()] + [(w, 1) for w in counts] + [(None, 5)]
    got = spelling_variants(spark.createDataFrame(rows, "word string, n long"), symbols=symbols).collect()
    expected = plain(counts)
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert any(r.root not in (r.word, r.form) for r in got)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_neighbourhood_has_every_edit_and_nothing_else():
    letters = np.array([[ord(c) for c in "hello"]], np.uint32)
    found = set(neighbour_codes(letters).ravel().tolist())
    for other in ("hell", "hxllo", "hellos", "ahello", "hello"):
        assert int(word_codes(np.array([[ord(c) for c in other]], np.uint32))[0]) in found
    assert len(found) <= 17 * 5 + 9


def test_links_are_followed_to_their_end(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(21)] + [(100, 3)], "id long, next long")
    assert {r.end for r in follow_links(links).collect()} == {21}


def test_counts_of_whole_texts(spark):
    rows = [(1, "Straße STRASSE straße, étude"), (2, None), (None, "étude× " * 2000), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS word", "1 AS n")
    counted = word_counts(docs, rb"(?:[A-Za-z]+|\xc3[\x80-\xbf])+").groupBy("word").sum("n").collect()
    assert {tuple(r) for r in counted} == {("straße", 2), ("strasse", 1), ("étude", 1), ("étude×", 2000)}
    upper = word_counts(docs, rb"[a-z]+", change=lambda i, words: {w.upper(): n for w, n in words.items()})
    assert "STRASSE" in {r.word for r in upper.collect()}
