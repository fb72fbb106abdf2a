"""Toxicity scores from abusive terms, found also when misspelled, and the words around them.

Which terms are abusive is learned from labelled texts: a word, or the beginning of a
group of inflected words, that occurs far more often in toxic ones.  The terms form a
trie.  Walking a word through it with all ways to spend its allowed edits is
the trie's intersection with the Levenshtein automaton; the sets of places that
such walks reach are kept as states, so a word costs one lookup a letter.

Around each found term a window of words tells quotation from abuse: quotation
marks and words of reporting speak for one, words of address for the other.
A logistic regression turns what was found in a text into its score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.common import stored

WINDOW_WORDS = 8
# Terms that are learned at most, those with the strongest evidence.
MAX_TERMS = 20_000
# A term's log-likelihood ratio against chance, and how much more frequent toxic texts must make it.
LEAST_EVIDENCE, LEAST_RATIO = 15.0, 3.0
STEM_LETTERS = (5, 12)
LONGEST_WORD = 40
MAX_STATES, MAX_WORDS = 200_000, 500_000

WORD = re.compile(r"[^\W\d_]+")
TOKEN = re.compile(r"[^\W\d_]+|[\"“”„«»]")
MARKS = frozenset('"“”„«»')
REPORTING = frozenset("""said says say called calls wrote writes word words term quote quoted insult insults
dit disait écrit mot terme sagte sagt schrieb nannte wort begriff dijo dice escribió palabra término""".split())
ADDRESS = frozenset("you your yours youre u du dein deine dich dir ihr euch tu te toi ton ta vous votre tú eres usted".split())

FEATURES = ("abuse", "strongest", "density", "quoted")


def edits_allowed(letters: int) -> int:
    """Misspellings that a term of this length may have."""
    return 0 if letters < 4 else 1 if letters < 8 else 2


@dataclass
class Node:
    """A place in the trie: its next letters, and the term or stem that ends here."""

    children: dict[str, int] = field(default_factory=dict)
    term: str | None = None
    stem: str | None = None
    most: int = 0  # edits that some term below allows


class TermMatcher:
    """Finds the learned terms that a word is, or misspells."""

    def __init__(self, terms: list[str]) -> None:
        self.nodes = [Node()]
        for term in terms:
            stem = term.endswith("*")
            name, at = term.rstrip("*"), 0
            # The beginning of a word has too many neighbours to allow edits.
            allowed = 0 if stem else edits_allowed(len(name))
            for letter in ["", *name]:
                if letter:
                    at = self.nodes[at].children.setdefault(letter, len(self.nodes))
                    if at == len(self.nodes):
                        self.nodes.append(Node())
                self.nodes[at].most = max(self.nodes[at].most, allowed)
            if stem:
                self.nodes[at].stem = term
            else:
                self.nodes[at].term = term
        self._reset()

    def _reset(self) -> None:
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.found: dict[str, tuple[str, int] | None] = {}
        self.start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        """The state for (node, edits) places, after skipping letters of the terms."""
        todo, least = list(places), {}
        while todo:
            node, edits = todo.pop()
            if edits > self.nodes[node].most and edits or least.get(node, 99) <= edits:
                continue
            least[node] = edits
            todo += [(child, edits + 1) for child in self.nodes[node].children.values()]
        key = frozenset(least.items())
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.steps.append({})
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        places = set()
        for node, edits in self.sets[state]:
            for other, child in self.nodes[node].children.items():
                places.add((child, edits + (other != letter)))
            places.add((node, edits + 1))
        return self._state(places)

    def match(self, word: str) -> tuple[str, int] | None:
        """The term closest to the word and its edits, else the longest stem that begins it, else nothing."""
        if word in self.found:
            return self.found[word]
        if len(self.sets) > MAX_STATES or len(self.found) > MAX_WORDS:
            self._reset()
        state, stem, node = self.start, None, 0
        for letter in word:
            nxt = self.steps[state].get(letter)
            if nxt is None:
                nxt = self.steps[state][letter] = self._step(state, letter)
            state = nxt
            if node is not None:
                node = self.nodes[node].children.get(letter)
                stem = self.nodes[node].stem or stem if node is not None else stem
            if not self.sets[state]:
                break
        ends = [(edits, self.nodes[n].term) for n, edits in self.sets[state]
                if self.nodes[n].term and edits <= edits_allowed(len(self.nodes[n].term))]
        best = min(ends, default=None)
        if stem and (best is None or best[0]):
            found = (stem, 0)
        else:
            found = best and (best[1], best[0])
        self.found[word] = found
        return found


@dataclass
class Lexicon:
    """Learned terms with the number of toxic and of other texts' words they stand for."""

    counts: dict[str, tuple[int, int]]
    toxic_words: int
    other_words: int

    def weight(self, term: str, edits: int, own: int | None = None) -> float:
        """Evidence for abuse; ``own`` is the label of a text whose own count is taken out."""
        toxic, other = self.counts[term]
        toxic, other = max(0, toxic - (own == 1)), max(0, other - (own == 0))
        ratio = math.log((toxic + 0.1) / (self.toxic_words + 1)) - math.log((other + 0.1) / (self.other_words + 1))
        return max(0.0, ratio) / (1 + edits)


@lru_cache(1)
def matcher(terms: tuple[str, ...]) -> TermMatcher:
    """The matcher of these terms; a worker process keeps the latest one."""
    return TermMatcher(list(terms))


def is_quoted(tokens: list[str], at: int, window: int = WINDOW_WORDS) -> bool:
    """Do the words around a term report it instead of aiming it at somebody?"""
    before, after = tokens[max(0, at - window):at], tokens[at + 1:at + 1 + window]
    marks = any(t in MARKS for t in before) and any(t in MARKS for t in after)
    report = sum(t in REPORTING for t in before + after)
    address = sum(t in ADDRESS for t in before + after)
    return 2 * marks + report > address


def text_features(text: str | None, lexicon: Lexicon, match) -> list[list[float]]:
    """What FEATURES names, for one text: as it is, and without its own part in the
    terms' evidence should its label be 0 or 1.  ``match`` finds the lexicon's terms."""
    text = (text or "").lower()
    words = set(WORD.findall(text))
    hits = {w: m for w in words if len(w) <= LONGEST_WORD and (m := match(w))}
    if not hits:
        return [[0.0] * len(FEATURES)] * 3
    tokens = TOKEN.findall(text)
    aimed, quoted = set(), set()
    for at, token in enumerate(tokens):
        if token in hits and token not in aimed:
            (quoted if is_quoted(tokens, at) else aimed).add(token)
    found = []
    for own in (None, 0, 1):
        weights = {w: lexicon.weight(*m, own) for w, m in hits.items()}
        total = math.fsum(weights[w] for w in aimed)
        found.append([math.log1p(total), max((weights[w] for w in aimed), default=0.0), total / math.sqrt(len(words)),
                      math.log1p(math.fsum(weights[w] for w in quoted - aimed))])
    return found


def _word_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word, how many toxic and other texts have it, and in how many different neighbourhoods."""
    names = ["word", "toxic", "other", "toxic_near", "other_near"]

    def table(found: dict[str, list[int]]) -> pa.RecordBatch:
        columns = [pa.array(list(found), pa.string()), *[pa.array([f[k] for f in found.values()], pa.int64()) for k in range(4)]]
        return pa.RecordBatch.from_arrays(columns, names)

    found: dict[str, list[int]] = {}
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            words = WORD.findall((text or "").lower())
            first = dict(zip(reversed(words), reversed(["", *words[:-1]])))
            for word, before in first.items():
                if len(word) <= LONGEST_WORD:
                    f = found.setdefault(word, [0, 0, 0, 0])
                    f[1 - label] += 1
                    f[3 - label] |= 1 << (sum(before.encode()) * 7 + len(before)) % 63
            if len(found) > MAX_WORDS:
                yield table(found)
                found = {}
    yield table(found)


def _texts_at_most(count: str, near: str) -> Column:
    """Texts with a word, but no more than the different words seen before it: copies of a text count once."""
    seen = F.bit_count(near)
    different = F.when(seen < 40, F.ceil(-63 * F.log(1 - seen / 63.0))).otherwise(F.col(count))
    return F.least(F.col(count), different.cast("long"))


def learn_terms(labelled: DataFrame, max_terms: int = MAX_TERMS) -> Lexicon:
    """Terms that toxic texts (``label`` 1) have far more often than others (0), from all rows of (text, label)."""
    words = labelled.select("text", "label").mapInArrow(
        _word_labels, "word string, toxic long, other long, toxic_near long, other_near long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"),
        F.bit_or("toxic_near").alias("toxic_near"), F.bit_or("other_near").alias("other_near"))
    counts = stored(words.select("word", _texts_at_most("toxic", "toxic_near").alias("toxic"),
                                 _texts_at_most("other", "other_near").alias("other")), "toxic-words")
    total = counts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).first()
    toxic, other = total["toxic"] or 0, total["other"] or 0
    if not toxic or not other:
        return Lexicon({}, toxic, other)
    lo, hi = STEM_LETTERS
    stems = counts.where((F.char_length("word") >= lo) & (F.col("toxic") + F.col("other") > 0)) \
        .select(F.explode(F.sequence(F.lit(lo), F.least(F.char_length("word"), F.lit(hi)))).alias("k"), "*") \
        .groupBy(F.concat(F.expr("left(word, k)"), F.lit("*")).alias("word")) \
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"), F.count(F.lit(1)).alias("kinds")) \
        .where("kinds > 2").drop("kinds")
    share = toxic / (toxic + other)
    both = F.col("toxic") + F.col("other")

    def part(n: str, expected: Column) -> Column:
        return F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / expected)).otherwise(0.0)
    evidence = 2 * (part("toxic", both * share) + part("other", both * (1 - share)))
    ratio = (F.col("toxic") / toxic) / ((F.col("other") + 0.1) / other)
    chosen = counts.unionByName(stems).where((evidence >= LEAST_EVIDENCE) & (ratio >= LEAST_RATIO)) \
        .orderBy(evidence.desc(), "word").limit(max_terms).collect()
    return Lexicon({r["word"]: (r["toxic"], r["other"]) for r in chosen}, toxic, other)


def featured(rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(id, features, if_other, if_toxic) for rows of (id, text).

    A model learned from the last two, by label, doesn't take the terms for better than they are on new texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = matcher(tuple(lexicon.counts)).match
        for batch in batches:
            found = [text_features(text, lexicon, match) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *[pa.array([f[k] for f in found], pa.list_(pa.float64())) for k in range(3)]],
                ["id", "features", "if_other", "if_toxic"])
    return rows.select("id", "text").mapInArrow(
        run, "id long, features array<double>, if_other array<double>, if_toxic array<double>")


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_terms: int = MAX_TERMS) -> DataFrame:
    """One row per document: id, score (0 to 1, higher for toxic) and predicted (1 from 0.5 on).

    Learns from the documents that ``labels`` has a 0 or 1 for; other labels, and ids that are
    null, teach nothing, and an id with different labels counts as toxic.  A text without any
    abusive term, a null one included, gets the same low score.  Without labels of both
    kinds the score is the only label there is, or 0.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()) \
        .groupBy(F.col(id_col).cast("long").alias("_labelled")).agg(F.max(label_col).cast("int").alias("label"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # Texts are dealt out once, for learning; the labels grow with the corpus, so they aren't broadcast.
    lexicon = learn_terms(rows.join(known.hint("merge"), F.col("id") == F.col("_labelled")), max_terms)
    found = stored(featured(rows, lexicon), "toxicity-features")
    own = F.when(F.col("label") == 1, F.col("if_toxic")).otherwise(F.col("if_other"))
    taught = found.join(known.hint("merge"), F.col("id") == F.col("_labelled")).select("label", own.alias("own"))
    kinds = [r["label"] for r in taught.select("label").distinct().collect()]
    if len(kinds) < 2:
        score = F.lit(float(kinds[0]) if kinds else 0.0)
    else:
        model = LogisticRegression(labelCol="label", regParam=1e-3).fit(
            taught.select("label", array_to_vector("own").alias("features")))
        terms = zip(model.coefficients.toArray().tolist(), range(len(FEATURES)))
        total = sum((F.lit(w) * F.col("features")[i] for w, i in terms), F.lit(float(model.intercept)))
        score = 1 / (1 + F.exp(-total))
    return found.select(F.col("id").alias(id_col), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
