"""Language identification: held-out accuracy, rejection and odd rows."""

from __future__ import annotations

import random

from keelson.llm.language_id import drop_unidentified, fit_languages, identify_languages

# Made-up syllables of three invented languages.
SYLLABLES = {"aa": "tha ing ron est whi", "bb": "ção nho lha que rão", "cc": "sch ung keit ßen über"}


def sentences(lang: str, n: int, rng: random.Random) -> list[str]:
    parts = SYLLABLES[lang].split()
    return [" ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(rng.randint(4, 60))) for _ in range(n)]


def test_held_out_accuracy_and_rejection(spark):
    rng = random.Random(4)
    rows = [(lang, t) for lang in SYLLABLES for t in sentences(lang, 80, rng)]
    rng.shuffle(rows)
    docs = [(i, t, lang if i % 3 else None, 1.0) for i, (lang, t) in enumerate(rows)]
    docs += [(900, None, "aa", 1.0), (901, "", "aa", 1.0), (902, "123 ... %%", "bb", 1.0), (903, "Привет всем людям", None, 1.0),
             (None, rows[0][1], None, 1.0), (0, rows[0][1], None, 1.0)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, score double").repartition(3)
    model = fit_languages(frame, sample=40)
    assert set(model.languages) == set(SYLLABLES) and len(model.languages) == 12
    got = {r["doc_id"]: r for r in identify_languages(frame, model).collect()}
    assert all(got[i]["lang_pred"] == lang and not got[i]["rejected"] for i, (lang, _) in enumerate(rows))
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert [(got[i]["lang_pred"], got[i]["rejected"], got[i]["score"]) for i in (900, 901, 902)] == [("und", True, 0.0)] * 3
    assert got[903]["rejected"]
    kept = drop_unidentified(frame, model)
    assert kept.columns == frame.columns and kept.count() == len(rows) + 2


# The first article of the Declaration of Human Rights in languages that the model doesn't learn.
UNLEARNED = [
    "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
    "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
    "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar. Akıl ve vicdana sahiptirler.",
    "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью.",
    "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα.",
]


def test_unlearned_languages_are_rejected_and_short_texts_kept(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text", "lang")
    # Made-up mislabelled text: it must not loosen the limit of its language.
    model = fit_languages(docs.union(spark.createDataFrame([(-1, UNLEARNED[3], "en")], docs.schema)))
    short = ["the", "and the", "of the", "que la", "der und", "les", "The and that.", "Und die ist", "Que el los"]
    texts = [t * n for t in UNLEARNED for n in (1, 40)] + short
    found = identify_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    assert {r["doc_id"] for r in found.where("rejected").collect()} == set(range(2 * len(UNLEARNED)))
    assert identify_languages(docs.where("lang IS NOT NULL AND text RLIKE '[a-z]'"), model).where("rejected").count() \
        <= 0.01 * docs.count()


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    model = fit_languages(docs)
    assert {(r["lang_pred"], r["rejected"]) for r in identify_languages(docs, model).collect()} == {("und", True)}
    assert identify_languages(docs.where("false"), model).count() == 0
