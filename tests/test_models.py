"""Learners and the training job on a passenger table built here from a seeded rule."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from keelson.models import training as tr
from keelson.models.bundle import feature_importances, load_model
from keelson.plans.training import (
    predict_unlabelled, refresh_model, top_importance_rows, train_on_available, train_survival,
)
from keelson.presets import PASSENGERS


def _passengers(spark, n, seed):
    """Made-up passengers: survival depends on sex and class; some gaps and copies."""
    def h(k):
        return F.abs(F.xxhash64(F.lit(seed), F.lit(k), F.col("id")))

    df = spark.range(n).select(
        (F.col("id") + 1000).alias("PassengerId"),
        (h("c") % 3 + 1).cast("int").alias("Pclass"),
        F.when(h("s") % 100 < 35, "female").otherwise("male").alias("Sex"),
        F.when(h("a") % 5 != 0, (h("a2") % 700) / 10.0 + 1).alias("Age"),
        F.when(h("b") % 50 != 0, (h("b2") % 3)).cast("int").alias("SibSp"),
        (h("p") % 3).cast("int").alias("Parch"),
        F.when(h("f") % 40 != 0, (h("f2") % 5000) / 100.0).alias("Fare"),
        F.when(h("e") % 30 != 0, F.element_at(F.array(F.lit("S"), F.lit("C"), F.lit("Q"), F.lit("X")),
                                                (h("e2") % 4 + 1).cast("int"))).alias("Embarked"),
        F.when(h("n") % 20 != 0, F.concat(F.lit("Doe, "), F.element_at(
            F.array(*[F.lit(t) for t in ("Mr", "Mrs", "Miss", "Master", "Dr", "mr")]),
            (h("n2") % 6 + 1).cast("int")), F.lit(". X"))).alias("Name"),
    )
    pct = F.when(F.col("Sex") == "female", F.lit(90) - F.col("Pclass") * 10).otherwise(F.lit(45) - F.col("Pclass") * 10)
    df = df.withColumn("Survived", (F.abs(F.xxhash64(F.lit(seed), F.lit("y"), F.col("PassengerId"))) % 100 < pct)
                       .cast("int"))
    return df.unionByName(df.limit(7))


@pytest.fixture(scope="module")
def trained(spark):
    import tempfile

    loc = tempfile.mkdtemp(prefix="keelson-train-", dir="/tmp")
    train, test = _passengers(spark, 700, 1), _passengers(spark, 250, 2)
    record = train_survival(train, test, loc).collect()
    return loc, train, test, record


def test_training_job_outputs(spark, trained):
    loc, _train, test, record = trained
    assert len(record) == 1
    rec = record[0]
    majority = max(test.groupBy("Survived").count().collect(), key=lambda r: r["count"])["count"] / test.count()
    assert rec.accuracy > majority
    assert rec.model in ("random_forest", "gradient_boosting", "logistic_regression")
    cv = spark.read.parquet(f"{loc}/cv_scores").collect()
    assert len(cv) == 15 and all(0.0 <= r.accuracy <= 1.0 for r in cv)
    left = {r.split: r.rows for r in spark.read.parquet(f"{loc}/left_out").collect()}
    assert left["train"] > 0
    assert spark.read.option("header", "true").csv(f"{loc}/processed_train").count() == 707


def test_saved_model_scores_identically(spark, trained):
    loc, _train, test, _record = trained
    model = load_model(spark, f"{loc}/model")
    prepared = tr.prepare_table(test, PASSENGERS).features
    first = model.score_features(prepared).select("PassengerId", "probability").collect()
    fresh = spark.newSession()
    again = load_model(fresh, f"{loc}/model").score_features(prepared).select("PassengerId", "probability").collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert all(0.0 <= r.probability <= 1.0 for r in first)


def test_importances(spark, trained):
    loc, *_ = trained
    model = load_model(spark, f"{loc}/model")
    imp = feature_importances(model)
    if model.candidate == "logistic_regression":
        assert imp == []
        return
    assert len(imp) == 11 and abs(sum(i for _, _, i in imp) - 1.0) < 1e-9 and min(i for *_, i in imp) >= 0
    top = top_importance_rows(spark.createDataFrame(imp, "feature string, position int, importance double"), 5)
    ranks = sorted(top.collect(), key=lambda r: r.rank)
    assert [r.rank for r in ranks] == [1, 2, 3, 4, 5]
    assert ranks[-1].importance == max(i for *_, i in imp)


def test_logistic_regression_matches_newton_solve(spark):
    train = _passengers(spark, 400, 3)
    data = tr.model_input(train, _passengers(spark, 50, 4), PASSENGERS)
    folded = tr.weighted_rows(data, PASSENGERS)
    fitted = tr.fit_classifier("logistic_regression", folded, PASSENGERS).stages[-1]
    rows = data.train.select("Survived", *PASSENGERS.features).collect()
    X = np.array([[float(v) for v in r[1:]] for r in rows])
    y = np.array([1.0 if r[0] == 1 else -1.0 for r in rows])
    Xb = np.hstack([X, np.ones((len(X), 1))])
    w = np.zeros(Xb.shape[1])
    reg = np.eye(Xb.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(50):
        z = y * (Xb @ w)
        p = 1.0 / (1.0 + np.exp(z))
        grad = -(Xb.T @ (y * p)) + reg @ w
        hess = Xb.T @ (Xb * (p * (1 - p))[:, None]) + reg
        w -= np.linalg.solve(hess, grad)
    got = np.append(fitted.coefficients.toArray(), fitted.intercept)
    assert np.allclose(got, w, rtol=1e-4, atol=1e-6)


def test_fold_regressions_are_solved_together_and_match_mllib(spark):
    data = tr.model_input(_passengers(spark, 900, 17), _passengers(spark, 50, 18))

    def jobs_and_scores(k):
        folded = tr.weighted_rows(data, k=k)
        before = max(spark.sparkContext.statusTracker().getJobIdsForGroup())
        scores = tr.cross_validate(folded, PASSENGERS, ("logistic_regression",), k=k)
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup()) - before, folded, scores

    few, *_ = jobs_and_scores(2)
    many, folded, scores = jobs_and_scores(5)
    # Passes over the rows don't grow with the number of folds.
    assert many <= few + 4
    for _name, _pos, f, accuracy in scores:
        one = tr.fit_classifier("logistic_regression", folded.where(F.col("fold") != f)).stages[-1]
        assert accuracy == pytest.approx(tr._weighted_accuracy(one, folded.where(F.col("fold") == f), "Survived"), abs=1e-12)


def test_folds_and_forest_ignore_row_layout(spark):
    train, test = _passengers(spark, 300, 5), _passengers(spark, 60, 6)
    seen = []
    for layout in (train, train.repartition(7), train.orderBy("Fare").repartition(3)):
        data = tr.model_input(layout, test, PASSENGERS)
        folded = tr.weighted_rows(data, PASSENGERS, n_partitions=3)
        forest = tr.fit_classifier("random_forest", folded, PASSENGERS).stages[-1]
        rows = sorted((tuple(r.features), r.fold, r._copies) for r in folded.collect())
        seen.append((rows, [r.probability for r in forest.transform(folded).orderBy("features").collect()]
                     and forest.featureImportances.toArray().tolist()))
        folded.unpersist()
    assert seen[0] == seen[1] == seen[2]


def test_large_forests_take_merged_rows(spark, monkeypatch):
    train, test = _passengers(spark, 900, 13), _passengers(spark, 300, 14)
    data = tr.model_input(train, test)
    folded = tr.weighted_rows(data)
    quick = {"random_forest": {"numTrees": 40}}

    def fitted():
        model = tr.make_bundle("random_forest", tr.fit_classifier("random_forest", folded, settings=quick), data)
        return model, {tuple(r)[:-1]: r.probability for r in model.score_scaled(data.test).select(*PASSENGERS.features, "probability").collect()}

    _, by_row = fitted()
    monkeypatch.setattr(tr, "FOREST_ROWS", 100)
    model, merged = fitted()
    assert [type(s).__name__ for s in model.classifier.stages][0] == "Bucketizer"
    assert merged == fitted()[1]
    assert by_row.keys() == merged.keys()
    assert np.mean([abs(by_row[k] - merged[k]) for k in merged]) < 0.05
    scores = tr.cross_validate(folded, PASSENGERS, ("random_forest",), settings=quick)
    assert len(scores) == 5 and all(0.5 < s[3] <= 1 for s in scores)


def test_large_forests_grow_together(spark, monkeypatch, scratch):
    data = tr.model_input(_passengers(spark, 900, 19), _passengers(spark, 50, 20))
    monkeypatch.setattr(tr, "FOREST_ROWS", 100)
    quick = {"random_forest": {"numTrees": 20}}

    def jobs_and_fits(k):
        folded = tr.weighted_rows(data, k=k)
        merged = tr.merged_rows(folded)
        before = max(spark.sparkContext.statusTracker().getJobIdsForGroup())
        found = tr.cross_validate(folded, PASSENGERS, ("random_forest",), k=k, settings=quick, refit=True, merged=merged)
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup()) - before, merged, *found

    few, *_ = jobs_and_fits(2)
    many, (steps, merged), scores, refits = jobs_and_fits(5)
    # One job per level, however many fits there are.
    assert many <= few + 2
    model = refits["random_forest"]
    # A fold's score is that of the forest fitted without it.
    without_2 = tr.forest_fits(steps, merged, [[1, 3, 4, 5], [1, 2, 3, 4, 5]], settings=quick)[0][0]
    rows = VectorAssembler(inputCols=steps.getOutputCols(), outputCol="features").transform(merged)
    assert scores[1][3] == pytest.approx(tr._weighted_accuracy(without_2, rows.where("fold = 2"), "Survived"), abs=1e-12)
    assert [s[2] for s in scores] == [1, 2, 3, 4, 5] and all(0.5 < s[3] <= 1 for s in scores)
    tr.make_bundle("random_forest", model, data).save(spark, f"{scratch}/model")
    loaded = load_model(spark, f"{scratch}/model")
    assert abs(sum(i for *_, i in feature_importances(loaded)) - 1) < 1e-9
    both = [sorted(map(tuple, tr.make_bundle("random_forest", c, data).score_scaled(data.test).select("PassengerId", "probability").collect()))
            for c in (model, loaded.classifier)]
    assert both[0] == both[1] and all(0 <= p <= 1 for _, p in both[0])


def test_boosted_fits_grow_together_and_match_mllib(spark):
    data = tr.model_input(_passengers(spark, 900, 15), _passengers(spark, 300, 16))
    settings = {"gradient_boosting": {"maxIter": 6}}

    def jobs_and_fits(k):
        folded = tr.weighted_rows(data, k=k)
        merged = tr.merged_rows(folded)
        before = max(spark.sparkContext.statusTracker().getJobIdsForGroup())
        found = tr.cross_validate(folded, PASSENGERS, ("gradient_boosting",), k=k, settings=settings, refit=True, merged=merged)
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup()) - before, merged, *found

    few, *_ = jobs_and_fits(2)
    many, (steps, merged), scores, refits = jobs_and_fits(5)
    # One job per round and level, however many fits there are.
    assert many <= few + 6
    names = steps.getOutputCols()
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(merged)
    learner = GBTClassifier(labelCol="Survived", weightCol="_copies", maxIter=6, maxDepth=4, stepSize=0.1, seed=42)
    by_fold = learner.fit(rows.where("fold != 2")).transform(rows.where("fold = 2"))
    right = by_fold.agg(F.sum(F.when(F.col("prediction") == F.col("Survived"), F.col("_copies")).otherwise(0)) / F.sum("_copies")).first()[0]
    assert scores[1][3] == pytest.approx(right, abs=0.02)
    full, ours = learner.fit(rows), refits["gradient_boosting"].stages[-1]
    both = ours.transform(rows).select("features", vector_to_array("probability")[1].alias("p"))
    both = full.transform(both).select("p", vector_to_array("probability")[1]).collect()
    # Splits of equal gain may fall to different features, which only matters for few rows.
    assert np.mean([abs(a - b) < 1e-9 for a, b in both]) > 0.95
    assert np.allclose(ours.featureImportances.toArray().sum(), 1)


def test_prepare_uses_saved_fill_values(spark, trained):
    loc, _train, test, _record = trained
    model = load_model(spark, f"{loc}/model")
    missing_age = {r.PassengerId for r in test.where("Age IS NULL").collect()}
    prepared = model.prepare(test).collect()
    assert missing_age
    assert all(r.Age == model.fills.medians["Age"] for r in prepared if r.PassengerId in missing_age)
    assert all(r.Sex in (0, 1) for r in prepared)


def test_training_rerun_gives_the_same_record(spark, trained):
    import tempfile

    loc, train, test, record = trained
    again = train_survival(train, test, tempfile.mkdtemp(prefix="keelson-train-", dir="/tmp")).collect()
    assert [r.asDict(recursive=True) for r in again] == [r.asDict(recursive=True) for r in record]


QUICK = {"random_forest": {"numTrees": 10}, "gradient_boosting": {"maxIter": 5}}


def test_training_without_a_feature_column(spark, scratch):
    train, test = _passengers(spark, 500, 7).drop("Name", "Fare"), _passengers(spark, 200, 8).drop("Name", "Fare")
    record = train_on_available(train, test, scratch, settings=QUICK).collect()
    used = [f for f in PASSENGERS.features if f not in ("Title", "Fare")]
    assert len(record) == 1 and record[0].features == used
    model = load_model(spark, f"{scratch}/model")
    assert model.spec.features == tuple(used)
    # A raw table with other columns, in another order, is scored by feature name.
    rows = test.where("SibSp IS NOT NULL AND Parch IS NOT NULL").dropDuplicates(["PassengerId"])
    turned = rows.select(F.lit("x").alias("extra"), *reversed(rows.columns))
    scores = [{r.PassengerId: r.probability for r in model.score_all(model.prepare(t)).collect()} for t in (rows, turned)]
    assert scores[0] == scores[1] and len(scores[0]) == rows.count()


def test_unlabelled_rows_are_all_scored(spark, scratch):
    train, test = _passengers(spark, 500, 9), _passengers(spark, 200, 10)
    got = predict_unlabelled(train, test.drop("Survived"), scratch, settings=QUICK).collect()
    assert sorted(r.PassengerId for r in got) == sorted(r.PassengerId for r in test.collect())
    gaps = {r.PassengerId for r in test.where("SibSp IS NULL OR Parch IS NULL").collect()}
    assert gaps and {r.PassengerId for r in got if r.probability is None} == gaps
    assert all(r.prediction == (None if r.probability is None else int(r.probability > 0.5)) for r in got)
    label = {r.PassengerId: r.Survived for r in test.collect()}
    scored = [r for r in got if r.prediction is not None]
    assert sum(r.prediction == label[r.PassengerId] for r in scored) / len(scored) > 0.55
    left = {r.split: r.rows for r in spark.read.parquet(f"{scratch}/left_out").collect()}
    assert sum(left.values()) == train.where("SibSp IS NULL OR Parch IS NULL").count()


def test_refresh_keeps_the_better_model(spark, scratch):
    train, test = _passengers(spark, 500, 11), _passengers(spark, 300, 12)
    # The saved model learned from made-up, turned labels, so the challenger must win, and then stay.
    train_survival(train.withColumn("Survived", 1 - F.col("Survived")), test, f"{scratch}/first", settings=QUICK)
    for winner in ("challenger", "current"):
        rows = {r.role: r for r in refresh_model(f"{scratch}/first/model", train, test, f"{scratch}/next", settings=QUICK).collect()}
        assert set(rows) == {"current", "challenger"} and rows["current"].n == rows["challenger"].n
        assert [role for role, r in rows.items() if r.saved] == [winner]
        assert load_model(spark, f"{scratch}/first/model").candidate == rows[winner].model
