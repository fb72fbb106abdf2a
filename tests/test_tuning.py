"""The settings search against plain cross-validation and a plain refit."""

from __future__ import annotations

from statistics import fmean, pstdev

from keelson.models import training as tr
from keelson.models.bundle import load_model
from keelson.models.tuning import SEARCHED, Trial, best_trial, with_value
from keelson.plans.training import tune_survival
from keelson.presets import CANDIDATES, PASSENGERS
from keelson.sources.tables import read_table

FEW_ROUNDS = {"random_forest": {"numTrees": 8}, "gradient_boosting": {"maxIter": 4}}


def test_search_reproduces_cross_validation_and_saves_the_winner(spark, sf001, scratch):
    train, test = read_table(spark, sf001, "manifest"), read_table(spark, sf001, "holdout")
    rows = tune_survival(train, test, scratch, settings=FEW_ROUNDS).collect()
    assert [(r.model, r.value) for r in rows] == [(m, float(v)) for m in CANDIDATES for v in SEARCHED[m][2]]

    data = tr.model_input(train, test)
    scores = tr.cross_validate(tr.weighted_rows(data), settings=with_value(FEW_ROUNDS, "random_forest", SEARCHED, 6))
    usual = {"random_forest": 6.0, "gradient_boosting": 4.0, "logistic_regression": 1.0}
    for r in rows:
        if r.value == usual[r.model]:
            folds = [accuracy for name, _position, _fold, accuracy in scores if name == r.model]
            assert abs(r.mean_cv - fmean(folds)) < 1e-9 and abs(r.std_cv - pstdev(folds)) < 1e-9

    chosen = [r for r in rows if r.selected]
    assert len(chosen) == 1 and chosen[0].mean_cv == max(r.mean_cv for r in rows)
    assert all((r.holdout_accuracy is not None) == r.selected for r in rows)
    saved = load_model(spark, f"{scratch}/model")
    assert saved.candidate == chosen[0].model and saved.fills == data.train_fills
    scored = saved.score_scaled(data.test).select(PASSENGERS.label, "prediction").collect()
    assert abs(chosen[0].holdout_accuracy - fmean(label == prediction for label, prediction in scored)) < 1e-9
    labels = [label for label, _ in scored]
    assert chosen[0].holdout_accuracy > max(labels.count(0), labels.count(1)) / len(labels)


def test_ties_go_to_the_earlier_candidate_then_the_smaller_value():
    def trial(model, value, *accuracies):
        return Trial(model, "", value, accuracies)

    tied = [trial("logistic_regression", 0.1, 0.8, 0.9), trial("random_forest", 8.0, 0.9, 0.8), trial("random_forest", 4.0, 0.8, 0.9),
            trial("gradient_boosting", 3.0, 0.8, 0.8)]
    assert best_trial(tied) == tied[2]
