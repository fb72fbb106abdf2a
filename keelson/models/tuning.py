"""Searching the main setting of every candidate learner by cross-validation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from statistics import fmean, pstdev

from pyspark.sql import DataFrame

from keelson.models import training as tr
from keelson.presets import CANDIDATES, CV_FOLDS, PASSENGERS, SEED, TableSpec

# Per candidate: the setting's name in reports, its name for the learner, and the values to try.
SEARCHED = {
    "random_forest": ("depth", "maxDepth", (4, 6, 8)),
    "gradient_boosting": ("depth", "maxDepth", (3, 4, 5)),
    "logistic_regression": ("C", "C", (0.1, 1.0, 10.0)),
}


@dataclass(frozen=True)
class Trial:
    """Cross-validated accuracy of one candidate with one value of its setting."""

    model: str
    setting: str
    value: float
    accuracies: tuple[float, ...]

    @property
    def mean(self) -> float:
        return fmean(self.accuracies)

    @property
    def deviation(self) -> float:
        return pstdev(self.accuracies)


def with_value(settings: dict | None, name: str, searched: dict, value) -> dict:
    """The candidates' settings with the searched one of ``name`` set to ``value``."""
    return {**(settings or {}), name: {**(settings or {}).get(name, {}), searched[name][1]: value}}


def search_settings(folded: DataFrame, merged: tuple, spec: TableSpec = PASSENGERS, searched: dict = SEARCHED, seed: int = SEED,
                    k: int = CV_FOLDS, settings: dict | None = None, parallelism: int = tr.DEFAULT_PARALLELISM) -> list[Trial]:
    """One trial per candidate and value, all on the same folds; candidates in their usual order, values ascending."""
    def run(task) -> Trial:
        name, value = task
        scores = tr.cross_validate(folded, spec, (name,), seed, k, with_value(settings, name, searched, value), k, merged=merged)
        return Trial(name, searched[name][0], float(value), tuple(accuracy for *_, accuracy in scores))

    # Deep boosted trees take longest, so they start first.
    tasks = sorted(((name, value) for name in searched for value in searched[name][2]),
                   key=lambda t: (tr.SLOWEST_FIRST.get(t[0], len(tr.SLOWEST_FIRST)), -t[1]))
    with ThreadPoolExecutor(max_workers=max(1, round(parallelism / k))) as pool:
        trials = list(pool.map(run, tasks))
    return sorted(trials, key=lambda t: (CANDIDATES.index(t.model), t.value))


def best_trial(trials: list[Trial]) -> Trial:
    """The highest mean accuracy; on ties the earlier candidate, then the smaller value."""
    return min(trials, key=lambda t: (-t.mean, CANDIDATES.index(t.model), t.value))
