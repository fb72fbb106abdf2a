"""MLlib's candidate classifiers, configured to match their usual settings.

Boosted trees, the third candidate, have a module of their own (:mod:`keelson.models.boosting`).

* random forest: 200 trees, depth 6, sqrt of the features per split;
* logistic regression with an L2 penalty and C = 1.  MLlib minimises the
  mean loss plus regParam / 2 * |w|^2, so regParam = 1 / (C * n) gives
  sum of losses + |w|^2 / (2 C), with n the (weighted) row count of the fit
  and no internal standardisation.

Fits read a weight column, so a distinct row that stands for several
identical input rows counts that many times.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier

from keelson.presets import LOGISTIC_C, RANDOM_FOREST, RANDOM_FOREST_EXECUTION, SEED

FEATURES_COL = "features"


def make_learner(name: str, n_rows: float, label: str = "Survived", weight: str | None = None,
                 seed: int = SEED, settings: dict | None = None):
    """An unfitted MLlib estimator for one candidate."""
    common = {"featuresCol": FEATURES_COL, "labelCol": label}
    if weight:
        common["weightCol"] = weight
    if name == "random_forest":
        params = {**RANDOM_FOREST, **RANDOM_FOREST_EXECUTION, **(settings or {})}
        return RandomForestClassifier(seed=seed, **common, **params)
    if name == "logistic_regression":
        c = (settings or {}).get("C", LOGISTIC_C)
        return LogisticRegression(
            maxIter=(settings or {}).get("maxIter", 1000), regParam=1.0 / (c * n_rows),
            elasticNetParam=0.0, standardization=False, fitIntercept=True,
            tol=(settings or {}).get("tol", 1e-8), family="binomial", **common,
        )
    raise ValueError(f"unknown candidate {name}")
