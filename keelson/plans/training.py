"""Model input, learners, cross-validation and the training job.

``train_survival`` is the whole training flow: prepare both tables, write
the processed training table, scale, cross-validate the candidates, refit
and save the winner, score the test rows and store the metrics, fold
scores, importances and the counts of rows left out.  The other jobs here
expose its steps one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.models import training as tr
from keelson.models.bundle import SurvivalModel, feature_importances, load_model
from keelson.models.learning_curve import SHARES, learning_curve
from keelson.models.tuning import SEARCHED, best_trial, search_settings, with_value
from keelson.operators import cleaning, metrics
from keelson.operators.importance import permutation_importance
from keelson.operators.scaling import fit_scaler, scaler_frame
from keelson.plans.cleaning import cleaned_sql
from keelson.plans.evaluation import RECORD_SCHEMA
from keelson.plans.splits import write_split
from keelson.presets import CANDIDATES, CV_FOLDS, PASSENGERS, SEED, TableSpec
from keelson.sources.sinks import read_csv, read_json, write_csv, write_json
from keelson.sources.tables import read_table, work_path

SCORED_SCHEMA = "PassengerId bigint, Survived int, prediction int, probability double"


def _tables(spark, data_dir):
    return read_table(spark, data_dir, "manifest"), read_table(spark, data_dir, "holdout")


def training_location(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, "training", data_dir)


def model_location(spark: SparkSession, data_dir: str) -> str:
    return f"{training_location(spark, data_dir)}/model"


# --- model input ------------------------------------------------------------

def prepare_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """split, PassengerId, Survived and the eleven standardised features."""
    m, h = _tables(spark, data_dir)
    data = tr.model_input(m, h, PASSENGERS)
    cols = ["PassengerId", "Survived", *PASSENGERS.features]
    return data.train.select(F.lit("train").alias("split"), *cols).unionByName(
        data.test.select(F.lit("test").alias("split"), *cols))


def scaler_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature mean, population deviation and scale, fitted on the training rows."""
    m, _ = _tables(spark, data_dir)
    prepared = tr.prepare_table(m, PASSENGERS)
    return scaler_frame(spark, fit_scaler(prepared.features, PASSENGERS.features))


# --- single learners ---------------------------------------------------------

def _fit_and_score(spark, data_dir, name: str) -> tuple[DataFrame, object]:
    m, h = _tables(spark, data_dir)
    data = tr.model_input(m, h, PASSENGERS)
    rows = tr.weighted_rows(data, PASSENGERS, SEED, k=None)
    classifier = tr.fit_classifier(name, rows, PASSENGERS, SEED)
    rows.unpersist()
    bundle = tr.make_bundle(name, classifier, data, PASSENGERS)
    scored = bundle.score_scaled(data.test).select("PassengerId", "Survived", "prediction", "probability")
    return scored, classifier


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest fitted on the training rows; test rows with probability and class."""
    return _fit_and_score(spark, data_dir, "random_forest")[0]


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees fitted on the training rows; test rows scored."""
    return _fit_and_score(spark, data_dir, "gradient_boosting")[0]


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients of L2 logistic regression (C = 1) on the training rows."""
    m, h = _tables(spark, data_dir)
    data = tr.model_input(m, h, PASSENGERS)
    weighted = tr.weighted_rows(data, PASSENGERS, SEED, k=None)
    fitted = tr.fit_classifier("logistic_regression", weighted, PASSENGERS, SEED).stages[-1]
    weighted.unpersist()
    rows = [("intercept", 0, float(fitted.intercept))] + [
        (f, i + 1, float(c)) for i, (f, c) in enumerate(zip(PASSENGERS.features, fitted.coefficients.toArray()))
    ]
    return spark.createDataFrame(rows, "term string, position int, coefficient double")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold accuracy of every candidate on five stratified folds; each is then refit on all rows."""
    m, h = _tables(spark, data_dir)
    data = tr.model_input(m, h, PASSENGERS)
    folded = tr.weighted_rows(data, PASSENGERS, SEED, CV_FOLDS)
    scores, _refits = tr.cross_validate(folded, PASSENGERS, CANDIDATES, SEED, CV_FOLDS, refit=True)
    folded.unpersist()
    return spark.createDataFrame(scores, "model string, position int, fold int, accuracy double")


def training_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of every candidate on growing shares of the training rows, to see whether more data still pays."""
    m, h = _tables(spark, data_dir)
    curve = learning_curve(tr.model_input(m, h, PASSENGERS), SHARES, PASSENGERS, CANDIDATES, SEED)
    return spark.createDataFrame(curve, "model string, share double, train_rows long, train_accuracy double, test_accuracy double")


# --- the training job --------------------------------------------------------

def train_survival(train_raw: DataFrame, test_raw: DataFrame, location: str, spec: TableSpec = PASSENGERS,
                   seed: int = SEED, k: int = CV_FOLDS, settings: dict | None = None,
                   parallelism: int = tr.DEFAULT_PARALLELISM) -> DataFrame:
    """Train, select, save and evaluate; returns the winner's evaluation record.

    Features are those of the specification that the training table has.  Where the
    test table has no label, a stratified split of the training table, prepared with
    the whole table's fill values, gives the rows to train on and to evaluate.

    Writes below ``location``: processed_train (CSV), model, metrics (JSON),
    cv_scores, importances and left_out (rows without a complete feature set).
    """
    spark = train_raw.sparkSession
    spec = tr.available_features(train_raw, spec)
    fills = None
    if spec.label not in test_raw.columns:
        fills = tr.own_fill_values(train_raw, spec)
        train_raw, test_raw = write_split(train_raw, f"{location}/splits", spec.label, seed)
    data = tr.model_input(train_raw, test_raw, spec, fills=fills)
    write_csv(cleaning.preprocess(train_raw, spec, data.train_fills), f"{location}/processed_train")
    folded = tr.weighted_rows(data, spec, seed, k)
    # Candidates are refitted on all rows while the folds run, so the winner is ready when cross-validation ends.
    try:
        scores, refits = tr.cross_validate(folded, spec, CANDIDATES, seed, k, settings, parallelism, refit=True)
        best, _mean = tr.select_best(scores)
        classifier = refits[best]
    finally:
        folded.unpersist()
    bundle = tr.make_bundle(best, classifier, data, spec)
    bundle.save(spark, f"{location}/model")

    spark.createDataFrame(scores, "model string, position int, fold int, accuracy double") \
        .write.mode("overwrite").parquet(f"{location}/cv_scores")
    spark.createDataFrame(feature_importances(bundle), "feature string, position int, importance double") \
        .write.mode("overwrite").parquet(f"{location}/importances")
    spark.createDataFrame(sorted(data.dropped.items()), "split string, rows long") \
        .write.mode("overwrite").parquet(f"{location}/left_out")

    scored = bundle.score_scaled(data.test).withColumn("model", F.lit(best))
    record = metrics.evaluation_record(scored, ["model"], spec.label, "prediction", "probability")
    write_json(record, f"{location}/metrics")
    return read_json(spark, f"{location}/metrics", RECORD_SCHEMA)


def train_on_available(train_raw: DataFrame, test_raw: DataFrame, location: str, spec: TableSpec = PASSENGERS,
                       **options) -> DataFrame:
    """Train as :func:`train_survival` does; its record also names the features that the tables had."""
    record = train_survival(train_raw, test_raw, location, spec, **options)
    used = F.array(*[F.lit(f) for f in tr.available_features(train_raw, spec).features])
    return record.select("model", used.alias("features"), *[c for c in record.columns if c != "model"])


def predict_unlabelled(train_raw: DataFrame, unlabelled: DataFrame, location: str, spec: TableSpec = PASSENGERS,
                       **options) -> DataFrame:
    """Train, evaluate on a split of the training table, and score every row of a table without labels.

    Each row is filled with the training table's values, so its result depends on no
    other row of its table; it is null where a feature is still missing.
    """
    train_survival(train_raw, unlabelled, location, spec, **options)
    model = load_model(train_raw.sparkSession, f"{location}/model", spec)
    return model.score_all(model.prepare(unlabelled)).select(spec.id_col, "prediction", "probability")


def refresh_model(saved: str, train_raw: DataFrame, holdout: DataFrame, location: str, spec: TableSpec = PASSENGERS,
                  **options) -> DataFrame:
    """Train a challenger; put it in the place of the model at ``saved`` if it is more accurate.

    Both score the same prepared holdout rows.  One row per role with its metrics and
    whether that model is in place afterwards; on a tie the current one stays.
    """
    spark = train_raw.sparkSession
    train_survival(train_raw, holdout, location, spec, **options)
    models = {"current": load_model(spark, saved, spec), "challenger": load_model(spark, f"{location}/model", spec)}
    rows = tr.prepare_table(holdout, spec).features
    scored = reduce(DataFrame.unionByName, [
        m.score_features(rows).select(F.lit(role).alias("role"), F.lit(m.candidate).alias("model"), spec.label,
                                      "prediction", "probability") for role, m in models.items()])
    rates = metrics.with_rates(metrics.confusion(scored, ["role", "model"], spec.label))
    auc = metrics.roc_auc(scored, ["role"], spec.label, "probability").select("role", "roc_auc")
    names = ["role", "model", "n", "accuracy", "precision", "recall", "f1_score", "roc_auc"]
    found = {r["role"]: r for r in rates.join(auc, "role").select(*names).collect()}
    better = found["challenger"]["accuracy"] > found["current"]["accuracy"]
    if better:
        models["challenger"].save(spark, saved)
    return spark.createDataFrame(
        [(*found[role], (role == "challenger") == better) for role in models],
        "role string, model string, n long, accuracy double, precision double, recall double, f1_score double, "
        "roc_auc double, saved boolean")


def tune_survival(train_raw: DataFrame, test_raw: DataFrame, location: str, spec: TableSpec = PASSENGERS,
                  searched: dict = SEARCHED, seed: int = SEED, k: int = CV_FOLDS, settings: dict | None = None) -> DataFrame:
    """Search each candidate's main setting, refit the best model on all training rows and save it below ``location``.

    One row per candidate and value.  The test rows play no part in the choice; only the
    selected row has its accuracy on them.
    """
    spark = train_raw.sparkSession
    data = tr.model_input(train_raw, test_raw, spec)
    folded = tr.weighted_rows(data, spec, seed, k)
    merged = tr.merged_rows(folded, spec)
    try:
        trials = search_settings(folded, merged, spec, searched, seed, k, settings)
        best = best_trial(trials)
        value = next(v for v in searched[best.model][2] if v == best.value)
        classifier = tr.fit_classifier(best.model, folded, spec, seed, with_value(settings, best.model, searched, value), merged)
    finally:
        merged[1].unpersist()
        folded.unpersist()
    bundle = tr.make_bundle(best.model, classifier, data, spec)
    bundle.save(spark, f"{location}/model")
    scored = bundle.score_scaled(data.test).withColumn("model", F.lit(best.model))
    accuracy = metrics.with_rates(metrics.confusion(scored, ["model"], spec.label)).first()["accuracy"]
    rows = [(t.model, t.setting, t.value, t.mean, t.deviation, t is best, accuracy if t is best else None) for t in trials]
    return spark.createDataFrame(rows, "model string, setting string, value double, mean_cv double, std_cv double, "
                                       "selected boolean, holdout_accuracy double")


def tune_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated accuracy of every candidate at three values of its main setting; the best model is saved."""
    m, h = _tables(spark, data_dir)
    return tune_survival(m, h, work_path(spark, "tuning", data_dir))


def train_survival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the manifest, evaluate on the holdout; one evaluation record."""
    m, h = _tables(spark, data_dir)
    return train_survival(m, h, training_location(spark, data_dir))


def load_or_train(spark: SparkSession, data_dir: str) -> tuple[SurvivalModel, bool]:
    """The saved model for this data folder, training it first when absent or incomplete."""
    model = load_model(spark, model_location(spark, data_dir))
    if model is not None:
        return model, False
    train_survival_model(spark, data_dir)
    return load_model(spark, model_location(spark, data_dir)), True


def load_or_train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved winner's name and whether this call had to train it."""
    model, trained = load_or_train(spark, data_dir)
    return spark.createDataFrame([(model.candidate, trained)], "model string, trained boolean")


def _holdout_features(spark, data_dir) -> DataFrame:
    """Holdout rows prepared with their own fill values, unscaled."""
    _, h = _tables(spark, data_dir)
    return tr.prepare_table(h, PASSENGERS).features


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared holdout row scored by the saved model (with its training scaler)."""
    model, _ = load_or_train(spark, data_dir)
    return model.score_features(_holdout_features(spark, data_dir)).select(
        "PassengerId", "Survived", "prediction", "probability")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the trained model to a new place, load it in a fresh session and score
    the prepared holdout rows with the loaded copy."""
    model, _ = load_or_train(spark, data_dir)
    copy_path = work_path(spark, "roundtrip", data_dir)
    model.save(spark, copy_path)
    fresh = spark.newSession()
    loaded = load_model(fresh, copy_path)
    rows = fresh.read.parquet(f"{data_dir.rstrip('/')}/holdout.parquet")
    prepared = tr.prepare_table(rows, PASSENGERS).features
    return loaded.score_features(prepared).select("PassengerId", "prediction", "probability")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance per feature of the saved winner; no rows for a linear model."""
    model, _ = load_or_train(spark, data_dir)
    return spark.createDataFrame(feature_importances(model), "feature string, position int, importance double")


def holdout_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy that the saved model loses when one feature's values are exchanged between rows."""
    model, _ = load_or_train(spark, data_dir)
    return permutation_importance(model, _holdout_features(spark, data_dir), SEED)


def top_importance_rows(importances: DataFrame, k: int = 15) -> DataFrame:
    """The k largest importances (smaller position first on ties), ranked ascending
    with the top feature last.  The input has one row per feature, so the
    unpartitioned windows run over a table bounded by the feature count."""
    top = importances.withColumn(
        "_r", F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("position")))
    ).where(F.col("_r") <= k)
    return top.select(
        "feature", "importance",
        F.row_number().over(Window.orderBy(F.asc("importance"), F.desc("position"))).cast("int").alias("rank"),
    )


def top_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen largest importances of the saved winner, ranked from smallest to largest."""
    return top_importance_rows(feature_importance(spark, data_dir), 15)


def write_processed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned manifest as a headered CSV folder and read it back."""
    cleaned = cleaning.preprocess(read_table(spark, data_dir, "manifest"), PASSENGERS)
    path = work_path(spark, "processed_csv", data_dir)
    write_csv(cleaned, path)
    return read_csv(spark, path, cleaned.schema)


# --- SQL statement of the scaler fit, for checking against another engine.
def _prepared_sql(table: str) -> str:
    feats = ", ".join(PASSENGERS.features[:-1])
    return f"""
SELECT PassengerId, Survived, {feats},
  round_even(Fare / CAST(FamilySize AS DOUBLE) * 10000, 0) / 10000 AS FarePerPerson
FROM ({cleaned_sql(table, table)})
WHERE SibSp IS NOT NULL AND Parch IS NOT NULL
"""


PREPARED_MANIFEST_SQL = _prepared_sql("manifest")
SCALER_PARAMETERS_SQL = "WITH t AS (" + PREPARED_MANIFEST_SQL + ") " + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {i + 1} AS position, avg(CAST({f} AS DOUBLE)) AS mean, "
    f"stddev_pop(CAST({f} AS DOUBLE)) AS std, "
    f"CASE WHEN stddev_pop(CAST({f} AS DOUBLE)) = 0 THEN 1.0 ELSE stddev_pop(CAST({f} AS DOUBLE)) END AS scale FROM t"
    for i, f in enumerate(PASSENGERS.features)
)
