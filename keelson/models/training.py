"""Preparing model input, cross-validating candidates and training the winner.

Flow (each step a Spark job; only statistics and fitted models reach the
driver):

1. each raw table is prepared with its own fill values, FarePerPerson is
   recomputed from the filled fare, and rows with a NULL feature are left
   out and counted;
2. the scaler is fitted on the training rows and applied to both tables;
3. training rows are collapsed to distinct rows with a copy count and
   dealt into stratified folds (:mod:`keelson.operators.sampling`); the
   count becomes the learners' weight;
4. boosted trees see each feature in at most BINS steps anyway, so the rows
   that agree in every step are merged, with their copies added up; such rows
   grow much more slowly than the table.  Forests see steps too, so they take
   merged rows where the table is large;
5. every candidate is fitted on four folds and scored on the fifth.  Boosted
   trees of all folds grow side by side (:mod:`keelson.models.boosting`), so do large
   forests (:mod:`keelson.models.forest`), and the
   folds' logistic regressions are solved together (:mod:`keelson.models.logistic`).  The other
   fits are independent Spark jobs, so a thread pool submits them together,
   as MLlib's own tuning does with ``parallelism``;
6. the best mean accuracy wins (the earlier candidate on ties) and is refit
   on all training rows.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from threading import BoundedSemaphore

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import q
from keelson.models.boosting import BoostedTreesModel, boost
from keelson.models.bundle import SurvivalModel
from keelson.models.forest import ForestModel, grow_forests
from keelson.models.learners import FEATURES_COL, make_learner
from keelson.models.logistic import fold_accuracies
from keelson.operators.cleaning import FillValues, drop_columns, fill_values, preprocess
from keelson.operators.features import engineer_features, recompute_fare_per_person
from keelson.operators.quantiles import DISTINCT_IN_MEMORY, exact_percentiles
from keelson.operators.sampling import COPIES, fold_pieces
from keelson.operators.scaling import ScalerParams, apply_scaler, fit_scaler
from keelson.presets import CANDIDATES, CV_FOLDS, GRADIENT_BOOSTING, LOGISTIC_C, PASSENGERS, RANDOM_FOREST, SEED, TableSpec

# Cross-validation runs many fits at once, so fits use few, large partitions: stage
# scheduling, not per-row work, dominates until partitions grow past this size.
ROWS_PER_FIT_PARTITION = 100_000
# Boosting runs many small jobs one round after another, so it takes longest.
SLOWEST_FIRST = {"gradient_boosting": 0, "random_forest": 1, "logistic_regression": 2}
DEFAULT_PARALLELISM = 8
# In place of a fold: the fits of all folds as one task.
ALL_FOLDS = 0
# Steps in which boosted trees see a feature; the tree learner's own default.
BINS = 32
# Distinct rows above which a forest is fitted on merged ones: it keeps a number per row and tree.
FOREST_ROWS = 250_000
# Rows that forests, or logistic regressions, fitted at the same time may have in all.
ROWS_AT_ONCE = 3_000_000


@dataclass
class PreparedTable:
    """Unscaled features of one table and what preparing it removed."""

    features: DataFrame
    fills: FillValues
    dropped: int
    rows: int


@dataclass
class ModelInput:
    train: DataFrame
    unscaled: DataFrame  # the training rows before standardisation
    test: DataFrame
    scaler: ScalerParams
    train_fills: FillValues
    test_fills: FillValues
    dropped: dict = field(default_factory=dict)
    rows: dict = field(default_factory=dict)


def available_features(raw: DataFrame, spec: TableSpec = PASSENGERS) -> TableSpec:
    """The specification with those of its features that the raw table has or gives."""
    found = engineer_features(raw).columns
    return replace(spec, features=tuple(f for f in spec.features if f in found))


def own_fill_values(raw: DataFrame, spec: TableSpec = PASSENGERS) -> FillValues:
    return fill_values(drop_columns(engineer_features(raw), spec.drop_columns), spec)


def prepare_table(raw: DataFrame, spec: TableSpec = PASSENGERS, fills: FillValues | None = None,
                  keep: tuple = ()) -> PreparedTable:
    """Preprocess with the table's own (or given) fill values, recompute
    FarePerPerson from the filled fare and leave out rows with a NULL feature."""
    if fills is None:
        fills = own_fill_values(raw, spec)
    cleaned = recompute_fare_per_person(preprocess(raw, spec, fills))
    cols = [c for c in (*keep, spec.id_col, spec.label) if c in cleaned.columns]
    cols = list(dict.fromkeys(cols))
    selected = cleaned.select(*[F.col(q(c)) for c in cols], *[F.col(q(f)) for f in spec.features])
    complete = F.lit(True)
    for f in spec.features:
        complete = complete & F.col(q(f)).isNotNull()
    counted = selected.agg(F.count_if(~complete).alias("d"), F.count(F.lit(1)).alias("n")).first()
    return PreparedTable(selected.where(complete), fills, int(counted["d"]), int(counted["n"] - counted["d"]))


def model_input(train_raw: DataFrame, test_raw: DataFrame, spec: TableSpec = PASSENGERS,
                keep: tuple = (), fills: FillValues | None = None) -> ModelInput:
    """Standardised train and test features (scaler fitted on train only).

    Each table is imputed with its own fill values unless ``fills`` gives common ones.
    """
    train = prepare_table(train_raw, spec, fills, keep)
    test = prepare_table(test_raw, spec, fills, keep)
    scaler = fit_scaler(train.features, spec.features)
    return ModelInput(
        train=apply_scaler(train.features, scaler),
        unscaled=train.features,
        test=apply_scaler(test.features, scaler),
        scaler=scaler,
        train_fills=train.fills,
        test_fills=test.fills,
        dropped={"train": train.dropped, "test": test.dropped},
        rows={"train": train.rows, "test": test.rows},
    )


def use_session_checkpoint_dir(spark) -> None:
    """Let MLlib checkpoint long boosting lineages in the folder the session names
    in ``spark.checkpoint.dir`` (read from the session, never invented here)."""
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d and not sc.getCheckpointDir():
        sc.setCheckpointDir(d)


def fit_partitions(n_rows: int, each: int = ROWS_PER_FIT_PARTITION) -> int:
    """Partitions of the training rows.  Learners seed by partition, so the row count alone decides."""
    return max(1, math.ceil(n_rows / each))


def weighted_rows(data: ModelInput, spec: TableSpec = PASSENGERS, seed: int = SEED, k: int | None = CV_FOLDS,
                  n_partitions: int | None = None) -> DataFrame:
    """Distinct training rows with copy count and, unless ``k`` is None, a fold;
    standardised, assembled, cached and materialised before the first fit.

    Folds, partitions and order follow the unscaled values, so how the raw rows were
    laid out changes neither folds nor seeded learners.
    """
    use_session_checkpoint_dir(data.train.sparkSession)
    cols = [spec.label, *spec.features]
    rows = data.unscaled.select(*[F.col(q(c)) for c in cols])
    if k is None:
        pieces = rows.groupBy(*[F.col(q(c)) for c in cols]).agg(F.count(F.lit(1)).alias(COPIES)).withColumn("fold", F.lit(0))
    else:
        pieces = fold_pieces(rows, spec.label, seed, k)
    return fit_rows(pieces, data, spec, n_partitions or fit_partitions(data.rows["train"]))


def fit_rows(pieces: DataFrame, data: ModelInput, spec: TableSpec, n_partitions: int) -> DataFrame:
    """Unscaled distinct rows with fold and copies as the learners take them: standardised,
    assembled, in an order of their own, cached and materialised."""
    keys = [F.col(q(c)) for c in [spec.label, *spec.features, "fold"]]
    ordered = pieces.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
    assembled = VectorAssembler(inputCols=list(spec.features), outputCol=FEATURES_COL) \
        .transform(apply_scaler(ordered, data.scaler))
    cached = assembled.select(F.col(q(spec.label)), FEATURES_COL, "fold", COPIES).persist()
    cached.count()
    return cached


def _binned(feature: str) -> str:
    return f"{feature}_bin"


def bin_splits(df: DataFrame, columns, bins: int = BINS) -> list[list[float]]:
    """Splits of each column into at most ``bins`` steps: one per value where so few occur, else quantiles."""
    counts = df.agg(*[F.approx_count_distinct(q(c)).alias(c) for c in columns]).first()
    wide = [c for c in columns if counts[c] > DISTINCT_IN_MEMORY]
    probs = [i / bins for i in range(1, bins)]
    values = df.agg(*[F.sort_array(F.collect_set(q(c))).alias(c) if counts[c] <= bins else F.percentile(q(c), probs).alias(c)
                      for c in columns if c not in wide]).first() if len(wide) < len(columns) else None
    edges = {c: [(a + b) / 2 for a, b in zip(values[c], values[c][1:])] if counts[c] <= bins else sorted(set(values[c]))
             for c in columns if c not in wide}
    if wide:
        for r in exact_percentiles(df, wide, probs).collect():
            edges[r["column_name"]] = sorted({r[f"q{i}"] for i in range(bins - 1)})
    # A constant column has no edge, but a split needs one.
    return [[-math.inf, *(edges[c] or [0.0]), math.inf] for c in columns]


def merged_rows(folded: DataFrame, spec: TableSpec = PASSENGERS) -> tuple[Bucketizer, DataFrame]:
    """The steps of every feature, and the training rows merged by label, fold and steps (cached)."""
    x = F.col("_x")
    columns = folded.select(q(spec.label), "fold", COPIES, vector_to_array(FEATURES_COL).alias("_x")) \
        .select(q(spec.label), "fold", COPIES, *[x[i].alias(f) for i, f in enumerate(spec.features)]).persist()
    steps = Bucketizer(splitsArray=bin_splits(columns, spec.features), inputCols=list(spec.features),
                       outputCols=[_binned(f) for f in spec.features])
    keys = [q(spec.label), "fold", *[q(_binned(f)) for f in spec.features]]
    merged = steps.transform(columns).groupBy(*keys).agg(F.sum(COPIES).alias(COPIES)).persist()
    merged.count()
    columns.unpersist()
    return steps, merged


def takes_merged(name: str, folded: DataFrame) -> bool:
    """Whether a candidate is fitted on :func:`merged_rows` rather than on the distinct rows."""
    return name == "gradient_boosting" or name == "random_forest" and folded.count() > FOREST_ROWS


def boosted_fits(steps: Bucketizer, merged: DataFrame, learns: list[list[int]], spec: TableSpec = PASSENGERS,
                 settings: dict | None = None) -> tuple[list[BoostedTreesModel], np.ndarray]:
    """Boosted trees for every list of folds to learn from, grown side by side, and their accuracy on each fold."""
    own = {**GRADIENT_BOOSTING, **(settings or {}).get("gradient_boosting", {})}
    trees, accuracy = boost(merged, spec.label, steps.getOutputCols(), COPIES, sorted(set().union(*learns)), learns,
                            max(len(s) for s in steps.getSplitsArray()) - 1, own["maxDepth"], own["maxIter"], own["stepSize"])
    return [BoostedTreesModel.of(t, len(spec.features), FEATURES_COL) for t in trees], accuracy


def forest_fits(steps: Bucketizer, merged: DataFrame, learns: list[list[int]], spec: TableSpec = PASSENGERS, seed: int = SEED,
                settings: dict | None = None) -> tuple[list[ForestModel], list[float]]:
    """A forest for every list of folds to learn from, grown side by side, and its accuracy on the other folds."""
    own = {**RANDOM_FOREST, **(settings or {}).get("random_forest", {})}
    trees, accuracy = grow_forests(merged, spec.label, steps.getOutputCols(), COPIES, sorted(set().union(*learns)), learns,
                                   max(len(s) for s in steps.getSplitsArray()) - 1, own["maxDepth"], own["numTrees"], seed)
    return [ForestModel.of(t, len(spec.features), FEATURES_COL) for t in trees], accuracy


def _fit(name: str, rows: DataFrame, spec: TableSpec, seed: int, settings: dict | None):
    # Only the logistic penalty depends on the (weighted) row count of the fit.
    weight_total = rows.agg(F.sum(COPIES)).first()[0] if name == "logistic_regression" else 1.0
    learner = make_learner(name, float(weight_total), spec.label, COPIES, seed, (settings or {}).get(name))
    return learner.fit(rows)


def _weighted_accuracy(model, rows: DataFrame, label: str) -> float:
    scored = model.transform(rows)
    correct = F.when(F.col("prediction").cast("int") == F.col(q(label)), F.col(COPIES)).otherwise(0)
    r = scored.agg(F.sum(correct).alias("c"), F.sum(COPIES).alias("n")).first()
    return float(r["c"]) / float(r["n"])


def cross_validate(folded: DataFrame, spec: TableSpec = PASSENGERS, candidates=CANDIDATES,
                   seed: int = SEED, k: int = CV_FOLDS, settings: dict | None = None,
                   parallelism: int = DEFAULT_PARALLELISM, refit=False,
                   merged: tuple[Bucketizer, DataFrame] | None = None):
    """(model, position, fold, accuracy) for every candidate and fold.

    Boosting and large forests take :func:`merged_rows`, made here unless given.

    With ``refit`` (True for every candidate, or a collection of names) those
    candidates are also fitted on all rows, in the same pool as the fold
    fits, and the result is ``(scores, {name: PipelineModel})``.
    """
    folds = list(range(1, k + 1))
    wanted = set(candidates if refit is True else refit or ())
    on_merged = {name for name in candidates if takes_merged(name, folded)}
    # All fits on merged rows, the refit too, are one task, and so are the folds' logistic regressions.
    together = {*on_merged, "logistic_regression"}
    tasks = [(pos, name, f) for pos, name in enumerate(candidates, start=1)
             for f in [*([ALL_FOLDS] if name in together else folds), *[None] * (name in wanted - on_merged)]]
    # Submit the longest fits first so they do not start last.
    tasks.sort(key=lambda t: (SLOWEST_FIRST.get(t[1], len(SLOWEST_FIRST)), t[2] is None))

    steps, rows_merged = merged or (merged_rows(folded, spec) if on_merged else (None, None))
    sizes = {name: (rows_merged if name in on_merged else folded).count() for name in candidates}
    turns = {name: BoundedSemaphore(max(1, ROWS_AT_ONCE // max(1, n))) for name, n in sizes.items()}

    def run(task):
        with turns[task[1]]:
            return fit(task)

    def fit(task):
        pos, name, f = task
        if name in on_merged:
            learns = [[g for g in folds if g != f] for f in folds] + [folds] * (name in wanted)
            if name == "gradient_boosting":
                fitted, matrix = boosted_fits(steps, rows_merged, learns, spec, settings)
                accuracy = matrix.diagonal()
            else:
                fitted, accuracy = forest_fits(steps, rows_merged, learns, spec, seed, settings)
            return [("score", name, (name, pos, f, float(a))) for f, a in zip(folds, accuracy)] + \
                [("refit", name, on_steps(steps, model)) for model in fitted[k:]]
        if f == ALL_FOLDS:
            own = (settings or {}).get(name, {})
            accuracy = fold_accuracies(folded, spec.label, FEATURES_COL, COPIES, folds, own.get("C", LOGISTIC_C), own.get("maxIter", 1000))
            return [("score", name, (name, pos, g, a)) for g, a in zip(folds, accuracy)]
        if f is None:
            return [("refit", name, fit_classifier(name, folded, spec, seed, settings))]
        rest, held_out = F.col("fold") != f, F.col("fold") == f
        fitted = _fit(name, folded.where(rest), spec, seed, settings)
        return [("score", name, (name, pos, f, _weighted_accuracy(fitted, folded.where(held_out), spec.label)))]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = [r for found in pool.map(run, tasks) for r in found]
    if merged is None and rows_merged is not None:
        rows_merged.unpersist()
    scores = sorted((r[2] for r in results if r[0] == "score"), key=lambda r: (r[1], r[2]))
    if not refit:
        return scores
    return scores, {r[1]: r[2] for r in results if r[0] == "refit"}


def select_best(scores: list[tuple[str, int, int, float]]) -> tuple[str, float]:
    """Highest mean fold accuracy; the earlier candidate wins a tie."""
    by = {}
    for name, pos, _f, acc in scores:
        by.setdefault((pos, name), []).append(acc)
    means = [(sum(v) / len(v), pos, name) for (pos, name), v in by.items()]
    best = max(means, key=lambda t: (t[0], -t[1]))
    return best[2], best[0]


def on_steps(steps: Bucketizer, fitted) -> PipelineModel:
    """A model of steps that takes the standardised features."""
    return PipelineModel(stages=[steps, VectorAssembler(inputCols=steps.getOutputCols(), outputCol=FEATURES_COL), fitted])


def fit_classifier(name: str, folded: DataFrame, spec: TableSpec = PASSENGERS, seed: int = SEED,
                   settings: dict | None = None, merged: tuple[Bucketizer, DataFrame] | None = None) -> PipelineModel:
    """Fit one candidate on all (weighted) training rows; returns a PipelineModel
    that assembles the feature vector and applies the learner.

    Boosting and large forests take :func:`merged_rows`, made here unless given.
    """
    if takes_merged(name, folded):
        steps, rows = merged or merged_rows(folded, spec)
        folds = sorted(r[0] for r in rows.select("fold").distinct().collect())
        if name == "gradient_boosting":
            fitted = boosted_fits(steps, rows, [folds], spec, settings)[0][0]
        else:
            fitted = forest_fits(steps, rows, [folds], spec, seed, settings)[0][0]
        if merged is None:
            rows.unpersist()
        return on_steps(steps, fitted)
    fitted = _fit(name, folded, spec, seed, settings)
    assembler = VectorAssembler(inputCols=list(spec.features), outputCol=FEATURES_COL)
    return PipelineModel(stages=[assembler, fitted])


def make_bundle(name: str, classifier, data: ModelInput, spec: TableSpec = PASSENGERS) -> SurvivalModel:
    return SurvivalModel(candidate=name, fills=data.train_fills, scaler=data.scaler,
                         classifier=classifier, spec=spec)
