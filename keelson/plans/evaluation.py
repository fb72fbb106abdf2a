"""Evaluation jobs over stored predictions (one row per model and scored row).

Holdout rows have a NULL fold; cross-validation rows carry their fold.
All models are evaluated together, grouped by model (and fold).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions import map_literal
from keelson.operators import metrics
from keelson.operators.calibration import calibrate
from keelson.operators.intervals import metric_intervals
from keelson.presets import CANDIDATES
from keelson.sources.sinks import read_json, write_json
from keelson.sources.tables import read_table, work_path

ENTRY_TYPE = T.StructType([
    T.StructField("precision", T.DoubleType()), T.StructField("recall", T.DoubleType()),
    T.StructField("f1-score", T.DoubleType()), T.StructField("support", T.LongType()),
])
RECORD_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("accuracy", T.DoubleType()),
    T.StructField("precision", T.DoubleType()), T.StructField("recall", T.DoubleType()),
    T.StructField("f1_score", T.DoubleType()), T.StructField("roc_auc", T.DoubleType()),
    T.StructField("report_accuracy", T.DoubleType()),
    T.StructField("classification_report", T.MapType(T.StringType(), ENTRY_TYPE)),
])


def _holdout(spark, data_dir):
    return read_table(spark, data_dir, "cv_predictions").where(F.col("fold").isNull())


def _folds(spark, data_dir):
    return read_table(spark, data_dir, "cv_predictions").where(F.col("fold").isNotNull())


def accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows and accuracy of each model's stored predictions."""
    rates = metrics.with_rates(metrics.confusion(_holdout(spark, data_dir), ["model"]))
    return rates.select("model", "n", "accuracy")


def holdout_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% confidence intervals of each model's holdout accuracy and ROC AUC."""
    return metric_intervals(_holdout(spark, data_dir))


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout scores corrected into probabilities by what the out-of-fold scores show."""
    return calibrate(_folds(spark, data_dir), _holdout(spark, data_dir)).select("prediction_id", "model", "score", "calibrated_score")


def precision_recall_f1_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout confusion counts and class-1 precision, recall and F1 per model."""
    rates = metrics.with_rates(metrics.confusion(_holdout(spark, data_dir), ["model"]))
    return rates.select("model", "tp", "fp", "fn", "tn", "precision", "recall", "f1_score")


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact holdout ROC AUC per model, ties counted half; NULL when a class is missing."""
    return metrics.roc_auc(_holdout(spark, data_dir), ["model"]).select(
        "model", "positives", "negatives", "roc_auc")


def classification_report_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted averages per model."""
    rep = metrics.classification_report(_holdout(spark, data_dir), ["model"])
    return rep.select("model", "entry", "precision", "recall", "f1_score", "support")


def evaluate_model_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """One evaluation record per model: rounded headline metrics and the unrounded report as a map."""
    return metrics.evaluation_record(_holdout(spark, data_dir), ["model"])


def metrics_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON document per model (NULLs kept as null) and read them back."""
    path = work_path(spark, "metrics_json", data_dir)
    write_json(evaluate_model_record(spark, data_dir), path)
    return read_json(spark, path, RECORD_SCHEMA)


def cv_summary_rows(folds: DataFrame) -> DataFrame:
    """Per model: fold accuracies in fold order, their mean and population deviation."""
    per_fold = folds.groupBy("model", "fold").agg(F.avg((F.col("prediction") == F.col("Survived")).cast("double")).alias("acc"))
    return per_fold.groupBy("model").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("fold", "acc"))), lambda s: s.getField("acc")).alias("fold_accuracy"),
        F.avg("acc").alias("mean_cv"),
        F.stddev_pop("acc").alias("std_cv"),
    )


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: out-of-fold accuracy of each fold in fold order, their mean and population deviation."""
    return cv_summary_rows(_folds(spark, data_dir))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest mean fold accuracy; ties go to the earlier candidate, then by name."""
    summary = cv_summary(spark, data_dir)
    order = F.coalesce(F.try_element_at(map_literal({c: i for i, c in enumerate(CANDIDATES)}), F.col("model")),
                       F.lit(len(CANDIDATES)))
    return summary.orderBy(F.desc("mean_cv"), order, "model").limit(1).select("model", "mean_cv")


def fold_metrics_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and ROC AUC of every model on every fold."""
    folds = _folds(spark, data_dir)
    rates = metrics.with_rates(metrics.confusion(folds, ["model", "fold"]))
    auc = metrics.roc_auc(folds, ["model", "fold"]).select("model", "fold", "roc_auc")
    return rates.join(auc, on=["model", "fold"], how="left").select(
        "model", "fold", "n", "accuracy", "precision", "recall", "f1_score", "roc_auc")


def cv_holdout_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-validated accuracy against holdout accuracy per model, to expose overfitting."""
    summary = cv_summary(spark, data_dir).select("model", "mean_cv")
    hold = accuracy_by_model(spark, data_dir).select("model", F.col("accuracy").alias("holdout_accuracy"))
    return summary.join(hold, on="model", how="inner").withColumn(
        "gap", F.col("mean_cv") - F.col("holdout_accuracy"))




CALIBRATION_BINS = 10


def calibration_rows(scored: DataFrame, group_cols: list, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Reliability table: per group and equal-width score bin, the rows, the mean
    score and the observed share of positives.  A score of 1 falls in the last bin."""
    b = F.least(F.floor(F.col("score") * bins).cast("int"), F.lit(bins - 1))
    return scored.groupBy(*group_cols, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("Survived").cast("double")).alias("observed_rate"),
    ).withColumns({
        "bin_start": F.col("bin") / F.lit(float(bins)),
        "bin_end": (F.col("bin") + 1) / F.lit(float(bins)),
    }).select(*group_cols, "bin", "bin_start", "bin_end", "rows", "mean_score", "observed_rate")


def calibration_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each model's holdout scores match observed survival, in ten score bins."""
    return calibration_rows(_holdout(spark, data_dir), ["model"])


# --- SQL statements of the same results, for checking against another engine.
# They run on DuckDB over the tables registered as views under their names.
_CONFUSION = """
SELECT model{extra}, count(*) FILTER (WHERE prediction = 1 AND Survived = 1) AS tp,
  count(*) FILTER (WHERE prediction = 1 AND Survived = 0) AS fp,
  count(*) FILTER (WHERE prediction = 0 AND Survived = 1) AS fn,
  count(*) FILTER (WHERE prediction = 0 AND Survived = 0) AS tn,
  count(*) AS n, count(*) FILTER (WHERE prediction = Survived) AS correct
FROM cv_predictions WHERE {where} GROUP BY model{extra}
"""

ACCURACY_BY_MODEL_SQL = f"""
SELECT model, n, CAST(correct AS DOUBLE) / n AS accuracy FROM ({_CONFUSION.format(where='fold IS NULL', extra='')})
"""

PRECISION_RECALL_F1_BY_MODEL_SQL = f"""
SELECT model, tp, fp, fn, tn,
  coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0) AS precision,
  coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0) AS recall,
  coalesce(CAST(2 * tp AS DOUBLE) / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
FROM ({_CONFUSION.format(where='fold IS NULL', extra='')})
"""

_AUC = """
WITH d AS (SELECT model{fold}, score, count(*) FILTER (WHERE Survived = 1) AS pos,
             count(*) FILTER (WHERE Survived = 0) AS neg
           FROM cv_predictions WHERE {where} GROUP BY ALL),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model{fold} ORDER BY score
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM d)
SELECT model{fold}, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0
    THEN CAST(sum(pos * (2 * below + neg)) AS DOUBLE) / (2.0 * CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) END
    AS roc_auc
FROM r GROUP BY ALL
"""

ROC_AUC_BY_MODEL_SQL = _AUC.format(fold="", where="fold IS NULL")

CLASSIFICATION_REPORT_BY_MODEL_SQL = """
WITH h AS (SELECT model, Survived, prediction FROM cv_predictions WHERE fold IS NULL),
labels AS (SELECT model, Survived AS c FROM h UNION SELECT model, prediction FROM h),
k AS (SELECT l.model, l.c,
        count(*) FILTER (WHERE h.Survived = l.c AND h.prediction = l.c) AS hits,
        count(*) FILTER (WHERE h.prediction = l.c) AS predicted,
        count(*) FILTER (WHERE h.Survived = l.c) AS support
      FROM labels l JOIN h USING (model) GROUP BY l.model, l.c),
p AS (SELECT model, c, support,
        coalesce(CAST(hits AS DOUBLE) / nullif(predicted, 0), 0) AS precision,
        coalesce(CAST(hits AS DOUBLE) / nullif(support, 0), 0) AS recall FROM k),
e AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1_score FROM p),
t AS (SELECT model, count(*) AS n, sum(CASE WHEN Survived = prediction THEN 1 ELSE 0 END) AS hits_all
      FROM h GROUP BY model)
SELECT model, CAST(c AS VARCHAR) AS entry, precision, recall, f1_score, CAST(support AS BIGINT) AS support FROM e
UNION ALL
SELECT model, 'accuracy', NULL, NULL, CAST(hits_all AS DOUBLE) / n, CAST(n AS BIGINT) FROM t
UNION ALL
SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1_score), CAST(sum(support) AS BIGINT) FROM e GROUP BY model
UNION ALL
SELECT model, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1_score * support) / sum(support), CAST(sum(support) AS BIGINT) FROM e GROUP BY model
"""

_FOLD_ACC = """
SELECT model, fold, avg(CASE WHEN prediction = Survived THEN 1.0 ELSE 0.0 END) AS acc
FROM cv_predictions WHERE fold IS NOT NULL GROUP BY model, fold
"""

CV_SUMMARY_SQL = f"""
SELECT model, list(acc ORDER BY fold) AS fold_accuracy, avg(acc) AS mean_cv, stddev_pop(acc) AS std_cv
FROM ({_FOLD_ACC}) GROUP BY model
"""

SELECT_BEST_MODEL_SQL = f"""
SELECT model, mean_cv FROM ({CV_SUMMARY_SQL})
ORDER BY mean_cv DESC, CASE model WHEN 'random_forest' THEN 0 WHEN 'gradient_boosting' THEN 1
  WHEN 'logistic_regression' THEN 2 ELSE 3 END, model LIMIT 1
"""

FOLD_METRICS_BY_MODEL_SQL = f"""
WITH c AS ({_CONFUSION.format(where='fold IS NOT NULL', extra=', fold')}),
a AS ({_AUC.format(fold=', fold', where='fold IS NOT NULL')})
SELECT c.model, c.fold, c.n, CAST(c.correct AS DOUBLE) / c.n AS accuracy,
  coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0) AS precision,
  coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0) AS recall,
  coalesce(CAST(2 * tp AS DOUBLE) / nullif(2 * tp + fp + fn, 0), 0) AS f1_score, a.roc_auc
FROM c LEFT JOIN a ON a.model = c.model AND a.fold = c.fold
"""

CV_HOLDOUT_GAP_SQL = f"""
SELECT s.model, s.mean_cv, h.accuracy AS holdout_accuracy, s.mean_cv - h.accuracy AS gap
FROM ({CV_SUMMARY_SQL}) s JOIN ({ACCURACY_BY_MODEL_SQL}) h USING (model)
"""

CALIBRATION_BY_MODEL_SQL = """
SELECT model, least(CAST(floor(score * 10) AS INTEGER), 9) AS bin,
  least(CAST(floor(score * 10) AS INTEGER), 9) / 10.0 AS bin_start,
  (least(CAST(floor(score * 10) AS INTEGER), 9) + 1) / 10.0 AS bin_end,
  count(*) AS rows, avg(score) AS mean_score, avg(CAST(Survived AS DOUBLE)) AS observed_rate
FROM cv_predictions WHERE fold IS NULL GROUP BY ALL
"""
