"""Binary classification metrics over any table of (label, prediction, score).

Every metric is an aggregate grouped by caller-chosen columns (a model, a
model and a fold), so one pass scores many models at once.  Ratios with a
zero denominator are 0, as the reports expect; ROC AUC is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions import q, round_half_even
from keelson.operators.ranking import quantile_buckets, running_total_before

# Distinct scores per ROC bucket; the bucket count grows with the data.
SCORES_PER_BUCKET = 500_000


def _ratio0(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion(df: DataFrame, group_cols: list, label: str = "Survived", pred: str = "prediction") -> DataFrame:
    """tp, fp, fn, tn and n per group, in one aggregation."""
    y, p = F.col(q(label)), F.col(q(pred))
    return df.groupBy(*group_cols).agg(
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(p == y).alias("correct"),
    )


def with_rates(conf: DataFrame) -> DataFrame:
    """accuracy, class-1 precision, recall and F1 from confusion counts."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return conf.withColumns({
        "accuracy": _ratio0(F.col("correct"), F.col("n")),
        "precision": _ratio0(tp, tp + fp),
        "recall": _ratio0(tp, tp + fn),
        "f1_score": _ratio0(2 * tp, 2 * tp + fp + fn),
    })


def roc_auc(df: DataFrame, group_cols: list, label: str = "Survived", score: str = "score") -> DataFrame:
    """Exact ROC AUC per group with ties counted half; NULL when a class is absent.

    AUC = sum over distinct scores of pos * (negatives below + neg / 2) / (P * N).
    Scores are first reduced to distinct values per group; the running count
    of negatives comes from quantile buckets of the scores, so no task holds
    a whole group.  Sums are exact decimals.
    """
    y = F.col(q(label))
    counts = df.groupBy(*group_cols, q(score)).agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg")
    )
    sizes = counts.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(*[F.col(q(c)) for c in group_cols]).alias("g"),
    ).first()
    n_buckets = max(1, min(1 << 16, sizes["n"] // SCORES_PER_BUCKET + 1))
    bucketed = quantile_buckets(counts, score, "_sb", n_buckets)
    ranked = running_total_before(
        bucketed, group_cols, "_sb", [score], "_neg", "_neg_below",
        n_buckets_bound=n_buckets * max(1, sizes["g"]),
    )
    dec = "decimal(38,0)"
    twice = F.col("_pos").cast(dec) * (2 * F.col("_neg_below").cast(dec) + F.col("_neg").cast(dec))
    out = ranked.groupBy(*group_cols).agg(
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
        F.sum(twice).alias("_twice"),
    )
    return out.withColumn(
        "roc_auc",
        F.try_divide(F.col("_twice").cast("double"),
                     2.0 * F.col("positives").cast("double") * F.col("negatives").cast("double")),
    ).drop("_twice")


def per_class_counts(df: DataFrame, group_cols: list, label: str = "Survived", pred: str = "prediction") -> DataFrame:
    """Per group and class c: rows true c, rows predicted c, and rows both."""
    y, p = F.col(q(label)), F.col(q(pred))
    pairs = df.groupBy(*group_cols, y.alias("_y"), p.alias("_p")).count()
    by_class = pairs.select(
        *group_cols,
        F.explode(F.array(
            F.struct(F.col("_y").alias("c"), F.col("count").alias("true_n"), F.lit(0).cast("long").alias("pred_n"),
                     F.when(F.col("_y") == F.col("_p"), F.col("count")).otherwise(0).alias("hit")),
            F.struct(F.col("_p").alias("c"), F.lit(0).cast("long").alias("true_n"), F.col("count").alias("pred_n"),
                     F.lit(0).cast("long").alias("hit")),
        )).alias("_e"),
    )
    return by_class.groupBy(*group_cols, F.col("_e.c").alias("class")).agg(
        F.sum("_e.true_n").alias("support"),
        F.sum("_e.pred_n").alias("predicted"),
        F.sum("_e.hit").alias("hits"),
    )


def classification_report(df: DataFrame, group_cols: list, label: str = "Survived", pred: str = "prediction") -> DataFrame:
    """Rows per group and entry: each class seen, 'accuracy', 'macro avg', 'weighted avg'."""
    cls = per_class_counts(df, group_cols, label, pred)
    prec = _ratio0(F.col("hits"), F.col("predicted"))
    rec = _ratio0(F.col("hits"), F.col("support"))
    per = cls.withColumns({"precision": prec, "recall": rec}).withColumn(
        "f1_score", _ratio0(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )
    totals = per.groupBy(*group_cols).agg(
        F.sum("support").alias("n"),
        F.sum("hits").alias("hits_all"),
        F.avg("precision").alias("m_p"), F.avg("recall").alias("m_r"), F.avg("f1_score").alias("m_f"),
        F.sum(F.col("precision") * F.col("support")).alias("w_p"),
        F.sum(F.col("recall") * F.col("support")).alias("w_r"),
        F.sum(F.col("f1_score") * F.col("support")).alias("w_f"),
        F.max(F.col("class")).alias("_max_class"),
    )
    acc = _ratio0(F.col("hits_all"), F.col("n"))
    summary = totals.select(
        *group_cols,
        F.inline(F.array(
            F.struct(F.lit("accuracy").alias("entry"), F.lit(None).cast("double").alias("precision"),
                     F.lit(None).cast("double").alias("recall"), acc.alias("f1_score"), F.col("n").alias("support"),
                     F.lit(1).alias("_order")),
            F.struct(F.lit("macro avg").alias("entry"), F.col("m_p").alias("precision"), F.col("m_r").alias("recall"),
                     F.col("m_f").alias("f1_score"), F.col("n").alias("support"), F.lit(2).alias("_order")),
            F.struct(F.lit("weighted avg").alias("entry"), _ratio0(F.col("w_p"), F.col("n")).alias("precision"),
                     _ratio0(F.col("w_r"), F.col("n")).alias("recall"), _ratio0(F.col("w_f"), F.col("n")).alias("f1_score"),
                     F.col("n").alias("support"), F.lit(3).alias("_order")),
        )),
    )
    classes = per.select(
        *group_cols, F.col("class").cast("string").alias("entry"), "precision", "recall", "f1_score",
        F.col("support").cast("long").alias("support"), F.lit(0).alias("_order"),
    )
    return classes.unionByName(summary.withColumn("support", F.col("support").cast("long")))


def evaluation_record(df: DataFrame, group_cols: list, label: str = "Survived",
                      pred: str = "prediction", score: str | None = "score") -> DataFrame:
    """One record per group: rounded headline metrics, unrounded accuracy and the
    classification report as a map from entry to (precision, recall, f1-score, support)."""
    rates = with_rates(confusion(df, group_cols, label, pred))
    if score is not None:
        auc = roc_auc(df, group_cols, label, score).select(*group_cols, "roc_auc")
        rates = rates.join(auc, on=group_cols, how="left")
    else:
        rates = rates.withColumn("roc_auc", F.lit(None).cast("double"))
    report = classification_report(df, group_cols, label, pred).where(F.col("entry") != "accuracy")
    entry_struct = F.struct(
        F.col("precision").alias("precision"), F.col("recall").alias("recall"),
        F.col("f1_score").alias("f1-score"), F.col("support").cast("long").alias("support"),
    )
    ordered = F.array_sort(F.collect_list(F.struct(
        F.col("_order").alias("o"), F.col("entry").alias("k"), entry_struct.alias("v"))))
    report_map = report.groupBy(*group_cols).agg(
        F.map_from_entries(
            F.transform(ordered, lambda e: F.struct(e.getField("k"), e.getField("v")))
        ).alias("classification_report")
    )
    out = rates.join(report_map, on=group_cols, how="left")
    def r4(c):
        return round_half_even(F.col(c), 4)

    return out.select(
        *group_cols,
        r4("accuracy").alias("accuracy"), r4("precision").alias("precision"), r4("recall").alias("recall"),
        r4("f1_score").alias("f1_score"), r4("roc_auc").alias("roc_auc"),
        F.col("accuracy").alias("report_accuracy"), "classification_report",
    )
