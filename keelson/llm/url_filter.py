"""URL filtering: allow and block rules, and a logistic regression for the rest.

The model sees hashed character n-grams of host and path and is trained from a
small labelled table.  Everything is DataFrame functions and MLlib, so the
pages' other columns are never read.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 14
GRAMS = (3, 4, 5)


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host and the beginning of a path, like ``example.org/forum/``."""

    verdict: str
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        own, slash, rest = self.pattern.partition("/")
        return ((host == own) | host.endswith("." + own)) & path.startswith(slash + rest)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host after the first ``://`` in lower case, and the path before any ``?`` or ``#``.

    Both are empty for a null and for a text without ``://``.
    """
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _grams(text: Column, mark: str) -> Column:
    """Character n-grams, marked by where they come from."""
    padded = F.concat(F.lit("^"), text, F.lit("$"))
    kinds = [F.transform(F.sequence(F.lit(1), F.greatest(F.length(padded) - n + 1, F.lit(1))),
                         lambda i, n=n: F.concat(F.lit(mark), F.substring(padded, i, F.lit(n)))) for n in GRAMS]
    return F.concat(*kinds)


def _featured(urls: DataFrame, host: str, path: str) -> DataFrame:
    return urls.withColumn("_grams", F.concat(_grams(F.col(host), "h"), _grams(F.col(path), "p")))


def fit_url_model(labelled: DataFrame, url_col: str = "url", label_col: str = "blocked", penalty: float = 0.01) -> PipelineModel:
    """Fit on labelled URLs (label 1: block); rows without a label teach nothing."""
    host, path = host_and_path(F.col(url_col))
    rows = labelled.where(F.col(label_col).isNotNull()).select(
        host.alias("_host"), path.alias("_path"), F.col(label_col).cast("double").alias("_label"))
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True)
    learner = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=penalty,
                                 rawPredictionCol="_raw", probabilityCol="_probability", predictionCol="_blocked")
    fitted = learner.fit(hashing.transform(_featured(rows.coalesce(1), "_host", "_path")))
    return PipelineModel([hashing, fitted])


def judge_urls(pages: DataFrame, rules: list[Rule], model: PipelineModel, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """One row per page: id, host, path, rule and verdict (allow or block).

    The longest rule that fits decides (of equally long ones the first given);
    where none fits, ``rule`` is null and the model decides.  Rules are tried one
    by one in an expression, so this is for lists of up to some hundred rules.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("_id"), host.alias("host"), path.alias("path"))
    best = sorted(rules, key=lambda r: -len(r.pattern))
    fits = [F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.pattern).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in best]
    none = F.lit(None).cast("struct<rule: string, verdict: string>")
    scored = model.transform(_featured(urls, "host", "path")).withColumn("_rule", F.coalesce(*fits, none))
    return scored.select(
        F.col("_id").alias(id_col), "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", F.when(F.col("_blocked") == 1, "block").otherwise("allow")).alias("verdict"))
