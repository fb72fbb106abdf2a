"""Stratified splits and folds of the training table, and their storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import sampling
from keelson.presets import CV_FOLDS, SEED, TEST_SHARE
from keelson.sources.tables import path_readable, read_table, work_path


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """PassengerId, Survived and split ('train' or 'test') for every manifest row.

    Only the returned columns take part, so the scan reads two columns; rows
    equal in them are interchangeable in the result."""
    m = read_table(spark, data_dir, "manifest").select("PassengerId", "Survived")
    return sampling.stratified_split(m, "Survived", SEED, TEST_SHARE)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """PassengerId, Survived and fold (1 to 5) for every manifest row (two columns read)."""
    m = read_table(spark, data_dir, "manifest").select("PassengerId", "Survived")
    return sampling.stratified_folds(m, "Survived", SEED, CV_FOLDS)


def resolve_evaluation_rows(train: DataFrame, test: DataFrame, label: str = "Survived",
                            seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Train and test rows with a split column: the test table when it has the
    label, otherwise a stratified split of the training table."""
    if label in test.columns:
        cols = train.columns
        return train.withColumn("split", F.lit("train")).unionByName(
            test.select(*[c for c in cols if c in test.columns]).withColumn("split", F.lit("test")),
            allowMissingColumns=True,
        )
    return sampling.stratified_split(train, label, seed, test_share)


def resolve_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation rows: the holdout table when it has labels, else a stratified split of the training table."""
    m = read_table(spark, data_dir, "manifest")
    h = read_table(spark, data_dir, "holdout")
    return resolve_evaluation_rows(m, h).select("split", "PassengerId", "Survived")


def store_split(df: DataFrame, location: str, label: str = "Survived", seed: int = SEED,
                test_share: float = TEST_SHARE) -> DataFrame:
    """Return the split stored at ``location``, writing it first if no complete
    one is there.  Both splits are one dataset partitioned by ``split``; a
    marker written after the data tells a complete split from a partial one."""
    spark = df.sparkSession
    data_path, marker = f"{location}/rows", f"{location}/complete"
    if not (path_readable(spark, marker, "text") and path_readable(spark, data_path)):
        split = sampling.stratified_split(df, label, seed, test_share)
        split.write.mode("overwrite").partitionBy("split").parquet(data_path)
        spark.createDataFrame([("complete",)], "value string").coalesce(1).write.mode("overwrite").text(marker)
    return spark.read.parquet(data_path)


def write_split(df: DataFrame, location: str, label: str = "Survived", seed: int = SEED,
                test_share: float = TEST_SHARE) -> tuple[DataFrame, DataFrame]:
    """Train and test rows of a new split, stored in a folder of its own below ``location``."""
    path = f"{location}/{uuid.uuid4().hex}"
    sampling.stratified_split(df, label, seed, test_share).write.partitionBy("split").parquet(path)
    stored = df.sparkSession.read.parquet(path)
    return tuple(stored.where(F.col("split") == s).drop("split") for s in ("train", "test"))


def materialize_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest's stored 80/20 split (one dataset partitioned by split), written on first use and reused after."""
    m = read_table(spark, data_dir, "manifest")
    return store_split(m, work_path(spark, "splits", data_dir))


# --- SQL statement of the evaluation rows, for checking against another engine.
RESOLVE_HOLDOUT_SQL = """
SELECT 'train' AS split, PassengerId, Survived FROM manifest
UNION ALL
SELECT 'test' AS split, PassengerId, Survived FROM holdout
"""
