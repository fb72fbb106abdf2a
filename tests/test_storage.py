"""Stored outputs: complete ones are reused, partial ones are replaced."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from keelson.models.bundle import SurvivalModel, load_model
from keelson.operators.cleaning import FillValues
from keelson.operators.scaling import ScalerParams
from keelson.plans.splits import store_split


def _table(spark):
    rows = [(i, i % 2, float(i % 9)) for i in range(200)] + [(5, 1, 5.0)] * 3
    return spark.createDataFrame(rows, "PassengerId bigint, Survived int, x double")


def _data_files(path):
    return sorted(glob.glob(f"{path}/rows/split=*/*.parquet"))


def test_stored_split_is_reused(spark, scratch):
    df = _table(spark)
    first = store_split(df, f"{scratch}/s")
    files = _data_files(f"{scratch}/s")
    stamps = [os.path.getmtime(f) for f in files]
    assert first.count() == 203
    again = store_split(df, f"{scratch}/s")
    assert _data_files(f"{scratch}/s") == files
    assert [os.path.getmtime(f) for f in files] == stamps
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    counts = {(r.Survived, r.split): r["count"] for r in again.groupBy("Survived", "split").count().collect()}
    assert sum(v for (_, s), v in counts.items() if s == "test") == 41


def test_partial_split_is_replaced(spark, scratch):
    df = _table(spark)
    store_split(df, f"{scratch}/s")
    # Simulate an interrupted write: the completion marker (made by this test's run) is gone.
    shutil.rmtree(f"{scratch}/s/complete")
    out = store_split(df, f"{scratch}/s")
    assert out.count() == 203
    assert os.path.isdir(f"{scratch}/s/complete")


def test_incomplete_model_counts_as_absent(spark, scratch):
    feats = ["a", "b"]
    train = spark.createDataFrame([(float(i), float(i % 3), i % 2) for i in range(40)], "a double, b double, Survived int")
    assembler = VectorAssembler(inputCols=feats, outputCol="features")
    lr = LogisticRegression(labelCol="Survived").fit(assembler.transform(train))
    model = SurvivalModel("logistic_regression", FillValues({}, {}), ScalerParams(("a", "b"), (0.0, 0.0), (1.0, 1.0)),
                          PipelineModel(stages=[assembler, lr]))
    model.save(spark, f"{scratch}/m")
    assert load_model(spark, f"{scratch}/m").candidate == "logistic_regression"
    shutil.rmtree(f"{scratch}/m/published")
    assert load_model(spark, f"{scratch}/m") is None
    assert load_model(spark, f"{scratch}/absent") is None


def test_interrupted_save_leaves_the_earlier_model(spark, scratch, monkeypatch):
    from keelson.models import bundle

    feats = ["a", "b"]
    train = spark.createDataFrame([(float(i), float(i % 3), i % 2) for i in range(40)], "a double, b double, Survived int")
    assembler = VectorAssembler(inputCols=feats, outputCol="features")
    lr = LogisticRegression(labelCol="Survived").fit(assembler.transform(train))
    scaler = ScalerParams(("a", "b"), (0.0, 0.0), (1.0, 1.0))
    old, new = (SurvivalModel(n, FillValues({}, {}), scaler, PipelineModel(stages=[assembler, lr])) for n in ("old", "new"))
    old.save(spark, f"{scratch}/m")

    def stop(*_):
        raise RuntimeError("stopped after the classifier was written")

    with monkeypatch.context() as m:
        m.setattr(bundle, "publish", stop)
        with pytest.raises(RuntimeError):
            new.save(spark, f"{scratch}/m")
    assert load_model(spark, f"{scratch}/m").candidate == "old"
    new.save(spark, f"{scratch}/m")
    assert load_model(spark, f"{scratch}/m").candidate == "new"
