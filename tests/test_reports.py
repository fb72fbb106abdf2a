"""Reports and scored requests: values of the outputs that bundle other results."""

from __future__ import annotations

import json

import pytest

from keelson.operators import metrics
from keelson.plans import cleaning, profiling
from keelson.plans.evaluation import RECORD_SCHEMA
from keelson.sources.sinks import read_json, write_json
from tests.conftest import duck


def test_exploration_report_repeats_the_single_profiles(spark, sf001):
    report = {}
    for r in profiling.eda_report(spark, sf001).collect():
        report.setdefault(r.section, {})[(r.item, r.key, r.stat)] = r.value
    con = duck(sf001)
    rows, columns = con.execute("SELECT (SELECT count(*) FROM manifest), count(*) FROM (DESCRIBE manifest)").fetchone()
    assert report["shape"] == {("table", None, "rows"): rows, ("table", None, "columns"): columns}
    missing = con.execute(f"SELECT column_name, missing FROM ({profiling.MISSING_COUNTS_SQL})").fetchall()
    assert report["missing"] == {(c, None, "missing"): n for c, n in missing}
    balance = con.execute(f"SELECT Survived, passengers FROM ({profiling.CLASS_BALANCE_SQL})").fetchall()
    assert {k: v for k, v in report["class_balance"].items() if k[2] == "passengers"} == {
        (str(y), None, "passengers"): n for y, n in balance}
    pairs = con.execute(f"SELECT col_a, col_b, r FROM ({profiling.CORRELATION_MATRIX_SQL})").fetchall()
    assert len(report["correlation"]) == len(pairs)
    assert all(report["correlation"][a, b, "r"] == pytest.approx(r, rel=1e-7) for a, b, r in pairs)
    ages = con.execute("SELECT count(Age) FROM manifest").fetchone()[0]
    assert sum(v for k, v in report["age_histogram"].items() if k[2] == "count") == ages


def test_metrics_documents_keep_explicit_nulls(spark, scratch):
    # One class only, so the record has no AUC.
    scored = spark.createDataFrame([("m", 1, 1, 0.9), ("m", 1, 0, 0.2)], "model string, Survived int, prediction int, score double")
    record = metrics.evaluation_record(scored, ["model"], "Survived", "prediction", "score")
    write_json(record, f"{scratch}/metrics")
    document = json.loads(spark.read.text(f"{scratch}/metrics").first().value)
    assert document["roc_auc"] is None and document["accuracy"] == 0.5 and document["model"] == "m"
    back = read_json(spark, f"{scratch}/metrics", RECORD_SCHEMA).first()
    assert back.asDict(recursive=True) == record.select(*back.asDict()).first().asDict(recursive=True)


def test_numeric_columns_of_the_cleaned_table(spark, sf001):
    got = {r.column_name: r.position for r in cleaning.numeric_column_list(spark, sf001).collect()}
    cleaned = cleaning.preprocess_manifest(spark, sf001)
    assert got == {c: i + 1 for i, (c, t) in enumerate(cleaned.dtypes) if t in ("int", "bigint", "double")}
    assert {"Sex", "Embarked", "Title", "FamilySize"} <= set(got) and "alone" not in got
