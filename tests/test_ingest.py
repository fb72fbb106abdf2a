"""Raw CSV lines to typed rows and a quarantine, on lines made up for the test."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from keelson.sources.sinks import read_csv, write_csv

HEAD_A = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
HEAD_B = "survived,pclass,sex,age,sibsp,parch,fare,embarked,class,who,adult_male,deck,embark_town,alive,alone"

# Made-up passenger lines covering quoting, missing tokens and each rejection reason.
LINES = [
    ("a.csv", 1, HEAD_A + "\r"),
    ("a.csv", 2, '1,1,3,"Doe, Mrs. Jane ""Jo"" (Roe)",female,NA,1,0,A/5 1,7.25,,S\r'),
    ("a.csv", 3, "2,0,1,\"Poe, Mr. Al\",male,40,0,0,X1,NaN,C85,\r"),
    ("a.csv", 4, "\r"),
    ("a.csv", 5, "3,1.0,2,\"Loe, Miss. B\",female,nan,0,0,T,10,,Q"),
    ("a.csv", 6, "4,2,2,\"Moe, Mr. C\",male,30,0,0,T,10,,Q"),
    ("a.csv", 7, "5,,2,\"Moe, Mr. D\",male,30,0,0,T,10,,Q"),
    ("a.csv", 8, "6,1,two,\"Moe, Mr. E\",male,30,0,0,T,10,,Q"),
    ("a.csv", 9, "7,1,2,\"Moe, Mr. F\",male,30,0,0,T,10"),
    ("b.csv", 1, HEAD_B),
    ("b.csv", 2, "1,1,male,10,1,1,21.5,S,Third,child,False,,Southampton,yes,False"),
    ("b.csv", 3, "0,3,female,,0,0,8.05,,Third,woman,False,,,no,True"),
    ("b.csv", 4, "0,3,female,20,0,0,8.05,S,Third,woman,maybe,,Southampton,no,True"),
    ("b.csv", 5, ""),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_csv_round_trip(spark, scratch):
    rows = [(1, 'a, "b"', None, 0.1 + 0.2), (2, "", "line\nbreak", 1e-300)]
    df = spark.createDataFrame(rows, "id int, s string, t string, d double")
    write_csv(df, f"{scratch}/out")
    back = read_csv(spark, f"{scratch}/out", df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_csv_file_reader_types_and_missing_tokens(spark, scratch):
    from keelson.sources.csv_files import read_csv_table

    path = f"{scratch}/raw"
    os.makedirs(path)
    # Made-up CSV file with missing tokens and a quoted field holding commas and quotes.
    with open(f"{path}/part.csv", "w") as fh:
        fh.write('Survived,Pclass,Name,Age,Fare,Code,adult_male,Empty\n')
        fh.write('1,3,"Doe, Mrs. ""Jo""",NA,7.25,A1,True,\n')
        fh.write('0,1,"Roe, Mr. X",38,NaN,NA,False,\n')
        fh.write('1,2,nan,4.5,,B2,True,\n')
    df = read_csv_table(spark, path)
    types = dict(df.dtypes)
    assert types == {"Survived": "int", "Pclass": "int", "Name": "string", "Age": "double", "Fare": "double",
                     "Code": "string", "adult_male": "boolean", "Empty": "string"}
    rows = sorted(df.collect(), key=lambda r: r.Pclass)
    assert rows[0].Age == 38.0 and rows[0].Fare is None and rows[0].Code is None
    assert rows[2].Name == 'Doe, Mrs. "Jo"' and rows[2].Age is None
    assert rows[1].Name is None


def test_lookup_join_shuffle_path(spark):
    from keelson.operators.joins import join_lookup

    big = spark.range(1000).selectExpr("id % 7 AS k", "id")
    small = spark.range(7).selectExpr("id AS k", "id * 10 AS v")
    broadcast = sorted(map(tuple, join_lookup(big, small, "k").collect()))
    shuffled = sorted(map(tuple, join_lookup(big, small, "k", max_rows=0).collect()))
    assert broadcast == shuffled and len(shuffled) == 1000


def test_unknown_sex_fails_even_when_unused(spark, sf001):
    from keelson.operators.cleaning import preprocess

    rows = spark.read.parquet(f"{sf001}/manifest.parquet").withColumn("Sex", F.lit("MALE"))
    with pytest.raises(Exception, match="unexpected Sex value"):
        preprocess(rows).groupBy("Title").count().collect()
