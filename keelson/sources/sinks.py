"""Headered CSV and JSON outputs that read back to the same values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Quote fields holding a comma, quote or line break, doubling inner quotes;
# a NULL is an empty field and an empty string is written as "" (the default).
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headered CSV folder (no index column), replacing earlier output."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# When reading, an unquoted empty field becomes the null token (hence NULL)
# while a quoted empty field stays an empty string.
NULL_TOKEN = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` with the given schema."""
    return (
        spark.read.options(**{**CSV_OPTIONS, "nullValue": NULL_TOKEN})
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .schema(schema)
        .csv(path)
    )


def write_json(df: DataFrame, path: str) -> None:
    """One JSON document per row, every key present (NULLs written as null)."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
