"""Headered CSV files read into a typed table.

Spark's CSV reader leaves tokens such as ``NA`` as text, so files are read
as strings first, missing-value tokens become NULL, and each column's type
is then inferred with one aggregation that counts, per column and candidate
type, the values that fail to convert.  Columns are cast to the narrowest
type every value accepts (int, bigint, double, boolean, else string).  A
given schema skips inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions import q
from keelson.presets import MISSING_TOKENS

READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "false",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CANDIDATES = ("int", "bigint", "double")


def _as_boolean(c):
    return F.when(c.isin("True", "true"), F.lit(True)).when(c.isin("False", "false"), F.lit(False))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    raw = spark.read.options(**READ_OPTIONS).csv(path)
    cleaned = raw.select(*[F.when(~F.col(q(c)).isin(*MISSING_TOKENS), F.col(q(c))).alias(c) for c in raw.columns])
    if schema is not None:
        return cleaned.select(*[
            (_as_boolean(F.col(q(f.name))) if isinstance(f.dataType, T.BooleanType)
             else F.col(q(f.name)).cast(f.dataType)).alias(f.name)
            for f in schema.fields if f.name in cleaned.columns
        ])
    checks = []
    for i, c in enumerate(cleaned.columns):
        col = F.col(q(c))
        checks.append(F.count(col).alias(f"n{i}"))
        for t in CANDIDATES:
            checks.append(F.count_if(col.isNotNull() & col.try_cast(t).isNull()).alias(f"{t}{i}"))
        checks.append(F.count_if(col.isNotNull() & _as_boolean(col).isNull()).alias(f"boolean{i}"))
    row = cleaned.agg(*checks).first()
    out = []
    for i, c in enumerate(cleaned.columns):
        col = F.col(q(c))
        if row[f"n{i}"] == 0:
            out.append(col.alias(c))
            continue
        kind = next((t for t in CANDIDATES if row[f"{t}{i}"] == 0), None)
        if kind is not None:
            out.append(col.cast(kind).alias(c))
        elif row[f"boolean{i}"] == 0:
            out.append(_as_boolean(col).alias(c))
        else:
            out.append(col.alias(c))
    return cleaned.select(*out)
