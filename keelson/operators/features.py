"""Derived model features: title, family size, travelling alone, fare per person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import (
    col_or,
    family_size,
    fare_per_person,
    is_alone,
    q,
    title_code,
    title_group,
    title_raw,
)


def title_columns(df: DataFrame, name_col: str = "Name") -> DataFrame:
    """Append raw_title, title_group and Title derived from the name column."""
    raw = title_raw(F.col(q(name_col)))
    return df.withColumns({
        "raw_title": raw,
        "title_group": title_group(raw),
    }).withColumn("Title", title_code(F.col("title_group")))


def engineer_features(df: DataFrame) -> DataFrame:
    """Append Title (when Name exists), FamilySize, IsAlone and FarePerPerson.

    A missing SibSp, Parch or Fare column counts as 0; a NULL value
    propagates.  Nothing is filled and no row is removed.
    """
    cols = df.columns
    new = {}
    if "Name" in cols:
        new["Title"] = title_code(title_group(title_raw(F.col("Name"))))
    size = family_size(col_or(cols, "SibSp", 0), col_or(cols, "Parch", 0))
    new["FamilySize"] = size
    new["IsAlone"] = is_alone(size)
    new["FarePerPerson"] = fare_per_person(col_or(cols, "Fare", 0.0), size)
    return df.withColumns(new)


def recompute_fare_per_person(df: DataFrame) -> DataFrame:
    """FarePerPerson from the (filled) Fare, 0 without that column, and FamilySize already in the frame."""
    return df.withColumn(
        "FarePerPerson", fare_per_person(col_or(df.columns, "Fare", 0.0), F.col("FamilySize"))
    )
