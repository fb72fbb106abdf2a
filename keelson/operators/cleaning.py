"""Column selection, imputation and encoding of labelled tables.

Fitted steps are split in two: ``fill_values`` aggregates a table once
(exact median and deterministic mode in a single ``agg``), and
``apply_fill_values`` turns the result into literals of a projection, so a
row's output never depends on other rows once the statistics are known.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions import encode_lenient, encode_strict, q
from keelson.operators.features import engineer_features
from keelson.operators.quantiles import DISTINCT_IN_MEMORY, percentiles_distributed
from keelson.presets import PASSENGERS, TableSpec


@dataclass(frozen=True)
class FillValues:
    """Imputation values: column -> median for numbers, column -> mode for text."""

    medians: dict
    modes: dict

    def as_dict(self) -> dict:
        return {"medians": dict(self.medians), "modes": dict(self.modes)}

    @staticmethod
    def from_dict(d: dict) -> "FillValues":
        return FillValues(dict(d["medians"]), dict(d["modes"]))


def drop_columns(df: DataFrame, names) -> DataFrame:
    """Drop the listed columns that exist, matching name and case exactly.

    Spark resolves names case-insensitively by default, so columns are
    selected by position instead of by name.
    """
    wanted = set(names)
    keep = [i for i, c in enumerate(df.columns) if c not in wanted]
    if len(keep) == len(df.columns):
        return df
    tmp = [f"_c{i}" for i in range(len(df.columns))]
    renamed = df.toDF(*tmp)
    return renamed.select(
        *[F.col(tmp[i]).alias(df.columns[i]) for i in keep]
    )


def rename_columns(df: DataFrame, mapping: dict) -> DataFrame:
    """Rename the columns present in the mapping (exact match); others unchanged."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def add_missing_columns(df: DataFrame, names, dtype: str = "string") -> DataFrame:
    """Add each absent column as all-NULL of the given type."""
    absent = {n: F.lit(None).cast(dtype) for n in names if n not in df.columns}
    return df.withColumns(absent) if absent else df


def cast_label(df: DataFrame, label: str = "Survived") -> DataFrame:
    """Cast the label to int; a NULL label fails the job when the column is evaluated."""
    c = F.col(q(label))
    checked = F.when(c.isNull(), F.raise_error(F.lit(f"missing value in label {label}")))
    return df.withColumn(label, F.coalesce(checked, c).cast("int"))


def column_mode(df: DataFrame, column: str):
    """Most frequent non-NULL value, the smallest on ties (code point order for text).

    A grouped count (combined map-side) and a top-1, so no buffer holds
    all distinct values."""
    c = F.col(q(column))
    top = (df.where(c.isNotNull()).groupBy(c.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
           .orderBy(F.desc("_n"), F.asc("_v")).limit(1).collect())
    return top[0]["_v"] if top else None


def fill_values(df: DataFrame, spec: TableSpec = PASSENGERS, approx_accuracy: int | None = None) -> FillValues:
    """Compute a table's fill values; only scalars reach the driver.

    One pass estimates distinct counts.  Columns within the in-memory bound
    then share one aggregation (exact interpolated ``median``, or
    ``percentile_approx`` with rank error at most 1 / accuracy, and
    ``mode`` with the smallest value on ties); wider columns take the
    distributed exact paths.
    """
    med_cols = [c for c in spec.median_fill if c in df.columns]
    mode_cols = [c for c in spec.mode_fill if c in df.columns]
    if not med_cols and not mode_cols:
        return FillValues({}, {})

    def num(c):
        x = F.col(q(c)).cast("double")
        return F.when(~F.isnan(x), x)

    est = df.agg(
        *[F.approx_count_distinct(num(c)).alias(f"m{i}") for i, c in enumerate(med_cols)],
        *[F.approx_count_distinct(F.col(q(c))).alias(f"o{i}") for i, c in enumerate(mode_cols)],
    ).first()
    small_med = [c for i, c in enumerate(med_cols) if approx_accuracy or est[f"m{i}"] <= DISTINCT_IN_MEMORY]
    small_mode = [c for i, c in enumerate(mode_cols) if est[f"o{i}"] <= DISTINCT_IN_MEMORY]
    aggs = []
    for c in small_med:
        if approx_accuracy:
            aggs.append(F.percentile_approx(num(c), F.lit(0.5), F.lit(approx_accuracy)).cast("double").alias(f"med_{c}"))
        else:
            aggs.append(F.median(num(c)).cast("double").alias(f"med_{c}"))
    aggs += [F.mode(F.col(q(c)), True).alias(f"mode_{c}") for c in small_mode]
    row = df.agg(*aggs).first() if aggs else None
    medians = {c: row[f"med_{c}"] for c in small_med}
    modes = {c: row[f"mode_{c}"] for c in small_mode}
    wide_med = [c for c in med_cols if c not in small_med]
    if wide_med:
        found = {r["column_name"]: r["q0"] for r in percentiles_distributed(df, wide_med, [0.5]).collect()}
        medians.update({c: found.get(c) for c in wide_med})
    for c in mode_cols:
        if c not in small_mode:
            modes[c] = column_mode(df, c)
    return FillValues({c: medians.get(c) for c in med_cols}, {c: modes.get(c) for c in mode_cols})


def apply_fill_values(df: DataFrame, fills: FillValues) -> DataFrame:
    """Replace NULLs with the given fill values (a projection with literals)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    new = {}
    for c, v in {**fills.medians, **fills.modes}.items():
        if c in fields and v is not None:
            new[c] = F.coalesce(F.col(q(c)), F.lit(v).cast(fields[c]))
    return df.withColumns(new) if new else df


def encode_categoricals(df: DataFrame, spec: TableSpec = PASSENGERS) -> DataFrame:
    """Strict codes (error on anything unknown) and lenient codes (default on unknown).

    The strict check is a filter that lets every row pass or fails the job, so it
    also runs where a later step doesn't use the column.
    """
    new = {}
    for c, codes in spec.strict_codes.items():
        if c in df.columns:
            new[c] = encode_strict(F.col(q(c)), codes, c)
            df = df.where(new[c].isNotNull())
    for c, codes in spec.lenient_codes.items():
        if c in df.columns:
            new[c] = encode_lenient(F.col(q(c)), codes, spec.lenient_default)
    return df.withColumns(new) if new else df


def preprocess(df: DataFrame, spec: TableSpec = PASSENGERS, fills: FillValues | None = None) -> DataFrame:
    """Derive features, drop unused columns, impute, then encode.

    Without ``fills`` the table is imputed with its own statistics; pass
    another table's values so that each row depends only on itself.
    """
    derived = drop_columns(engineer_features(df), spec.drop_columns)
    if fills is None:
        fills = fill_values(derived, spec)
    return encode_categoricals(apply_fill_values(derived, fills), spec)


def select_features(df: DataFrame, spec: TableSpec = PASSENGERS) -> DataFrame:
    """Keep the allow-listed features present, in list order, then the label."""
    keep = [c for c in spec.features if c in df.columns]
    if spec.label in df.columns:
        keep.append(spec.label)
    return df.select(*[F.col(q(c)) for c in keep])


def numeric_columns(schema: T.StructType) -> list[tuple[int, str]]:
    """(1-based position, name) of integer and floating columns; booleans excluded."""
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    return [
        (i + 1, f.name)
        for i, f in enumerate(schema.fields)
        if isinstance(f.dataType, numeric)
    ]
