"""Feature derivation and cleaning jobs over the raw passenger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import make_name
from keelson.operators import cleaning, features
from keelson.operators.cleaning import numeric_columns
from keelson.presets import PASSENGERS
from keelson.sources.tables import read_table


def title_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw title, its group and the Title code for every manifest row."""
    m = read_table(spark, data_dir, "manifest")
    return features.title_columns(m).select("PassengerId", "raw_title", "title_group", "Title")


def family_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """FamilySize, IsAlone and FarePerPerson for every manifest row."""
    m = read_table(spark, data_dir, "manifest")
    return features.engineer_features(m).select("PassengerId", "FamilySize", "IsAlone", "FarePerPerson")


def engineered_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manifest column, then Title, FamilySize, IsAlone, FarePerPerson."""
    return features.engineer_features(read_table(spark, data_dir, "manifest"))


def placeholder_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """A placeholder name with a title inferred from sex and age, per manifest row."""
    m = read_table(spark, data_dir, "manifest")
    return m.select("PassengerId", make_name(F.col("Sex"), F.col("Age")).alias("built_name"))


def encoded_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex encoded strictly and Embarked leniently, a missing port filled with the mode."""
    m = read_table(spark, data_dir, "manifest").select("PassengerId", "Sex", "Embarked")
    fills = cleaning.fill_values(m, PASSENGERS)
    return cleaning.encode_categoricals(cleaning.apply_fill_values(m, fills), PASSENGERS)


def drop_unused_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest without identifier-like and free-text columns."""
    return cleaning.drop_columns(read_table(spark, data_dir, "manifest"), PASSENGERS.drop_columns)


def _fill_rows(spark: SparkSession, data_dir: str, approx_accuracy: int | None) -> DataFrame:
    rows = []
    for name in ("manifest", "holdout"):
        fills = cleaning.fill_values(read_table(spark, data_dir, name), PASSENGERS, approx_accuracy)
        rows.append((name, fills.medians.get("Age"), fills.medians.get("Fare"), fills.modes.get("Embarked")))
    return spark.createDataFrame(rows, "table string, age_median double, fare_median double, embarked_mode string")


def table_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median age and fare and the most common port, per raw table."""
    return _fill_rows(spark, data_dir, None)


# percentile_approx's rank error is at most n / accuracy; 10,000 keeps it
# ten times inside a 0.001 * n tolerance.
APPROX_ACCURACY = 10_000


def table_fill_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians (rank error below 0.001 * n) and the exact mode, per table."""
    return _fill_rows(spark, data_dir, APPROX_ACCURACY)


def preprocess_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest derived, cleaned, imputed with its own statistics and encoded."""
    return cleaning.preprocess(read_table(spark, data_dir, "manifest"), PASSENGERS)


def preprocess_holdout_with_train_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holdout cleaned with the manifest's fill values, so rows stay independent."""
    m = read_table(spark, data_dir, "manifest")
    fills = cleaning.fill_values(
        cleaning.drop_columns(features.engineer_features(m), PASSENGERS.drop_columns), PASSENGERS)
    return cleaning.preprocess(read_table(spark, data_dir, "holdout"), PASSENGERS, fills)


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned manifest reduced to the allow-listed features and the label."""
    return cleaning.select_features(preprocess_manifest(spark, data_dir), PASSENGERS)


def numeric_column_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer and floating columns of the cleaned manifest, with positions."""
    # Fill values change no type, so none are computed and no row is read.
    schema = cleaning.preprocess(read_table(spark, data_dir, "manifest"), PASSENGERS, cleaning.FillValues({}, {})).schema
    return spark.createDataFrame(numeric_columns(schema), "position int, column_name string")


def checked_holdout_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """PassengerId and the holdout label as int; a missing label fails the job."""
    h = read_table(spark, data_dir, "holdout")
    return cleaning.cast_label(h.select("PassengerId", "Survived"), "Survived")


# --- SQL statements of the same results, for checking against another engine.
# They run on DuckDB over the tables registered as views under their names.
# Unicode white space, as Java's (?U)\s sees it, written as an RE2 class.
_WS = r"[\t\n\x0B\f\r\x85\p{Z}]"

TITLE_SQL = (
    "nullif(regexp_replace(regexp_extract({name}, '," + _WS + "*([^.]+)\\.', 1), "
    "'^" + _WS + "+|" + _WS + "+$', '', 'g'), '')"
)
TITLE_GROUP_SQL = (
    "coalesce(CASE {raw} WHEN 'Mr' THEN 'Mr' WHEN 'Miss' THEN 'Miss' WHEN 'Mrs' THEN 'Mrs' "
    "WHEN 'Master' THEN 'Master' WHEN 'Mlle' THEN 'Miss' WHEN 'Ms' THEN 'Miss' WHEN 'Mme' THEN 'Mrs' END, 'Rare')"
)
TITLE_CODE_SQL = "CASE {group} WHEN 'Mr' THEN 1 WHEN 'Miss' THEN 2 WHEN 'Mrs' THEN 3 WHEN 'Master' THEN 4 ELSE 5 END"

TITLE_FEATURES_SQL = f"""
WITH t AS (SELECT PassengerId, {TITLE_SQL.replace('{name}', 'Name')} AS raw_title FROM manifest),
g AS (SELECT PassengerId, raw_title, {TITLE_GROUP_SQL.format(raw='raw_title')} AS title_group FROM t)
SELECT PassengerId, raw_title, title_group, CAST({TITLE_CODE_SQL.format(group='title_group')} AS INTEGER) AS Title FROM g
"""

FAMILY_SQL = """
CAST(SibSp + Parch + 1 AS INTEGER) AS FamilySize,
CAST(CASE WHEN SibSp + Parch + 1 = 1 THEN 1 ELSE 0 END AS INTEGER) AS IsAlone,
round_even(CAST(Fare AS DOUBLE) / nullif(CAST(SibSp + Parch + 1 AS DOUBLE), 0) * 10000, 0) / 10000 AS FarePerPerson
"""

FAMILY_FEATURES_SQL = f"SELECT PassengerId, {FAMILY_SQL} FROM manifest"

ENGINEERED_SQL = """
SELECT *, CAST({code} AS INTEGER) AS Title, {family} FROM {table}
"""

ENGINEER_FEATURES_SQL = ENGINEERED_SQL.format(
    code=TITLE_CODE_SQL.format(group=TITLE_GROUP_SQL.format(raw=TITLE_SQL.replace('{name}', 'Name'))),
    family=FAMILY_SQL, table="manifest",
)

MAKE_NAME_SQL = """
SELECT PassengerId, 'Doe, ' || CASE WHEN Sex = 'male' AND Age < 15 THEN 'Master' WHEN Sex = 'male' THEN 'Mr'
  WHEN Age < 18 THEN 'Miss' ELSE 'Mrs' END || '. Placeholder' AS built_name FROM manifest
"""

FILL_VALUES_SQL_TEMPLATE = """
SELECT '{table}' AS "table", median(Age) AS age_median, median(Fare) AS fare_median,
  (SELECT Embarked FROM {table} WHERE Embarked IS NOT NULL GROUP BY Embarked
   ORDER BY count(*) DESC, Embarked LIMIT 1) AS embarked_mode
FROM {table}
"""

FILL_VALUES_SQL = (FILL_VALUES_SQL_TEMPLATE.format(table="manifest") + " UNION ALL "
                   + FILL_VALUES_SQL_TEMPLATE.format(table="holdout"))

ENCODE_CATEGORICALS_SQL = """
WITH m AS (SELECT Embarked FROM manifest WHERE Embarked IS NOT NULL GROUP BY Embarked
           ORDER BY count(*) DESC, Embarked LIMIT 1)
SELECT PassengerId,
  CAST(CASE Sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 ELSE error('unexpected Sex') END AS INTEGER) AS Sex,
  CAST(CASE coalesce(manifest.Embarked, (SELECT Embarked FROM m)) WHEN 'S' THEN 0 WHEN 'C' THEN 1 WHEN 'Q' THEN 2 ELSE 0 END
       AS INTEGER) AS Embarked
FROM manifest
"""

DROP_UNUSED_COLUMNS_SQL = """
SELECT PassengerId, Survived, Pclass, Sex, Age, SibSp, Parch, Fare, Embarked, class_name, who, adult_male,
  deck, embark_town, alive, alone FROM manifest
"""

# The cleaned table: derived, dropped, filled with the statistics of {stats}, encoded.
CLEANED_SQL_TEMPLATE = """
WITH e AS ({engineered}),
s AS (SELECT median(Age) AS age_median, median(Fare) AS fare_median,
        (SELECT Embarked FROM {stats} WHERE Embarked IS NOT NULL GROUP BY Embarked
         ORDER BY count(*) DESC, Embarked LIMIT 1) AS embarked_mode FROM {stats})
SELECT PassengerId, Survived, Pclass,
  CAST(CASE Sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 ELSE error('unexpected Sex') END AS INTEGER) AS Sex,
  coalesce(Age, s.age_median) AS Age, SibSp, Parch, coalesce(Fare, s.fare_median) AS Fare,
  CAST(CASE coalesce(Embarked, s.embarked_mode) WHEN 'S' THEN 0 WHEN 'C' THEN 1 WHEN 'Q' THEN 2 ELSE 0 END AS INTEGER)
    AS Embarked,
  class_name, who, adult_male, deck, embark_town, alive, alone, Title, FamilySize, IsAlone, FarePerPerson
FROM e, s
"""


def cleaned_sql(table: str, stats: str) -> str:
    engineered = ENGINEERED_SQL.format(
        code=TITLE_CODE_SQL.format(group=TITLE_GROUP_SQL.format(raw=TITLE_SQL.replace('{name}', 'Name'))),
        family=FAMILY_SQL, table=table,
    )
    return CLEANED_SQL_TEMPLATE.format(engineered=engineered, stats=stats)


PREPROCESS_TABLE_SQL = cleaned_sql("manifest", "manifest")
PREPROCESS_WITH_TRAIN_STATS_SQL = cleaned_sql("holdout", "manifest")

SELECT_FEATURES_SQL = f"""
SELECT Pclass, Sex, Age, SibSp, Parch, Fare, Embarked, Title, FamilySize, IsAlone, FarePerPerson, Survived
FROM ({PREPROCESS_TABLE_SQL})
"""

CAST_LABEL_SQL = """
SELECT PassengerId, CAST(CASE WHEN Survived IS NULL THEN error('missing label') ELSE Survived END AS INTEGER)
  AS Survived FROM holdout
"""
