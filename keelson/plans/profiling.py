"""Profiles of the raw and cleaned training table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import cleaning, profile
from keelson.plans.cleaning import PREPROCESS_TABLE_SQL as _CLEANED
from keelson.presets import PASSENGERS, TITLE_CODES
from keelson.sources.tables import read_table

# Columns of the cleaned table whose pairwise correlations are reported.
CORRELATED = (
    "Survived", "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked",
    "Title", "FamilySize", "IsAlone", "FarePerPerson",
)
# Encoded columns whose survival rates are compared.
RATE_KEYS = ("Sex", "Pclass", "FamilySize", "Title")
APPROX_ACCURACY = 10_000


def _manifest(spark, data_dir):
    return read_table(spark, data_dir, "manifest")


# For results that use none of the columns with fill values, so that none are computed.
NOTHING_FILLED = replace(PASSENGERS, median_fill=(), mode_fill=())


def _cleaned(spark, data_dir, spec=PASSENGERS):
    return cleaning.preprocess(_manifest(spark, data_dir), spec)


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of the raw training table: per column its position, name, type and non-NULL count, with the row count."""
    return profile.table_info(_manifest(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact interpolated quartiles of each numeric raw column."""
    return profile.describe(_manifest(spark, data_dir))


def describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric summary with approximate quartiles (rank error below 0.001 of the count) for very large inputs."""
    return profile.describe(_manifest(spark, data_dir), approx_accuracy=APPROX_ACCURACY)


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every raw training column that has any; an empty string is a value."""
    return profile.missing_counts(_manifest(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of each label value in the raw training table, keyed by value."""
    return profile.class_balance(_manifest(spark, data_dir), "Survived")


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width age bins shared by both labels, counted per label, empty bins included."""
    return profile.histogram(_manifest(spark, data_dir), "Age", "Survived")


def age_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian age density per label on a 200-point grid, scaled to the histogram's counts."""
    return profile.kde_curve(_manifest(spark, data_dir), "Age", "Survived")


def fare_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare quartiles, whiskers (within 1.5 IQR) and outlier counts per class and label."""
    return profile.box_stats(_manifest(spark, data_dir), "Fare", ("Pclass", "Survived"))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five raw rows with the smallest passenger id, for a quick look."""
    return profile.head(_manifest(spark, data_dir), "PassengerId", 5)


def survival_rate_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers, survivors and survival rate per encoded title of the cleaned table."""
    cleaned = _cleaned(spark, data_dir, NOTHING_FILLED)
    names = F.try_element_at(
        F.create_map(*[x for k, v in TITLE_CODES.items() for x in (F.lit(v), F.lit(k))]), F.col("Title"))
    return cleaned.groupBy("Title").agg(
        F.count(F.lit(1)).alias("passengers"), F.sum("Survived").cast("long").alias("survivors"),
    ).select(
        "Title", names.alias("title_group"), "passengers", "survivors",
        (F.col("survivors") / F.col("passengers")).alias("survival_rate"),
    )


def survival_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate by sex, class, family size and title of the cleaned table, each grouping on its own."""
    return profile.rate_by_groups(_cleaned(spark, data_dir, NOTHING_FILLED), list(RATE_KEYS), "Survived")


def survival_rate_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers, survivors and survival rate per encoded port of the cleaned table
    (code 0 also holds ports the encoding does not know)."""
    cleaned = _cleaned(spark, data_dir, replace(PASSENGERS, median_fill=()))
    return cleaned.groupBy("Embarked").agg(
        F.count(F.lit(1)).alias("passengers"), F.sum("Survived").cast("long").alias("survivors"),
    ).withColumn("survival_rate", F.col("survivors") / F.col("passengers"))


def survival_rate_by_deck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers, survivors and survival rate per cabin deck of the raw table; a missing
    deck is a group of its own."""
    return read_table(spark, data_dir, "manifest").groupBy("deck").agg(
        F.count(F.lit(1)).alias("passengers"), F.sum("Survived").cast("long").alias("survivors"),
    ).withColumn("survival_rate", F.col("survivors") / F.col("passengers"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric cleaned columns, over rows where both are present."""
    return profile.correlation_pairs(_cleaned(spark, data_dir), list(CORRELATED))


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration profile in one long table: section, item, key, value.

    Sections: shape (rows, columns), types and non-null counts, numeric
    summary, gaps, label balance, age histogram, fare box statistics, rates
    by group and correlations.  Every number is a double; keys are text.
    """
    raw = _manifest(spark, data_dir)
    cleaned = _cleaned(spark, data_dir)

    def long(df: DataFrame, section: str, item, key, values: dict) -> DataFrame:
        cols = [F.struct(F.lit(k).alias("stat"), v.cast("double").alias("value")) for k, v in values.items()]
        return df.select(
            F.lit(section).alias("section"), item.cast("string").alias("item"),
            key.cast("string").alias("key"), F.explode(F.array(*cols)).alias("_e"),
        ).select("section", "item", "key", F.col("_e.stat").alias("stat"), F.col("_e.value").alias("value"))

    info = profile.table_info(raw)
    parts = [
        long(info.where(F.col("position") == 1), "shape", F.lit("table"), F.lit(None),
             {"rows": F.col("rows"), "columns": F.lit(len(raw.columns))}),
        long(info, "columns", F.col("column_name"), F.col("data_type"),
             {"position": F.col("position"), "non_null": F.col("non_null")}),
        long(profile.describe(raw), "describe", F.col("column_name"), F.lit(None),
             {k: F.col(k) for k in ("count", "mean", "std", "min", "p25", "p50", "p75", "max")}),
        long(profile.missing_counts(raw), "missing", F.col("column_name"), F.lit(None),
             {"missing": F.col("missing")}),
        long(profile.class_balance(raw), "class_balance", F.col("Survived"), F.lit(None),
             {"passengers": F.col("passengers"), "percent": F.col("percent")}),
        long(profile.histogram(raw), "age_histogram", F.col("Survived"), F.col("bin"),
             {"bin_start": F.col("bin_start"), "bin_end": F.col("bin_end"), "count": F.col("count")}),
        long(profile.box_stats(raw), "fare_box", F.concat_ws("/", F.col("Pclass"), F.col("Survived")), F.lit(None),
             {k: F.col(k) for k in ("n", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "outliers")}),
        long(profile.rate_by_groups(cleaned, list(RATE_KEYS)), "survival_rate", F.col("grouping"), F.col("key"),
             {"passengers": F.col("passengers"), "survival_rate": F.col("survival_rate")}),
        long(profile.correlation_pairs(cleaned, list(CORRELATED)), "correlation", F.col("col_a"), F.col("col_b"),
             {"r": F.col("r")}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- SQL statements of the same results, for checking against another engine.
# They run on DuckDB over the tables registered as views under their names.

MANIFEST_COLUMNS = (
    ("PassengerId", "bigint"), ("Survived", "int"), ("Pclass", "int"), ("Name", "string"),
    ("Sex", "string"), ("Age", "double"), ("SibSp", "int"), ("Parch", "int"), ("Ticket", "string"),
    ("Fare", "double"), ("Cabin", "string"), ("Embarked", "string"), ("class_name", "string"),
    ("who", "string"), ("adult_male", "boolean"), ("deck", "string"), ("embark_town", "string"),
    ("alive", "string"), ("alone", "boolean"), ("boat", "string"), ("body", "int"), ("home_dest", "string"),
)
MANIFEST_NUMERIC = ("PassengerId", "Survived", "Pclass", "Age", "SibSp", "Parch", "Fare", "body")

TABLE_INFO_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null, "
    f"count(*) AS rows FROM manifest"
    for i, (c, t) in enumerate(MANIFEST_COLUMNS)
)

MISSING_COUNTS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS missing FROM manifest" for c, _ in MANIFEST_COLUMNS
) + ") WHERE missing > 0"

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp(CAST({c} AS DOUBLE)) END AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont(CAST({c} AS DOUBLE), 0.25) AS p25, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.5) AS p50, quantile_cont(CAST({c} AS DOUBLE), 0.75) AS p75, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM manifest"
    for c in MANIFEST_NUMERIC
)

CLASS_BALANCE_SQL = """
SELECT Survived, count(*) AS passengers,
  100.0 * CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS percent
FROM manifest WHERE Survived IS NOT NULL GROUP BY Survived
"""

AGE_HISTOGRAM_SQL = """
WITH a AS (SELECT Survived, Age FROM manifest WHERE Age IS NOT NULL),
r AS (SELECT min(Age) AS lo, max(Age) AS hi, (max(Age) - min(Age)) / 30 AS width FROM a),
b AS (SELECT Survived, CASE WHEN r.width > 0 THEN least(CAST(floor((Age - r.lo) / r.width) AS INTEGER), 29)
        ELSE 0 END AS bin FROM a, r),
c AS (SELECT Survived, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT DISTINCT Survived, CAST(x.bin AS INTEGER) AS bin FROM a, range(30) x(bin))
SELECT g.Survived, g.bin, r.lo + g.bin * r.width AS bin_start, r.lo + (g.bin + 1) * r.width AS bin_end,
  CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM g CROSS JOIN r LEFT JOIN c ON c.Survived = g.Survived AND c.bin = g.bin
"""

AGE_KDE_SQL = """
WITH a AS (SELECT Survived, Age FROM manifest WHERE Age IS NOT NULL),
r AS (SELECT min(Age) AS lo, max(Age) AS hi FROM a),
s AS (SELECT Survived, count(*) AS n, stddev_samp(Age) AS sd FROM a GROUP BY Survived HAVING count(*) >= 2 AND stddev_samp(Age) > 0),
h AS (SELECT Survived, sd * pow(CAST(n AS DOUBLE), -0.2) AS h FROM s),
p AS (SELECT CAST(j.j AS INTEGER) AS point, r.lo + j.j * (r.hi - r.lo) / 199 AS x FROM r, range(200) j(j))
SELECT a.Survived, p.point, p.x AS age,
  sum(exp(-0.5 * ((p.x - a.Age) / h.h) * ((p.x - a.Age) / h.h))) / sqrt(2 * pi()) / h.h * ((r.hi - r.lo) / 30) AS value
FROM a JOIN h USING (Survived) CROSS JOIN p CROSS JOIN r
GROUP BY a.Survived, p.point, p.x, h.h, r.hi, r.lo
"""

FARE_BOX_STATS_SQL = """
WITH f AS (SELECT Pclass, Survived, Fare FROM manifest WHERE Fare IS NOT NULL),
q AS (SELECT Pclass, Survived, count(*) AS n, quantile_cont(Fare, 0.25) AS q1, quantile_cont(Fare, 0.5) AS median,
        quantile_cont(Fare, 0.75) AS q3 FROM f GROUP BY ALL)
SELECT q.Pclass, q.Survived, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
  min(f.Fare) FILTER (WHERE f.Fare >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
  max(f.Fare) FILTER (WHERE f.Fare <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
  count(*) FILTER (WHERE f.Fare < q.q1 - 1.5 * (q.q3 - q.q1) OR f.Fare > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN f USING (Pclass, Survived)
GROUP BY q.Pclass, q.Survived, q.n, q.q1, q.median, q.q3
"""

HEAD_ROWS_SQL = "SELECT * FROM manifest ORDER BY PassengerId LIMIT 5"

SURVIVAL_RATE_BY_TITLE_SQL = f"""
SELECT Title, CASE Title WHEN 1 THEN 'Mr' WHEN 2 THEN 'Miss' WHEN 3 THEN 'Mrs' WHEN 4 THEN 'Master' WHEN 5 THEN 'Rare' END
  AS title_group, count(*) AS passengers, CAST(sum(Survived) AS BIGINT) AS survivors,
  CAST(sum(Survived) AS DOUBLE) / count(*) AS survival_rate
FROM ({_CLEANED}) GROUP BY Title
"""

SURVIVAL_RATE_BY_GROUP_SQL = "WITH c AS (" + _CLEANED + ") " + " UNION ALL ".join(
    f"SELECT '{k}' AS grouping, CAST({k} AS INTEGER) AS key, count(*) AS passengers, avg(Survived) AS survival_rate "
    f"FROM c WHERE {k} IS NOT NULL GROUP BY {k}"
    for k in RATE_KEYS
)

CORRELATION_MATRIX_SQL = "WITH c AS (" + _CLEANED + ") " + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
    f"AND stddev_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND stddev_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
    f"THEN covar_pop({a}, {b}) / (stddev_pop({a}) FILTER (WHERE {b} IS NOT NULL) * "
    f"stddev_pop({b}) FILTER (WHERE {a} IS NOT NULL)) END AS r FROM c"
    for i, a in enumerate(CORRELATED) for b in CORRELATED[:i]
)

SURVIVAL_RATE_BY_PORT_SQL = f"""
SELECT Embarked, count(*) AS passengers, CAST(sum(Survived) AS BIGINT) AS survivors,
  CAST(sum(Survived) AS DOUBLE) / count(*) AS survival_rate
FROM ({_CLEANED}) GROUP BY Embarked
"""

SURVIVAL_RATE_BY_DECK_SQL = """
SELECT deck, count(*) AS passengers, CAST(sum(Survived) AS BIGINT) AS survivors,
  CAST(sum(Survived) AS DOUBLE) / count(*) AS survival_rate
FROM manifest GROUP BY deck
"""
