"""What connects passengers and columns: parties, dependencies, and a ticket's survival rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.dependencies import column_dependencies
from keelson.operators.encoding import group_rate_encoding
from keelson.operators.linking import linked_groups
from keelson.presets import SEED
from keelson.sources.tables import read_table


def travelling_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The party of every passenger: linked by a ticket, or by surname and cabin, directly or through others."""
    m = read_table(spark, data_dir, "manifest")
    surname = F.when(F.contains("Name", F.lit(",")), F.regexp_replace(F.substring_index("Name", ",", 1), r"(?U)^\s+|\s+$", ""))
    cabins = F.filter(F.split("Cabin", r"(?U)\s+"), lambda c: c != "")
    by_cabin = F.when(surname != "", F.transform(cabins, lambda c: F.concat_ws(",", surname, c)))
    return linked_groups(m, "PassengerId", [F.array("Ticket"), by_cabin], "party_id", "party_size")


def manifest_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the raw training table that determine another one, alone or in pairs."""
    return column_dependencies(read_table(spark, data_dir, "manifest"))


def ticket_survival_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate of the other holders of each passenger's ticket, for training and holdout rows."""
    train, test = (read_table(spark, data_dir, name) for name in ("manifest", "holdout"))
    coded = group_rate_encoding(train, test, "Ticket", "Survived", "PassengerId", SEED)
    return coded.withColumnsRenamed({"n": "ticket_rows", "rate": "ticket_rate"})
