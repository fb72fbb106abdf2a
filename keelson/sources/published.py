"""Stored outputs that are replaced whole: write anew, then publish.

Every version is written to a folder of its own, and one record appended to the
log beside them makes it the current one.  A job that stops in between leaves the
earlier version in force, and readers of that one are never disturbed.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import SparkSession
from pyspark.sql.utils import AnalysisException


def publish(spark: SparkSession, place: str, record: dict) -> None:
    """Make ``record`` the latest at ``place``."""
    line = json.dumps({"at": time.time_ns(), **record})
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("append").text(f"{place}/published")


def records(spark: SparkSession, place: str) -> list[dict]:
    """All records at ``place``; the log has one short line per version."""
    try:
        return [json.loads(r["value"]) for r in spark.read.text(f"{place}/published").collect()]
    except AnalysisException:
        return []


def latest(spark: SparkSession, place: str) -> dict | None:
    """The latest record at ``place``."""
    return max(records(spark, place), key=lambda r: r["at"], default=None)
