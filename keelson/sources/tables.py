"""Reading input tables and locating the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, by name."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their stored outputs (models, splits, quarantines) below it,
    so any executor can read them back and lineage can be cut there.  When
    no checkpoint folder is configured, a folder of this application in the
    session's table warehouse (also shared storage on a cluster) is used instead.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        d = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{spark.sparkContext.applicationId}"
    return d.rstrip("/")


def work_path(spark: SparkSession, kind: str, *inputs: str) -> str:
    """A stable folder for one job's output over the given inputs."""
    tag = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:16]
    return f"{work_root(spark)}/keelson/{kind}/{tag}"


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write the table to a new folder below the session's shared folder and read it back.

    The rows are computed once, later steps don't carry their lineage, and a lost
    executor can't take them along.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/keelson/{kind}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def path_readable(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when a complete dataset of the format can be read at the path."""
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False
