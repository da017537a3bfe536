"""The current person table, kept up to date by upserting daily person deliveries.

Each run merges the deliveries into the latest version of the table and writes the result to a
fresh folder; a log then names that folder as the new version. Readers take the folder named by the
log, so a run that stops half way is invisible and blocks nothing. Merging a delivery again changes
no rows, and a second file for a day already merged adds what it holds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widetable.operators.viewing import latest_persons


def _latest(spark: SparkSession, table: str) -> tuple[int, str] | None:
    """Version number and folder of the current table, from its log of one row per version."""
    log = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/_versions")
    fs = log.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(log):
        return None
    rows = spark.read.schema("version long, folder string").parquet(f"{table}/_versions")
    last = rows.agg(F.max(F.struct("version", "folder")).alias("last")).select("last.*").first()
    return None if last.version is None else (last.version, last.folder)


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The current person table, or None before the first upsert."""
    last = _latest(spark, table)
    return None if last is None else spark.read.parquet(f"{table}/{last[1]}")


def upsert_days(spark: SparkSession, deliveries: DataFrame, table: str) -> DataFrame:
    """Merge delivered person rows, of new and of known days, into the person table; return it."""
    last = _latest(spark, table)
    current = None if last is None else spark.read.parquet(f"{table}/{last[1]}")
    folder = f"version-{uuid.uuid4().hex}"
    latest_persons(deliveries, current).write.parquet(f"{table}/{folder}")
    version = 0 if last is None else last[0] + 1
    log = spark.createDataFrame([(version, folder)], "version long, folder string")
    log.write.mode("append").parquet(f"{table}/_versions")
    return spark.read.parquet(f"{table}/{folder}")
