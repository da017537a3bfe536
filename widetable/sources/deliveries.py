"""Incremental batch loading of delivered meter-record files into the typed viewing table.

All new files are written in one job to a fresh batch folder, and only then recorded in a commit
log together with that folder. Readers see committed batches only, so a load that stops at any point
and starts again, or a file delivered twice, neither loses nor doubles rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from widetable.operators.viewing import typed_tunings
from widetable.sources.tables import TUNINGS_SCHEMA

_LOG_SCHEMA = "path string, batch string"


def delivery_files(spark: SparkSession, path: str) -> list[str]:
    """Fully qualified paths of the data files at or anywhere below ``path``, in order.

    Files and folders whose names start with a dot or an underscore are left out.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    top, found, files = fs.getFileStatus(root).getPath().toString(), [], fs.listFiles(root, True)
    while files.hasNext():
        file = files.next().getPath().toString()
        if not any(part.startswith((".", "_")) for part in file[len(top) :].split("/")):
            found.append(file)
    return sorted(found)


def _commits(spark: SparkSession, table: str) -> list[tuple[str, str]]:
    """The commit log: one (path, batch) row per loaded file."""
    log = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/_commits")
    if not log.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(log):
        return []
    return [tuple(r) for r in spark.read.schema(_LOG_SCHEMA).parquet(f"{table}/_commits").collect()]


def write_batch(spark: SparkSession, files: list[str], table: str) -> str:
    """Write the typed rows of ``files`` to a fresh batch folder, not yet visible to readers."""
    batch = f"batch-{uuid.uuid4().hex}"
    rows = spark.read.schema(TUNINGS_SCHEMA).parquet(*files)
    typed_tunings(rows).write.parquet(f"{table}/{batch}")
    return batch


def load_deliveries(spark: SparkSession, paths: list[str], table: str) -> list[str]:
    """Load every file at or below ``paths`` that is not committed yet; return the files loaded."""
    done = {path for path, _ in _commits(spark, table)}
    new = sorted({f for p in paths for f in delivery_files(spark, p)} - done)
    if new:
        batch = write_batch(spark, new, table)
        log = spark.createDataFrame([(f, batch) for f in new], _LOG_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(f"{table}/_commits")
    return new


def read_loaded(spark: SparkSession, table: str) -> DataFrame:
    """The typed viewing table: rows of committed batches only."""
    batches = sorted({batch for _, batch in _commits(spark, table)})
    schema = typed_tunings(spark.createDataFrame([], TUNINGS_SCHEMA)).schema
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/{b}" for b in batches])
