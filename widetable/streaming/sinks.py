"""Restartable sinks for streaming aggregates.

A streaming aggregate in update mode emits, per micro-batch, the keys whose totals changed. Each
batch is written as plain Parquet to its own folder named by the batch id, replacing any earlier
attempt, so a batch replayed after a failure overwrites itself instead of adding rows. Reading takes,
per key, the row of the latest batch: a grouped ``max_by``, partially aggregated before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stream_source(spark: SparkSession, path: str) -> str:
    """A file-stream source path: folders stay as they are; a single file becomes a glob that
    matches only that file (a file source must list a folder)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p) or fs.getFileStatus(p).isDirectory():
        return path
    head, name = path.rstrip("/").rsplit("/", 1) if "/" in path else ("", path)
    return f"{head}/[{name[0]}]{name[1:]}" if head else f"[{name[0]}]{name[1:]}"


def upsert_batches(out_root: str):
    """A ``foreachBatch`` function writing each batch's changed rows to ``batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_root}/batch_id={batch_id}")

    return write


def run_update_stream(agg: DataFrame, out_root: str, checkpoint: str) -> None:
    """Run an aggregating stream over everything available now, upserting into ``out_root``.

    Progress and aggregation state live in ``checkpoint``; starting again with the same folders
    resumes after the last committed batch.
    """
    q = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_batches(out_root))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_latest(spark: SparkSession, out_root: str, keys: list[str]) -> DataFrame:
    """Current state of the batches under ``out_root``: per key, the values from the latest batch."""
    log = spark.read.parquet(out_root)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
