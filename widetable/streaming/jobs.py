"""Streaming jobs over the meter records.

Each job reads the tunings files as a stream with the declared schema, keeps its progress and
state in a checkpoint folder, and writes through a sink that tolerates replays. Run with the
same folders again, a job resumes where it stopped. The returned DataFrame is the sink's current
content once everything available has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widetable.operators.relational import dealt_by, join_dimension
from widetable.operators.viewing import parse_telecasts, telecast_starts, typed_tunings
from widetable.session import new_output_dir
from widetable.sources import TUNINGS_SCHEMA, read_telecast_lines, table_path
from widetable.streaming.sinks import read_latest, run_update_stream, stream_source

# A backlog is worked off in batches of this many files, so that no batch grows with it.
FILES_PER_BATCH = 1000


def read_tunings_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Meter records as a stream of files under ``path`` (a folder or one file), in batches of at
    most ``max_files_per_trigger`` files (``FILES_PER_BATCH`` if None)."""
    r = spark.readStream.schema(TUNINGS_SCHEMA)
    r = r.option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH)
    return r.parquet(stream_source(spark, path))


def ingest_tunings(spark: SparkSession, source: str, table: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Append typed meter records to the Parquet table at ``table`` exactly once per input row.

    The file sink commits each batch's files in its own log, so a replayed batch is not written
    twice and readers see only committed files.
    """
    stream = typed_tunings(read_tunings_stream(spark, source, max_files_per_trigger))
    q = (
        stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
        .option("path", table).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return spark.read.parquet(table)


def stream_tunings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the meter records as a stream into the typed viewing table."""
    out = new_output_dir(spark, "tunings_stream")
    return ingest_tunings(spark, table_path(data_dir, "tunings"), f"{out}/table", f"{out}/checkpoint")


def live_minutes_by_program(records: DataFrame) -> DataFrame:
    """Running record count and live-minute total per programme (a streaming aggregate)."""
    t = typed_tunings(records).where(F.col("program_id").isNotNull())
    return t.groupBy("program_id").agg(
        F.count(F.lit(1)).alias("records"), F.sum("live_mins").alias("live_minutes")
    )


def run_program_totals(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain per-programme totals in ``out``; returns the current totals."""
    agg = live_minutes_by_program(read_tunings_stream(spark, source, max_files_per_trigger))
    run_update_stream(agg, f"{out}/totals", f"{out}/checkpoint")
    return read_latest(spark, f"{out}/totals", ["program_id"])


def stream_live_minutes_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-programme record counts and live minutes, kept up to date as records stream in."""
    out = new_output_dir(spark, "program_totals_stream")
    return run_program_totals(spark, table_path(data_dir, "tunings"), out)


def daily_reported_minutes(records: DataFrame) -> DataFrame:
    """Records and live minutes per calendar day of ``reported_at`` (no watermark: late rows
    still update their day, and days are few, so the state stays small)."""
    t = typed_tunings(records)
    return t.groupBy(F.window("reported_at", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("live_mins").alias("live_minutes")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "records", "live_minutes")


def stream_daily_reported_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals of reported viewing by report day, late arrivals included."""
    out = new_output_dir(spark, "daily_minutes_stream")
    agg = daily_reported_minutes(read_tunings_stream(spark, table_path(data_dir, "tunings")))
    run_update_stream(agg, f"{out}/days", f"{out}/checkpoint")
    d = read_latest(spark, f"{out}/days", ["window_start"])
    return d.select("window_start", "window_end", "records",
                    F.coalesce("live_minutes", F.lit(0.0)).alias("live_minutes"))


def quarter_hour_counts(records: DataFrame) -> DataFrame:
    """Records per (quarter of an hour, household) of a batch of rows."""
    quarter = F.window("reported_at", "15 minutes")
    return records.groupBy(quarter.alias("w"), "household_id").agg(F.count(F.lit(1)).alias("records")).select(
        F.col("w.start").alias("quarter"), "household_id", "records"
    )


def run_partial_counts(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> None:
    """Write each micro-batch's (quarter of an hour, household) record counts to its own batch folder.

    The stream itself keeps no aggregation state: windows accept rows however late, so a
    stateful aggregate would grow with every window ever seen. Partial counts per batch are
    summed when read; a replayed batch overwrites its own folder.
    """
    stream = read_tunings_stream(spark, source, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        quarter_hour_counts(dealt_by(batch, "household_id")).write.mode("overwrite").parquet(f"{out}/partials/batch_id={batch_id}")

    q = (
        stream.writeStream.option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(write).trigger(availableNow=True).start()
    )
    q.awaitTermination()


def read_window_counts(spark: SparkSession, out: str) -> DataFrame:
    """Records and distinct households per one-hour window sliding by 15 minutes. Each quarter of an
    hour lies in four windows; its partial counts are summed before they are added to them. Both sums are
    made where a household's counts are."""
    partials = dealt_by(spark.read.parquet(f"{out}/partials"), "household_id", copies=4)
    quarters = partials.groupBy("quarter", "household_id").agg(
        F.sum("records").alias("records")
    )
    starts = F.array(*[F.col("quarter") - F.expr(f"INTERVAL {m} MINUTES") for m in (0, 15, 30, 45)])
    per_household = quarters.select(F.explode(starts).alias("window_start"), "household_id", "records").groupBy(
        "window_start", "household_id").agg(F.sum("records").alias("records"))
    counts = per_household.groupBy("window_start").agg(
        F.sum("records").alias("records"), F.count(F.lit(1)).alias("households")
    )
    end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    return counts.select("window_start", end.alias("window_end"), "records", "households")


def stream_sliding_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter records and distinct households per one-hour window sliding every 15 minutes."""
    out = new_output_dir(spark, "sliding_counts_stream")
    run_partial_counts(spark, table_path(data_dir, "tunings"), out)
    return read_window_counts(spark, out)


def late_reports_by_day(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Per broadcast day: joined records, those reported over 24 hours after the start, and
    those reported before it. The telecast side is a static dimension, stored once and joined to
    each batch."""
    j = join_dimension(records, starts, ["program_id", "telecast_key"])
    late = F.col("reported_at") > F.col("start") + F.expr("INTERVAL 24 HOURS")
    early = F.col("reported_at") < F.col("start")
    return j.groupBy(F.to_date("start").alias("broadcast_day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(late, 1)).alias("late_records"),
        F.count(F.when(early, 1)).alias("early_records"),
    )


def stream_late_reports_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broadcast day, streamed records arriving more than a day after their telecast."""
    out = new_output_dir(spark, "late_reports_stream")
    starts = telecast_starts(parse_telecasts(read_telecast_lines(spark, data_dir)))
    agg = late_reports_by_day(read_tunings_stream(spark, table_path(data_dir, "tunings")), starts)
    run_update_stream(agg, f"{out}/days", f"{out}/checkpoint")
    return read_latest(spark, f"{out}/days", ["broadcast_day"])
