"""Streams and incremental loads survive restarts without losing or doubling rows."""

import os

from pyspark.sql import functions as F

from widetable.operators.viewing import typed_tunings
from widetable.sources import read_tunings
from widetable.sources.deliveries import load_deliveries, read_loaded, write_batch
from widetable.streaming import jobs


def _parts(spark, small_dir, folder, n=3):
    """Split the small tunings table into ``n`` delivery files (repeats stay together or apart
    as the hash falls)."""
    t = read_tunings(spark, small_dir).withColumn("_b", F.abs(F.xxhash64(*read_tunings(spark, small_dir).columns)) % n)
    paths = []
    for i in range(n):
        out = os.path.join(folder, f"out-{i}")
        t.where(F.col("_b") == i).drop("_b").coalesce(1).write.parquet(out)
        inner = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        p = os.path.join(folder, f"part-{i}.parquet")
        os.rename(os.path.join(out, inner), p)
        paths.append(p)
    return paths


def _multiset(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


def test_stream_ingest_resumes_after_stop(spark, small_dir, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    os.makedirs(src)
    staged = _parts(spark, small_dir, os.path.join(tmp_dir, "staged"))
    out, ck = os.path.join(tmp_dir, "table"), os.path.join(tmp_dir, "ck")
    # Deliver the first file, run, then deliver the rest and run again on the same checkpoint.
    os.rename(staged[0], os.path.join(src, "a.parquet"))
    first = jobs.ingest_tunings(spark, src, out, ck, max_files_per_trigger=1).count()
    for i, p in enumerate(staged[1:]):
        os.rename(p, os.path.join(src, f"b{i}.parquet"))
    final = jobs.ingest_tunings(spark, src, out, ck, max_files_per_trigger=1)
    again = jobs.ingest_tunings(spark, src, out, ck, max_files_per_trigger=1)
    expected = typed_tunings(read_tunings(spark, small_dir))
    assert 0 < first < expected.count()
    assert _multiset(final) == _multiset(expected)
    assert _multiset(again) == _multiset(expected)


def test_program_totals_stream_resumes(spark, small_dir, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    os.makedirs(src)
    staged = _parts(spark, small_dir, os.path.join(tmp_dir, "staged"))
    out = os.path.join(tmp_dir, "totals")
    os.rename(staged[0], os.path.join(src, "a.parquet"))
    jobs.run_program_totals(spark, src, out, max_files_per_trigger=1)
    for i, p in enumerate(staged[1:]):
        os.rename(p, os.path.join(src, f"b{i}.parquet"))
    got = jobs.run_program_totals(spark, src, out, max_files_per_trigger=1)
    t = typed_tunings(read_tunings(spark, small_dir)).where("program_id IS NOT NULL")
    want = t.groupBy("program_id").agg(F.count(F.lit(1)).alias("records"), F.sum("live_mins").alias("live_minutes"))
    g = {r.program_id: (r.records, r.live_minutes) for r in got.collect()}
    w = {r.program_id: (r.records, r.live_minutes) for r in want.collect()}
    assert g.keys() == w.keys()
    for k in w:
        assert g[k][0] == w[k][0]
        assert (g[k][1] is None and w[k][1] is None) or abs(g[k][1] - w[k][1]) < 1e-6


def test_incremental_load_is_idempotent_and_resumable(spark, small_dir, tmp_dir):
    paths = _parts(spark, small_dir, os.path.join(tmp_dir, "deliveries", "day=1"))
    table = os.path.join(tmp_dir, "typed")
    load_deliveries(spark, paths[:1], table)
    write_batch(spark, paths[1:2], table)  # stopped before its commit: readers must not see it
    assert read_loaded(spark, table).count() == spark.read.parquet(paths[0]).count()
    # The rest comes with the whole folder, and again under another spelling of its path.
    folder = os.path.join(tmp_dir, "deliveries")
    assert len(load_deliveries(spark, [folder], table)) == len(paths) - 1
    assert load_deliveries(spark, [f"file:{folder}/", paths[0]], table) == []
    expected = typed_tunings(read_tunings(spark, small_dir))
    assert _multiset(read_loaded(spark, table)) == _multiset(expected)


def test_sliding_counts_resume_and_match_batch(spark, small_dir, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    os.makedirs(src)
    staged = _parts(spark, small_dir, os.path.join(tmp_dir, "staged"))
    out = os.path.join(tmp_dir, "windows")
    os.rename(staged[0], os.path.join(src, "a.parquet"))
    jobs.run_partial_counts(spark, src, out, max_files_per_trigger=1)
    for i, p in enumerate(staged[1:]):
        os.rename(p, os.path.join(src, f"b{i}.parquet"))
    jobs.run_partial_counts(spark, src, out, max_files_per_trigger=1)
    jobs.run_partial_counts(spark, src, out, max_files_per_trigger=1)
    got = {(r.window_start, r.records, r.households) for r in jobs.read_window_counts(spark, out).collect()}
    t = read_tunings(spark, small_dir)
    w = F.window("reported_at", "1 hour", "15 minutes")
    want = t.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("records"),
                                       F.countDistinct("household_id").alias("households"))
    assert got == {(r.w.start, r.records, r.households) for r in want.collect()}


def test_late_reports_do_not_depend_on_the_join(spark, small_dir):
    from widetable.operators.relational import join_dimension
    from widetable.operators.viewing import parse_telecasts, telecast_starts
    from widetable.sources import read_telecast_lines

    starts = telecast_starts(parse_telecasts(read_telecast_lines(spark, small_dir)))
    records, keys = read_tunings(spark, small_dir), ["program_id", "telecast_key"]
    want = _multiset(records.join(starts, keys))
    assert want and _multiset(join_dimension(records, starts, keys)) == want
    assert _multiset(join_dimension(records, starts, keys, max_broadcast_bytes=0)) == want


def test_totals_are_those_of_the_latest_batch(spark, tmp_dir):
    from widetable.streaming.sinks import read_latest, upsert_batches

    write = upsert_batches(tmp_dir + "/log")
    for batch, rows in enumerate([[(1, 5), (2, 1)], [(1, 7)], [(3, None)], [(1, 9), (2, None)]]):
        write(spark.createDataFrame(rows, "k int, total int"), batch)
    write(spark.createDataFrame([(1, 8)], "k int, total int"), 1)  # replayed
    assert dict(map(tuple, read_latest(spark, tmp_dir + "/log", ["k"]).collect())) == {1: 9, 2: None, 3: None}


def test_telecast_starts_parse_both_date_spellings(spark):
    import datetime as dt

    # Made-up telecast rows covering each date spelling and malformed values.
    rows = [
        (1, 10, "2026-09-07", "20:30:00"),
        (2, 20, "09/08/2026", "06:00:00"),
        (3, 30, "2026-13-40", "20:30:00"),
        (4, 40, "2026-09-07", "8pm"),
        (5, 50, "", "20:30:00"),
        (6, 60, "2026-09-07", "25:00:00"),
    ]
    df = spark.createDataFrame(rows, "program_id long, telecast_key long, broadcast_date string, start_time string")
    got = {r.program_id: r.start for r in jobs.telecast_starts(df).collect()}
    assert got == {1: dt.datetime(2026, 9, 7, 20, 30), 2: dt.datetime(2026, 9, 8, 6, 0)}


def test_window_counts_are_summed_by_tasks_in_proportion(spark, tmp_dir):
    # Made-up counts: 50 households with one record in each of two neighbouring quarters.
    rows = spark.range(100).selectExpr(
        "CAST('2024-01-01 10:00:00' AS TIMESTAMP_NTZ) + make_dt_interval(0, 0, 15 * (id % 2)) AS quarter",
        "id div 2 AS household_id", "1L AS records")
    rows.write.parquet(f"{tmp_dir}/partials/batch_id=0")
    counts = jobs.read_window_counts(spark, tmp_dir)
    assert "REPARTITION_BY_NUM" in counts._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.records, r.households) for r in counts.collect()) == [(50, 50), (50, 50), *[(100, 50)] * 3]
