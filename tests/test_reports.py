"""Approximate reports within their error bounds, load checks and the CSV export."""

import os

import pytest
from pyspark.sql import functions as F

from widetable.operators.viewing import typed_tunings
from widetable.plans import household, viewing
from widetable.sources import read_household_wide, read_tunings


def test_approx_column_distinct_within_ten_percent(spark, odd_dir):
    from widetable.operators.profile import melt_text

    hw = household.households(spark, odd_dir)
    got = {r.column_name: r.approx_distinct for r in household.approx_column_distinct(spark, odd_dir).collect()}
    long = melt_text(hw, None, hw.columns[1:]).where("text IS NOT NULL").distinct()
    exact = {r.column_name: r.n for r in long.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(got) == set(hw.columns[1:])
    for c in got:
        n = exact.get(c, 0)
        assert abs(got[c] - n) <= 0.1 * n


def test_approx_program_reach_bounds(spark, odd_dir):
    got = {r.program_id: r.approx_households for r in viewing.approx_program_reach(spark, odd_dir).collect()}
    t = read_tunings(spark, odd_dir).where("program_id IS NOT NULL")
    exact = {r.program_id: r.n for r in t.groupBy("program_id").agg(F.countDistinct("household_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n <= 100 else 0.1 * n)


def test_quantiles_are_values_with_rank_bounds(spark, odd_dir):
    q = viewing.approx_live_minutes_quantiles(spark, odd_dir).collect()
    s = viewing.star(spark, odd_dir).where("live_mins IS NOT NULL").select("daypart", "live_mins").collect()
    groups = {}
    for r in s:
        groups.setdefault(r.daypart, []).append(r.live_mins)
    for r in q:
        vals = sorted(groups[r.daypart])
        assert r.n == len(vals)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            below = sum(1 for x in vals if x < v) / len(vals)
            at_or_below = sum(1 for x in vals if x <= v) / len(vals)
            assert below <= p + 0.01 and at_or_below >= p - 0.01


def test_source_shapes(spark, small_dir):
    shapes = {r.table_name: r for r in viewing.source_table_shapes(spark, small_dir).collect()}
    assert shapes["tunings"].rows == read_tunings(spark, small_dir).count()
    assert shapes["tunings"].columns == 11
    assert shapes["tunings"].schema.startswith("household_id:bigint,person_id:int,")
    assert "reported_at:timestamp_ntz" in shapes["tunings"].schema
    assert shapes["viewers"].columns == 31 and "as_of_date:date" in shapes["viewers"].schema


def test_household_parts_by_position_and_running_counts(spark, small_dir, tmp_dir):
    hw = read_household_wide(spark, os.path.join(small_dir, "household_wide.parquet"))
    folder = os.path.join(tmp_dir, "household_wide.parquet")
    n = hw.count()
    hw.limit(10).coalesce(1).write.parquet(os.path.join(folder, "p0"))
    # A later part whose columns carry other names: appended by position.
    renamed = hw.toDF(*[c.upper() for c in hw.columns])
    renamed.coalesce(1).write.parquet(os.path.join(folder, "p1"))
    files = sorted(
        os.path.join(r, f) for r, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet")
    )
    flat = os.path.join(tmp_dir, "flat", "household_wide.parquet")
    os.makedirs(flat)
    for i, f in enumerate(files):
        os.link(f, os.path.join(flat, f"part-{i}.parquet"))
    both = read_household_wide(spark, flat)
    assert both.columns == hw.columns and both.count() == n + 10
    counts = household.household_part_row_counts(spark, os.path.dirname(flat)).orderBy("file_order").collect()
    assert [r.rows for r in counts] == [10, n]
    assert [r.running_rows for r in counts] == [10, n + 10]


def test_preview_rows_are_real_rows(spark, small_dir):
    prev = household.household_preview(spark, small_dir, n=5).collect()
    hw = household.households(spark, small_dir).select("household_id", "loc", "revenue").collect()
    assert len(prev) == 5 and all(r in hw for r in prev)


def test_clean_export_round_trip_and_refuses_existing_target(spark, small_dir, tmp_dir):
    target = os.path.join(tmp_dir, "export")
    back = household.household_clean_export(spark, small_dir, path=target)
    expected = household.household_clean_export(spark, small_dir)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, expected.collect()))
    with pytest.raises(Exception):
        household.household_clean_export(spark, small_dir, path=target)


def test_typed_minutes_keep_every_row(spark, odd_dir):
    t = read_tunings(spark, odd_dir)
    assert typed_tunings(t).count() == t.count()
