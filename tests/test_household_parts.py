"""Household tables delivered in parts."""

from collections import Counter

import pytest

from widetable.sources import tables


def _deliver(spark, folder, parts):
    """Write ``(columns, rows)`` parts as single files in name order into one folder."""
    import glob
    import os
    import shutil

    os.makedirs(f"{folder}/parts")
    for i, (names, rows) in enumerate(parts):
        spark.createDataFrame(rows, names).coalesce(1).write.parquet(f"{folder}/{i}")
        (made,) = glob.glob(f"{folder}/{i}/*.parquet")
        shutil.copy(made, f"{folder}/parts/p{i:03}.parquet")
    return f"{folder}/parts"


def test_parts_with_other_names_append_by_position(spark, tmp_dir):
    parts = [(["id", "a"], [(1, "x")]), (["id", "a"], [(2, "y")]), (["key", "b"], [(3, "z")]), (["id", "a"], [(4, "w")])]
    got = tables.read_household_wide(spark, _deliver(spark, tmp_dir, parts), with_file_name=True)
    assert got.columns == ["id", "a", "file_name"]
    want = [(r[0][0], r[0][1], f"p{i:03}.parquet") for i, (_, r) in enumerate(parts)]
    assert Counter(map(tuple, got.collect())) == Counter(want)


def test_same_names_in_another_order_append_by_position(spark, tmp_dir):
    parts = [(["id", "a", "b"], [(1, "x", "y")]), (["id", "b", "a"], [(2, "p", "q")])]
    got = tables.read_household_wide(spark, _deliver(spark, tmp_dir, parts))
    assert got.columns == ["id", "a", "b"]
    assert sorted(map(tuple, got.collect())) == [(1, "x", "y"), (2, "p", "q")]


@pytest.mark.parametrize(("names", "row"), [(["id", "a", "b", "c"], (2, "x", "y", "z")), (["id", "a"], (2, "x"))])
def test_part_of_another_width_is_an_error(spark, tmp_dir, names, row):
    path = _deliver(spark, tmp_dir, [(["id", "a", "b"], [(1, "x", "y")]), (names, [row])])
    with pytest.raises(ValueError, match=f"{len(row)} columns, expected 3"):
        tables.read_household_wide(spark, path)


def test_more_parts_need_no_more_jobs(spark, tmp_dir):
    jobs = []
    for n in (3, 40):
        path = _deliver(spark, f"{tmp_dir}/{n}", [(["id", "a"], [(i, "x")]) for i in range(n)])
        group = f"parts-{tmp_dir}-{n}"
        spark.sparkContext.setJobGroup(group, group)
        table = tables.read_household_wide(spark, path, parallel=False)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
        spark.sparkContext.setJobGroup("rest", "rest")
        assert table.count() == n
    assert jobs[0] == jobs[1] > 0
