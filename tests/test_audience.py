"""Audience shares and overlaps on invented rows: odd spans of time, and programmes in several groups."""

import datetime as dt
import itertools
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import diff, duck
from widetable.plans import audience
from widetable.plans.oracles import ORACLE_SQL


@pytest.fixture()
def folder(tmp_dir):
    rng = random.Random(3)
    lines, start = ["program_id\tmade up for the test"], dt.datetime(2021, 3, 14)
    for key in range(300):
        at = start + dt.timedelta(minutes=rng.randrange(600), seconds=rng.choice([0, 0, 7]))
        if key % 50 == 0:
            at = at.replace(year=rng.choice([1969, 1931]))
        length = rng.choice(["30", "0.1", "60", "", "0", "-5", "1e30", "720.25", "n/a"])
        lines.append("\t".join([str(key % 40), str(key), "", "", "", "", at.strftime("%Y-%m-%d"),
                                at.strftime("%H:%M:%S"), length, "", "", ""]))
    lines.append("\t".join(["41", "300", "", "", "", "", "1901-01-01", "12:00:00", "0.7", "", "", ""]))  # alone
    views = [(1, 1, 41, 300, "0.3")] + [(rng.randrange(60), rng.choice([1, 2, None]), rng.choice([None, *range(40)]), rng.randrange(300),
              rng.choice(["5", "12.5", "-3", "x", None])) for _ in range(3000)]
    texts, times = ["viewing_source_type", "viewing_source"], pa.array([start] * len(views), pa.timestamp("us"))
    columns = dict(zip(["household_id", "person_id", "program_id", "telecast_key", "live_mins"], zip(*views)))
    types = {"person_id": pa.int32(), "live_mins": pa.string()}
    table = {c: pa.array(v, types.get(c, pa.int64())) for c, v in columns.items()}
    table |= {c: pa.nulls(len(views), pa.string()) for c in [*texts, "live_sd_mins", "live3_mins", "live7_mins"]}
    order = ["household_id", "person_id", "program_id", "telecast_key", *texts, "live_mins", "live_sd_mins",
             "live3_mins", "live7_mins"]
    pq.write_table(pa.table({c: table[c] for c in order} | {"reported_at": times}), f"{tmp_dir}/tunings.parquet")
    lines = pa.table({"line_no": range(len(lines) * 2), "line": lines * 2})  # every line came twice
    pq.write_table(lines, f"{tmp_dir}/telecast_lines.parquet")
    for name in ("viewers", "household_wide"):
        pq.write_table(pa.table({"household_id": [1]}), f"{tmp_dir}/{name}.parquet")
    return tmp_dir


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_shares_of_odd_spans(spark, folder, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)  # clocks change on the day of the test
    try:
        got = audience.telecast_audience_share(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert diff(got, duck(folder, ORACLE_SQL["telecast_audience_share"])[1]) == []
    alone = [r.share for r in got if r.airings_on == 1 and r.average_audience]
    assert alone and set(alone) == {1.0}


def test_overlap_does_not_depend_on_how_work_is_dealt(spark, folder):
    want = duck(folder, ORACLE_SQL["program_audience_overlap"])[1]
    for viewers, programs in itertools.product([10, 4096], [6, 1000]):
        got = audience.program_audience_overlap(spark, folder, viewers, programs).collect()
        assert diff(got, want) == []


def test_each_overlap_leaves_its_task_once(spark, folder):
    """With more pairs of programmes than viewing records, no counts are shuffled to be added up."""
    found = audience.program_audience_overlap(spark, folder, 1, 1000)
    assert found.count() > 0
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan


def test_heavy_viewers_are_counted_in_steps(monkeypatch):
    rng = np.random.default_rng(5)
    a, b = (np.array(sorted(set(zip(rng.integers(0, 9, 60).tolist(), rng.integers(0, 7, 60).tolist()))), np.int32) for _ in "ab")
    want = np.zeros((7, 7), int)
    for viewer, place in a:
        for other in b[b[:, 0] == viewer, 1]:
            want[place, other] += 1
    for at_once in (1, 5, 1000):
        monkeypatch.setattr(audience, "PAIRS_AT_ONCE", at_once)
        got = np.zeros((7, 7), np.int32)
        audience._add_common(got, *a.T, *b.T)
        assert (got == want).all()
