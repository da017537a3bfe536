"""Episode retention and segment daypart mix against plain Python over the same rows."""

from collections import defaultdict

from pyspark.sql import functions as F

from widetable.operators import relational
from widetable.operators.viewing import parse_telecasts, telecast_starts
from widetable.plans import household, viewing
from widetable.sources import TUNINGS_SCHEMA, read_telecast_lines, read_tunings


def test_retention_counts_viewers_of_the_previous_airing(spark, small_dir):
    starts = defaultdict(set)
    for r in telecast_starts(parse_telecasts(read_telecast_lines(spark, small_dir))).collect():
        if r.program_id is not None:
            starts[r.program_id, r.telecast_key].add(r.start)
    viewers = {(p, s): set() for (p, _), all_ in starts.items() for s in all_}
    for r in read_tunings(spark, small_dir).collect():
        for s in starts.get((r.program_id, r.telecast_key), ()):
            if r.person_id is not None:
                viewers[r.program_id, s].add((r.household_id, r.person_id))
    want, last = {}, {}
    for program, start in sorted(viewers):
        now, before = viewers[program, start], last.get(program)
        old = viewers.get((program, before), set())
        back = None if before is None else len(now & old)
        want[program, start] = (len(now), before, back, back / len(old) if old else None)
        last[program] = start
    got = viewing.program_episode_retention(spark, small_dir).collect()
    assert len(got) == len(want)
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == want


def test_daypart_mix_adds_up(spark, small_dir):
    segments = {r.household_id: r.cluster for r in household.household_segmentation(spark, small_dir).collect()}
    want = defaultdict(float)
    for r in viewing.star(spark, small_dir).select("household_id", "daypart", "live_mins").collect():
        if r.household_id in segments:
            want[segments[r.household_id], r.daypart] += r.live_mins or 0.0
    got = household.segment_daypart_mix(spark, small_dir).collect()
    assert {(r.cluster, r.daypart): r.live_minutes for r in got} == dict(want)
    shares = defaultdict(float)
    for r in got:
        shares[r.cluster] += r.share or 0.0
    assert all(s == 0 or abs(s - 1) < 1e-9 for s in shares.values())


def test_reach_plan_takes_the_best_programme_each_time(spark, small_dir):
    viewers = defaultdict(set)
    for r in read_tunings(spark, small_dir).collect():
        if r.program_id is not None and r.person_id is not None:
            viewers[r.program_id].add((r.household_id, r.person_id))
    everybody, reached, want = set().union(*viewers.values()), set(), []
    while len(want) < 20 and reached != everybody:
        best = min(viewers, key=lambda p: (-len(viewers[p] - reached), p))
        added = len(viewers[best] - reached)
        reached |= viewers[best]
        share = len(reached) / len(everybody)
        want.append((len(want) + 1, best, len(viewers[best]), added, len(reached), share))
    assert sorted(map(tuple, viewing.program_reach_plan(spark, small_dir).collect())) == want


def test_record_groups_are_dealt_out_in_proportion(spark, tmp_dir, monkeypatch):
    # Made-up records: 600 persons of 300 households view one programme, and 10 of the records came twice.
    monkeypatch.setattr(relational, "TASK_ROWS", 10)
    people = spark.range(600).selectExpr("id div 2 AS household_id", "CAST(id % 2 AS INT) AS person_id")
    rows = people.union(people.where("household_id < 5")).withColumns(
        {f.name: F.lit("1" if f.name.endswith("_mins") else None).cast(f.dataType) for f in TUNINGS_SCHEMA.fields[2:]}
    ).withColumn("program_id", F.lit(7).cast("long"))
    rows.write.parquet(f"{tmp_dir}/tunings.parquet")
    repeats = viewing.tunings_repeat_audit(spark, tmp_dir)
    assert repeats.rdd.getNumPartitions() == 61
    assert [r.copies for r in repeats.collect()] == [2] * 10
    reach = viewing.program_reach(spark, tmp_dir)
    assert "REPARTITION_BY_NUM" in reach._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in reach.collect()] == [(7, 610, 300, 600, 610.0)]
