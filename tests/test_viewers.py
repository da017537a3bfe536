"""The current person table: day-by-day upserts equal one merge; re-running a day is a no-op."""

from pyspark.sql import functions as F

from widetable.operators.viewing import latest_persons
from widetable.sources import read_viewers


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_daily_upserts_equal_one_merge(spark, odd_dir):
    v = read_viewers(spark, odd_dir)
    days = sorted(r[0] for r in v.select("as_of_date").distinct().collect())
    chunks = [days[: len(days) // 3], days[len(days) // 3: 2 * len(days) // 3], days[2 * len(days) // 3:]]
    current = None
    for chunk in chunks:
        current = latest_persons(v.where(F.col("as_of_date").isin(chunk)), current)
        current = spark.createDataFrame(current.collect(), current.schema)
    once = latest_persons(v)
    assert _rows(current) == _rows(once)
    rerun = latest_persons(v.where(F.col("as_of_date").isin(chunks[-1])), current)
    assert _rows(rerun) == _rows(once)


def test_conflicting_latest_rows_are_kept_and_flagged(spark):
    # Made-up deliveries for two persons: one conflict on the latest day, one exact repeat.
    from widetable.sources.tables import VIEWERS_SCHEMA
    import datetime as dt

    def row(h, p, day, w):
        vals = {f.name: None for f in VIEWERS_SCHEMA.fields}
        vals.update(household_id=h, person_id=p, as_of_date=day, daily_person_weight=w)
        return tuple(vals[f.name] for f in VIEWERS_SCHEMA.fields)

    d1, d2 = dt.date(2026, 9, 1), dt.date(2026, 9, 2)
    rows = [row(1, 1, d1, 1.0), row(1, 1, d2, 2.0), row(1, 1, d2, 3.0),
            row(2, 1, d2, 5.0), row(2, 1, d2, 5.0)]
    out = latest_persons(spark.createDataFrame(rows, VIEWERS_SCHEMA)).collect()
    by = sorted((r.household_id, r.daily_person_weight, r.conflict) for r in out)
    assert by == [(1, 2.0, True), (1, 3.0, True), (2, 5.0, False)]


def test_person_table_takes_up_every_delivery_once(spark, odd_dir, tmp_dir):
    import os

    from widetable.sources.person_table import read_current, upsert_days

    v = read_viewers(spark, odd_dir)
    table = os.path.join(tmp_dir, "persons")
    # Two files that both hold rows of every day, the first delivered twice.
    first, second = (v.where(F.pmod("household_id", F.lit(2)) == i) for i in (0, 1))
    upsert_days(spark, first, table)
    upsert_days(spark, first, table)
    assert _rows(read_current(spark, table)) == _rows(latest_persons(first))
    # A run that stopped before it logged its version leaves a folder that nobody reads.
    latest_persons(v).limit(1).write.parquet(os.path.join(table, "version-stopped"))
    assert _rows(upsert_days(spark, second, table)) == _rows(latest_persons(v))
