"""Dimensions are broadcast only when their measured size is under the bound."""

from widetable.operators import relational
from widetable.operators.relational import join_fanout, measured_size, prepare_dimension


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_measured_size_counts_rows_and_text(spark):
    # Made-up dimension rows with text of known length.
    dim = spark.createDataFrame([(1, "abc"), (2, None), (3, "defgh")], "k int, name string")
    rows, size = measured_size(dim)
    assert rows == 3
    assert size == 3 * 8 * 3 + 3 + 5


def test_broadcast_only_under_the_bound(spark):
    fact = spark.range(1000).selectExpr("id % 10 AS k", "id")
    dim = spark.range(10).selectExpr("id AS k", "id * 2 AS v")
    prev = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = fact.join(prepare_dimension(dim, max_broadcast_bytes=1 << 20), "k")
        large = fact.join(prepare_dimension(dim, max_broadcast_bytes=0), "k")
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large)
        assert small.count() == large.count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", prev)


def test_fanout_counts_partners_without_multiplying_rows(spark):
    fact = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    dim = spark.createDataFrame([(1,), (1,), (3,)], "k int")
    got = [(r.k, r.n) for r in join_fanout(fact, dim, ["k"], "n").collect()]
    assert len(got) == 3
    assert set(got) == {(1, 2), (2, 0), (None, 0)}


def test_larger_tables_are_grouped_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(relational, "TASK_ROWS", 50)
    dealt = relational.dealt_by(spark.range(2000).selectExpr("id % 700 AS k", "id"), "k", copies=2)
    assert dealt.rdd.getNumPartitions() == 80
    counts = dealt.groupBy("k").count()
    assert _plan(counts).count("Exchange") == 1
    assert counts.agg({"count": "sum"}).first()[0] == 2000
