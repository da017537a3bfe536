"""Grouped summaries of a measure over one or many dimensions.

Profiling 40 dimensions as 40 grouped queries reads the star 40 times. Here every row is
expanded once into one ``(dimension, value)`` entry per dimension and aggregated in a single
grouped query; partial aggregation collapses a hot value inside each task before the shuffle, so
the shuffle carries at most one row per task and distinct value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from widetable.session import stored


def _is_text(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.StringType)


def melt_dimensions(df: DataFrame, dims: list[str], measure: str, *keep: str) -> DataFrame:
    """``(dimension, value_text, value_num, <measure>)`` and the columns ``keep``: one row per input
    row and dimension."""
    entries = []
    for d in dims:
        text = F.col(d) if _is_text(df, d) else F.lit(None).cast("string")
        num = F.lit(None).cast("double") if _is_text(df, d) else F.col(d).cast("double")
        entries.append(
            F.struct(F.lit(d).alias("dimension"), text.alias("value_text"), num.alias("value_num"))
        )
    return df.select(*keep, F.inline(F.array(*entries)), F.col(measure).alias(measure))


def _stats(measure: str, full: bool) -> list[Column]:
    m = F.col(measure)
    out = [F.avg(m).alias(f"mean_{measure}")]
    if full:
        out.append(F.stddev_samp(m).alias(f"stddev_{measure}"))
        out.append(
            F.count(F.when(F.col("value_text").isNotNull() | F.col("value_num").isNotNull(), 1))
            .alias("key_count")
        )
    out.append(F.count(F.lit(1)).alias("row_count"))
    if full:
        out += [F.min(m).alias(f"min_{measure}"), F.max(m).alias(f"max_{measure}")]
    return out


def dimension_summary(df: DataFrame, dims: list[str], measure: str, full: bool = False) -> DataFrame:
    """Per dimension and value (null is a value): mean and row count, plus spread and range if
    ``full``. The result is bounded by the number of distinct values, not by the rows."""
    long = melt_dimensions(df, dims, measure)
    return long.groupBy("dimension", "value_text", "value_num").agg(*_stats(measure, full))


def _mean_order(measure: str) -> list[Column]:
    return [
        F.col(f"mean_{measure}").desc_nulls_last(),
        F.col("value_text").asc_nulls_first(),
        F.col("value_num").asc_nulls_first(),
    ]


def rank_by_mean(summary: DataFrame, measure: str, top: int | None = None) -> DataFrame:
    """``rank`` 1.. within each dimension by mean descending (nulls last), ties by value
    ascending with the null value first.

    With ``top``, only ranks up to ``top`` are kept, through a window whose rank filter Spark
    applies inside each task before the shuffle; without it every value is ranked by a
    distributed sort, so no task holds a whole dimension.
    """
    if top is not None:
        w = Window.partitionBy("dimension").orderBy(*_mean_order(measure))
        return summary.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ordered_rank(summary, [F.col("dimension").asc(), *_mean_order(measure)], "rank", "dimension")


def rank_by_value(summary: DataFrame) -> DataFrame:
    """``key_rank`` 1.. within each dimension by value ascending, null value first."""
    order = [F.col("dimension").asc(), F.col("value_text").asc_nulls_first(), F.col("value_num").asc_nulls_first()]
    return ordered_rank(summary, order, "key_rank", "dimension")


def group_stats(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Mean, sample stddev, key count, row count, min and max of ``measure`` per ``key``.

    ``key_count`` counts rows whose key is not null, so the null group reports 0; ``row_count``
    counts every row. ``key_rank`` orders the groups by key ascending, null first.
    """
    m = F.col(measure)
    g = df.groupBy(key).agg(
        F.avg(m).alias(f"mean_{measure}"),
        F.stddev_samp(m).alias(f"stddev_{measure}"),
        F.count(key).alias("key_count"),
        F.count(F.lit(1)).alias("row_count"),
        F.min(m).alias(f"min_{measure}"),
        F.max(m).alias(f"max_{measure}"),
    )
    return ordered_rank(g, [F.col(key).asc_nulls_first()], "key_rank")


def ordered_rank(df: DataFrame, order: list[Column], name: str, group: str | None = None) -> DataFrame:
    """Add ``name``: each row's 1-based position in ``order`` (rows with equal order keys get
    consecutive positions), computed without moving all rows into one task. With ``group``,
    positions restart at 1 for each value of ``group``, which must lead ``order``.

    The rows are range-partitioned by the sort; each task's row count (one row per partition)
    gives the partitions' offsets, and a row's position is its partition's offset plus its
    place inside the sorted partition. A group's first position (one row per group) turns
    global positions into positions within the group.
    """
    spark = df.sparkSession
    sorted_df = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid")
    )
    sorted_df = stored(sorted_df, "sorted")  # a row keeps the task and place that it got here
    counts = sorted(
        (r._part, r.n) for r in sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, total = [], 0
    for part, n in counts:
        offsets.append((part, total))
        total += n
    off = spark.createDataFrame(offsets, "_part int, _offset long")
    # Inside a partition, monotonically_increasing_id counts up from (partition index << 33).
    pos = F.col("_offset") + (F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)) + 1
    out = sorted_df.join(F.broadcast(off), "_part").withColumn("_pos", pos)
    if group is not None:
        first = out.groupBy(group).agg(F.min("_pos").alias("_first"))
        # One row per group value (the dimensions): bounded and broadcast.
        out = out.join(F.broadcast(first), group).withColumn("_pos", F.col("_pos") - F.col("_first") + 1)
        out = out.drop("_first")
    return out.withColumn(name, F.col("_pos").cast("int")).drop("_part", "_mid", "_offset", "_pos")


def trend_line(points: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line through ``(x, y)`` points with both non-null, each point weighing the
    same: one row ``(slope, intercept, n_groups)``; slope and intercept are null with fewer than
    two distinct x."""
    p = points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    return p.agg(
        F.regr_slope(ys, xs).alias("slope"),
        F.regr_intercept(ys, xs).alias("intercept"),
        F.count(F.lit(1)).alias("n_groups"),
    )
