"""Joins of a fact to its dimensions, with a measured broadcast decision and a join audit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from widetable.session import stored

# A dimension is broadcast only when its measured in-memory size is below this many bytes.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Rows that one task groups at once.
TASK_ROWS = 1_000_000


def _row_bytes(df: DataFrame) -> Column:
    """Size of one row as Spark's row format holds it: 8 bytes a field plus variable-length data."""
    var = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            var.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
        elif isinstance(f.dataType, T.ArrayType):  # of fixed-size elements
            var.append(8 * F.coalesce(F.array_size(F.col(f.name)), F.lit(0)))
    fixed = F.lit(8 * (len(df.columns) + 1))
    return reduce(lambda a, b: a + b, var, fixed)


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Row count and in-memory bytes of ``df``, measured with one aggregate pass."""
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(df)).alias("b")).first()
    return int(r.n), int(r.b or 0)


def prepare_dimension(dim: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Store a dimension, measure it, and mark it for broadcast only if it is proven small.

    A dimension above the bound is returned unmarked, so the join shuffles both sides on the key
    and adaptive execution can split a hot key's partition.
    """
    dim = stored(dim, "dimension")
    _, size = measured_size(dim)
    return F.broadcast(dim) if size <= max_broadcast_bytes else dim


def dealt_by(df: DataFrame, *keys: str, copies: int = 1) -> DataFrame:
    """``df`` dealt out by ``keys`` to as many tasks as keep each at about ``TASK_ROWS`` rows, if every row
    becomes ``copies`` rows later.

    For groupings by ``keys`` (or more) with nearly as many groups as rows: a task holds all its groups
    in memory, so larger tables need more tasks, not larger ones. The grouping needs no other shuffle.
    """
    tasks = -(-df.count() * copies // TASK_ROWS)
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *keys)


def join_dimension(fact: DataFrame, dim: DataFrame, keys: list[str], parts: int = 16,
                   max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Inner join of a fact, also a streamed one, to a dimension that is stored and measured first.

    A small dimension is broadcast. A larger one is joined by a shuffle in which the fact rows of
    each key go to ``parts`` tasks, each with its own copy of the key's dimension rows: streams have
    no adaptive execution to split a hot key.
    """
    dim = stored(dim, "dimension")
    if measured_size(dim)[1] <= max_broadcast_bytes:
        return fact.join(F.broadcast(dim), keys)
    part = F.pmod(F.xxhash64(*fact.columns), F.lit(parts)).cast("int")
    copies = dim.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return fact.withColumn("_part", part).join(copies, [*keys, "_part"]).drop("_part")


def join_fanout(fact: DataFrame, dim: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add to each fact row the number of ``dim`` rows sharing its key (0 when none).

    The dimension is first reduced to one row per key, so the audit never multiplies fact rows.
    """
    counts = dim.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return fact.join(counts, keys, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))
