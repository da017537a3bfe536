"""Profiling every column of a wide table in one scan.

A loop of one aggregate job per column reads the table once per column; one aggregate with a
few thousand expressions defeats code generation. Here each row is melted into
``(position, text)`` pairs with ``posexplode`` and aggregated by position, so the table is read
once, every statistic is a short generated expression, and partial aggregation leaves at most one
row per column and task to shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widetable.functions.parsing import parse_decimal_or_nan


def attribute_columns(df: DataFrame, id_col: str = "household_id") -> list[str]:
    """Every column except the row identifier, in table order."""
    return [c for c in df.columns if c != id_col]


def _lookup(values: list, index: Column) -> Column:
    """Element ``index`` (0-based) of a constant list, folded into one literal by the optimizer."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + 1)


def melt_text(df: DataFrame, id_col: str | None, columns: list[str]) -> DataFrame:
    """Long form ``(id_col, position, column_name, text)``: one row per input row and column.

    ``position`` is the column's 0-based place in ``df``; values are cast to text, nulls kept.
    """
    positions = [df.columns.index(c) for c in columns]
    values = F.array(*[F.col(c).cast("string") for c in columns])
    keep = [F.col(id_col)] if id_col else []
    exploded = df.select(*keep, F.posexplode(values).alias("_i", "text"))
    return exploded.select(
        *keep,
        _lookup(positions, F.col("_i")).cast("int").alias("position"),
        _lookup(columns, F.col("_i")).alias("column_name"),
        "text",
    )


def melt_parsed(df: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Long form with ``value``: the text parsed as a decimal number, NaN kept, else null."""
    return melt_text(df, id_col, columns).withColumn("value", parse_decimal_or_nan("text"))


def column_profile(df: DataFrame, id_col: str = "household_id") -> DataFrame:
    """Per attribute column: null counts before and after parsing, parse share, mean and class.

    Columns: column_name, position, rows, nulls_raw, nulls_parsed, parsed_share, mean,
    is_numeric, class. ``mean`` is NaN when any parsed value is NaN and null when none parses;
    a column is categorical when its mean is null or exactly zero.
    """
    cols = attribute_columns(df, id_col)
    long = melt_parsed(df, None if id_col not in df.columns else id_col, cols)
    agg = long.groupBy("position", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("text").alias("texts"),
        F.count("value").alias("parsed"),
        F.avg("value").alias("mean"),
    )
    return agg.select(
        "column_name",
        "position",
        "rows",
        (F.col("rows") - F.col("texts")).alias("nulls_raw"),
        (F.col("rows") - F.col("parsed")).alias("nulls_parsed"),
        F.when(F.col("texts") > 0, F.col("parsed") / F.col("texts")).alias("parsed_share"),
        "mean",
        F.col("mean").isNotNull().alias("is_numeric"),
        F.when(F.col("mean").isNull() | (F.col("mean") == 0), F.lit("categorical"))
        .otherwise(F.lit("numeric"))
        .alias("class"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Stored nulls per column of ``df`` (all columns): ``(column_name, null_count)``."""
    long = melt_text(df, None, df.columns)
    return long.groupBy("column_name").agg(
        (F.count(F.lit(1)) - F.count("text")).alias("null_count")
    )


def approx_distinct_texts(df: DataFrame, id_col: str = "household_id", rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct non-null stored texts per attribute column.

    ``rsd`` 0.02 keeps a 10% error bound five standard deviations away for every column.
    """
    long = melt_text(df, None, attribute_columns(df, id_col))
    return long.groupBy("column_name").agg(
        F.approx_count_distinct("text", rsd).alias("approx_distinct")
    )
