"""Cleaning the wide household table: casting, the sparsity cut, filling, imputing, scaling.

Per-column statistics (null counts, means, standard deviations) are computed by one grouped
aggregate over the long form; the results are bounded by the table's width, so they are either
collected to choose columns or broadcast back onto the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widetable.functions.parsing import parse_decimal_or_nan
from widetable.operators.profile import attribute_columns, melt_parsed


def cast_all(df: DataFrame, id_col: str = "household_id") -> DataFrame:
    """Long form ``(id, attribute, value)``: every attribute parsed to double in place."""
    long = melt_parsed(df, id_col, attribute_columns(df, id_col))
    return long.select(id_col, F.col("column_name").alias("attribute"), "value")


def zero_fill_value(value: str = "value"):
    """Null and NaN become 0.0; other values are unchanged."""
    return F.coalesce(F.nanvl(F.col(value), F.lit(0.0)), F.lit(0.0))


def _clean_values(columns: list[str]):
    """The kept attributes as one array, each parsed with null and NaN set to 0.

    One lambda applied across the array keeps the generated code the size of a single parse,
    however wide the table; a projection of hundreds of parse expressions spends far longer in
    code generation than in the scan.
    """
    return F.transform(
        F.array(*[F.col(c).cast("string") for c in columns]),
        lambda x: F.coalesce(F.nanvl(parse_decimal_or_nan(x), F.lit(0.0)), F.lit(0.0)),
    )


def cleaned_wide(df: DataFrame, columns: list[str], id_col: str = "household_id") -> DataFrame:
    """The cleaned wide table: each kept attribute parsed to double with null and NaN set to 0."""
    arr = df.select(id_col, _clean_values(columns).alias("_v"))
    return arr.select(id_col, *[F.col("_v")[i].alias(c) for i, c in enumerate(columns)])


def feature_array(df: DataFrame, columns: list[str], id_col: str = "household_id") -> DataFrame:
    """``(id, features)``: the cleaned attribute values as one array in table column order."""
    return df.select(id_col, _clean_values(columns).alias("features"))


def zero_fill(df: DataFrame, id_col: str = "household_id") -> DataFrame:
    """Long form of :func:`cast_all` with null and NaN replaced by 0.0."""
    return cast_all(df, id_col).withColumn("value", zero_fill_value())


def mean_impute(df: DataFrame, id_col: str = "household_id") -> DataFrame:
    """Long form ``(id, attribute, value, value_imputed)``: missing values get the column mean.

    The mean is over non-null, non-NaN parsed values; columns with no such value are left out.
    """
    long = cast_all(df, id_col)
    present = F.when(~F.isnan("value"), F.col("value"))
    means = (
        long.groupBy("attribute").agg(F.avg(present).alias("_mean")).where(F.col("_mean").isNotNull())
    )
    # One row per attribute column: bounded by the table's width.
    joined = long.join(F.broadcast(means), "attribute")
    missing = F.col("value").isNull() | F.isnan("value")
    return joined.select(
        id_col, "attribute", "value",
        F.when(missing, F.col("_mean")).otherwise(F.col("value")).alias("value_imputed"),
    )


def minmax_scale_column(df: DataFrame, column: str, out: str) -> DataFrame:
    """Rescale a parsed text column to [0, 1] as ``(x - min) / (max - min)``.

    min and max are over non-null, non-NaN values; a constant column becomes 0.5; null and NaN
    stay null. The two bounds are collected (two scalars) and applied as literals.
    """
    parsed = df.withColumn(column, parse_decimal_or_nan(column))
    ok = F.when(~F.isnan(column), F.col(column))
    lo, hi = parsed.agg(F.min(ok), F.max(ok)).first()
    if lo is None:
        scaled = F.lit(None).cast("double")
    elif hi == lo:
        scaled = F.when(ok.isNotNull(), F.lit(0.5))
    else:
        scaled = (ok - F.lit(lo)) / F.lit(hi - lo)
    return parsed.withColumn(out, scaled)
