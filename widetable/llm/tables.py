"""Intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widetable.session import new_output_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: later steps neither repeat its work
    nor depend on executors that may be lost, and the planner knows its size. The write's shuffle
    files go as soon as it has ended."""
    spark, path = df.sparkSession, new_output_dir(df.sparkSession, name)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def digest(value: Column) -> Column:
    """A 128-bit hash of a string as a struct of two longs, to join on instead of the string."""
    value = F.coalesce(value, F.lit(""))
    return F.struct(F.xxhash64(value).alias("x"), F.xxhash64(F.lit(1), value).alias("y"))
