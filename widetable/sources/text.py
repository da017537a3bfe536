"""Delimited text: reading tab-separated files and writing CSV that reads back exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line (column ``value``)."""
    return spark.read.text(path)


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated text whose files start with the same header line.

    Every field stays a string, an empty one included; quotes are data. Fields that a short line
    lacks are null, and those beyond the header are left out. Lines equal to the header are not rows. Text without
    any line has one column without a name and no rows.
    """
    lines = spark.read.text(path)
    header = (lines.first() or [""])[0]
    fields = F.split("value", "\t", -1)
    names = header.split("\t")
    return lines.where(F.col("value") != header).select(
        *[F.get(fields, F.lit(i)).alias(name) for i, name in enumerate(names)]
    )


def read_typed_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Tab-separated text as in :func:`read_tsv`, with the columns of ``schema``.

    Text columns hold their field exactly. In all others an empty field is null, and one that is not
    of the column's type is an error. Text without any line has no rows.
    """
    rows = read_tsv(spark, path)
    if rows.columns == [""]:
        return spark.createDataFrame([], schema)
    return rows.select(
        *[
            F.col(f.name) if isinstance(f.dataType, T.StringType)
            else F.nullif(F.col(f.name), F.lit("")).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


# CSV options that keep values exact on a round trip: a distinct null marker, no trimming.
CSV_EXACT_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header line to a new folder; fails if the folder already exists."""
    df.write.mode("errorifexists").options(**CSV_EXACT_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back CSV written by :func:`write_csv` with its declared schema."""
    return spark.read.schema(schema).options(**CSV_EXACT_OPTIONS).csv(path)
