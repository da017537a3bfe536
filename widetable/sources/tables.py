"""The panel's source tables.

The three viewing sources are read with declared schemas, so a delivery whose types drift fails
at the scan instead of deep inside a join. The wide household table keeps its stored schema,
because its attribute columns are discovered at run time.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TUNINGS_SCHEMA = T.StructType(
    [
        T.StructField("household_id", T.LongType()),
        T.StructField("person_id", T.IntegerType()),
        T.StructField("program_id", T.LongType()),
        T.StructField("telecast_key", T.LongType()),
        T.StructField("viewing_source_type", T.StringType()),
        T.StructField("viewing_source", T.StringType()),
        T.StructField("live_mins", T.StringType()),
        T.StructField("live_sd_mins", T.StringType()),
        T.StructField("live3_mins", T.StringType()),
        T.StructField("live7_mins", T.StringType()),
        T.StructField("reported_at", T.TimestampNTZType()),
    ]
)

_VIEWER_TEXT = ["gender", "education", "occupation", "hispanic_flag", "race", "language_spoken",
                "education_break", "relation_to_hoh", "hh_size", "hoh_race", "hoh_origin",
                "hh_language"]
_VIEWER_KIDS = ["kids_under18", "kids_under12", "kids_under6", "kids_under3", "teens"]

VIEWERS_SCHEMA = T.StructType(
    [
        T.StructField("household_id", T.LongType()),
        T.StructField("person_id", T.IntegerType()),
        T.StructField("as_of_date", T.DateType()),
        T.StructField("daily_person_weight", T.DoubleType()),
        T.StructField("age", T.IntegerType()),
        *[T.StructField(c, T.StringType()) for c in _VIEWER_TEXT],
        *[T.StructField(c, T.IntegerType()) for c in _VIEWER_KIDS],
        T.StructField("state_code", T.IntegerType()),
        T.StructField("state_desc", T.StringType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("cable_status", T.StringType()),
        T.StructField("owns_pc", T.StringType()),
        T.StructField("hh_income", T.DoubleType()),
        T.StructField("has_internet", T.StringType()),
        T.StructField("internet_hours_home", T.DoubleType()),
        T.StructField("internet_hours_work", T.DoubleType()),
    ]
)

TELECAST_LINES_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the session has cores.

    Parquet splits at row groups, so a small table written as one row group reads in one task
    however many cores there are. A large input already has many splits and is left as it is,
    so this never adds a shuffle where parallelism exists.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_tunings(spark: SparkSession, data_dir: str, parallel: bool = True) -> DataFrame:
    """Meter records: one row per person's viewing of one telecast, minutes still as text.

    ``parallel`` spreads a scan with fewer splits than cores (see :func:`spread`); jobs that
    only count or sample rows pass False and read the scan as it is.
    """
    df = spark.read.schema(TUNINGS_SCHEMA).parquet(table_path(data_dir, "tunings"))
    return spread(df) if parallel else df


def read_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily person deliveries (one row per person per delivery day)."""
    return spark.read.schema(VIEWERS_SCHEMA).parquet(table_path(data_dir, "viewers"))


def read_telecast_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The programme file as numbered raw text lines."""
    return spark.read.schema(TELECAST_LINES_SCHEMA).parquet(table_path(data_dir, "telecast_lines"))


def _parquet_files(spark: SparkSession, path: str) -> list[str]:
    """Data files under ``path`` (a file or a folder), sorted by name, via the Hadoop FS API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    status = fs.getFileStatus(p)
    if status.isFile():
        return [status.getPath().toString()]
    files = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith((".", "_")):
            files.append(st.getPath().toString())
    return sorted(files, key=lambda f: os.path.basename(f))


def _column_names(spark: SparkSession, files: list[str]) -> list[tuple[str, ...]]:
    """Each Parquet file's column names in stored order, from the footers alone (no Spark job)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def names(file: str) -> tuple[str, ...]:
        source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(file), conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        try:
            schema = reader.getFileMetaData().getSchema()
            return tuple(schema.getFieldName(i) for i in range(schema.getFieldCount()))
        finally:
            reader.close()

    with ThreadPoolExecutor(16) as pool:
        return list(pool.map(names, files))


def read_household_wide(spark: SparkSession, path: str, with_file_name: bool = False,
                        parallel: bool = True) -> DataFrame:
    """Read the household table from one file or a folder of parts.

    Parts are appended by column position onto the names of the first one, whatever theirs are; a part
    of another width is an error. Parts with the same names in the same order share one scan.
    ``with_file_name`` adds the base name of each row's file as ``file_name``; ``parallel`` is as in
    :func:`read_tunings`.
    """
    def scan(*paths: str, like: str) -> DataFrame:
        df = spark.read.schema(spark.read.parquet(like).schema).parquet(*paths)
        return df.select("*", F.col("_metadata.file_name").alias("file_name")) if with_file_name else df

    files = _parquet_files(spark, path)
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, names in zip(files, _column_names(spark, files)):
        groups.setdefault(names, []).append(file)
    for names in groups:
        if len(names) != len(next(iter(groups))):
            raise ValueError(f"a household part has {len(names)} columns, expected {len(next(iter(groups)))}")
    if len(groups) <= 1:
        df = scan(path, like=files[0] if files else path)
    else:
        first, *others = (scan(*group, like=group[0]) for group in groups.values())
        df = reduce(lambda whole, part: whole.union(part.toDF(*first.columns)), others, first)
    return spread(df) if parallel else df
