"""Prepares a training corpus: each stage works on all documents that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widetable.llm import decontaminate, line_dedup, pieces, quality, simhash
from widetable.llm.reports import tokenizer_model
from widetable.llm.tables import read_table
from widetable.session import new_output_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality.filter_quality(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that ten or more sources share."""
    return line_dedup.drop_shared_lines(docs, min_words=1)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    found = decontaminate.find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return found.filter(~F.col("contamination.contaminated")).drop("contamination")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with the byte spans they stand for."""
    texts = docs.select("doc_id", "text")
    return pieces.encode_documents(texts, tokenizer_model()).drop("text")


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", keep_one_copy),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the ``documents`` table; each result is written before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = new_output_dir(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
