"""Household segments kept from one delivery to the next: fit and save once, then score new rows."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widetable.operators import clean, cluster, features, profile
from widetable.plans.household import ID, SEGMENTS, SPARSE_THRESHOLD
from widetable.session import new_output_dir


def save_segments(households: DataFrame, k: int = SEGMENTS, threshold: int = SPARSE_THRESHOLD) -> str:
    """Segment the wide household rows and save what scoring needs; returns the folder.

    ``attributes`` has the attributes that survive the sparsity cut, in vector order, each with its
    standard deviation. ``centres`` has the centres over the scaled attributes, and no rows if there
    are no households.
    """
    spark = households.sparkSession
    out = new_output_dir(spark, "saved_segments")
    found = profile.column_profile(households, ID).where(F.col("rows") > 0).collect()  # a row per column
    kept = [r.column_name for r in sorted(found, key=lambda r: r.position)
            if r.nulls_parsed <= threshold and r.column_name != "loc"]
    deviations, centres = [], np.zeros((0, len(kept)))
    if kept:
        scaled, model = features.standard_scale(clean.feature_array(households, kept, ID))
        deviations = model.std.toArray().tolist()
        vectors = scaled.select("scaled").persist(StorageLevel.MEMORY_AND_DISK)
        centres, _ = cluster.stable_kmeans(vectors, "scaled", k)
        vectors.unpersist()
    rows = [(i, name, deviation) for i, (name, deviation) in enumerate(zip(kept, deviations))]
    spark.createDataFrame(rows, "position int, attribute string, deviation double").write.parquet(f"{out}/attributes")
    cluster.centres_frame(spark, centres, kept).write.parquet(f"{out}/centres")
    return out


def score_segments(spark: SparkSession, saved: str, households: DataFrame) -> DataFrame:
    """The nearest saved segment of each distinct household, and the squared distance to its centre.

    Nothing is fitted: rows are cleaned, reduced to the saved attributes and divided by the saved
    deviations, so no household affects another. Without saved centres both results are null.
    """
    new = households.dropDuplicates([ID])
    attributes = sorted(spark.read.parquet(f"{saved}/attributes").collect())  # as many as the table has columns
    if not attributes:
        return new.select(ID, F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("sq_distance"))
    place = {r.attribute: r.position for r in attributes}
    values = spark.read.parquet(f"{saved}/centres").collect()  # segments times attributes
    centres = np.zeros((1 + max(r.cluster for r in values), len(place)))
    for r in values:
        centres[r.cluster, place[r.attribute]] = r.value
    factors = F.array(*[F.lit(1 / r.deviation if r.deviation > 0 else 0.0) for r in attributes])
    vectors = clean.feature_array(new, [r.attribute for r in attributes], ID).select(
        ID, F.zip_with("features", factors, lambda x, factor: x * factor).alias("scaled"))
    return cluster.assign(vectors, "scaled", centres)
