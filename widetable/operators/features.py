"""Feature vectors, scaling and principal components on MLlib.

Scaling and PCA statistics are reduced on the executors (MLlib's summarizer and covariance
aggregation); only model-sized results (one value per attribute, a d x k loading matrix) come
back to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def standard_scale(vectors: DataFrame, in_col: str = "features", out_col: str = "scaled"):
    """Divide each vector slot by its sample standard deviation without centring.

    A slot whose deviation is 0 (or undefined, with one row) becomes 0. Returns the scaled frame
    (with ``out_col`` as an array) and the fitted scaler model.
    """
    v = vectors.withColumn("_vec", array_to_vector(in_col))
    model = StandardScaler(inputCol="_vec", outputCol="_scaled", withStd=True, withMean=False).fit(v)
    out = model.transform(v).withColumn(out_col, vector_to_array("_scaled")).drop("_vec", "_scaled")
    return out, model


def orient_axes(pc: np.ndarray) -> np.ndarray:
    """Sign each column so its largest-magnitude loading is positive (first such on ties)."""
    idx = np.argmax(np.abs(pc), axis=0)
    signs = np.sign(pc[idx, np.arange(pc.shape[1])])
    signs[signs == 0] = 1.0
    return signs


def fit_pca(scaled: DataFrame, k: int, in_col: str = "scaled"):
    """Fit principal axes of the (centred) sample covariance of ``in_col``.

    Returns the MLlib model, the sign of each axis under :func:`orient_axes`, and the
    explained-variance shares.
    """
    v = scaled.withColumn("_vec", array_to_vector(in_col))
    d = len(v.select(in_col).first()[0])
    k = min(k, d)
    model = PCA(k=k, inputCol="_vec", outputCol="_pca").fit(v)
    pc = model.pc.toArray()
    signs = orient_axes(pc)
    return model, signs, np.asarray(model.explainedVariance.toArray())


def pca_loadings(
    spark: SparkSession, model, signs: np.ndarray, explained: np.ndarray, attributes: list[str]
) -> DataFrame:
    """Long form ``(component, explained_variance, attribute, loading)`` of an oriented model."""
    pc = model.pc.toArray() * signs[None, :]
    rows = [
        (int(j), float(explained[j]), attributes[i], float(pc[i, j]))
        for j in range(pc.shape[1])
        for i in range(pc.shape[0])
    ]
    schema = "component int, explained_variance double, attribute string, loading double"
    return spark.createDataFrame(rows, schema)


def pca_scores(scaled: DataFrame, model, signs: np.ndarray, in_col: str = "scaled") -> DataFrame:
    """Add ``scores``: each row's scaled vector projected (not centred) on the oriented axes."""
    v = scaled.withColumn("_vec", array_to_vector(in_col))
    sign_arr = F.array(*[F.lit(float(s)) for s in signs])
    out = model.setInputCol("_vec").setOutputCol("_pca").transform(v)
    scores = F.zip_with(vector_to_array("_pca"), sign_arr, lambda a, b: a * b)
    return out.withColumn("scores", scores).drop("_vec", "_pca")


def explode_array(df: DataFrame, id_col: str, arr: str, names: list[str] | None, name_col: str,
                  value_col: str) -> DataFrame:
    """Long form of an array column: one row per element with its position or name."""
    x = df.select(id_col, F.posexplode(arr).alias("_i", value_col))
    if names is None:
        return x.select(id_col, F.col("_i").cast("int").alias(name_col), value_col)
    lookup = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("_i") + 1)
    return x.select(id_col, lookup.alias(name_col), value_col)

