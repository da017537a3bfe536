"""Ridge regression on a fixed set of attributes, fitted for every fold on the rows of the others.

Each task sums the products of its rows into one square matrix per fold. Those matrices, as wide as
the table has attributes, are all that the driver sees; it solves one small system per fold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _products(rows: DataFrame, folds: int, centre: np.ndarray) -> np.ndarray:
    """Per fold, the summed products of every two of: centred features, one, and the label."""
    width = len(centre) + 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            if batch.num_rows:
                z = np.column_stack([_matrix(batch, "features") - centre, np.ones(batch.num_rows), batch.column("label")])
                fold = batch.column("fold").to_numpy()
                for f in np.unique(fold).tolist():
                    part = z[fold == f]
                    sums[f] = sums.get(f, 0) + part.T @ part
        for f, total in sums.items():
            lists = pa.ListArray.from_arrays(np.arange(width + 1, dtype=np.int32) * width, total.ravel())
            yield pa.record_batch([pa.array([f] * width, pa.int32()), pa.array(range(width), pa.int32()), lists],
                                  names=["fold", "row", "sums"])

    parts = rows.select("fold", "label", "features").mapInArrow(run, "fold int, row int, sums array<double>")
    out = np.zeros((folds, width, width))
    for r in parts.groupBy("fold", "row").agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).collect():
        out[r.fold, r.row] = r.sums.toArray()
    return out


def _solve(products: np.ndarray, penalty: float) -> np.ndarray:
    """Coefficients and then the intercept that minimise squared errors plus the penalised squares."""
    n = products[-2, -2]
    means = products[-2] / n
    spread = products - n * np.outer(means, means)
    weights = np.linalg.solve(spread[:-2, :-2] + penalty * np.eye(len(means) - 2), spread[:-2, -1])
    return np.append(weights, means[-1] - weights @ means[:-2])


def cross_estimates(rows: DataFrame, folds: int, penalty: float = 1.0) -> DataFrame:
    """``rows`` with ``estimate`` in place of ``features``: for each row, the value of the model fitted
    on the labelled rows of all other folds, or null if there are none.

    ``rows`` has ``fold`` (0 .. ``folds`` - 1), ``label`` (null: not fitted on) and ``features``
    (array<double> of one length), and is read three times. ``penalty`` is above 0, which makes the
    minimum unique; the intercept is free of it.
    """
    known = rows.where("label IS NOT NULL")
    # Grouped, since the summarizer fails on a total over no rows.
    mean = known.groupBy(F.lit("all")).agg(Summarizer.mean(array_to_vector("features")).alias("m")).first()
    models = {}
    if mean is not None:
        centre = mean.m.toArray()
        products = _products(known, folds, centre)
        for fold in range(folds):
            others = np.delete(products, fold, axis=0).sum(axis=0)
            if others[-2, -2]:
                model = _solve(others, penalty)
                models[fold] = (model[:-1], model[-1] - model[:-1] @ centre)
    kept = [c for c in rows.columns if c != "features"]
    schema = T.StructType(rows.select(*kept).schema.fields).add("estimate", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, fold = _matrix(batch, "features"), batch.column("fold").to_numpy()
                out, found = np.zeros(len(x)), np.isin(fold, list(models))
                for f, (weights, intercept) in models.items():
                    out[fold == f] = x[fold == f] @ weights + intercept
                columns = [*[batch.column(c) for c in kept], pa.array(out, mask=~found)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(score, schema)
