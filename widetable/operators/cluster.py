"""K-means segmentation that ends on a stable partition.

MLlib's k-means|| gives the starting centres. Lloyd passes then run until no row changes cluster, so
every row sits with its nearest centre and every centre is the mean of its members. Each pass is one
Spark job: tasks assign their rows to the broadcast centres (bounded by k x d) by matrix products and
send back one sum and count per cluster, which Spark adds up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Far more passes than a fit needs before its centres rest.
SWEEP_PASSES = 1000
SWEEP_TOLERANCE = 1e-4  # how far a centre of a sweep may still move
CHUNK_ROWS = 1024  # rows whose distances are worked out at once


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of the nearest centre of each row of ``x``."""
    return ((centres * centres).sum(1) - 2.0 * x @ centres.T).argmin(1)


def _matrix(batch, col: str) -> np.ndarray:
    """The vectors of an Arrow batch that has rows as the rows of a matrix."""
    return batch.column(col).flatten().to_numpy().reshape(batch.num_rows, -1)


def assign(df: DataFrame, col: str, centres: np.ndarray) -> DataFrame:
    """``df`` with ``cluster`` (nearest centre) and ``sq_distance`` instead of the vectors ``col``
    (array<double>), which Python does not send back."""
    import pyarrow as pa

    sent = df.sparkSession.sparkContext.broadcast(centres)
    kept = [c for c in df.columns if c != col]
    schema = T.StructType(df.select(*kept).schema.fields).add("cluster", "integer").add("sq_distance", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch, col)
                cluster = _nearest(x, sent.value)
                distance = ((x - sent.value[cluster]) ** 2).sum(1)
                columns = [*[batch.column(c) for c in kept], pa.array(cluster.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return df.mapInArrow(run, schema)


def _packed(df: DataFrame, col: str) -> DataFrame:
    """The vectors ``col`` as the bytes of their numbers, kept for many passes: Spark hands bytes to Python
    at once, but the numbers of an array one by one."""
    import pyarrow as pa

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in _matrix(batch, col)])], ["vector"])

    return df.select(col).mapInArrow(run, "vector binary").persist(StorageLevel.MEMORY_AND_DISK)


def _cluster_sums(packed: DataFrame, centres: list[np.ndarray], previous: np.ndarray | None = None):
    """For each table of ``centres``: row count and member mean of every cluster (the centre itself for
    one without rows). Then how many rows are in another cluster than around ``previous``, which goes
    with the first table. All tables share one pass, and tasks send back sums and counts, no rows."""
    import pyarrow as pa

    every = np.vstack(centres)
    bounds = np.cumsum([0, *map(len, centres)])
    sent = packed.sparkSession.sparkContext.broadcast((every, bounds, previous))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, bounds, previous = sent.value
        norms = (every * every).sum(1)
        sums, counts = np.zeros(every.shape), np.zeros((len(every), 2), np.int64)
        for part in (b.slice(at, CHUNK_ROWS) for b in batches for at in range(0, b.num_rows, CHUNK_ROWS)):
            x = np.frombuffer(b"".join(part.column("vector").to_pylist())).reshape(part.num_rows, -1)
            distances = norms - 2.0 * x @ every.T
            rows, member = np.arange(len(x)), np.zeros(distances.shape)
            for low, high in zip(bounds, bounds[1:]):
                member[rows, low + distances[:, low:high].argmin(1)] = 1.0
            sums += member.T @ x
            counts[:, 0] += member.sum(0).astype(np.int64)
            if previous is not None:
                cluster = distances[:, : bounds[1]].argmin(1)
                counts[:, 1] += np.bincount(cluster[cluster != _nearest(x, previous)], minlength=len(every))
        at = np.flatnonzero(counts[:, 0])
        ends = np.arange(len(at) + 1, dtype=np.int32) * every.shape[1]
        columns = [pa.array(at), pa.array(counts[at, 0]), pa.array(counts[at, 1]),
                   pa.ListArray.from_arrays(ends, sums[at].ravel())]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "moved", "sums"])

    parts = packed.mapInArrow(run, "cluster long, n long, moved long, sums array<double>")
    total = Summarizer.sum(array_to_vector("sums")).alias("total")
    rows = parts.groupBy("cluster").agg(total, F.sum("n").alias("n"), F.sum("moved").alias("moved"))
    rows = rows.collect()  # one sum per centre: bounded by the model
    sent.destroy()
    sizes, means = np.zeros(len(every), np.int64), every.copy()
    for r in rows:
        sizes[r.cluster], means[r.cluster] = r.n, r.total.toArray() / r.n
    tables = [(sizes[low:high], means[low:high]) for low, high in zip(bounds, bounds[1:])]
    return tables, sum(r.moved for r in rows)


def _rest(packed: DataFrame, fits: list[np.ndarray], tolerance: float, max_passes: int) -> list[np.ndarray]:
    """The centres of each fit after Lloyd passes until none moves further than ``tolerance``. All fits
    that still move share each pass over the rows."""
    fits, moving = list(fits), list(range(len(fits)))
    for _ in range(max_passes):
        if not moving:
            return fits
        tables, _ = _cluster_sums(packed, [fits[i] for i in moving])
        still = []
        for i, (_, means) in zip(moving, tables):
            # Sums of large numbers differ in their last digits from pass to pass.
            rounding = 1e-20 * (means * means).sum(1)
            if (((means - fits[i]) ** 2).sum(1) > tolerance**2 + rounding).any():
                still.append(i)
            fits[i] = means
        moving = still
    if moving:
        raise RuntimeError(f"the centres still move after {max_passes} passes")
    return fits


def _seeds(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """Starting centres by MLlib's k-means||."""
    return np.array(KMeans(k=k, seed=seed, featuresCol="_v", maxIter=0).fit(vectors).clusterCenters())


def _at_most(vectors: DataFrame, col: str, k: int) -> bool:
    """Whether there are no more than ``k`` distinct vectors. Differing hashes prove differing vectors, so
    whole vectors are only compared where few hashes differ."""
    return (vectors.select(F.xxhash64(col)).distinct().count() <= k
            and vectors.select(col).distinct().count() <= k)


def _mean_centre(vectors: DataFrame) -> np.ndarray:
    """The centre of all rows as one cluster, which MLlib's k-means does not accept."""
    return np.array([vectors.agg(Summarizer.mean(F.col("_v")).alias("m")).first().m.toArray()])


def _own_centres(vectors: DataFrame) -> np.ndarray:
    """The distinct vectors, in order, for callers that know them to be no more than the clusters."""
    return np.array(sorted(r[0] for r in vectors.distinct().collect()))


def stable_kmeans(df: DataFrame, col: str, k: int, seed: int = 1, max_passes: int = 200):
    """Cluster the array column ``col`` into at most ``k`` groups and return the centres.

    With no more than ``k`` distinct vectors, each is a centre of its own. Returns
    ``(centres, passes)`` where ``centres`` is a ``k x d`` array whose nearest-centre assignment
    is stable. A partition still unstable after ``max_passes`` passes is an error. ``df`` is read
    once per pass, so callers persist it.
    """
    base = df.select(col)
    if _at_most(base, col, k):
        return _own_centres(base), 0
    vectors = base.select(array_to_vector(col).alias("_v"))
    if k == 1:
        return _mean_centre(vectors), 0
    packed = _packed(base, col)
    centres = _rest(packed, [_seeds(vectors, k, seed)], 1e-9, SWEEP_PASSES)[0]
    previous = None
    for passes in range(1, max_passes + 1):
        [(sizes, means)], moved = _cluster_sums(packed, [centres], previous)
        if previous is not None and moved == 0 and sizes.all():
            # The assignment under ``centres`` equals the one under ``previous`` whose member
            # means are ``centres``: the partition is stable.
            packed.unpersist()
            return centres, passes
        previous, centres = centres[sizes > 0], means[sizes > 0]
    raise RuntimeError(f"the clusters still change after {max_passes} passes")


def sweep_costs(spark: SparkSession, df: DataFrame, col: str, ks: list[int], seed: int = 1,
                parallel: int = 4) -> DataFrame:
    """``(k, clusters, wssse)`` for each k: fits that run until their centres rest, costed from them.
    They start from MLlib's seeds and share every pass over the rows."""
    from concurrent.futures import ThreadPoolExecutor

    base = df.select(col)
    vectors = base.select(array_to_vector(col).alias("_v")).persist(StorageLevel.MEMORY_AND_DISK)

    def start(k: int) -> tuple[np.ndarray, bool]:
        if _at_most(base, col, k):
            return _own_centres(base), False
        return (_mean_centre(vectors), False) if k == 1 else (_seeds(vectors, k, seed), True)

    # The seedings are independent: submitting them together lets their jobs share the executors
    # instead of waiting on each other's scheduling round trips.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(ks)))) as pool:
        starts = list(pool.map(start, ks))
    vectors.unpersist()
    packed = _packed(base, col)
    rested = iter(_rest(packed, [c for c, moves in starts if moves], SWEEP_TOLERANCE, SWEEP_PASSES))
    packed.unpersist()
    rows = []
    for k, (centres, moves) in zip(ks, starts):
        centres = next(rested) if moves else centres
        cost = assign(base, col, centres).agg(F.sum("sq_distance")).first()[0]
        rows.append((int(k), int(len(centres)), float(cost or 0.0)))
    return spark.createDataFrame(rows, "k int, clusters int, wssse double")


def centres_frame(spark: SparkSession, centres: np.ndarray, attributes: list[str]) -> DataFrame:
    """Long form ``(cluster, attribute, value)`` of a centre matrix (bounded by k x d)."""
    rows = [
        (int(j), attributes[i], float(centres[j, i]))
        for j in range(centres.shape[0])
        for i in range(centres.shape[1])
    ]
    return spark.createDataFrame(rows, "cluster int, attribute string, value double")

