"""Exact k-means over integer vectors, read mostly through a file of coarse approximations (a VA-file).

Every component falls into one of a few cells, so a vector shrinks to a byte for each component and the length of what the
cells leave out.  Lookup tables of cell middles against centroids give an interval for the distance to each centroid.
A vector is fetched in full only if intervals overlap or if it changes its cluster, in which case the
clusters' sums change by it.  Results are exact, however coarse the cells are.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortia.session import checkpoint
from cohortia.tables import read_table

#: Cells of one component.
CELLS = 32
#: Components stay below this, so that squared distances over up to 128 components fit 64-bit integers.
LARGEST = 1 << 27


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """``(id, vector)`` with components ``floor(scale * x)``.

    Vectors of another length, and those with null, non-finite or very large components, are left out.
    """
    x = F.transform(F.col(vector_col).cast("array<double>"), lambda v: v * scale)
    fits = (F.size(vector_col) == size) & F.forall(x, lambda v: F.coalesce(F.abs(v) < LARGEST, F.lit(False)))
    return vectors.where(fits).select(F.col(id_col).alias("id"), F.transform(x, lambda v: F.floor(v)).alias("vector"))


def _matrix(column: pa.Array, kind=np.int64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def _cuts(vectors: DataFrame, size: int) -> np.ndarray:
    """Cell limits of every component, such that normally distributed values fill all cells alike."""
    stats = vectors.agg(*[f(F.col("vector")[i]) for f in (F.avg, F.stddev_pop) for i in range(size)]).first()
    middle, spread = np.array(stats, dtype=float).reshape(2, size, 1)
    return middle + spread * np.array([NormalDist().inv_cdf(k / CELLS) for k in range(1, CELLS)])


def _cell_numbers(vectors: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(c, v, side="right") for c, v in zip(cuts, vectors.T)], axis=1).astype(np.uint8)


def _middles(cuts: np.ndarray) -> np.ndarray:
    """A value inside each cell; those of the outer cells lie as far out as their neighbours' are wide."""
    step = np.diff(cuts, axis=1)
    outer = np.concatenate([cuts[:, :1] - step[:, :1], cuts, cuts[:, -1:] + step[:, -1:]], axis=1)
    return (outer[:, 1:] + outer[:, :-1]) / 2


def _approximate(cuts: np.ndarray):
    middles = _middles(cuts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1))
            cells = _cell_numbers(vectors, cuts)
            rest = vectors - middles[np.arange(len(cuts)), cells]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([c.tobytes() for c in cells], pa.binary()),
                 pa.array(np.sqrt((rest * rest).sum(axis=1))), pa.array(np.full(len(cells), -1, np.int32))],
                ["row", "cells", "rest", "cluster"])
    return run


def _judge(centroids: np.ndarray, cuts: np.ndarray):
    """Adds the only centroid that can be the nearest, or -1 where distance intervals overlap.

    Squared distances are taken relative to the centroids' mean, which is the same shift for all centroids.
    """
    middles, mean = _middles(cuts), centroids.mean(axis=0)
    away = centroids - mean
    tables = -2 * middles[:, :, None] * away.T[:, None, :]
    fixed, reach = (centroids * centroids).sum(axis=1).astype(float), np.sqrt((away * away).sum(axis=1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(batch.num_rows, len(cuts))
            middle = np.tile(fixed, (len(cells), 1))
            for place, table in enumerate(tables):
                middle += table[cells[:, place]]
            spread = 2 * batch.column(2).to_numpy()[:, None] * reach
            spread += 1e-9 * (np.abs(middle) + spread + fixed.max(initial=0) + 1)  # for rounding
            possible = middle - spread <= (middle + spread).min(axis=1, keepdims=True)
            only = np.where(possible.sum(axis=1) == 1, possible.argmax(axis=1), -1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(only, pa.int32())], [*batch.schema.names, "only"])
    return run


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    out = np.empty((len(vectors), len(centroids)), np.int64)
    for k, centroid in enumerate(centroids):
        apart = vectors - centroid
        out[:, k] = np.einsum("ij,ij->i", apart, apart)
    return out


def _settle(centroids: np.ndarray):
    """The nearest centroid of fetched vectors, and for each batch what the clusters' sums gain and lose."""
    k = len(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, vectors = batch.num_rows, _matrix(batch.column("vector"))
            before, now = batch.column("cluster").to_numpy(), _distances(vectors, centroids).argmin(axis=1)
            gain = np.zeros((k, vectors.shape[1] + 1), np.int64)
            counted = np.concatenate([np.ones((n, 1), np.int64), vectors], axis=1)
            moved = before != now
            np.add.at(gain, now[moved], counted[moved])
            np.subtract.at(gain, before[moved & (before >= 0)], counted[moved & (before >= 0)])
            touched = np.flatnonzero(gain.any(axis=1))
            none = lambda size, kind: pa.nulls(size, kind)
            columns = [pa.concat_arrays([batch.column("row"), none(len(touched), pa.int64())]),
                       pa.concat_arrays([batch.column("cells"), none(len(touched), pa.binary())]),
                       pa.concat_arrays([batch.column("rest"), none(len(touched), pa.float64())]),
                       pa.array(np.concatenate([now, touched]), pa.int32()),
                       pa.array([None] * n + gain[touched].tolist(), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "cells", "rest", "cluster", "gain"])
    return run


def _measure(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _matrix(batch.column("vector")) - centroids[batch.column("cluster").to_numpy()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("cluster"), pa.array(np.einsum("ij,ij->i", apart, apart))],
                ["id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, start: np.ndarray, rounds: int = 5) -> tuple[DataFrame, np.ndarray]:
    """Clusters ``vectors(id, vector)`` from the centroids ``start``; returns ``(id, cluster, distance)`` and the centroids.

    Each round assigns every vector to the nearest centroid (ties: the smaller number) and moves centroids to the
    floor of the mean of their vectors; those without any stay.  Then vectors are assigned once more.  Distances are
    squared.  Rows that repeat an id are vectors of their own.  No row may be null, and ``start`` must hold a centroid.
    """
    full = checkpoint(vectors.select(F.monotonically_increasing_id().alias("row"), "id", "vector"))
    size = start.shape[1]
    cuts = _cuts(full, size)
    coarse = "row long, cells binary, rest double, cluster int"
    state = checkpoint(full.select("row", "vector").mapInArrow(_approximate(cuts), coarse))
    centroids, sums = start.astype(np.int64), np.zeros((len(start), size + 1), np.int64)
    for turn in range(rounds + 1):
        judged = checkpoint(state.mapInArrow(_judge(centroids, cuts), coarse + ", only int"))
        fetch = (F.col("only") < 0) | (F.col("only") != F.col("cluster"))
        fetched = checkpoint(judged.where(fetch).drop("only").join(full.select("row", "vector"), "row")
                             .mapInArrow(_settle(centroids), coarse + ", gain array<long>"))
        state = judged.where(~fetch).drop("only").union(fetched.where("row IS NOT NULL").drop("gain"))
        if turn == rounds:
            break
        gains = fetched.where("row IS NULL").groupBy("cluster").agg(*[F.sum(F.col("gain")[i]) for i in range(size + 1)])
        for r in gains.collect():  # a row for each centroid at most
            sums[r["cluster"]] += np.array(r[1:], np.int64)
        held = sums[:, 0] > 0
        centroids = centroids.copy()
        centroids[held] = sums[held, 1:] // sums[held, :1]
    rows = full.join(state.select("row", "cluster"), "row").select("id", "cluster", "vector").mapInArrow(
        _measure(centroids), f"id {vectors.schema['id'].dataType.simpleString()}, cluster int, distance long")
    return rows, centroids


def embedding_clusters(spark: SparkSession, data_dir: str, clusters: int = 40, seed: int = 2) -> DataFrame:
    """Clusters of the 64-component embeddings, with the inertia of each cluster and of all.

    Centroids start as the ``clusters`` vectors with the smallest hashes of seed and id.
    """
    vectors = checkpoint(integer_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 64, 256))
    first = vectors.orderBy(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256), "vector").limit(clusters)
    start = np.array([r["vector"] for r in first.collect()], np.int64).reshape(-1, 64)
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(start):
        return spark.createDataFrame([], schema)
    rows, centroids = cluster_vectors(vectors, start)
    rows = checkpoint(rows)
    of_cluster = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    finals = spark.createDataFrame([(k, ",".join(map(str, c.tolist()))) for k, c in enumerate(centroids)],
                                   "cluster int, components string")
    of_cluster = of_cluster.join(finals, "cluster").select(
        "cluster", "cluster_inertia", F.sha2("components", 256).alias("centroid_sha256"))
    total = rows.agg(F.sum("distance")).scalar()
    # One row for each of at most `clusters` centroids.
    return rows.join(F.broadcast(of_cluster), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", total.alias("inertia"), "centroid_sha256")
