"""k-means on whole numbers, with a table of distances to fixed pivots.

Every vector's distances to a few fixed vectors, the pivots, are computed
once and written with it.  By the triangle inequality, the distance from a
vector to a centroid is at least the difference of their distances to any
pivot.  So each round rules out most far centroids from that table alone, and
only the others get an exact distance.  All sums are of whole numbers: the
result does not depend on how Spark splits the work.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.staging import read, staged

COMPONENTS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
PIVOTS = 8
# Vectors among which the pivots are chosen, far from each other.
_PIVOT_SAMPLE = 512
# Squared distances of whole vectors within this size fit a long.
_LARGEST = 1 << 27
_ROWS_AT_ONCE = 4096


def whole_vectors(batches: Iterator[pa.RecordBatch], scale: int, width: int) -> Iterator[pa.RecordBatch]:
    """``floor(scale * x)`` of every vector with ``width`` components, all finite numbers."""
    for batch in batches:
        vectors = batch.column("embedding")
        rows = pc.equal(pc.list_value_length(vectors), width).fill_null(False)
        values = vectors.filter(rows).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        with np.errstate(invalid="ignore", over="ignore"):
            points = np.floor(scale * values.reshape(-1, width))
            fit = (np.abs(points) <= _LARGEST).all(axis=1)
        yield _batch(batch.column("vec_id").filter(rows).filter(pa.array(fit)),
                     points[fit].astype(np.int32))


def _batch(ids: pa.Array, points: np.ndarray, *more: np.ndarray) -> pa.RecordBatch:
    columns = [pa.ListArray.from_arrays(np.arange(0, a.size + 1, a.shape[1], dtype=np.int32), a.ravel())
               for a in (points, *more)]
    return pa.RecordBatch.from_arrays([ids, *columns], ["vec_id", "point", "to_pivots"][:1 + len(columns)])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def squared_distances(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    return ((points.astype(np.int64) - center) ** 2).sum(axis=1)


def far_apart(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different rows of ``points``, each far from those before it."""
    chosen = [0]
    nearest = squared_distances(points, points[0])
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared_distances(points, points[chosen[-1]]))
    return points[chosen]


def to_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared_distances(points, p) for p in pivots], axis=1))


def nearest_centroids(points: np.ndarray, known: np.ndarray, centroids: np.ndarray,
                      pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, the smaller one of equals, and its squared distance.

    ``known`` holds the distances of ``points`` to ``pivots``.
    """
    least = np.zeros((len(points), len(centroids)))
    for own, theirs in zip(known.T, to_pivots(centroids, pivots).T):
        # What is taken off covers the rounding of both roots.
        np.maximum(least, np.abs(own[:, None] - theirs) - 1e-12 * (own[:, None] + theirs), out=least)
    distances = np.full(least.shape, np.iinfo(np.int64).max)
    likely = least.argmin(axis=1)
    for j in range(len(centroids)):
        rows = np.flatnonzero(likely == j)
        distances[rows, j] = squared_distances(points[rows], centroids[j])
    limit = np.sqrt(distances.min(axis=1)) * (1 + 1e-12)
    for j in range(len(centroids)):
        rows = np.flatnonzero((least[:, j] <= limit) & (likely != j))
        distances[rows, j] = squared_distances(points[rows], centroids[j])
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(points)), nearest]


def _with_pivots(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = _matrix(batch.column("point"), pivots.shape[1])
        yield _batch(batch.column("vec_id"), points, to_pivots(points, pivots))


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray):
    for batch in batches:
        for begin in range(0, batch.num_rows, _ROWS_AT_ONCE):
            part = batch.slice(begin, _ROWS_AT_ONCE)
            points = _matrix(part.column("point"), centroids.shape[1])
            yield (part.column("vec_id"), points, *nearest_centroids(
                points, _matrix(part.column("to_pivots"), len(pivots)), centroids, pivots))


def _sums(batches, centroids: np.ndarray, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One task's sums of each component in each cluster; the place after the last holds the count."""
    k, width = centroids.shape
    sums = np.zeros((k, width + 1), np.int64)
    for _, points, nearest, _ in _assigned(batches, centroids, pivots):
        for j in np.unique(nearest):
            rows = points[nearest == j]
            sums[j] += np.append(rows.sum(axis=0, dtype=np.int64), len(rows))
    cluster, place = np.indices(sums.shape)
    live = np.repeat(sums[:, -1:] > 0, width + 1, axis=1)
    yield pa.RecordBatch.from_arrays([pa.array(a[live], pa.int64()) for a in (cluster, place, sums)],
                                     ["cluster", "place", "total"])


def _members(batches, centroids: np.ndarray, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for ids, _, nearest, distance in _assigned(batches, centroids, pivots):
        yield pa.RecordBatch.from_arrays([ids, pa.array(nearest, pa.int32()), pa.array(distance)],
                                         ["vec_id", "cluster", "distance"])


def _moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each centroid at the rounded-down mean of its vectors; one without vectors stays."""
    sums = table.mapInArrow(partial(_sums, centroids=centroids, pivots=pivots),
                            "cluster long, place long, total long")
    # At most one row for each component of each centroid.
    rows = sums.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect()
    totals = {(j, d): int(t) for j, d, t in rows}
    width = centroids.shape[1]
    return np.array([[totals[j, d] // totals[j, width] for d in range(width)]
                     if (j, width) in totals else centroids[j] for j in range(len(centroids))], np.int64)


def clustered(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1,
              scale: int = SCALE, width: int = COMPONENTS, pivots: int = PIVOTS) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` per vector.

    Vectors are the rows of ``embeddings`` (vec_id, embedding) with ``width``
    components, all finite and at most 2**27 in size once scaled; other rows
    are left out.  Centroids start at the vectors whose id has the smallest
    hashes with ``seed``; with fewer vectors than ``clusters`` each starts one.
    Rows of one vec_id are vectors of their own, and rows without one start
    a centroid only when too few have an id.  No vectors give no rows.  A sum
    of distances beyond what a long holds is null.
    """
    vectors = staged(embeddings.select("vec_id", "embedding").mapInArrow(
        partial(whole_vectors, scale=scale, width=width), "vec_id long, point array<int>"), "points")
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(name.asc_nulls_last(), "point").limit(max(clusters, _PIVOT_SAMPLE)).collect()
    if not first:
        return vectors.select("vec_id", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"),
            ("centroid_sha256", "string"))])
    first = np.array([r.point for r in first], np.int64)
    centroids, fixed = first[:clusters], far_apart(first, pivots)
    table = staged(vectors.mapInArrow(partial(_with_pivots, pivots=fixed),
                                      "vec_id long, point array<int>, to_pivots array<double>"), "pivots")
    for _ in range(rounds):
        centroids = _moved(table, centroids, fixed)
    members = staged(table.mapInArrow(partial(_members, centroids=centroids, pivots=fixed),
                                      "vec_id long, cluster int, distance long"), "members")
    fits = lambda total: total if total < 1 << 63 else None
    sums = {r.cluster: int(r.total) for r in members.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    # One row for each cluster.
    known = embeddings.sparkSession.createDataFrame(
        [(j, fits(total), fits(sum(sums.values())), digest[j]) for j, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster all embeddings of the corpus."""
    return clustered(read(spark, root, "embeddings"))
