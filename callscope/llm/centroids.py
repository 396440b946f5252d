"""Clusters of vectors around centroids, with most vectors judged by a compressed copy.

Every vector is also kept as a few bits per dimension, the number of the cell
that its component lies in (a VA-file, Weber et al. 1998).  In each round, tables
give the least and greatest distance that a vector in those cells can have from
each centroid.  If only one centroid can be the nearest, the vector's components
are not looked at; only where the intervals overlap are they compared in full.

All arithmetic is on integers, so results do not depend on how rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.tables import stored

CELL_BITS = 6
SAMPLE_ROWS = 4096
LARGEST = 1 << 27  # of a component, so that squared distances of up to 64 dimensions fit in 64 bits


@dataclass(frozen=True)
class Grid:
    """The cells of each dimension: cell ``c`` holds the integers from ``low[d, c]`` to ``high[d, c]``."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray) -> Grid:
        """Cells of one width over the range of the sampled vectors."""
        least, most = sample.min(axis=0)[:, None], sample.max(axis=0)[:, None]
        edges = least + -((least - most - 1) * np.arange((1 << CELL_BITS) + 1) >> CELL_BITS)
        return cls(edges[:, :-1], edges[:, 1:] - 1)

    def cells(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each component, and which vectors lie inside the grid."""
        codes = np.stack([np.searchsorted(low[1:], x, side="right") for low, x in zip(self.low, points.T, strict=True)], axis=1)
        inside = ((points >= self.low[:, 0]) & (points <= self.high[:, -1])).all(axis=1)
        return codes.astype(np.uint8), inside

    def distance_tables(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each dimension and cell, the least and the greatest squared distance from each centroid."""
        at = centroids.T[:, None, :]
        below, above = self.low[:, :, None] - at, at - self.high[:, :, None]
        return np.maximum(np.maximum(below, above), 0) ** 2, np.maximum(np.abs(below), np.abs(above)) ** 2


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * (points @ centroids.T) + (centroids**2).sum(axis=1)


def nearest(points: np.ndarray, cells: np.ndarray, inside: np.ndarray, centroids: np.ndarray, near: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (of equal ones the first), and which vectors had to be compared in full."""
    least, most = np.zeros((2, len(points), len(centroids)), np.int64)
    for cell, low, high in zip(cells.T, near, far, strict=True):
        least += low[cell]
        most += high[cell]
    open_ = ((least <= most.min(axis=1)[:, None]).sum(axis=1) > 1) | ~inside
    found = most.argmin(axis=1)
    found[open_] = squared_distances(points[open_], centroids).argmin(axis=1)
    return found, open_


def _numbers(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dims)


def _with_cells(points: DataFrame, grid: Grid, dims: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, inside = grid.cells(_numbers(batch["point"], dims))
            packed = pa.array([row.tobytes() for row in cells], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["_id"], batch["point"], packed, pa.array(inside)], names=["_id", "point", "cells", "inside"])

    return points.mapInArrow(run, f"_id {points.schema['_id'].dataType.simpleString()}, point array<int>, cells binary, inside boolean")


def _assigned(batches: Iterator[pa.RecordBatch], grid: Grid, centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    tables = grid.distance_tables(centroids)
    for batch in batches:
        if batch.num_rows:
            points = _numbers(batch["point"], centroids.shape[1])
            cells = np.frombuffer(b"".join(batch["cells"].to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            inside = batch["inside"].to_numpy(zero_copy_only=False)
            yield batch, points, nearest(points, cells, inside, centroids, *tables)[0]


def _moved(rows: DataFrame, grid: Grid, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of each one's vectors, rounded down; empty ones stay."""
    count, dims = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, dims + 1), np.int64)
        for _, points, cluster in _assigned(batches, grid, centroids):
            total[:, 0] += np.bincount(cluster, minlength=count)
            np.add.at(total[:, 1:], cluster, points)
        place = np.arange(total.size, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel())], names=["place", "total"])

    table = rows.mapInArrow(sums, "place int, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow().sort_by("place")
    total = table["total"].to_numpy().reshape(count, dims + 1)
    members = total[:, :1]
    return np.where(members > 0, total[:, 1:] // np.maximum(members, 1), centroids)


def cluster_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", dims: int = 64, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1
) -> DataFrame:
    """Assign vectors to the nearest of ``clusters`` centroids after some rounds of k-means.

    Components are multiplied by ``scale`` and rounded down to integers.  The
    centroids start as the vectors whose ids have the smallest seeded SHA-256.
    Returns per vector the id column, ``cluster``, ``distance`` (squared),
    ``cluster_inertia``, ``inertia`` (distances summed over the cluster and over
    all) and ``centroid_sha256``, the hash of the final centroid's components.

    Vectors that are null, of another length, or with a null or non-finite
    component are left out.  With fewer vectors than ``clusters``, each starts a
    centroid; an empty table gives an empty result.  Equal vectors share a
    cluster, and of equally near centroids the first is taken.  Rows with a null
    id are clustered but start no centroid; if no id is given at all, there is no
    result.  Other columns are ignored.  A component beyond 2**27 after scaling
    raises an error, since distances would not fit in 64 bits.

    The cells are laid out by ``SAMPLE_ROWS`` vectors; one outside their range is
    always compared in full, so the sample changes the speed and never the result.
    """
    value = F.col(vector)
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    grown = F.transform(value, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    small = F.forall(grown, lambda x: F.abs(x) <= LARGEST)
    point = F.when(small, grown.cast("array<int>")).otherwise(F.raise_error(F.lit("vector component too large to cluster")).cast("array<int>"))
    points = vectors.where((F.size(value) == dims) & finite).select(F.col(vec_id).alias("_id"), point.alias("point"))

    name = F.concat(F.lit(f"{seed}:"), F.col("_id").cast("string"))
    first = points.where("_id is not null").orderBy(F.sha2(name, 256), "point").limit(clusters).toArrow()
    kind = vectors.schema[vec_id].dataType.simpleString()
    if not first.num_rows:
        return vectors.sparkSession.createDataFrame(
            [], f"`{vec_id}` {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        )
    centroids = _numbers(first["point"].combine_chunks(), dims)
    sample = points.orderBy(F.xxhash64("_id"), "point").limit(SAMPLE_ROWS).select("point").toArrow()
    grid = Grid.fit(_numbers(sample["point"].combine_chunks(), dims))

    rows = stored(_with_cells(points, grid, dims))
    for _ in range(rounds):
        centroids = _moved(rows, grid, centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, points, cluster in _assigned(batches, grid, centroids):
            distance = ((points - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch["_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["_id", "cluster", "distance"])

    found = stored(rows.mapInArrow(measure, f"_id {kind}, cluster int, distance long"))
    inertia = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = F.array(
        *(
            F.struct(F.lit(inertia.get(k, 0)).cast("long").alias("inertia"), F.lit(hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()).alias("sha256"))
            for k, c in enumerate(centroids.tolist())
        )
    )[F.col("cluster")]
    return found.select(
        F.col("_id").alias(vec_id), "cluster", "distance", about["inertia"].alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), about["sha256"].alias("centroid_sha256"),
    )


def cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every well-formed vector of the ``embeddings`` table."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
