"""Clusters of vectors around centroids, with few distances computed after the first round.

Each vector remembers a lower bound of its distance to every centroid but its own. Centroids move from round to round,
and the bound has to be loosened by what the nearest other centroid can have gained. The full length of its move is
safe but far too much for most vectors. All vectors of a cluster lie in a sphere, known by its centroid and its most distant
vector, and the plane through the sphere's centre and both places of the moved centroid shows how much closer any point
of the sphere can get: the move's length times the cosine of the smallest angle between the move and the line from
its middle to the sphere. Vectors closer to their own centroid than the loosened bound stay; only the ambiguous rest
is compared with all centroids.

Components are integers and distances exact, so bounds save work but never change a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm.vectors import is_usable, lists, matrix, scaled, stored
from supplylens.session import work_dir

_REACH = 1 << 26  # largest integer component: squared distances then fit into 64 bits for up to 512 components
_SLACK = 1e-9  # relative margin for the rounding of bounds


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, how much closer any other centroid can have come to a vector of the cluster.

    `radius` holds the distance of each cluster's most distant vector from its old centroid.
    """
    old, new = old.astype(np.float64), new.astype(np.float64)
    move, middle = new - old, (old + new) / 2
    length = np.linalg.norm(move, axis=1)
    seen = old[:, None, :] - middle  # from the middle of each move (second index) to each sphere
    away = np.linalg.norm(seen, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((seen * move).sum(2) / (away * length), -1, 1))
        half_width = np.arcsin(np.clip(radius[:, None] / away, 0, 1))
    inside = (away <= radius[:, None]) | (length == 0)
    gain = length * np.where(inside, 1, np.clip(np.cos(np.maximum(angle - half_width, 0)), 0, 1))
    np.fill_diagonal(gain, 0)
    return gain.max(1, initial=0) * (1 + _SLACK)


def assign(
    points: np.ndarray, centroids: np.ndarray, cluster: np.ndarray, bound: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """New cluster, squared distance and bound of each point, from its cluster and loosened bound (-1: none yet)."""
    distance = np.square(points - centroids[cluster]).sum(1)
    near = np.sqrt(distance)
    open_ = np.flatnonzero((cluster < 0) | (near + _SLACK * (1 + near) >= bound))
    if len(open_):
        some = points[open_]
        every = np.stack([np.square(some - centroid).sum(1) for centroid in centroids], 1)
        cluster, distance, bound = cluster.copy(), distance.copy(), bound.copy()
        cluster[open_] = every.argmin(1)
        distance[open_] = every.min(1)
        every[np.arange(len(open_)), cluster[open_]] = np.iinfo(np.int64).max
        bound[open_] = np.sqrt(every.min(1)) * (1 - _SLACK)
    return cluster, distance, bound


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1
) -> tuple[DataFrame, np.ndarray]:
    """`vec_id`, `cluster` and squared `distance` from its centroid for each vector, and the integer centroids.

    Reads `vec_id` and `embedding`; other columns are ignored. Only vectors of `dimensions` components, none null or
    non-finite, get a row. A component x counts as floor(scale * x), held within +-2^26. The first centroids are the
    vectors whose `seed:vec_id` has the smallest SHA-256, repeated rows included; with fewer vectors than `clusters`
    there are fewer centroids. Ties go to the smaller cluster number, and a cluster left without vectors keeps its
    centroid. An empty table gives no rows and no centroids.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "centroids")
    fits = is_usable("embedding") & (F.size("embedding") == dimensions)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = scaled(matrix(batch["embedding"], dimensions), scale, _REACH)
            yield pa.record_batch([batch["vec_id"], lists(points.astype(np.int32))], ["vec_id", "point"])

    usable = vectors.where(fits).select(F.col("vec_id").cast("long"), "embedding")
    points = stored(usable.mapInArrow(begin, "vec_id long, point array<int>"), f"{folder}/points")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(F.asc_nulls_last(drawn), "point").limit(clusters).select("point").collect()
    centroids = np.array([row.point for row in first], np.int64).reshape(-1, dimensions)
    new = {"cluster": F.lit(-1), "distance": F.lit(0).cast("long"), "bound": F.lit(0.0)}
    state, loose = points.withColumns(new), np.zeros(len(centroids))
    if not len(centroids):
        return state.drop("point", "bound"), centroids
    for turn in range(rounds + 1):
        state = stored(_reassigned(state, centroids, loose), f"{folder}/{turn}")
        if turn < rounds:
            moved, radius = _moved(state, centroids)
            centroids, loose = moved, loosening(centroids, moved, radius)
    return state.select("vec_id", "cluster", "distance"), centroids


def _reassigned(state: DataFrame, centroids: np.ndarray, loose: np.ndarray) -> DataFrame:
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = batch["cluster"].to_numpy()
            points = matrix(batch["point"], centroids.shape[1]).astype(np.int64)
            found = assign(points, centroids, cluster, batch["bound"].to_numpy() - loose[cluster])
            columns = [batch["vec_id"], batch["point"], pa.array(found[0].astype(np.int32)), *map(pa.array, found[1:])]
            yield pa.record_batch(columns, batch.schema.names)

    return state.mapInArrow(step, state.schema)


def _moved(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The floored means of all clusters, and the distance of each one's most distant vector from its old centroid."""
    sums = [F.sum(F.col("point")[place]) for place in range(centroids.shape[1])]
    moved, radius = centroids.copy(), np.zeros(len(centroids))
    for row in state.groupBy("cluster").agg(F.count("*"), F.max("distance"), *sums).collect():
        moved[row[0]] = [total // row[1] for total in row[3:]]
        radius[row[0]] = np.sqrt(row[2]) * (1 + _SLACK)
    return moved, radius


def digests(centroids: np.ndarray) -> list[str]:
    """SHA-256 of each centroid's integers, joined by commas."""
    return [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
