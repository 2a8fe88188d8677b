"""Clusters of vectors around centroids (Lloyd's k-means), in exact whole numbers.

Comparing every vector with every centroid in full is avoided by an n-simplex projection: the
distances from a vector to a few fixed pivots place it as the apex of a simplex over them. Two
apexes give a lower and an upper bound of the distance between their vectors, so a centroid whose
lower bound exceeds another's upper bound can't be the nearest. The rest are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.staging import stored

#: Largest magnitude of a component, so that squared distances of 64 components fit in 63 bits.
_LARGEST = 1 << 27


class Simplex:
    """Places vectors by their distances to pivots. Pivots that (nearly) lie in the space of the
    earlier ones are left out, as they add nothing."""

    def __init__(self, vectors: np.ndarray, most_pivots: int):
        self.pivots, self._basis = vectors[:1], np.zeros((0, 0))
        for vector in vectors[1:]:
            if len(self.pivots) == most_pivots:
                break
            apex = self.place(self.distances(vector[None]))[0]
            if apex[-1] > 1e-3 * (1 + np.linalg.norm(apex)):
                below = np.pad(self._basis, ((0, 1), (0, 1)))
                below[-1] = apex
                self.pivots, self._basis = np.vstack((self.pivots, vector)), below

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Distance of every vector to every pivot."""
        return np.sqrt(np.stack([squared_distances(vectors, p) for p in self.pivots], axis=1).astype(float))

    def place(self, distances: np.ndarray) -> np.ndarray:
        """Apex coordinates from distances to the pivots; the last is the height over them."""
        squares = distances ** 2
        inside = np.zeros((len(squares), len(self._basis)))
        for i, corner in enumerate(self._basis):
            known = inside[:, :i] @ corner[:i]
            inside[:, i] = ((squares[:, 0] - squares[:, i + 1] + corner @ corner) / 2 - known) / corner[i]
        height = np.sqrt(np.maximum(squares[:, 0] - (inside ** 2).sum(axis=1), 0))
        return np.column_stack((inside, height))


def squared_distances(vectors: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Exact squared distance of every whole-number vector to one other."""
    apart = vectors - to
    return np.einsum("ij,ij->i", apart, apart)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray,
            centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (ties: the smaller) and squared distance to it."""
    base = sum((apexes[:, i, None] - centroid_apexes[:, i]) ** 2 for i in range(apexes.shape[1] - 1)) \
        if apexes.shape[1] > 1 else np.zeros((len(apexes), len(centroids)))
    heights = apexes[:, -1, None], centroid_apexes[:, -1]
    lower = np.sqrt(base + (heights[0] - heights[1]) ** 2)
    upper = np.sqrt(base + (heights[0] + heights[1]) ** 2)
    # Room for rounding, above all in heights near zero.
    room = 1e-3 * (1 + upper.max(axis=1, initial=0))
    possible = lower <= (upper.min(axis=1) + room)[:, None]
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    chosen = np.zeros(len(vectors), np.int32)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number])
        found = squared_distances(vectors[rows], centroid)
        closer = found < best[rows]
        best[rows[closer]], chosen[rows[closer]] = found[closer], number
    return chosen, best


def whole_vectors(table: DataFrame, size: int, scale: int, id_column: str = "vec_id",
                  vector_column: str = "embedding") -> DataFrame:
    """``(vec_id, vector)``: each component x as the integer floor(scale * x).

    Vectors of another length, with a null or non-finite component, or with one whose integer
    exceeds 2**27 (distances would leave 63 bits) are left out.
    """
    scaled = F.transform(vector_column, lambda x: x.cast("double") * scale)
    fits = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < _LARGEST, F.lit(False)))
    return table.where((F.size(vector_column) == size) & fits) \
        .select(F.col(id_column).alias("vec_id"), F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def cluster_vectors(table: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, size: int = 64,
                    scale: int = 1024, most_pivots: int = 12, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` per usable vector
    (see ``whole_vectors``).

    Centroids start as the vectors whose ids have the smallest hashes. Each round assigns every
    vector and moves each centroid to the floor of its vectors' mean; one without vectors stays.
    ``distance`` is squared; the inertias sum it over the cluster and over all. Only the sums of
    each cluster come to the driver. Repeated rows each count; an empty table gives no rows, and
    a table with fewer vectors than ``clusters`` has fewer clusters.
    """
    spark = table.sparkSession
    vectors = whole_vectors(table, size, scale, id_column, vector_column)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(order, "vector").limit(max(clusters, most_pivots)).collect()
    id_type = dict(vectors.dtypes)["vec_id"]
    schema = f"vec_id {id_type}, cluster int, distance long"
    if not first:
        return spark.createDataFrame([], schema + ", cluster_inertia long, inertia long, centroid_sha256 string")
    start = np.array([row["vector"] for row in first], np.int64)
    simplex, centroids = Simplex(start, most_pivots), start[:clusters]
    width = len(simplex.pivots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.place(simplex.distances(_matrix(batch["vector"], size).astype(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"],
                 pa.ListArray.from_arrays(np.arange(len(apexes) + 1, dtype=np.int32) * width, apexes.ravel())],
                ["vec_id", "vector", "apex"])

    placed = stored(vectors.mapInArrow(place, f"vec_id {id_type}, vector array<int>, apex array<double>"), "placed-vectors")

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray):
        apexes = simplex.place(simplex.distances(centroids))
        for batch in batches:
            if batch.num_rows:
                found = _matrix(batch["vector"], size).astype(np.int64)
                yield batch, found, *nearest(found, _matrix(batch["apex"], width), centroids, apexes)

    for _ in range(rounds):
        def add_up(batches, centroids=centroids):
            sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for _, found, chosen, _ in assigned(batches, centroids):
                for number in np.unique(chosen):
                    sums[number] += found[chosen == number].sum(axis=0)
                counts += np.bincount(chosen, minlength=len(centroids))
            yield pa.RecordBatch.from_pydict({"cluster": pa.array(range(len(centroids)), pa.int32()),
                                              "n": counts, "sums": pa.array(list(sums), pa.list_(pa.int64()))})

        totals = placed.select("vector", "apex").mapInArrow(add_up, "cluster int, n long, sums array<long>") \
            .groupBy("cluster").agg(F.sum("n").alias("n"), F.array(
                *[F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(size)]).alias("sums")).collect()
        centroids = centroids.copy()
        for row in totals:
            if row["n"]:
                centroids[row["cluster"]] = [int(s) // row["n"] for s in row["sums"]]

    def assign(batches):
        for batch, _, chosen, distances in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(chosen), pa.array(distances)],
                                             ["vec_id", "cluster", "distance"])

    result = stored(placed.mapInArrow(assign, schema), "assigned-vectors")
    prints = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    summed = F.sum(F.col("distance").cast("decimal(38,0)")).cast("long")
    # One row for each of the few clusters.
    each = result.groupBy("cluster").agg(summed.alias("cluster_inertia")) \
        .join(F.broadcast(spark.createDataFrame(prints, "cluster int, centroid_sha256 string")), "cluster")
    total = result.agg(summed.alias("inertia")).first()["inertia"]
    return result.join(F.broadcast(each), "cluster") \
        .select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256")
