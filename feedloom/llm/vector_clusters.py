"""Clusters vectors around centroids, in whole numbers and therefore exactly.

The nearest centroid is found without comparing all components.  Centroids are
sorted by the sum of their components, and each vector looks at them outward
from its own sum: a centroid whose sum differs too much can't be the nearest,
nor can any beyond it.  One whose spread around its mean differs too much is
skipped.  Only the others are compared in full.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.batches import map_batches, stored

LARGEST = 65536
"""Components below this keep all sums and squared distances within 64 bits."""


def whole_vectors(vectors: DataFrame, size: int, scale: int, column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``parts``: each component times ``scale``, rounded down.

    Vectors of another length are left out, and so are those with a component
    that is null, not a number, infinite or ``LARGEST`` or more; null vectors too.
    """

    def scaled(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.floor(batch.column(1).flatten().to_numpy().astype(np.float64) * scale).astype(np.int32)
        bounds = np.arange(batch.num_rows + 1, dtype=np.int32) * size
        return pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(bounds, values)], ["vec_id", "parts"])

    usable = (F.size(column) == size) & F.forall(column, lambda x: F.abs(x) < LARGEST)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return map_batches(vectors.where(usable).select("vec_id", column), lambda: scaled, f"vec_id {kind}, parts array<int>")


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (the smaller one in a tie) and its squared distance."""
    n, size = vectors.shape

    def sums_and_spreads(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = rows.sum(axis=1)
        return sums, np.sqrt(np.maximum(size * np.einsum("ij,ij->i", rows, rows) - sums * sums, 0).astype(np.float64))

    sums, spreads = sums_and_spreads(vectors)
    middle, width = sums_and_spreads(centroids)
    order = np.argsort(middle, kind="stable")
    middle, width = middle[order], width[order]
    right = np.searchsorted(middle, sums)
    left = right - 1
    best, distance = np.full(n, len(centroids)), np.full(n, np.iinfo(np.int64).max // size)
    active = np.arange(n)
    for _ in centroids:
        apart_left = np.where(left[active] >= 0, sums[active] - middle[left[active]], np.iinfo(np.int64).max)
        beyond = right[active] == len(middle)
        apart_right = np.where(beyond, np.iinfo(np.int64).max, middle[np.where(beyond, 0, right[active])] - sums[active])
        goes_left = apart_left <= apart_right
        place = np.where(goes_left, left[active], right[active])
        apart = np.minimum(apart_left, apart_right)
        left[active] -= goes_left
        right[active] += ~goes_left
        # A squared distance times the number of components is at least the squared difference of the sums.
        near = apart * apart <= distance[active] * size
        active, place, apart = active[near], place[near], apart[near].astype(np.float64)
        if not len(active):
            break
        bound = apart ** 2 + (spreads[active] - width[place]) ** 2
        close = bound * (1 - 1e-9) - 1 <= distance[active].astype(np.float64) * size
        rows, number = active[close], order[place[close]]
        gap = vectors[rows] - centroids[number]
        found = np.einsum("ij,ij->i", gap, gap)
        wins = (found < distance[rows]) | ((found == distance[rows]) & (number < best[rows]))
        best[rows[wins]], distance[rows[wins]] = number[wins], found[wins]
    return best, distance


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("parts").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray, rows: int = 4000) -> np.ndarray:
    """The centroids after one round: the mean of the vectors nearest to each, rounded down; those without any stay.

    Each task adds up its own vectors, so that only sums are sent.
    """
    count, size = centroids.shape

    def add(batches):
        sums = np.zeros((count, size + 1), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = _matrix(batch.slice(start, rows))
                cluster, _ = nearest_centroids(part, centroids)
                by_cluster = np.argsort(cluster, kind="stable")
                edges = np.flatnonzero(np.diff(cluster[by_cluster], prepend=-1))
                ones = np.column_stack([np.ones(len(part), np.int64), part])
                sums[cluster[by_cluster[edges]]] += np.add.reduceat(ones[by_cluster], edges, axis=0)
        used = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *map(pa.array, sums[used].T)], ["cluster", *names])

    names = [f"s{i}" for i in range(size + 1)]
    sums = vectors.select("parts").mapInArrow(add, f"cluster int, {', '.join(f'{name} long' for name in names)}")
    moved = centroids.copy()
    for cluster, n, *total in sums.groupBy("cluster").agg(*map(F.sum, names)).collect():
        moved[cluster] = [each // n for each in total]
    return moved


def cluster_vectors(vectors: DataFrame, centroids: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of all whole ``vectors``, and the final centroids.

    The centroids are moved in each of ``rounds`` rounds before vectors are
    assigned a last time.  Repeated rows count each time.  Without any
    centroid the result is empty.
    """
    if not len(centroids):
        vectors, rounds = vectors.where(F.lit(False)), 0
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)

    def assign(batch: pa.RecordBatch) -> pa.RecordBatch:
        cluster, distance = nearest_centroids(_matrix(batch), centroids)
        return pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                          ["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return map_batches(vectors, lambda: assign, f"vec_id {kind}, cluster int, distance long", rows=4000), centroids


def chosen_centroids(vectors: DataFrame, number: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order; ids that are null are never chosen."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.where("vec_id is not null").orderBy(digest, "parts").limit(number).select("parts").collect()
    return np.array([row["parts"] for row in first], np.int64)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and squared distance of every vector after five rounds from 40 chosen ones, with the sums of the distances."""
    vectors = stored(whole_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"), 64, 256), "whole_vectors")
    found, centroids = cluster_vectors(vectors, chosen_centroids(vectors, 40, 2), rounds=5)
    found = stored(found, "vector_clusters")
    sums = {row["cluster"]: row["n"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    texts = [hashlib.sha256(",".join(map(str, each.tolist())).encode()).hexdigest() for each in centroids]

    def of_cluster(values: list, kind: str) -> Column:
        return F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))

    return found.select("vec_id", "cluster", "distance", of_cluster([sums.get(i, 0) for i in range(len(centroids))], "long").alias("cluster_inertia"),
                        F.lit(sum(sums.values())).cast("long").alias("inertia"), of_cluster(texts, "string").alias("centroid_sha256"))
