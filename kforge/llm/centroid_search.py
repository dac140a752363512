"""Clusters of embeddings by exact integer k-means with a progressive Walsh-Hadamard search.

The Walsh-Hadamard transform of integer vectors is exact and keeps distances but for a
factor: the squared differences of all 64 coefficients add up to 64 times the squared
distance.  The nearest centroid is therefore searched coefficient by coefficient, coarse
patterns first.  After each group of coefficients, the centroids whose difference so far is
already greater than the whole difference of a centroid that has been worked out are
dropped.  What is left at the end has all 64 coefficients and an exact distance.

Centroids, at most ``CLUSTERS`` times 64 integers, go to every task.  The tasks send back
counts and sums, which Spark adds up; the vectors themselves are read once a round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kforge.llm.components import stored
from kforge.session import ship_package

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
SCALE = 256
SALT = "2:"
GROUP = 8
#: Components from here on would take squared distances beyond 64 bits.
LIMIT = 65536.0


def walsh_hadamard(x: np.ndarray) -> np.ndarray:
    """Coefficients of the rows of an integer matrix, patterns with few changes of sign first."""
    rows, n = x.shape
    signs = np.ones((1, 1), dtype=np.int64)
    step = 1
    while step < n:
        pairs = x.reshape(rows, n // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, n)
        signs = np.block([[signs, signs], [signs, -signs]])
        step *= 2
    return x[:, np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1), kind="stable")]


def nearest_centroids(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row, the smallest if several are, and the squared distance."""
    if not len(x):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    rows, places = walsh_hadamard(x), walsh_hadamard(centroids)
    every = np.arange(len(x))

    def difference(vector: np.ndarray, centroid: np.ndarray, part: slice) -> np.ndarray:
        apart = rows[vector, part] - places[centroid, part]
        return np.einsum("ij,ij->i", apart, apart)

    first = slice(0, GROUP)
    so_far = np.stack([difference(every, np.full(len(x), c), first) for c in range(len(places))], axis=1)
    likely = so_far.argmin(axis=1)
    bound = so_far[every, likely] + difference(every, likely, slice(GROUP, None))
    vector, centroid = np.nonzero(so_far <= bound[:, None])
    so_far = so_far[vector, centroid]
    for at in range(GROUP, x.shape[1], GROUP):
        so_far += difference(vector, centroid, slice(at, at + GROUP))
        open_ = so_far <= bound[vector]
        vector, centroid, so_far = vector[open_], centroid[open_], so_far[open_]
    # Pairs stand in order of vector and centroid; of equal distances the first one stays.
    order = np.lexsort((centroid, so_far, vector))
    best = order[np.append(True, vector[order][1:] != vector[order][:-1])]
    return centroid[best], so_far[best] // x.shape[1]


def matrix_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, DIMENSIONS)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the floored mean of their vectors; those without vectors stay."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(centroids), dtype=np.int64)
        total = np.zeros(centroids.shape, dtype=np.int64)
        for batch in batches:
            x = matrix_of(batch)
            cluster, _ = nearest_centroids(x, centroids)
            count += np.bincount(cluster, minlength=len(centroids))
            np.add.at(total, cluster, x)
        filled = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict(
            {
                "cluster": pa.array(filled, pa.int32()),
                "n": pa.array(count[filled]),
                "total": pa.array(list(total[filled]), pa.list_(pa.int64())),
            }
        )

    parts = vectors.select("vector").mapInArrow(sums, "cluster int, n bigint, total array<bigint>")
    added = parts.groupBy("cluster").agg(F.sum("n"), *[F.sum(F.col("total")[i]) for i in range(DIMENSIONS)])
    moved = centroids.copy()
    for cluster, n, *total in added.collect():
        moved[cluster] = [t // n for t in total]
    return moved


def cluster_vectors(embeddings: DataFrame) -> DataFrame:
    """Cluster of every vector of 64 finite components among ``CLUSTERS`` centroids.

    ``embeddings`` has ``vec_id`` and ``embedding``, an array of numbers; a component ``x`` counts
    as ``floor(256 * x)``.  The first centroids are the vectors whose salted ids have the smallest
    SHA-256; there are fewer if there are fewer vectors.  ``ROUNDS`` rounds move them.

    Returns one row per row with such a vector: ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256`` of the centroid's components in decimal, joined by commas.  Vectors that are
    null, of another length or hold null or non-finite components have no row.  Vectors with a
    component of ``LIMIT`` or more in size take no part and have nulls instead of a cluster.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    vector = F.col("embedding").cast("array<double>")
    sound = (F.size(vector) == DIMENSIONS) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    small = F.forall(vector, lambda x: F.abs(x) < LIMIT)
    whole = F.when(small, F.transform(vector, lambda x: F.floor(x * SCALE)))
    given = stored(embeddings.where(sound).select("vec_id", whole.alias("vector")), "whole-vectors")
    vectors = given.where("vector is not null")

    drawn = F.sha2(F.concat(F.lit(SALT), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(CLUSTERS).collect()
    centroids = np.array([r.vector for r in first], dtype=np.int64).reshape(len(first), DIMENSIONS)
    for _ in range(ROUNDS if first else 0):
        centroids = moved_centroids(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest_centroids(matrix_of(batch), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                ["vec_id", "cluster", "distance"],
            )

    key = embeddings.schema["vec_id"].dataType.simpleString()
    assigned = stored(vectors.mapInArrow(assign, f"vec_id {key}, cluster int, distance bigint"), "clusters")
    sizes = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    inertia = sum(r.cluster_inertia for r in sizes)
    clusters = spark.createDataFrame(
        [(r.cluster, r.cluster_inertia, inertia, digests[r.cluster]) for r in sizes],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    too_large = given.where("vector is null").select(
        "vec_id", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("bigint").alias("distance")
    )
    # One row for each of at most CLUSTERS clusters.
    found = assigned.unionByName(too_large).join(F.broadcast(clusters), "cluster", "left")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
