"""Exact silhouettes of fitted clusters without forming pairs of points.

The mean squared distance from a point to all points of a cluster is the squared distance
to the cluster's mean plus the cluster's own mean squared deviation from it.  A finished
fit has the means, one more scan gives the deviations, and a second one the silhouettes:
n x K distances instead of n x n.  Both parts are sums of squares, so nothing cancels.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kforge.operators.fit import FitResult
from kforge.operators.kernels import RunModel, per_cluster_sums

SILHOUETTE_SCHEMA = pa.schema(
    [("run_id", pa.int64()), ("cluster_id", pa.int32()), ("size", pa.int64()), ("total", pa.float64())]
)


def point_silhouettes(run: RunModel, labels: np.ndarray, d: np.ndarray) -> np.ndarray | None:
    """Silhouette of each point from its distances ``d`` to all means.

    ``run.values`` holds the mean squared deviation of each cluster.
    """
    if np.count_nonzero(run.sizes) < 2:
        return None
    mean = np.where(run.sizes > 0, d + run.values, np.inf)
    every = np.arange(len(labels))
    size = run.sizes[labels]
    own = mean[every, labels] * size / np.maximum(size - 1, 1)
    mean[every, labels] = np.inf
    other = mean.min(axis=1)
    largest = np.maximum(own, other)
    return np.where((size > 1) & (largest > 0), (other - own) / np.where(largest > 0, largest, 1), 0.0)


def silhouette_sums(batches, model: dict):
    yield from per_cluster_sums(batches, model, point_silhouettes, SILHOUETTE_SCHEMA)


def cluster_silhouettes(fit: FitResult) -> DataFrame:
    """Mean silhouette of every cluster with points: run_id, cluster_id, size, silhouette.

    Runs with fewer than two such clusters have no rows.  A point alone in its cluster counts 0.
    """
    deviation = fit.costs().select("run_id", "cluster_id", (F.col("inertia") / F.col("size")).alias("value"))
    sums = fit.scan(silhouette_sums, "run_id bigint, cluster_id int, size bigint, total double", deviation)
    return (
        sums.groupBy("run_id", "cluster_id")
        .agg(F.sum("size").alias("size"), F.sum("total").alias("_total"))
        .select("run_id", "cluster_id", "size", (F.col("_total") / F.col("size")).alias("silhouette"))
    )
