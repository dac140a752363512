"""Clusters and whitened components of embeddings against plain NumPy versions."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from kforge.llm.centroid_search import cluster_vectors, nearest_centroids, walsh_hadamard
from kforge.llm.whitening import whiten_vectors

SCHEMA = "vec_id bigint, embedding array<double>, row string"


@pytest.fixture(scope="module")
def vectors() -> list[list[float]]:
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(12, 64))
    x = centres[rng.integers(0, 12, 400)] + rng.normal(size=(400, 64)) * 0.3
    x[50:90] = x[0]
    x[90:95] = 0.0
    return x.tolist()


@pytest.fixture(scope="module")
def table(spark, vectors):
    """The vectors, and rows that hold no sound vector of 64 components."""
    odd = [None, [], [1.0] * 63, [1.0] * 63 + [None], [1.0] * 63 + [float("nan")], [1.0] * 63 + [float("inf")]]
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate([*vectors, *odd])], SCHEMA)


def plain_clusters(vectors, clusters=40, rounds=5):
    x = [[int(np.floor(256 * c)) for c in v] for v in vectors]
    order = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [x[i] for i in order[:clusters]]
    for turn in range(rounds + 1):
        distances = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for v in x]
        labels = [d.index(min(d)) for d in distances]
        if turn == rounds:
            return labels, [min(d) for d in distances], centroids
        for c in set(labels):
            own = [v for v, label in zip(x, labels) if label == c]
            centroids[c] = [sum(column) // len(own) for column in zip(*own)]


def test_clusters_equal_a_plain_search(table, vectors):
    labels, distances, centroids = plain_clusters(vectors)
    rows = sorted(cluster_vectors(table).collect())
    assert [(r.vec_id, r.cluster, r.distance) for r in rows] == list(zip(range(400), labels, distances))
    assert {r.inertia for r in rows} == {sum(distances)}
    for r in rows:
        assert r.cluster_inertia == sum(d for d, label in zip(distances, labels) if label == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_transform_keeps_distances_and_ties_go_to_the_first():
    rng = np.random.default_rng(3)
    x, c = rng.integers(-500, 500, (200, 64)), rng.integers(-500, 500, (7, 64))
    plain = ((x[:, None] - c) ** 2).sum(axis=2)
    assert (((walsh_hadamard(x)[:, None] - walsh_hadamard(c)) ** 2).sum(axis=2) == 64 * plain).all()
    c = np.vstack([c, c[:3], -c])
    plain = ((x[:, None] - c) ** 2).sum(axis=2)
    cluster, distance = nearest_centroids(x, c)
    assert (cluster == plain.argmin(axis=1)).all() and (distance == plain.min(axis=1)).all()


def test_few_vectors_and_too_large_ones(spark):
    rows = [(1, [0.5] * 64, ""), (2, [1e300] * 64, ""), (None, [0.5] * 64, "")]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found) == [(0, 0, 0), (1, 0, 0), (2, None, None)]
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_whitened_components(table, vectors):
    x = np.floor(256 * np.array(vectors)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    rows = sorted(whiten_vectors(table).collect())
    assert [(r.vec_id, r.component) for r in rows] == [(i, c) for i in range(400) for c in range(1, 5)]
    assert {r.n for r in rows} == {n} and max(r.identity_error for r in rows) < 1e-9
    deviations = ((n * x - sums) ** 2).sum(axis=1)
    assert [r.deviation for r in rows[::4]] == deviations.tolist()
    for c in range(4):
        plain = (x - sums / n) @ directions[:, -1 - c] / np.sqrt(values[-1 - c])
        own = np.array([r.whitened for r in rows[c::4]])
        assert min(np.abs(own - plain).max(), np.abs(own + plain).max()) < 1e-8
        assert rows[c].explained == pytest.approx(values[-1 - c] / np.trace(covariance), rel=1e-9)


def test_nothing_to_whiten(spark):
    assert whiten_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whiten_vectors(spark.createDataFrame([(1, [2.0, 3.0], "")] * 3, SCHEMA)).collect() == []
    flat = whiten_vectors(spark.createDataFrame([(i, [float(i), 1.0], "") for i in range(3)], SCHEMA)).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 6)) for r in flat) == [
        (0, 1, 1.224745), (1, 1, 0.0), (2, 1, 1.224745),
    ]
