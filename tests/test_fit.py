"""The Lloyd engine: small cases with known answers, and whole fits against a sequential NumPy fit."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from kforge.operators import fit, kernels
from kforge.operators.fit import LloydEngine
from kforge.operators.kernels import nearest, nearest_labels
from tests import brute

# (points, K, cap, final centroids, final labels, label changes per iteration)
GOLDEN = {
    "converges": ([0, 1, 10, 11], 2, 100, [[0.5], [10.5]], [0, 0, 1, 1], [3, 1, 0]),
    "poor_optimum": ([[0, 0], [0, 2], [10, 0], [10, 2]], 2, 100, [[5, 0], [5, 2]], [0, 1, 0, 1], [2, 0]),
    "tie_to_lowest": ([0, 2, 1], 2, 100, [[0.5], [2]], [0, 1, 0], [1, 0]),
    "empty_cluster_stays": ([5, 5, 20, 0, 10], 3, 100, [[5], [5], [20]], [0, 0, 2, 0, 0], [1, 0]),
    "empty_cluster_wins_back": ([5, 5, 20, 8], 3, 100, [[8], [5], [20]], [1, 1, 2, 0], [1, 2, 0]),
    "labels_lag_at_cap": ([0, 1, 10, 13], 2, 1, [[0], [8]], [0, 1, 1, 1], [3]),
    "all_seeds_equal": ([5, 5, 0, 20], 2, 100, [[7.5], [5]], [0, 0, 0, 0], [0]),
    "one_cluster": ([1, 2, 6], 1, 100, [[3]], [0, 0, 0], [0]),
    "k_equals_n": ([3, 1, 2], 3, 100, [[3], [1], [2]], [0, 1, 2], [2, 0]),
}


def _points(spark, pts, set_id=1):
    rows = [(set_id, i, [float(v) for v in (p if isinstance(p, list) else [p])]) for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "set_id bigint, point_id bigint, features array<double>")


def _runs(spark, rows):
    return spark.createDataFrame(rows, "run_id bigint, set_id bigint, k int, max_iter int, dims int")


@pytest.mark.parametrize("case", sorted(GOLDEN))
def test_golden_case(spark, case):
    pts, k, cap, cents, labels, history = GOLDEN[case]
    dims = len(pts[0]) if isinstance(pts[0], list) else 1
    result = LloydEngine(spark, _points(spark, pts)).fit(_runs(spark, [(7, 1, k, cap, dims)]))
    got = result.centroids().orderBy("cluster_id").collect()
    assert [list(r.centroid) for r in got] == [[float(v) for v in c] for c in cents]
    lab = result.labels().orderBy("point_id").collect()
    assert [r.cluster_id for r in lab] == labels
    assert [r.changes for r in result.history().orderBy("iteration").collect()] == history
    assert all(r.iterations == len(history) for r in got)
    assert [r.size for r in got] == [labels.count(c) for c in range(k)]


def test_golden_cases_together_match_separately(spark):
    """Many runs on several sets in one fit give the same answers as one run at a time."""
    frames, runs = [], []
    for i, case in enumerate(sorted(GOLDEN)):
        pts, k, cap, _, _, _ = GOLDEN[case]
        dims = len(pts[0]) if isinstance(pts[0], list) else 1
        frames.append(_points(spark, pts, set_id=100 + i))
        runs.append((i, 100 + i, k, cap, dims))
    points = frames[0]
    for f in frames[1:]:
        points = points.unionByName(f)
    result = LloydEngine(spark, points, max_model_bytes=200).fit(_runs(spark, runs))
    for i, case in enumerate(sorted(GOLDEN)):
        _, k, _, cents, labels, history = GOLDEN[case]
        got = result.centroids().filter(f"run_id = {i}").orderBy("cluster_id").collect()
        assert [list(r.centroid) for r in got] == [[float(v) for v in c] for c in cents]
        hist = result.history().filter(f"run_id = {i}").orderBy("iteration").collect()
        assert [r.changes for r in hist] == history


def test_equal_requests_are_fitted_once(spark, monkeypatch):
    """Requests for the same set and K share their iterations up to the lower cap."""
    asked = []
    model_of = fit.model_of
    monkeypatch.setattr(fit, "model_of", lambda states, **more: asked.append(len(states)) or model_of(states, **more))
    pts, k, _, cents, labels, history = GOLDEN["converges"]
    result = LloydEngine(spark, _points(spark, pts)).fit(_runs(spark, [(1, 1, k, 100, 1), (2, 1, k, 1, 1), (3, 1, k, 9, 1)]))
    assert asked == [1] * len(history)
    turns = {r.run_id: r.iterations for r in result.runs().collect()}
    assert turns == {1: len(history), 2: 1, 3: len(history)}
    got = result.centroids().filter("run_id = 3").orderBy("cluster_id").collect()
    assert [r.centroid for r in got] == cents
    ends = result.assignments().filter("run_id != 2").orderBy("run_id", "point_id").collect()
    assert [r.cluster_id for r in ends] == labels * 2


@pytest.mark.parametrize("scale", [1.0, 1e-30, 1e25, 1e200])
def test_estimated_labels_are_the_exact_ones(scale):
    rng = np.random.default_rng(4)
    for dims, k in ((1, 7), (3, 300), (12, 5)):
        for x, c in (
            (rng.normal(size=(5000, dims)), rng.normal(size=(k, dims))),
            (rng.integers(-2, 3, (5000, dims)).astype(float), rng.integers(-2, 3, (k, dims)).astype(float)),
            (rng.normal(size=(5000, dims)) + 1e6, rng.normal(size=(k, dims)) + 1e6),
        ):
            assert (nearest_labels(x * scale, c * scale) == nearest(x * scale, c * scale)[0]).all()


def test_a_far_centroid_leaves_the_other_estimates_certain(monkeypatch):
    rng = np.random.default_rng(8)
    x, c = rng.normal(size=(5000, 3)), np.vstack([rng.normal(size=(6, 3)), [[1e7, -1e7, 1e7]]])
    right, asked = nearest(x, c)[0], []
    monkeypatch.setattr(kernels, "nearest", lambda rows, c: asked.append(len(rows)) or nearest(rows, c))
    assert (nearest_labels(x, c) == right).all()
    assert sum(asked) < 50


def test_packed_points_of_one_set_are_dealt_to_all_tasks(spark):
    rows = spark.range(0, 80_000, 1, 1).selectExpr("1L AS set_id", "id AS point_id", "array(double(id)) AS features")
    engine = LloydEngine(spark, rows)
    held = engine._packed({1}).rdd.mapPartitions(lambda found: [sum(r.n for r in found)]).collect()
    assert sum(held) == 80_000 and len(held) % spark.sparkContext.defaultParallelism == 0
    assert max(held) <= 40_000


def _clean_by_set(folder):
    pts = pd.read_parquet(f"{folder}/points.parquet")
    sets = pd.read_parquet(f"{folder}/point_sets.parquet")
    clean = brute.clean_points(pts, sets)
    return {s: g for s, g in clean.groupby("set_id")}, sets


def test_k_above_point_count_is_refused(spark):
    with pytest.raises(ValueError):
        LloydEngine(spark, _points(spark, [1, 2])).fit(_runs(spark, [(1, 1, 3, 10, 1)]))


def test_later_iterations_sum_only_points_that_change(spark, monkeypatch):
    """Large sets: the same fit as one that sums all points, with far-off values and far from the origin."""
    monkeypatch.setattr(fit, "CHANGES_FROM", 1000)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(6000, 2)) + rng.integers(0, 4, (6000, 1)) + 1e3
    x[[50, 3000]] = [[1e7, -1e7], [-1e9, 1e9]]
    summed = []
    advance = fit.RunState.advance
    monkeypatch.setattr(fit.RunState, "advance", lambda s, found: summed.append(s.scatter is None) or advance(s, found))
    result = LloydEngine(spark, _points(spark, x.tolist())).fit(_runs(spark, [(1, 1, 7, 25, 2)]))
    centroids, labels, changes, inertia = brute.lloyd_fast(x, 7, 25)
    rows = result.history().orderBy("iteration").collect()
    assert [r.changes for r in rows] == changes
    assert np.allclose([r.inertia for r in rows], inertia, rtol=1e-9)
    got = result.centroids().orderBy("cluster_id").collect()
    assert np.allclose([r.centroid for r in got], centroids, rtol=1e-12, atol=1e-9)
    assert [r.size for r in got] == np.bincount(labels, minlength=7).tolist()
    assert summed.count(True) <= 8 < summed.count(False)


def test_long_fits_need_few_jobs(spark, monkeypatch):
    """Late iterations of a long fit are made together, up to each request's own cap, with the same results."""
    x = np.random.default_rng(5).random((9000, 2)) + 100
    calls = []
    for name in ("iterate", "iterate_near"):
        step = getattr(LloydEngine, name)
        monkeypatch.setattr(LloydEngine, name, lambda *a, step=step: calls.append(any(s.active for s in a[1])) or step(*a))
    caps = {1: 200, 2: 31, 3: 200}
    engine = LloydEngine(spark, _points(spark, x.tolist()))
    result = engine.fit(_runs(spark, [(r, 1, 6 + r // 3, cap, 2) for r, cap in caps.items()]))
    history, centroids = result.history().toPandas(), result.centroids().toPandas()
    for r, cap in caps.items():
        expected, labels, changes, inertia = brute.lloyd_fast(x, 6 + r // 3, cap)
        mine = history[history.run_id == r].sort_values("iteration")
        assert mine.changes.tolist() == changes
        assert np.allclose(mine.inertia, inertia, rtol=1e-9)
        mine = centroids[centroids.run_id == r].sort_values("cluster_id")
        assert np.allclose(np.stack(mine.centroid), expected, rtol=1e-12, atol=1e-9)
        assert mine["size"].tolist() == np.bincount(labels, minlength=6 + r // 3).tolist()
    assert sum(calls) < history.iteration.max() / 2


@pytest.mark.parametrize("scale", [1e-30, 1.0, 1e200])
def test_points_away_from_borders_keep_their_label(scale):
    rng = np.random.default_rng(6)
    x, c = rng.normal(size=(5000, 3)), rng.normal(size=(8, 3))
    run = kernels.RunModel(1, c * scale, (c + rng.normal(size=c.shape) / 500) * scale)
    times, labels = kernels.moves_to_change(x * scale, run), nearest(x * scale, run.centroids)[0]
    for reach in (1, 5, 20):
        away = rng.normal(size=c.shape)
        away *= (reach * kernels.last_moves(run) / np.linalg.norm(away, axis=1))[:, None]
        safe = times >= reach
        assert (nearest(x * scale, run.centroids + away)[0] == labels)[safe].all()
        assert scale > 1e100 or safe.mean() > 0.5
