"""Silhouettes, starts and stability of fits against plain NumPy versions on the sample tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from kforge.operators.fit import LloydEngine
from kforge.operators.silhouette import cluster_silhouettes
from tests import brute

POINTS = "set_id bigint, point_id bigint, features array<double>"
RUNS = "run_id bigint, set_id bigint, k int, max_iter int, dims int"


def requests(folder: str) -> dict[int, tuple[np.ndarray, np.ndarray, int, int]]:
    """Coordinates, point ids, K and cap of every table request that can run."""
    clean = brute.clean_points(pd.read_parquet(f"{folder}/points.parquet"), pd.read_parquet(f"{folder}/point_sets.parquet"))
    by_set = dict(iter(clean.groupby("set_id")))
    found = {}
    for run in pd.read_parquet(f"{folder}/fit_runs.parquet").itertuples():
        points = by_set.get(run.set_id)
        if pd.isna(run.file_id) and points is not None and 1 <= run.k <= len(points):
            x = np.array(points.features.tolist(), dtype=float)
            found[run.run_id] = x, points.point_id.to_numpy(), int(run.k), 100 if pd.isna(run.max_iter) else int(run.max_iter)
    return found


def plain_silhouettes(x: np.ndarray, labels: np.ndarray) -> dict[int, float]:
    """All pairs, point by point."""
    apart = ((x[:, None] - x) ** 2).sum(axis=2)
    clusters = np.unique(labels)
    values = []
    for i, own in enumerate(labels):
        size = (labels == own).sum()
        a = apart[i, labels == own].sum() / max(size - 1, 1)
        b = min(apart[i, labels == c].mean() for c in clusters if c != own)
        values.append(0.0 if size == 1 or max(a, b) == 0 else (b - a) / max(a, b))
    return {int(c): float(np.mean(np.array(values)[labels == c])) for c in clusters}


def test_silhouettes_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    x = np.vstack([rng.normal(size=(240, 3)), rng.normal(size=(250, 3)) * 0.2 + 1000, [[1e6, 0, 0]], [[5, 5, 5]] * 9])
    same = np.tile([[0.25, 0.5]], (40, 1))
    rows = [(1, i, p.tolist()) for i, p in enumerate(x)] + [(2, i, p.tolist()) for i, p in enumerate(same)]
    runs = [(10, 1, 6, 100, 3), (11, 1, 1, 100, 3), (12, 2, 3, 100, 2), (13, 1, 4, 1, 3)]
    fit = LloydEngine(spark, spark.createDataFrame(rows, POINTS)).fit(spark.createDataFrame(runs, RUNS))
    found = cluster_silhouettes(fit).toPandas()
    assert set(found.run_id) == {10, 13}
    for run_id, _, k, cap, _ in (runs[0], runs[3]):
        labels = brute.lloyd_fast(x, k, cap)[1]
        own = found[found.run_id == run_id].set_index("cluster_id")
        expected = plain_silhouettes(x, labels)
        assert own["size"].to_dict() == {c: int((labels == c).sum()) for c in expected}
        assert own.silhouette.to_dict() == pytest.approx(expected, abs=1e-9)


def pairs(counts: np.ndarray) -> float:
    return float((counts * (counts - 1) / 2).sum())


def plain_medians(x: np.ndarray, k: int, cap: int):
    centres, labels, turns = x[:k].copy(), np.zeros(len(x), dtype=int), 0
    while turns < cap:
        new = np.abs(x[:, None] - centres).sum(axis=2).argmin(axis=1)
        changes, labels, turns = int((new != labels).sum()), new, turns + 1
        for c in np.unique(labels):
            centres[c] = np.median(x[labels == c], axis=0)
        if not changes:
            break
    return centres, labels, turns
