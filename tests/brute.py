"""Small single-machine versions of the library's rules, used as test oracles.

They follow the written rules directly (sequential loops in point order), with
none of the library's distribution, so agreement is a real check.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def clean_points(points: pd.DataFrame, point_sets: pd.DataFrame) -> pd.DataFrame:
    """Latest delivery per (set_id, point_id), kept only when valid for its set's dims."""
    dims = dict(zip(point_sets.set_id, point_sets.dims))
    p = points.drop_duplicates(subset=["row_id"])
    p = p[p.point_id.notna()]
    p = p.sort_values(["set_id", "point_id", "loaded_at", "row_id"])
    latest = p.groupby(["set_id", "point_id"], as_index=False).tail(1)

    def ok(row):
        f = row.features
        if f is None:
            return False
        f = list(f)
        if len(f) != dims.get(row.set_id, -1):
            return False
        return all(v is not None and not (isinstance(v, float) and not math.isfinite(v)) for v in f)

    keep = latest[latest.apply(ok, axis=1)]
    return keep.sort_values(["set_id", "point_id"]).reset_index(drop=True)


def nearest(x: np.ndarray, cents: np.ndarray) -> tuple[int, float]:
    best, best_d = 0, None
    for c in range(cents.shape[0]):
        d = 0.0
        for j in range(x.shape[0]):
            diff = x[j] - cents[c, j]
            d += diff * diff
        if best_d is None or d < best_d:
            best, best_d = c, d
    return best, best_d


def lloyd(x: np.ndarray, k: int, cap: int = 100):
    """Lloyd k-means seeded with the first k rows; returns centroids, labels, history, inertia."""
    n = x.shape[0]
    cents = x[:k].astype(np.float64).copy()
    labels = np.zeros(n, dtype=np.int64)
    history, inertia = [], []
    for _ in range(cap):
        changes, total = 0, 0.0
        new_labels = np.zeros(n, dtype=np.int64)
        for i in range(n):
            c, d = nearest(x[i], cents)
            new_labels[i] = c
            total += d
            if c != labels[i]:
                changes += 1
        labels = new_labels
        sums = np.zeros_like(cents)
        counts = np.zeros(k, dtype=np.int64)
        for i in range(n):
            sums[labels[i]] += x[i]
            counts[labels[i]] += 1
        for c in range(k):
            if counts[c] > 0:
                cents[c] = sums[c] / counts[c]
        history.append(changes)
        inertia.append(total)
        if changes == 0:
            break
    return cents, labels, history, inertia


def lloyd_fast(x: np.ndarray, k: int, cap: int = 100, seeds: np.ndarray | None = None):
    """Same rules as :func:`lloyd`, vectorised over points (distances still summed per dimension)."""
    n, d = x.shape
    cents = (x[:k] if seeds is None else seeds).astype(np.float64).copy()
    labels = np.zeros(n, dtype=np.int64)
    history, inertia = [], []
    for _ in range(cap):
        dist = np.zeros((n, k))
        for j in range(d):
            diff = x[:, j : j + 1] - cents[None, :, j]
            dist += diff * diff
        new = np.argmin(dist, axis=1)
        history.append(int((new != labels).sum()))
        inertia.append(float(dist[np.arange(n), new].sum()))
        labels = new
        for c in range(k):
            members = labels == c
            if members.any():
                cents[c] = x[members].sum(axis=0) / members.sum()
        if history[-1] == 0:
            break
    return cents, labels, history, inertia
