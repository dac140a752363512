"""Comparison of job results with expected rows: as multisets, doubles within a tolerance."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = (
    "point_sets", "points", "point_files", "point_lines", "binary_chunks",
    "fit_runs", "given_centroids", "given_labels", "part",
)


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, float(v), ""))
        else:
            out.append((2, 0.0, str(v)))
    return tuple(out)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str], tol: float = 1e-9):
    """Same number of rows and, after sorting by the non-float columns, equal rows."""
    a = [tuple(_norm(r[c]) for c in columns) for _, r in actual.iterrows()]
    e = [tuple(_norm(r[c]) for c in columns) for _, r in expected.iterrows()]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    exact = [
        i
        for i in range(len(columns))
        if not any(isinstance(r[i], tuple) or (isinstance(r[i], float) and not r[i].is_integer()) for r in a + e)
    ]

    def sort_key(r):
        return tuple(_key([r[i] for i in exact])) + tuple(_key([r[i] for i in range(len(r)) if i not in exact]))

    a.sort(key=sort_key)
    e.sort(key=sort_key)
    for x, y in zip(a, e):
        assert _close(x, y, tol), f"row {x} differs from expected {y}"
