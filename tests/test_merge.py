"""Physical layout of point state: the bucketed upsert of deliveries and the by-set layout of fit points."""

from __future__ import annotations

from datetime import datetime, timedelta
from kforge.sources import fs

SCHEMA = "row_id bigint, set_id bigint, point_id bigint, features array<double>, loaded_at timestamp"
T0 = datetime(2024, 1, 1)


def _rows():
    """Made-up deliveries: copies, re-deliveries out of order, a hot point, nulls and NaN."""
    rows, rid = [], 0
    for p in range(40):
        rid += 1
        rows.append((rid, 1, p, [float(p), 1.0], T0 + timedelta(hours=p)))
    # a hot point delivered 300 times, the winner in the middle of the stream
    for i in range(300):
        rid += 1
        at = T0 + timedelta(days=2, minutes=(i * 37) % 300)
        rows.append((rid, 2, 7, [float(i), float("nan") if i % 5 == 0 else 0.0], at))
    # a correction that arrives before the row it replaces, with equal loaded_at ties
    rows.append((1001, 3, 1, [1.0], T0 + timedelta(days=5)))
    rows.append((1000, 3, 1, [2.0], T0 + timedelta(days=5)))
    rows.append((1002, 3, 1, None, T0 + timedelta(days=1)))
    # a row without point id is never merged
    rows.append((1003, 3, None, [3.0], T0))
    # exact copies of rows
    rows += [rows[3], rows[50], rows[-2]]
    return rows


def _current_rows(df):
    return sorted(
        (r["set_id"], r["point_id"], r["row_id"], r["deliveries"])
        for r in df.select("set_id", "point_id", "row_id", "deliveries").collect()
    )


def test_points_laid_out_by_set_keep_every_row_in_key_order(spark, data_dir):
    from kforge.plans.base import Workspace

    folder = f"{data_dir}/odd"
    plain = Workspace(spark, folder).clean
    laid = Workspace(spark, folder, by_set=True).clean
    key = ("set_id", "point_id", "row_id")
    assert sorted(tuple(r) for r in laid.select(*key).collect()) == sorted(tuple(r) for r in plain.select(*key).collect())
    parts = laid.select("set_id", "point_id").rdd.glom().map(lambda rows: [tuple(r) for r in rows]).collect()
    spans = []
    for rows in parts:
        assert rows == sorted(rows)
        if rows:
            spans.append((rows[0], rows[-1]))
    for (_, hi), (lo, _) in zip(spans, spans[1:]):
        assert hi < lo
