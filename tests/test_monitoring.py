"""Models in force, weekly drift and customer segments against plain pandas versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from kforge.operators.ordering import carried_forward
from kforge.plans import monitoring
from tests import brute


def test_values_carried_over_many_partitions(spark):
    rng = np.random.default_rng(4)
    rows = [(int(g), int(t), None if rng.random() < 0.9 else int(t) * 10) for g in range(4) for t in rng.permutation(150)]
    table = spark.createDataFrame(rows, "grp bigint, t bigint, v bigint")
    expected = pd.DataFrame(sorted(rows), columns=["grp", "t", "v"], dtype="Int64")
    expected["last"] = expected.groupby("grp").v.ffill()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        for parts in (1, 9, 60):
            got = sorted(map(tuple, carried_forward(table, ["grp"], ["t"], "v", parts).drop("v").collect()))
            assert got == [(g, t, None if pd.isna(last) else last) for g, t, _, last in expected.itertuples(index=False)]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def clean(folder: str) -> pd.DataFrame:
    return brute.clean_points(pd.read_parquet(f"{folder}/points.parquet"), pd.read_parquet(f"{folder}/point_sets.parquet"))


def test_weekly_drift(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    points = clean(folder)
    points["week"] = (points.observed_at.dt.normalize() - pd.to_timedelta(points.observed_at.dt.dayofweek, "D")).dt.date
    groups = {key: np.array(g.features.tolist()) for key, g in points.groupby(["set_id", "week"])}
    rows = monitoring.weekly_drift(spark, folder).toPandas().sort_values("week")
    assert len(rows) == sum(x.shape[1] for x in groups.values())
    for _, series in rows.groupby(["set_id", "dim"]):
        past = None
        for r in series.itertuples():
            values = np.sort(groups[r.set_id, r.week][:, r.dim])
            assert r.n == len(values)
            for share, q in zip(monitoring.SHARES, (r.q05, r.q25, r.q50, r.q75, r.q95)):
                first, last = np.searchsorted(values, q) + 1, np.searchsorted(values, q, side="right")
                assert first <= last and first - 1 - 0.005 * r.n <= share * r.n <= last + 1 + 0.005 * r.n
            if past is None or past.q75 == past.q25:
                assert pd.isna(r.shift)
            else:
                assert r.shift == pytest.approx((r.q50 - past.q50) / (past.q75 - past.q25))
            past = r


def test_segment_customers(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    rows = monitoring.segment_customers_job(spark, folder, scratch).toPandas().sort_values("c_custkey")
    orders = pd.read_parquet(f"{folder}/orders.parquet").dropna(subset=["o_custkey", "o_totalprice", "o_orderdate"])
    orders = orders[orders.o_custkey.isin(pd.read_parquet(f"{folder}/customer.parquet").c_custkey)]
    days = orders.o_orderdate.dt.normalize()
    table = orders.assign(idle=(days.max() - days).dt.days).groupby("o_custkey").agg(
        orders=("o_totalprice", "size"), spend=("o_totalprice", "sum"), idle_days=("idle", "min")
    )
    assert rows.c_custkey.tolist() == table.index.tolist()
    assert np.allclose(rows[list(table.columns)], table)
    x = ((table - table.min()) / (table.max() - table.min()) * 2 - 1).to_numpy()
    assert rows.segment.tolist() == brute.lloyd_fast(x, 5)[1].tolist()
    profiles = pd.read_parquet(f"{scratch}/profiles").set_index("segment")
    assert profiles["size"].to_dict() == rows.segment.value_counts().to_dict()
