"""Generators: repeatable at any partitioning, the documented layouts, and resizing."""

from __future__ import annotations

import math

import numpy as np
import pytest
import xxhash

from kforge.operators import generators as gen


def _py_uniform(seed, stream, ident, dim):
    h = seed.to_bytes(8, "little", signed=True)
    v = xxhash.xxh64_intdigest(h, seed=42)
    for part in (stream, ident, dim):
        v = xxhash.xxh64_intdigest(int(part).to_bytes(8, "little", signed=True), seed=v)
    return ((v >> 11) + 0.5) / 2.0**53


def test_uniform_draws_are_the_documented_hash(spark):
    rows = gen.gen_uniform(spark, 50, 3, seed=9).orderBy("point_id").collect()
    for r in rows:
        for j, v in enumerate(r.features):
            assert v == _py_uniform(9, gen.STREAM_COORD, r.point_id, j)
            assert 0.0 <= v < 1.0


@pytest.mark.parametrize("shape", sorted(gen.SHAPES))
def test_same_rows_at_any_partitioning(spark, shape):
    n, d, k = 257, 3, 4
    a = gen.SHAPES[shape](spark, n, d, k, 5).orderBy("point_id").collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    b = gen.SHAPES[shape](spark, n, d, k, 5).repartition(7).orderBy("point_id").collect()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    assert [r.point_id for r in a] == list(range(n))
    assert all(len(r.features) == d for r in a)
    c = gen.SHAPES[shape](spark, n, d, k, 6).orderBy("point_id").collect()
    assert [list(r.features) for r in a] != [list(r.features) for r in c]


def _groups(df):
    return [r.true_cluster for r in df.orderBy("point_id").collect()]


def test_layouts(spark):
    assert _groups(gen.gen_gaussian(spark, 11, 2, 3, 1)) == [0, 0, 0, 1, 1, 1, 2, 2, 2, 0, 0]
    assert _groups(gen.gen_gaussian_bulk(spark, 11, 2, 3, 1)) == [0, 0, 0, 1, 1, 1, 2, 2, 2, 2, 2]
    assert _groups(gen.gen_gaussian(spark, 2, 2, 3, 1)) == [0, 0]
    assert _groups(gen.gen_gaussian_bulk(spark, 2, 2, 3, 1)) == [2, 2]
    assert _groups(gen.gen_blobs(spark, 7, 2, 3, 1)) == [0, 1, 2, 0, 1, 2, 0]
    assert _groups(gen.gen_moons(spark, 4, 2, 1)) == [0, 1, 0, 1]
    # big = floor(0.85 * 20) = 17, s = max(3 // 3, 1) = 1
    assert _groups(gen.gen_skewed(spark, 20, 2, 4, 1)) == [0] * 17 + [1, 2, 3]
    # tight = 1, loose = 2, m = 11 // 5 = 2: group 0 x2, group 1 x4, group 2 x4, rest to 0
    assert _groups(gen.gen_sparse_dense(spark, 11, 2, 3, 1)) == [0, 0, 1, 1, 1, 1, 2, 2, 2, 2, 0]
    grid = gen.gen_grid(spark, 8, 2, 4, 1).orderBy("point_id").collect()
    centres = {0: (0, 0), 1: (0, 5), 2: (5, 0), 3: (5, 5)}
    for r in grid:
        cx, cy = centres[r.true_cluster]
        assert abs(r.features[0] - cx) < 4 and abs(r.features[1] - cy) < 4


def test_circles_radii(spark):
    rows = gen.gen_circles(spark, 2000, 3, 2).collect()
    for g, radius in ((0, 1.0), (1, 0.5)):
        rs = [math.hypot(r.features[0], r.features[1]) for r in rows if r.true_cluster == g]
        assert abs(np.mean(rs) - radius) < 0.02
    assert abs(np.std([r.features[2] for r in rows]) - 0.05) < 0.01


def test_normal_moments(spark):
    x = np.array([r.features for r in gen.gen_normal(spark, 20000, 2, 3).collect()])
    assert abs(x.mean()) < 0.03 and abs(x.std() - 1.0) < 0.03


def test_scale_dataset(spark):
    src = spark.createDataFrame(
        [(10, [1.0, 2.0]), (3, [0.0, 0.0]), (7, [5.0, 5.0])], "point_id bigint, features array<double>"
    )
    small = gen.scale_dataset(src, 2, 1).orderBy("point_id").collect()
    assert [(r.point_id, r.source_point_id, list(r.features)) for r in small] == [
        (0, 3, [0.0, 0.0]),
        (1, 7, [5.0, 5.0]),
    ]
    big = gen.scale_dataset(src, 8, 1).orderBy("point_id").collect()
    assert [r.point_id for r in big] == list(range(8))
    assert [r.source_point_id for r in big] == [3, 7, 10, 3, 7, 10, 3, 7]
    base = {3: [0.0, 0.0], 7: [5.0, 5.0], 10: [1.0, 2.0]}
    for r in big:
        diff = np.array(r.features) - np.array(base[r.source_point_id])
        assert np.all(np.abs(diff) < 0.1) and np.any(diff != 0)
