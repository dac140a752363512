"""Synthetic point tables: uniform, normal and the mixture shapes used to exercise k-means.

Each generator is a projection over ``spark.range(n)``: row i is point i and all
its random draws are keyed by ``(seed, stream, i, dim)`` (see
:mod:`kforge.functions.random`), so the same parameters give the same rows at
any partitioning.  Group centres are a K-row table built the same way and
broadcast (its size is K x D doubles, fixed by the parameters).  Mixtures lay
groups out one after another in id order, as the shapes below describe.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kforge.functions.joins import small_side
from kforge.functions.random import normal, uniform, uniform_range
from kforge.operators.ordering import running_offsets

STREAM_COORD = 1
STREAM_CENTRE = 10
STREAM_SCALE = 11
STREAM_ANGLE = 12
STREAM_RESIZE = 13


def _ids(spark: SparkSession, n: int) -> DataFrame:
    if n < 1:
        raise ValueError("n must be at least 1")
    return spark.range(0, int(n)).select(F.col("id").alias("point_id"))


def gen_uniform(spark: SparkSession, n: int, d: int, seed: int) -> DataFrame:
    """n points with d independent uniform coordinates in [0, 1)."""
    ids = _ids(spark, n)
    feats = F.array(*[uniform(seed, STREAM_COORD, F.col("point_id"), j) for j in range(d)])
    return ids.select("point_id", feats.alias("features"))


def gen_normal(spark: SparkSession, n: int, d: int, seed: int) -> DataFrame:
    """n points with d independent standard normal coordinates."""
    ids = _ids(spark, n)
    feats = F.array(*[normal(seed, STREAM_COORD, F.col("point_id"), j) for j in range(d)])
    return ids.select("point_id", feats.alias("features"))


def _centres(spark: SparkSession, k: int, d: int, seed: int, lo: float, hi: float) -> DataFrame:
    g = F.col("id")
    return spark.range(0, k).select(
        g.cast("int").alias("true_cluster"),
        F.array(*[uniform_range(seed, STREAM_CENTRE, g, j, lo, hi) for j in range(d)]).alias("_centre"),
        F.array(*[uniform_range(seed, STREAM_SCALE, g, j, 0.1, 2.0) for j in range(d)]).alias("_scale"),
    )


def _grid_centres(spark: SparkSession, k: int, d: int) -> DataFrame:
    s = math.ceil(math.sqrt(k))
    g = F.col("id")
    coords = []
    for j in range(d):
        if j == 0:
            coords.append((F.lit(5) * F.floor(g / F.lit(s))).cast("double"))
        elif j == 1:
            coords.append((F.lit(5) * F.pmod(g, F.lit(s))).cast("double"))
        else:
            coords.append(F.lit(0.0))
    return spark.range(0, k).select(
        g.cast("int").alias("true_cluster"),
        F.array(*coords).alias("_centre"),
        F.array(*[F.lit(1.0)] * d).alias("_scale"),
    )


def _mixture(
    spark: SparkSession,
    n: int,
    d: int,
    seed: int,
    group: Column,
    sd,
    centres: DataFrame,
) -> DataFrame:
    """Points i with group ``group`` and coordinate j = centre[j] + sd(j) * z."""
    ids = _ids(spark, n).withColumn("true_cluster", group.cast("int"))
    joined = ids.join(small_side(centres, F.size("_centre") * F.lit(16) + F.lit(64)), "true_cluster")
    feats = F.array(
        *[
            F.col("_centre")[j] + sd(j) * normal(seed, STREAM_COORD, F.col("point_id"), j)
            for j in range(d)
        ]
    )
    return joined.select("point_id", feats.alias("features"), "true_cluster")


def _blocks(n: int, k: int) -> Column:
    """Group of point i when k groups of n div k points follow each other; leftovers to group 0."""
    m = n // k
    pid = F.col("point_id")
    if m == 0:
        return F.lit(0)
    return F.when(pid < F.lit(m * k), F.floor(pid / F.lit(m))).otherwise(F.lit(0))


def gen_gaussian(spark: SparkSession, n: int, d: int, k: int, seed: int, spread: float = 0.1) -> DataFrame:
    """k tight groups, centres uniform in [-10, 10), laid out one after another."""
    cents = _centres(spark, k, d, seed, -10.0, 10.0)
    return _mixture(spark, n, d, seed, _blocks(n, k), lambda j: F.lit(spread), cents)


def gen_gaussian_bulk(
    spark: SparkSession, n: int, d: int, k: int, seed: int, spread: float = 0.1
) -> DataFrame:
    """As :func:`gen_gaussian`, but leftover points go to the last group.

    Centres are drawn again in every row instead of joined, so the rows stay in id order.
    """
    m = n // k
    pid, own = F.col("point_id"), F.col("true_cluster")
    group = F.lit(k - 1) if m == 0 else F.least(F.floor(pid / F.lit(m)), F.lit(k - 1))
    feats = F.array(
        *[
            uniform_range(seed, STREAM_CENTRE, own, j, -10.0, 10.0) + F.lit(spread) * normal(seed, STREAM_COORD, pid, j)
            for j in range(d)
        ]
    )
    ids = _ids(spark, n).withColumn("true_cluster", group.cast("int"))
    return ids.select("point_id", feats.alias("features"), "true_cluster")


def gen_overlapping(spark: SparkSession, n: int, d: int, k: int, seed: int) -> DataFrame:
    """k wide groups, centres uniform in [-3, 3), deviation 1."""
    cents = _centres(spark, k, d, seed, -3.0, 3.0)
    return _mixture(spark, n, d, seed, _blocks(n, k), lambda j: F.lit(1.0), cents)


def gen_skewed(spark: SparkSession, n: int, d: int, k: int, seed: int) -> DataFrame:
    """One dominant group with 85% of the points (deviation 0.05) and k-1 small ones (0.3)."""
    if k < 2:
        raise ValueError("the skewed shape needs k >= 2")
    big = (85 * n) // 100
    s = max((n - big) // (k - 1), 1)
    pid = F.col("point_id")
    slot = F.floor((pid - F.lit(big)) / F.lit(s))
    in_small = (pid >= F.lit(big)) & (slot < F.lit(k - 1))
    group = F.when(pid < F.lit(big), F.lit(0)).when(in_small, slot + 1).otherwise(F.lit(0))
    sd_col = F.when(pid < F.lit(big), F.lit(0.05)).when(in_small, F.lit(0.3)).otherwise(F.lit(1.0))
    cents = _centres(spark, k, d, seed, -20.0, 20.0)
    return _mixture(spark, n, d, seed, group, lambda j: sd_col, cents)


def gen_elongated(spark: SparkSession, n: int, d: int, k: int, seed: int) -> DataFrame:
    """k groups, centres uniform in [-5, 5), deviation drawn per group and dimension from [0.1, 2)."""
    m = n // k
    pid = F.col("point_id")
    in_block = (pid < F.lit(m * k)) if m > 0 else F.lit(False)
    cents = _centres(spark, k, d, seed, -5.0, 5.0)
    return _mixture(
        spark,
        n,
        d,
        seed,
        _blocks(n, k),
        lambda j: F.when(in_block, F.col("_scale")[j]).otherwise(F.lit(1.0)),
        cents,
    )


def gen_sparse_dense(spark: SparkSession, n: int, d: int, k: int, seed: int) -> DataFrame:
    """k div 2 tight groups of m points (deviation 0.3), then loose groups of 2m points (deviation 2)."""
    tight = k // 2
    loose = k - tight
    m = n // (tight + 2 * loose)
    pid = F.col("point_id")
    if m == 0:
        group, sd_col = F.lit(0), F.lit(0.3)
    else:
        tight_end = tight * m
        total = tight_end + loose * 2 * m
        group = (
            F.when(pid < F.lit(tight_end), F.floor(pid / F.lit(m)))
            .when(pid < F.lit(total), F.lit(tight) + F.floor((pid - F.lit(tight_end)) / F.lit(2 * m)))
            .otherwise(F.lit(0))
        )
        sd_col = (
            F.when(pid < F.lit(tight_end), F.lit(0.3))
            .when(pid < F.lit(total), F.lit(2.0))
            .otherwise(F.lit(0.3))
        )
    cents = _centres(spark, k, d, seed, -10.0, 10.0)
    return _mixture(spark, n, d, seed, group, lambda j: sd_col, cents)


def gen_grid(spark: SparkSession, n: int, d: int, k: int, seed: int) -> DataFrame:
    """k groups centred on a square grid with spacing 5, deviation 0.5."""
    return _mixture(spark, n, d, seed, _blocks(n, k), lambda j: F.lit(0.5), _grid_centres(spark, k, d))


def gen_blobs(spark: SparkSession, n: int, d: int, k: int, seed: int) -> DataFrame:
    """k round unit-variance blobs, centres uniform in [-10, 10), point i in group i mod k."""
    cents = _centres(spark, k, d, seed, -10.0, 10.0)
    group = F.pmod(F.col("point_id"), F.lit(k))
    return _mixture(spark, n, d, seed, group, lambda j: F.lit(1.0), cents)


def _two_shapes(spark: SparkSession, n: int, d: int, seed: int, base, noise: float) -> DataFrame:
    if d < 2:
        raise ValueError("this shape needs d >= 2")
    pid = F.col("point_id")
    ids = _ids(spark, n).withColumn("true_cluster", F.pmod(pid, F.lit(2)).cast("int"))
    x0, x1 = base(F.col("true_cluster"), pid)
    coords = [x0, x1] + [F.lit(0.0)] * (d - 2)
    feats = F.array(
        *[c + F.lit(noise) * normal(seed, STREAM_COORD, pid, j) for j, c in enumerate(coords)]
    )
    return ids.select("point_id", feats.alias("features"), "true_cluster")


def gen_moons(spark: SparkSession, n: int, d: int, seed: int) -> DataFrame:
    """Two interlocking half circles with noise 0.1; dimensions beyond two are noise."""

    def base(g, pid):
        t = F.lit(math.pi) * uniform(seed, STREAM_ANGLE, pid, 0)
        x0 = F.when(g == 0, F.cos(t)).otherwise(F.lit(1.0) - F.cos(t))
        x1 = F.when(g == 0, F.sin(t)).otherwise(F.lit(0.5) - F.sin(t))
        return x0, x1

    return _two_shapes(spark, n, d, seed, base, 0.1)


def gen_circles(spark: SparkSession, n: int, d: int, seed: int) -> DataFrame:
    """Two concentric rings of radius 1 and 0.5 with noise 0.05; dimensions beyond two are noise."""

    def base(g, pid):
        a = F.lit(2.0 * math.pi) * uniform(seed, STREAM_ANGLE, pid, 0)
        r = F.when(g == 0, F.lit(1.0)).otherwise(F.lit(0.5))
        return r * F.cos(a), r * F.sin(a)

    return _two_shapes(spark, n, d, seed, base, 0.05)


SHAPES = {
    "uniform": lambda spark, n, d, k, seed: gen_uniform(spark, n, d, seed),
    "normal": lambda spark, n, d, k, seed: gen_normal(spark, n, d, seed),
    "gaussian": gen_gaussian,
    "gaussian_bulk": gen_gaussian_bulk,
    "overlap": gen_overlapping,
    "skewed": gen_skewed,
    "elongated": gen_elongated,
    "sparse_dense": gen_sparse_dense,
    "grid": gen_grid,
    "blobs": gen_blobs,
    "moons": lambda spark, n, d, k, seed: gen_moons(spark, n, d, seed),
    "circles": lambda spark, n, d, k, seed: gen_circles(spark, n, d, seed),
}


def scale_dataset(source: DataFrame, n: int, seed: int) -> DataFrame:
    """Resize a point table to exactly n rows.

    ``source`` has point_id and features; its points are taken in point_id order.
    With c >= n source points, rows 0..n-1 are the first n points unchanged;
    otherwise row j copies point j mod c and adds normal noise with deviation
    0.01 to every coordinate, the first copy included.  Rows 0..n-1 are generated and
    joined to the source by position; the noise of row j is keyed by j.

    Returns point_id (= j), source_point_id, features.
    """
    src = source.select("point_id", "features").withColumn("_g", F.lit(0)).withColumn("_one", F.lit(1).cast("bigint"))
    placed = running_offsets(src, ["_g"], ["point_id"], ["_one"])
    c = placed.count()
    if c == 0:
        raise ValueError("the source has no points")
    pos = F.col("_pos__one")
    if c >= n:
        return placed.filter(pos < F.lit(n)).select(
            pos.alias("point_id"), F.col("point_id").alias("source_point_id"), "features"
        )
    rows = _ids(placed.sparkSession, n).select("point_id", F.pmod("point_id", F.lit(c)).alias("_pos__one"))
    taken = placed.select("_pos__one", F.col("point_id").alias("source_point_id"), "features")
    copies = rows.join(small_side(taken, F.size("features") * F.lit(8) + F.lit(32)), "_pos__one")
    noisy = F.transform(
        "features", lambda x, i: x + F.lit(0.01) * normal(seed, STREAM_RESIZE, F.col("point_id"), i)
    )
    return copies.select("point_id", "source_point_id", noisy.alias("features"))
