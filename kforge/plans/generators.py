"""Generator jobs: synthetic twins of point sets, the standard test suite and the stress file.

A *twin* of a point set is a generated table with the set's size (its delivered
rows), dimensions and declared K, seeded by its set id: it lets a clustering be
compared on real and on generated data of the same shape.  The twin jobs pick the
largest set that the shape can take, and read no coordinates to do so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kforge.operators import generators as gen
from kforge.plans.base import Workspace
from kforge.session import work_dir
from kforge.sources import fs, point_file_source, writers
from kforge.sources.tables import Tables

# The standard suite of test inputs: name, n, d, k, shape (a set id for "resize" cases).
TEST_SUITE = (
    ("small_uniform", 1000, 3, 5, "uniform"),
    ("small_gaussian", 2000, 3, 4, "gaussian"),
    ("iris_original", 150, 4, 3, 124),
    ("iris_scaled_10k", 10000, 4, 3, 124),
    ("wine_original", 178, 13, 3, 112),
    ("wine_scaled_50k", 50000, 13, 3, 112),
    ("uniform_10k", 10000, 3, 5, "uniform"),
    ("gaussian_20k", 20000, 4, 8, "gaussian"),
    ("overlap_15k", 15000, 3, 6, "overlap"),
    ("skewed_30k", 30000, 3, 10, "skewed"),
    ("blobs_25k", 25000, 5, 7, "blobs"),
    ("moons_5k", 5000, 3, 2, "moons"),
    ("circles_8k", 8000, 3, 2, "circles"),
    ("elongated_12k", 12000, 4, 6, "elongated"),
    ("sparse_dense_20k", 20000, 3, 8, "sparse_dense"),
    ("grid_10k", 10000, 4, 9, "grid"),
    ("highdim_10d", 5000, 10, 5, "normal"),
    ("highdim_20d", 3000, 20, 4, "normal"),
    ("gaussian_highdim", 10000, 15, 8, "gaussian"),
    ("uniform_big", 1200000, 3, 10, "uniform"),
    ("overlap_big", 900000, 3, 8, "overlap"),
    ("gaussian_big", 1000000, 3, 8, "gaussian"),
    ("skewed_big", 1500000, 3, 12, "skewed"),
    ("many_clusters", 50000, 3, 20, "gaussian"),
    ("very_highdim", 10000, 20, 10, "normal"),
    ("tiny_dataset", 100, 2, 3, "uniform"),
)
SUITE_SEED = 1000

# Stress input: n points of gen_gaussian_bulk, d = 20 dimensions in k = 20 groups.
STRESS_N, STRESS_D, STRESS_K = 50_000_000, 20, 20


def twin_parameters(
    spark: SparkSession, folder: str, needs_k: bool, min_k: int = 1, min_d: int = 1
) -> tuple[int, int, int, int]:
    """(set_id, n, d, k) of the largest set a shape can take: most delivered rows, then lowest id."""
    t = Tables(spark, folder)
    rows = t.points.groupBy("set_id").agg(F.count(F.lit(1)).alias("n"))
    sets = t.point_sets.select("set_id", "dims", "k").join(rows, "set_id").filter(F.col("dims") >= min_d)
    if needs_k:
        sets = sets.filter(F.col("k").isNotNull() & (F.col("k") >= min_k))
    row = sets.orderBy(F.col("n").desc(), F.col("set_id")).first()
    if row is None:
        raise ValueError("no point set fits this shape")
    return int(row["set_id"]), int(row["n"]), int(row["dims"]), int(row["k"] or 1)


def _twin(spark: SparkSession, folder: str, shape: str, needs_k: bool, min_k: int = 1, min_d: int = 1) -> DataFrame:
    set_id, n, d, k = twin_parameters(spark, folder, needs_k, min_k, min_d)
    return gen.SHAPES[shape](spark, n, d, k, set_id)


def gen_uniform(spark: SparkSession, folder: str) -> DataFrame:
    """Uniform twin of the largest point set."""
    return _twin(spark, folder, "uniform", needs_k=False)


def gen_normal(spark: SparkSession, folder: str) -> DataFrame:
    """Standard normal twin of the largest point set."""
    return _twin(spark, folder, "normal", needs_k=False)


def gen_gaussian(spark: SparkSession, folder: str) -> DataFrame:
    """Tight Gaussian-groups twin of the largest set declaring K."""
    return _twin(spark, folder, "gaussian", needs_k=True)


def gen_gaussian_bulk(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian-groups twin (leftovers to the last group) of the largest set declaring K."""
    return _twin(spark, folder, "gaussian_bulk", needs_k=True)


def gen_overlapping(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping-groups twin of the largest set declaring K."""
    return _twin(spark, folder, "overlap", needs_k=True)


def gen_skewed(spark: SparkSession, folder: str) -> DataFrame:
    """Skewed-density twin of the largest set declaring K >= 2."""
    return _twin(spark, folder, "skewed", needs_k=True, min_k=2)


def gen_elongated(spark: SparkSession, folder: str) -> DataFrame:
    """Elongated-groups twin of the largest set declaring K."""
    return _twin(spark, folder, "elongated", needs_k=True)


def gen_sparse_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse and dense groups twin of the largest set declaring K."""
    return _twin(spark, folder, "sparse_dense", needs_k=True)


def gen_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Grid-groups twin of the largest set declaring K."""
    return _twin(spark, folder, "grid", needs_k=True)


def gen_blobs(spark: SparkSession, folder: str) -> DataFrame:
    """Interleaved-blobs twin of the largest set declaring K."""
    return _twin(spark, folder, "blobs", needs_k=True)


def gen_moons(spark: SparkSession, folder: str) -> DataFrame:
    """Two-moons twin of the largest set with at least two dimensions."""
    return _twin(spark, folder, "moons", needs_k=False, min_d=2)


def gen_circles(spark: SparkSession, folder: str) -> DataFrame:
    """Two-rings twin of the largest set with at least two dimensions."""
    return _twin(spark, folder, "circles", needs_k=False, min_d=2)


def resized_set(ws: Workspace, set_id: int, n: int, seed: int) -> DataFrame:
    """A set's clean points resized to n rows (see :func:`generators.scale_dataset`)."""
    source = ws.clean.filter(F.col("set_id") == F.lit(set_id)).select("point_id", "features")
    return gen.scale_dataset(source, n, seed)


def scale_dataset(spark: SparkSession, folder: str, growth: int = 10) -> DataFrame:
    """The largest measured set (else the largest set) grown to ``growth`` times its clean size."""
    ws = Workspace(spark, folder)
    sets = ws.point_sets.select("set_id", "shape").join(ws.clean_counts.select("set_id", "n"), "set_id")
    sets = sets.filter(F.col("n") >= 1)
    row = sets.orderBy((F.col("shape") == "measured").desc(), F.col("n").desc(), "set_id").first()
    return resized_set(ws, int(row["set_id"]), int(row["n"]) * growth, int(row["set_id"]))


def generate_test_suite_job(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Generate every case of :data:`TEST_SUITE` and write each as one binary point file."""
    ws = Workspace(spark, folder)
    parts = []
    for idx, (name, n, d, k, shape) in enumerate(TEST_SUITE):
        seed = SUITE_SEED + idx
        if isinstance(shape, int):
            rows = resized_set(ws, shape, n, seed)
        else:
            rows = gen.SHAPES[shape](spark, n, d, k, seed)
        parts.append(rows.select(F.lit(idx).cast("bigint").alias("case_id"), "point_id", "features"))
    points = parts[0]
    for p in parts[1:]:
        points = points.unionByName(p)
    cases = spark.createDataFrame(
        [(idx, name, n, d, k) for idx, (name, n, d, k, _) in enumerate(TEST_SUITE)],
        "case_id bigint, case_name string, n bigint, d int, k int",
    )
    written = writers.write_binary_files(points, cases, out_dir, "case_id", "point_id")
    return written.join(cases, "case_id").select("case_name", "n", "d", "k", "byte_size")


def generate_test_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The standard suite of test inputs, one binary point file per case."""
    ws = Workspace(spark, folder)
    return generate_test_suite_job(spark, folder, ws.out_dir("generate_test_suite"))


def written_groups(spark: SparkSession, file: str, k: int) -> DataFrame:
    """Groups of the points in a written binary file of ``gen_gaussian_bulk``: cluster_id, rows, deviation.

    ``deviation`` is the root mean square distance of a coordinate from its group's mean.
    """
    n, d, _ = point_file_source.header_of(file)
    points = spark.read.format("pointfile").load(file)
    block = n // k
    group = F.least(F.expr(f"point_id div {block}"), F.lit(k - 1)) if block else F.lit(k - 1)
    spreads = [F.var_pop(F.col("features")[j]) for j in range(d)]
    groups = points.groupBy(group.cast("int").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("rows"), F.sqrt(sum(spreads[1:], spreads[0]) / d).alias("deviation")
    )
    every = spark.range(k).select(F.col("id").cast("int").alias("cluster_id"))
    return every.join(groups, "cluster_id", "left").select(
        "cluster_id", F.coalesce("rows", F.lit(0)).alias("rows"), "deviation"
    )


def stress_binary_file_job(
    spark: SparkSession,
    out_dir: str,
    n: int = STRESS_N,
    d: int = STRESS_D,
    k: int = STRESS_K,
    seed: int = SUITE_SEED,
) -> DataFrame:
    """Write the stress input (gen_gaussian_bulk, spread 0.1) as one binary file with header n d k.

    The points are generated in file order, so each task writes its own and none is shuffled.
    Returns the groups of the points that the written file holds.
    """
    point_file_source.register(spark)
    file = f"{fs.full_uri(out_dir)}/file_id=0"
    points = gen.gen_gaussian_bulk(spark, n, d, k, seed).select("point_id", "features")
    points.write.format("pointfile").option("k", k).mode("append").save(file)
    return written_groups(spark, file, k)


def stress_binary_file_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """The stress input with one generated point per delivered row, and the groups found in its file."""
    n = Tables(spark, folder).points.count()
    return stress_binary_file_job(spark, work_dir(spark, "stress_binary_file"), n=n)


def stress_binary_file_for_set(spark: SparkSession, folder: str, out_dir: str, set_id: int) -> DataFrame:
    """The stress input with the dims and K of a point set (no file and no rows when K is null)."""
    ws = Workspace(spark, folder)
    row = ws.point_sets.filter(F.col("set_id") == F.lit(set_id)).select("dims", "k").first()
    if row is None or row["k"] is None:
        return spark.createDataFrame([], "cluster_id int, rows bigint, deviation double")
    return stress_binary_file_job(spark, out_dir, d=int(row["dims"]), k=int(row["k"]), seed=set_id)
