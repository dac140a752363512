"""Jobs over delivered points: cleaning, quarantine, profiling, merging and display scaling."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kforge.functions.vectors import all_finite
from kforge.operators import cleaning, display, merge
from kforge.plans.base import Workspace, write_table
from kforge.sources.tables import Tables


def clean_points_job(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the clean point table and the quarantine of rejected rows; return the clean table."""
    ws = Workspace(spark, folder)
    write_table(cleaning.validate_points(ws.annotated), f"{out_dir}/quarantine")
    clean = ws.clean.select("set_id", "point_id", "row_id", "features")
    return write_table(clean, f"{out_dir}/clean_points")


def clean_points(spark: SparkSession, folder: str) -> DataFrame:
    """The point table every fit reads: latest valid delivery of each point."""
    ws = Workspace(spark, folder)
    return clean_points_job(spark, folder, ws.out_dir("clean_points"))


def validate_points_job(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return write_table(cleaning.validate_points(ws.annotated), f"{out_dir}/quarantine")


def validate_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered row that cannot enter a fit, with the first reason that applies."""
    ws = Workspace(spark, folder)
    return validate_points_job(spark, folder, ws.out_dir("validate_points"))


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Clean point count, dimensions and declared K of every set."""
    ws = Workspace(spark, folder)
    return cleaning.dataset_summary(ws.clean, ws.point_sets)


def delivery_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per set: repeats, re-deliveries, corrections, invalid and late rows."""
    ws = Workspace(spark, folder)
    return cleaning.delivery_quality_report(ws.t.points, ws.annotated, ws.point_sets)


def feature_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum and maximum of every coordinate of every set's clean points."""
    ws = Workspace(spark, folder)
    return display.feature_bounds(ws.clean)


def normalize_to_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean point scaled into [-1, 1] per dimension."""
    ws = Workspace(spark, folder)
    return display.normalize_to_cube(ws.clean, display.feature_bounds(ws.clean))


def points_from_table(
    df: DataFrame, id_col: str, feature_cols: list[str]
) -> DataFrame:
    """Points from numeric columns: point_id and the chosen columns as doubles, in order.

    Rows with a null or non-finite feature are left out.
    """
    feats = F.array(*[F.col(c).cast("double") for c in feature_cols])
    return (
        df.select(F.col(id_col).cast("bigint").alias("point_id"), feats.alias("features"))
        .filter(all_finite(F.col("features")))
    )


def part_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points from the part table: p_partkey with p_size and p_retailprice."""
    return points_from_table(Tables(spark, folder).part, "p_partkey", ["p_size", "p_retailprice"])


def weekly_batches(points: DataFrame) -> list:
    """Arrival weeks of the deliveries, in order: the batches a nightly merge would see."""
    weeks = points.select(F.date_trunc("week", "loaded_at").alias("w")).distinct().orderBy("w")
    return [r["w"] for r in weeks.collect()]


def merge_point_deliveries_job(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Upsert the deliveries batch by batch (one batch per arrival week) into a current-state table.

    Each merge writes a new version of the table; the last version is returned.
    Re-running any batch yields the same version.
    """
    points = Tables(spark, folder).points
    state = None
    for i, week in enumerate(weekly_batches(points)):
        next_week = week + timedelta(days=7)
        batch = points.filter((F.col("loaded_at") >= week) & (F.col("loaded_at") < next_week))
        state = merge.merge_batch_state(spark, state, batch, f"{out_dir}/v{i:05d}")
    if state is None:
        return cleaning.current_deliveries(points)
    return merge.read_current(spark, state)


def merge_point_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Current delivery of every point after merging all delivery batches."""
    ws = Workspace(spark, folder)
    return merge_point_deliveries_job(spark, folder, ws.out_dir("merge_point_deliveries"))


# DuckDB statements of what the jobs above return, over the tables as views named as the tables.
# They restate the rules independently, to test the jobs against.

CLEAN_POINTS_SQL = """
WITH d AS (SELECT DISTINCT ON (row_id) * FROM points),
ranked AS (
  SELECT d.*, row_number() OVER (PARTITION BY set_id, point_id ORDER BY loaded_at DESC, row_id DESC) AS rn
  FROM d WHERE point_id IS NOT NULL
)
SELECT r.set_id, r.point_id, r.row_id, r.features
FROM ranked r JOIN point_sets s USING (set_id)
WHERE r.rn = 1 AND r.features IS NOT NULL AND len(r.features) = s.dims
  AND list_bool_and(list_transform(r.features, lambda x: x IS NOT NULL AND isfinite(x)))
"""

VALIDATE_POINTS_SQL = """
WITH d AS (SELECT DISTINCT ON (row_id) * FROM points),
r AS (
  SELECT d.*, s.dims,
    dense_rank() OVER (PARTITION BY d.set_id, d.point_id ORDER BY d.loaded_at DESC, d.row_id DESC) AS drk
  FROM d LEFT JOIN point_sets s USING (set_id)
),
why AS (
  SELECT row_id, set_id, point_id,
    CASE
      WHEN point_id IS NULL THEN 'null_point_id'
      WHEN drk > 1 THEN 'superseded'
      WHEN features IS NULL THEN 'null_features'
      WHEN dims IS NULL OR len(features) <> dims THEN 'wrong_length'
      WHEN list_bool_or(list_transform(features, lambda x: x IS NULL)) THEN 'null_value'
      WHEN list_bool_or(list_transform(features, lambda x: NOT isfinite(x))) THEN 'non_finite'
    END AS reason
  FROM r
)
SELECT row_id, set_id, point_id, reason FROM why WHERE reason IS NOT NULL
"""

DATASET_SUMMARY_SQL = f"""
WITH clean AS ({CLEAN_POINTS_SQL})
SELECT s.set_id, coalesce(c.n, 0)::BIGINT AS n, s.dims AS d, s.k
FROM point_sets s LEFT JOIN (SELECT set_id, count(*) AS n FROM clean GROUP BY set_id) c USING (set_id)
"""

DELIVERY_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT ON (row_id) * FROM points),
raw AS (SELECT set_id, count(*) AS rows FROM points GROUP BY set_id),
per_row AS (
  SELECT set_id, count(*) AS distinct_rows,
    count(*) FILTER (WHERE point_id IS NULL) AS null_id_rows,
    count(*) FILTER (WHERE loaded_at > observed_at + INTERVAL 1 HOUR) AS late_rows
  FROM d GROUP BY set_id
),
per_point AS (
  SELECT set_id, point_id, count(*) AS deliveries,
    count(DISTINCT coalesce(CAST(features AS VARCHAR), '<null>')) AS variants
  FROM d WHERE point_id IS NOT NULL GROUP BY set_id, point_id
),
pts AS (
  SELECT set_id, count(*) AS points,
    count(*) FILTER (WHERE deliveries > 1) AS redelivered,
    count(*) FILTER (WHERE deliveries > 1 AND variants > 1) AS corrected
  FROM per_point GROUP BY set_id
),
inv AS (
  SELECT set_id, count(*) AS invalid FROM ({VALIDATE_POINTS_SQL}) v
  WHERE reason <> 'superseded' GROUP BY set_id
),
cl AS (SELECT set_id, count(*) AS clean FROM ({CLEAN_POINTS_SQL}) c GROUP BY set_id)
SELECT s.set_id,
  coalesce(raw.rows, 0)::BIGINT AS rows,
  (coalesce(raw.rows, 0) - coalesce(per_row.distinct_rows, 0))::BIGINT AS repeated_rows,
  coalesce(pts.points, 0)::BIGINT AS points,
  coalesce(pts.redelivered, 0)::BIGINT AS redelivered,
  coalesce(pts.corrected, 0)::BIGINT AS corrected,
  coalesce(per_row.null_id_rows, 0)::BIGINT AS null_id_rows,
  coalesce(inv.invalid, 0)::BIGINT AS invalid,
  coalesce(per_row.late_rows, 0)::BIGINT AS late_rows,
  coalesce(cl.clean, 0)::BIGINT AS clean
FROM point_sets s
LEFT JOIN raw USING (set_id) LEFT JOIN per_row USING (set_id) LEFT JOIN pts USING (set_id)
LEFT JOIN inv USING (set_id) LEFT JOIN cl USING (set_id)
"""

FEATURE_BOUNDS_SQL = f"""
WITH clean AS ({CLEAN_POINTS_SQL}),
long AS (
  SELECT set_id, unnest(range(len(features))) AS dim, unnest(features) AS v FROM clean
)
SELECT set_id, dim::INTEGER AS dim, min(v) AS lo, max(v) AS hi FROM long GROUP BY set_id, dim
"""

NORMALIZE_TO_CUBE_SQL = f"""
WITH clean AS ({CLEAN_POINTS_SQL}),
b AS ({FEATURE_BOUNDS_SQL}),
arr AS (SELECT set_id, list(lo ORDER BY dim) AS lo, list(hi ORDER BY dim) AS hi FROM b GROUP BY set_id)
SELECT c.set_id, c.point_id,
  list_transform(c.features, lambda x, i:
    CASE WHEN a.hi[i] > a.lo[i] THEN (x - a.lo[i]) / (a.hi[i] - a.lo[i]) * 2 - 1 ELSE 0.0 END) AS position
FROM clean c JOIN arr a USING (set_id)
"""

POINTS_FROM_TABLE_SQL = """
SELECT p_partkey::BIGINT AS point_id, [p_size::DOUBLE, p_retailprice::DOUBLE] AS features
FROM part
WHERE p_size IS NOT NULL AND p_retailprice IS NOT NULL
  AND isfinite(p_size::DOUBLE) AND isfinite(p_retailprice::DOUBLE)
"""

MERGE_POINT_DELIVERIES_SQL = """
WITH d AS (SELECT DISTINCT ON (row_id) * FROM points WHERE point_id IS NOT NULL),
r AS (
  SELECT d.*,
    row_number() OVER (PARTITION BY set_id, point_id ORDER BY loaded_at DESC, row_id DESC) AS rn,
    count(*) OVER (PARTITION BY set_id, point_id) AS deliveries
  FROM d
)
SELECT set_id, point_id, row_id, features, loaded_at, deliveries::BIGINT AS deliveries FROM r WHERE rn = 1
"""
