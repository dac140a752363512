"""Point deliveries: resolve copies and re-deliveries, validate, and profile.

Points arrive as rows of ``points``: exact copies of a row share its ``row_id``;
a point delivered again gets a new ``row_id`` and the latest delivery (greatest
``loaded_at``, then greatest ``row_id``) is the one that counts.

Everything here is built from aggregations that Spark combines inside each map
task before shuffling, so a hot key costs at most one row per partition in
the shuffle, however many rows it has:

* the current delivery of a point is ``max(struct(loaded_at, row_id, ...))``
  grouped by ``(set_id, point_id)``;
* copies of a row fold away in ``dropDuplicates(["row_id"])``;
* a row is superseded when its ``row_id`` is not its point's winner, found by
  joining the distinct rows to the winners on ``(set_id, point_id)``, a join
  whose hot keys AQE's skew handling splits.

The set catalog (``point_sets``, a small fixed table) is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kforge.functions.joins import small_side
from kforge.functions.vectors import all_finite, has_non_finite, has_null

REASONS = ("null_point_id", "superseded", "null_features", "wrong_length", "null_value", "non_finite")
CARRIED = ("features", "true_cluster", "observed_at")


def latest_deliveries(points: DataFrame, carried: tuple[str, ...] = CARRIED) -> DataFrame:
    """The current delivery of every ``(set_id, point_id)``: set_id, point_id, row_id, loaded_at and ``carried``."""
    cols = [c for c in carried if c in points.columns]
    winner = F.max(F.struct("loaded_at", "row_id", *cols)).alias("_w")
    return (
        points.filter(F.col("point_id").isNotNull())
        .groupBy("set_id", "point_id")
        .agg(winner)
        .select("set_id", "point_id", "_w.*")
    )


def annotate_deliveries(points: DataFrame, point_sets: DataFrame) -> DataFrame:
    """One row per distinct ``row_id`` with its rejection reason.

    Columns: all of ``points`` plus ``dims``, ``superseded`` and ``reason`` (null
    when the row is the clean, current delivery of its point).
    """
    dims = small_side(point_sets.select("set_id", "dims"), 32)
    distinct_rows = points.dropDuplicates(["row_id"])
    winners = latest_deliveries(points, carried=()).select(
        "set_id", "point_id", F.col("row_id").alias("_winner")
    )
    marked = distinct_rows.join(winners, ["set_id", "point_id"], "left").withColumn(
        "superseded", F.col("point_id").isNotNull() & (F.col("row_id") != F.col("_winner"))
    )
    feats = F.col("features")
    reason = (
        F.when(F.col("point_id").isNull(), F.lit("null_point_id"))
        .when(F.col("superseded"), F.lit("superseded"))
        .when(feats.isNull(), F.lit("null_features"))
        .when(F.col("dims").isNull() | (F.size(feats) != F.col("dims")), F.lit("wrong_length"))
        .when(has_null(feats), F.lit("null_value"))
        .when(has_non_finite(feats), F.lit("non_finite"))
    )
    return marked.drop("_winner").join(dims, "set_id", "left").withColumn("reason", reason)


def validate_points(annotated: DataFrame) -> DataFrame:
    """Rows that cannot enter a fit: ``row_id, set_id, point_id, reason``."""
    return annotated.filter(F.col("reason").isNotNull()).select(
        "row_id", "set_id", "point_id", "reason"
    )


def clean_points(points: DataFrame, point_sets: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The current delivery of every point, kept only when valid for its set.

    Valid: features non-null, exactly the set's dims elements, each non-null and
    finite.  Columns: ``set_id, point_id, row_id, features`` and ``extra``.
    """
    dims = small_side(point_sets.select("set_id", "dims"), 32)
    feats = F.col("features")
    valid = feats.isNotNull() & (F.size(feats) == F.col("dims")) & all_finite(feats)
    return (
        latest_deliveries(points, carried=("features", *extra))
        .join(dims, "set_id")
        .filter(valid)
        .select("set_id", "point_id", "row_id", "features", *extra)
    )


def clean_from_annotated(annotated: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The clean points taken from :func:`annotate_deliveries`: its rows without a reason.

    Same rows and columns as :func:`clean_points`; a job that needs the
    quarantine as well reads the deliveries once instead of twice.
    """
    return annotated.filter(F.col("reason").isNull()).select(
        "set_id", "point_id", "row_id", "features", *extra
    )


def clean_counts(clean: DataFrame) -> DataFrame:
    """Clean point count per set: ``set_id, n``."""
    return clean.groupBy("set_id").agg(F.count(F.lit(1)).alias("n"))


def dataset_summary(clean: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Per set: clean point count, dimensions and declared cluster count."""
    counts = clean_counts(clean)
    return (
        point_sets.select("set_id", F.col("dims").alias("d"), "k")
        .join(counts, "set_id", "left")
        .select("set_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "d", "k")
    )


def delivery_quality_report(points: DataFrame, annotated: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Per set: rows, repeats, re-deliveries, corrections, invalid, late and clean counts."""
    distinct_rows = annotated
    raw = points.groupBy("set_id").agg(F.count(F.lit(1)).alias("rows"))
    per_row = distinct_rows.groupBy("set_id").agg(
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.count_if(F.col("point_id").isNull()).alias("null_id_rows"),
        F.count_if(F.col("reason").isNotNull() & (F.col("reason") != "superseded")).alias("invalid"),
        F.count_if(
            F.col("loaded_at") > F.col("observed_at") + F.expr("INTERVAL 1 HOUR")
        ).alias("late_rows"),
        F.count_if(F.col("reason").isNull()).alias("clean"),
    )
    # A point's deliveries all carry equal features exactly when none or all of
    # them are null and the smallest and greatest non-null arrays are equal.
    # Array order compares elements numerically, with NaN equal to NaN and null
    # equal to null, so no per-element string form or distinct count is needed.
    feats = F.col("features")
    nulls, deliveries = F.col("_nulls"), F.col("_deliveries")
    differs = ((nulls > 0) & (nulls < deliveries)) | ~F.col("_lo").eqNullSafe(F.col("_hi"))
    per_point = (
        distinct_rows.filter(F.col("point_id").isNotNull())
        .groupBy("set_id", "point_id")
        .agg(
            F.count(F.lit(1)).alias("_deliveries"),
            F.count_if(feats.isNull()).alias("_nulls"),
            F.min(feats).alias("_lo"),
            F.max(feats).alias("_hi"),
        )
        .groupBy("set_id")
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.count_if(deliveries > 1).alias("redelivered"),
            F.count_if((deliveries > 1) & differs).alias("corrected"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return (
        point_sets.select("set_id")
        .join(raw, "set_id", "left")
        .join(per_row, "set_id", "left")
        .join(per_point, "set_id", "left")
        .select(
            "set_id",
            F.coalesce("rows", zero).alias("rows"),
            (F.coalesce("rows", zero) - F.coalesce("_distinct_rows", zero)).alias("repeated_rows"),
            F.coalesce("points", zero).alias("points"),
            F.coalesce("redelivered", zero).alias("redelivered"),
            F.coalesce("corrected", zero).alias("corrected"),
            F.coalesce("null_id_rows", zero).alias("null_id_rows"),
            F.coalesce("invalid", zero).alias("invalid"),
            F.coalesce("late_rows", zero).alias("late_rows"),
            F.coalesce("clean", zero).alias("clean"),
        )
    )


def current_deliveries(points: DataFrame) -> DataFrame:
    """Merge all deliveries at once: the current row of every ``(set_id, point_id)``.

    Columns: ``set_id, point_id, row_id, features, loaded_at, deliveries``.
    No validation: an invalid latest delivery still wins.
    """
    keyed = points.filter(F.col("point_id").isNotNull())
    counts = keyed.dropDuplicates(["row_id"]).groupBy("set_id", "point_id").agg(
        F.count(F.lit(1)).alias("deliveries")
    )
    return latest_deliveries(keyed, carried=("features",)).join(counts, ["set_id", "point_id"]).select(
        "set_id", "point_id", "row_id", "features", "loaded_at", "deliveries"
    )
