"""Jobs that watch points and customers over time: models in force, weekly drift, segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kforge.functions.joins import small_side
from kforge.functions.vectors import argmin, dist_list
from kforge.operators import assign, cleaning
from kforge.operators.display import cube_coordinate
from kforge.operators.fit import LloydEngine
from kforge.operators.ordering import carried_forward
from kforge.plans.base import Workspace, write_table
from kforge.session import DEFAULT_MAX_ITER

SHARES = (0.05, 0.25, 0.5, 0.75, 0.95)
#: The sketch returns a value whose place is off by at most one in so many.
ACCURACY = 10_000

SEGMENTS = 5
SEGMENT_FEATURES = ("orders", "spend", "idle_days")


def label_by_model_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean point with the latest supplied model of its set at the time it was observed.

    Columns: set_id, point_id, run_id, cluster_id (nearest centroid); the last two are null before
    a set's first model.  Of models requested at one instant the greatest run_id counts.
    """
    ws = Workspace(spark, folder)
    models = assign.supplied_models(ws.t.fit_runs, ws.t.given_centroids, ws.point_sets)
    models = write_table(models, f"{ws.out_dir('label_by_model_in_force')}/models")
    times = ws.t.fit_runs.join(models.select("run_id"), "run_id", "left_semi")
    starts = times.groupBy("set_id", F.col("requested_at").alias("time")).agg(F.max("run_id").alias("run_id"))
    points = cleaning.clean_points(ws.t.points, ws.point_sets, extra=("observed_at",))
    observed = points.select("set_id", "point_id", "features", F.col("observed_at").alias("time"))
    # A model requested at the very time of a point comes first and counts for it.
    both = observed.withColumn("later", F.lit(1)).unionByName(starts.withColumn("later", F.lit(0)), allowMissingColumns=True)
    placed = carried_forward(both, ["set_id"], ["time", "later"], "run_id").filter("later = 1")
    known = models.select(F.col("run_id").alias("_last_run_id"), "cents", "k", "dims")
    known = small_side(known, F.col("k") * F.col("dims") * F.lit(8) + F.lit(64))
    return placed.join(known, "_last_run_id", "left").select(
        "set_id",
        "point_id",
        F.col("_last_run_id").alias("run_id"),
        F.when(F.col("cents").isNotNull(), argmin(dist_list(F.col("features"), F.col("cents")))).alias("cluster_id"),
    )


def monday(time: Column) -> Column:
    """The Monday of the week that ``time`` lies in."""
    day = F.unix_date(F.to_date(time))
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))


def weekly_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of every coordinate of every set, week by week, and how far the median moved.

    ``shift`` is the change of the median since the set's previous week with points, in widths of
    that week's middle half; null in the first week or if that width is 0.  Quantiles come from
    sketches that Spark merges, so a week of any size is one small row per task and coordinate.
    """
    ws = Workspace(spark, folder)
    points = cleaning.clean_points(ws.t.points, ws.point_sets, extra=("observed_at",))
    values = points.select("set_id", monday(F.col("observed_at")).alias("week"), F.posexplode("features").alias("dim", "x"))
    weeks = values.groupBy("set_id", "week", "dim").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("x", list(SHARES), ACCURACY).alias("q")
    )
    named = [F.col("q")[i].alias(f"q{round(100 * share):02d}") for i, share in enumerate(SHARES)]
    weeks = weeks.select("set_id", "week", "dim", "n", *named)
    past = Window.partitionBy("set_id", "dim").orderBy("week")
    width = F.lag("q75").over(past) - F.lag("q25").over(past)
    return weeks.withColumn("shift", F.try_divide(F.col("q50") - F.lag("q50").over(past), width))


def segment_customers_job(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Segments of customers by number of orders, spend and idle days; profiles go to ``out_dir/profiles``.

    Each feature is scaled to [-1, 1] for the fit.  Orders without customer, date or finite price
    don't count, and fewer than ``SEGMENTS`` customers give no rows.
    """
    ws = Workspace(spark, folder)
    price = F.col("o_totalprice").cast("double")
    sound = F.col("o_orderdate").isNotNull() & price.isNotNull() & ~F.isnan(price) & (F.abs(price) < float("inf"))
    orders = ws.t.orders.filter(sound).select(F.col("o_custkey").alias("c_custkey"), price.alias("price"), "o_orderdate")
    orders = orders.join(ws.t.customer.select("c_custkey"), "c_custkey", "left_semi")
    customers = orders.groupBy("c_custkey").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").alias("spend"), F.max("o_orderdate").alias("_last")
    )
    customers = write_table(customers, f"{out_dir}/activity")
    latest = customers.agg(F.max("_last")).first()[0]
    customers = customers.withColumn("idle_days", F.date_diff(F.lit(latest), F.to_date("_last"))).drop("_last")
    bounds = customers.agg(
        F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{f.__name__}_{c}") for c in SEGMENT_FEATURES for f in (F.min, F.max)]
    ).first()
    if bounds["n"] < SEGMENTS:
        return customers.withColumn("segment", F.lit(0)).limit(0)
    scaled = [
        cube_coordinate(F.col(c).cast("double"), F.lit(float(bounds[f"min_{c}"])), F.lit(float(bounds[f"max_{c}"])))
        for c in SEGMENT_FEATURES
    ]
    points = customers.select(
        F.lit(0).cast("bigint").alias("set_id"), F.col("c_custkey").cast("bigint").alias("point_id"), F.array(*scaled).alias("features")
    )
    runs = spark.createDataFrame(
        [(0, 0, SEGMENTS, DEFAULT_MAX_ITER, len(SEGMENT_FEATURES))], "run_id bigint, set_id bigint, k int, max_iter int, dims int"
    )
    labels = LloydEngine(spark, points).fit(runs).labels()
    segments = customers.join(
        labels.select(F.col("point_id").alias("c_custkey"), F.col("cluster_id").alias("segment")), "c_custkey"
    )
    segments = write_table(segments, f"{out_dir}/segments")
    profiles = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(c) for c in SEGMENT_FEATURES]
    )
    write_table(profiles, f"{out_dir}/profiles")
    return segments


def segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Segment of every customer with orders."""
    return segment_customers_job(spark, folder, Workspace(spark, folder).out_dir("segment_customers"))
