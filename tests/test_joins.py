"""Broadcast of catalog-sized join sides only within the session's measured-size threshold."""

from __future__ import annotations

from pyspark.sql import functions as F

from kforge.functions.joins import small_side


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_side_is_broadcast_only_below_the_threshold(spark):
    big = spark.range(100_000).select((F.col("id") % 50).alias("set_id"), F.col("id").alias("point_id"))
    sets = spark.range(50).select(F.col("id").alias("set_id"), (F.col("id") % 7).alias("dims"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(50 * 32))
        joined = big.join(small_side(sets, 32), "set_id")
        assert "BroadcastHashJoin" in _plan(joined)
        assert joined.count() == 100_000
        # above the threshold the side is left to Spark, whose own size check
        # then also declines to broadcast it
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
        joined = big.join(small_side(sets, 32), "set_id")
        assert "BroadcastHashJoin" not in _plan(joined)
        assert joined.count() == 100_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_small_side_marks_exactly_up_to_the_measured_size(spark):
    sets = spark.range(50).select(F.col("id").alias("set_id"), (F.col("id") % 7).alias("dims"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")

    def hinted(threshold: int) -> bool:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(threshold))
        return "broadcast" in small_side(sets, F.col("dims") + 10)._jdf.queryExecution().logical().toString().lower()

    size = sets.agg(F.sum(F.col("dims") + 10)).first()[0]
    try:
        assert hinted(size)
        assert not hinted(size - 1)
        assert not hinted(-1)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
