"""Physical layout of point tables that are scanned many times."""

from __future__ import annotations

from pyspark.sql import DataFrame


def by_set(points: DataFrame) -> DataFrame:
    """``points`` range-partitioned on ``(set_id, point_id)`` and sorted within each partition.

    The partition count is left to adaptive execution, which sizes partitions
    from the data (at most ``spark.sql.shuffle.partitions``).
    """
    return points.repartitionByRange("set_id", "point_id").sortWithinPartitions("set_id", "point_id")
