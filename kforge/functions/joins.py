"""Broadcasting the small side of a join only when its measured size allows it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 10 * 1024 * 1024


def broadcast_limit(spark) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes (-1 turns broadcasting off)."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", str(DEFAULT_THRESHOLD))
    try:
        return int(str(raw).lower().rstrip("b"))
    except ValueError:
        return DEFAULT_THRESHOLD


def small_side(side: DataFrame, row_bytes: int | Column = 64) -> DataFrame:
    """``side`` marked for broadcast when its measured size fits the broadcast threshold.

    Catalog-sized tables (one row per set, run, file or cluster) are small in
    practice but have no bound in the data, so the size is measured: one job
    sums ``row_bytes`` over the rows (a constant or a per-row expression for
    rows holding arrays).  The side is cached first so that measuring it does
    not compute it twice.  Beyond the threshold it is returned unmarked and
    Spark joins by shuffle.
    """
    limit = broadcast_limit(side.sparkSession)
    if limit < 0:
        return side
    side = side.persist()
    per_row = row_bytes if isinstance(row_bytes, Column) else F.lit(int(row_bytes))
    size = side.agg(F.sum(per_row.cast("bigint"))).first()[0] or 0
    return F.broadcast(side) if size <= limit else side
