"""Positions within ordered groups that span several Arrow batches."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kforge.operators.ordering import running_offsets


@pytest.mark.parametrize("sizes", [[50], [3, 3, 3], [1, 7, 2, 9, 4], [2, 1, 3, 6]])
def test_positions_over_many_batches(spark, sizes):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        rows = [(g, i, (g * 7 + i) % 4) for g, size in enumerate(sizes) for i in range(size)]
        frame = spark.createDataFrame(rows, "g bigint, i bigint, w bigint").withColumn("one", F.lit(1))
        found = running_offsets(frame, ["g"], ["i"], ["one", "w"], num_partitions=2).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len(rows)
    for g in range(len(sizes)):
        own = sorted((r for r in found if r.g == g), key=lambda r: r.i)
        assert [r._pos_one for r in own] == list(range(len(own)))
        assert [r._pos_w for r in own] == [0, *np.cumsum([r.w for r in own])[:-1]]


def test_one_large_group_in_one_partition(spark):
    frame = spark.range(50_000).select(F.lit(1).alias("g"), F.col("id").alias("i"), F.lit(1).alias("one"))
    found = running_offsets(frame, ["g"], ["i"], ["one"], num_partitions=1)
    assert found.where("_pos_one != i").count() == 0
