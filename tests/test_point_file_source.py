"""The ``pointfile`` format: round trips, files of other writers, and failed writes."""

from __future__ import annotations

import os
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F
from kforge.sources.point_file_source import PointFileReader, register


@pytest.fixture(scope="module")
def points(spark):
    register(spark)
    x = np.random.default_rng(3).normal(size=(5000, 3))
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "point_id bigint, features array<double>")
    return x, table.repartitionByRange(5, "point_id").sortWithinPartitions("point_id")


def values(table) -> bytes:
    rows = table.orderBy("point_id").collect()
    assert [r.point_id for r in rows] == list(range(len(rows)))
    return np.array([r.features for r in rows]).tobytes()


def test_ranges_cover_every_point_once(points, scratch, monkeypatch):
    x, _ = points
    monkeypatch.setattr("kforge.sources.point_file_source.RANGE_BYTES", 5000)
    monkeypatch.setattr("kforge.sources.point_file_source.BATCH_BYTES", 700)
    with open(f"{scratch}/plain.bin", "wb") as file:
        file.write(struct.pack("<iii", 5000, 3, 4) + x.tobytes())
    reader = PointFileReader(f"{scratch}/plain.bin")
    ranges = reader.partitions()
    batches = [b for r in ranges for b in reader.read(r)]
    assert len(ranges) == 25
    assert [i for b in batches for i in b.column(0).to_pylist()] == list(range(5000))
    assert np.concatenate([b.column(1).flatten().to_numpy() for b in batches]).tobytes() == x.tobytes()


def test_failed_write_leaves_no_part(points, scratch):
    _, table = points
    ragged = table.withColumn("features", F.when(F.col("point_id") == 4000, F.array(F.lit(1.0))).otherwise(F.col("features")))
    with pytest.raises(Exception, match="same number of values"):
        ragged.write.format("pointfile").mode("append").save(f"{scratch}/ragged")
    assert os.listdir(f"{scratch}/ragged") == []


def test_damaged_file_is_refused(spark, points, scratch):
    with open(f"{scratch}/short.bin", "wb") as file:
        file.write(struct.pack("<iii", 5000, 3, 4) + b"too short")
    with pytest.raises(Exception, match="fewer values"):
        spark.read.format("pointfile").load(f"{scratch}/short.bin").collect()
