"""Access to the named Parquet tables of a folder.

Every table lives at ``{folder}/{name}.parquet``.  Reading is lazy, so column
pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POINT_TABLES = (
    "point_sets",
    "points",
    "point_files",
    "point_lines",
    "binary_chunks",
    "fit_runs",
    "given_centroids",
    "given_labels",
)


class Tables:
    """Lazy reader of ``{folder}/{name}.parquet`` tables, by attribute or by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)


def tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)
