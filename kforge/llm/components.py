"""Connected components of links between rows, by joins that run on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kforge.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, which cuts its lineage."""
    spark = df.sparkSession
    folder = work_dir(spark, name)
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that links reach, for every linked id.

    ``links`` has columns ``a`` and ``b`` without nulls.  In each step every id
    hooks onto the smallest id that it is linked to, if that is smaller than
    itself, and the links are drawn anew between the ids hooked onto.  Steps repeat
    until no link is left; a star of any size takes two.
    """
    ids = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    labels = ids.withColumn("component", F.col("id"))
    open_links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    while not open_links.isEmpty():
        both = open_links.unionByName(open_links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "hooks")
        labels = stored(
            labels.join(hooks.withColumnRenamed("a", "component"), "component", "left").select(
                "id", F.coalesce("to", "component").alias("component")
            ),
            "components",
        )
        to_a = hooks.select("a", F.col("to").alias("x"))
        to_b = hooks.select(F.col("a").alias("b"), F.col("to").alias("y"))
        drawn = open_links.join(to_a, "a").join(to_b, "b").where("x != y")
        open_links = stored(
            drawn.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links"
        )
    return labels
