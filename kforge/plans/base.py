"""Shared building blocks of the end-to-end jobs over a folder of point tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kforge.functions.joins import small_side
from kforge.operators import cleaning
from kforge.operators.layout import by_set
from kforge.session import DEFAULT_MAX_ITER, reliable, ship_package, work_dir
from kforge.sources.tables import Tables


class Workspace:
    """The tables of one folder plus the cleaned points derived from them, built once per job."""

    def __init__(self, spark: SparkSession, folder: str, by_set: bool = False):
        """``by_set`` lays the clean points out for iterative fits (see :attr:`clean`)."""
        self.spark = spark
        self.by_set = by_set
        ship_package(spark)
        self.folder = folder
        self.t = Tables(spark, folder)

    @cached_property
    def point_sets(self) -> DataFrame:
        return self.t.point_sets

    @cached_property
    def annotated(self) -> DataFrame:
        """Distinct delivered rows with delivery rank and rejection reason (checkpointed)."""
        return reliable(cleaning.annotate_deliveries(self.t.points, self.point_sets), self.spark)

    @cached_property
    def clean(self) -> DataFrame:
        """Clean points: set_id, point_id, row_id, features, true_cluster (checkpointed and cached).

        A job that has already built ``annotated`` (to write a quarantine) takes
        the clean rows from it instead of aggregating the deliveries again.  In a
        workspace made ``by_set`` the table is range-partitioned on
        ``(set_id, point_id)`` and sorted so: a hot set spreads over many
        partitions, and each cached batch covers a narrow range of sets, so the
        Lloyd engine's per-iteration scan of the sets still being fitted skips
        the batches of the others.
        """
        if "annotated" in self.__dict__:
            source = cleaning.clean_from_annotated(self.annotated, extra=("true_cluster",))
            if not self.by_set:
                return source.persist()
        else:
            source = cleaning.clean_points(self.t.points, self.point_sets, extra=("true_cluster",))
        return reliable(by_set(source) if self.by_set else source, self.spark)

    @cached_property
    def clean_counts(self) -> DataFrame:
        """Clean point count per set, one row per catalog set (a small fixed table)."""
        counts = cleaning.clean_counts(self.clean)
        return (
            self.point_sets.select("set_id", "dims")
            .join(counts, "set_id", "left")
            .select("set_id", "dims", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
        )

    def table_requests(self) -> DataFrame:
        """Every table fit request with its set's dims and clean count and whether it can run.

        Columns: run_id, set_id, k, max_iter, cap, dims, n, accepted, reason.
        """
        runs = self.t.fit_runs.filter(F.col("file_id").isNull())
        reason = (
            F.when(F.col("k") < 1, F.lit("bad_k"))
            .when(F.col("n").isNull() | (F.col("k") > F.col("n")), F.lit("k_above_n"))
        )
        return (
            runs.join(small_side(self.clean_counts, 32), "set_id", "left")
            .select(
                "run_id",
                "set_id",
                "k",
                "max_iter",
                F.coalesce("max_iter", F.lit(DEFAULT_MAX_ITER)).alias("cap"),
                "dims",
                "n",
            )
            .withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull())
        )

    def accepted_runs(self) -> DataFrame:
        return self.table_requests().filter("accepted").select(
            "run_id", "set_id", "k", "max_iter", "dims"
        )

    def out_dir(self, name: str) -> str:
        return work_dir(self.spark, name)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
