"""Commands that name a point file by its path: read the file, fit it, write the result file.

Files lie in ``stored_files`` as whole binary values.  Each is cut into lines or chunks and
then read like an uploaded file, so a damaged file gets a status and touches no other.  A
file that several commands name is read and fitted once per format.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kforge.functions.vectors import all_finite
from kforge.operators.fit import LloydEngine
from kforge.plans.base import Workspace, write_table
from kforge.session import DEFAULT_MAX_ITER, ship_package
from kforge.sources import binary_points, text_points, writers

FORMATS = ("txt", "bin")
ENGINES = ("cpu", "gpu1", "gpu2")


def lines_of_contents(files: DataFrame) -> DataFrame:
    """Lines ``file_id, line_no, text`` of whole files ``file_id, content``; bytes that are not UTF-8 are replaced."""
    text = F.make_valid_utf8(F.col("content").cast("string"))
    return files.select("file_id", F.posexplode(F.split(text, "\n")).alias("line_no", "text")).select(
        "file_id", F.col("line_no").cast("bigint").alias("line_no"), "text"
    )


def chunks_of_contents(files: DataFrame) -> DataFrame:
    """Chunks ``file_id, chunk_no, byte_offset, payload`` of whole files ``file_id, content``."""
    size = binary_points.CHUNK
    last = F.floor(F.greatest(F.octet_length("content") - 1, F.lit(0)) / size).cast("int")
    return files.select("file_id", "content", F.explode(F.sequence(F.lit(0), last)).alias("chunk_no")).select(
        "file_id",
        "chunk_no",
        (F.col("chunk_no").cast("bigint") * size).alias("byte_offset"),
        F.expr(f"substring(content, chunk_no * {size} + 1, {size})").alias("payload"),
    )


def judged_commands(commands: DataFrame, files: DataFrame) -> DataFrame:
    """Commands with the file they name and a ``refusal`` if they cannot be read at all.

    Of files stored under one path the latest counts.  ``file_id`` is one per file and format that can be read.
    """
    latest = files.groupBy(F.col("path").alias("data_path")).agg(F.max("stored_id").alias("stored_id"))
    refusal = (
        F.when(~F.coalesce(F.col("data_format").isin(*FORMATS), F.lit(False)), F.lit("bad_format"))
        .when(~F.coalesce(F.col("engine").isin(*ENGINES), F.lit(False)), F.lit("bad_engine"))
        .when(F.col("stored_id").isNull(), F.lit("no_file"))
    )
    file_id = F.col("stored_id") * 2 + (F.col("data_format") == "bin").cast("int")
    return commands.join(latest, "data_path", "left").select(
        "command_id", "data_format", "stored_id", refusal.alias("refusal"), F.when(refusal.isNull(), file_id).alias("file_id")
    )


def fit_files_by_path_job(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Serve every command of ``fit_commands``: its status and, if the file is sound, the fit.

    Written under ``out_dir``: ``files`` (one result text file per accepted command), ``history``
    (label changes per iteration) and ``timings`` (seconds to load, fit and save).
    """
    ws = Workspace(spark, folder)
    ship_package(spark)
    started = time.time()
    commands = write_table(judged_commands(ws.t.fit_commands, ws.t.stored_files), f"{out_dir}/commands")
    named = commands.filter("refusal IS NULL").select("stored_id", "file_id", "data_format").distinct()
    contents = ws.t.stored_files.select("stored_id", "content").join(named, "stored_id")
    texts, binaries = (contents.filter(F.col("data_format") == f).select("file_id", "content") for f in FORMATS)
    text_points_, text_status = text_points.read_points_text(lines_of_contents(texts))
    binary_points_, binary_status = binary_points.read_points_binary(chunks_of_contents(binaries))
    status = write_table(text_status.unionByName(binary_status), f"{out_dir}/status")
    points = text_points_.unionByName(binary_points_).select(
        F.col("file_id").alias("set_id"), F.col("point_index").alias("point_id"), "features"
    )
    points = write_table(points, f"{out_dir}/points")
    unsound = points.filter(~all_finite(F.col("features"))).select(F.col("set_id").alias("file_id")).distinct()
    verdict = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("_unsound"), F.lit("non_finite"))
        .when((F.col("k") < 1) | (F.col("k") > F.col("n")), F.lit("bad_k"))
        .otherwise(F.lit("ok"))
    )
    files = status.join(unsound.withColumn("_unsound", F.lit(True)), "file_id", "left")
    files = write_table(files.select("file_id", "n", "d", "k", verdict.alias("status")), f"{out_dir}/file_status")
    accepted = files.filter("status = 'ok'").select("file_id", "n", "d", "k")
    loaded = time.time()

    runs = accepted.select(
        F.col("file_id").alias("run_id"), F.col("file_id").alias("set_id"), "k",
        F.lit(DEFAULT_MAX_ITER).alias("max_iter"), F.col("d").alias("dims"),
    )
    sound = points.join(runs.select("set_id"), "set_id", "left_semi")
    fit = LloydEngine(spark, sound).fit(runs)
    fitted = time.time()

    served = commands.filter("refusal IS NULL").select("command_id", F.col("file_id").alias("run_id"))
    write_table(fit.history().join(served, "run_id").select("command_id", "iteration", "changes"), f"{out_dir}/history")
    lines = writers.result_lines(
        fit.centroids().select("run_id", "cluster_id", "centroid"), fit.assignments()
    )
    writers.write_text_files(lines.join(served, "run_id"), f"{out_dir}/files", "command_id")
    timings = [("load", loaded - started), ("fit", fitted - loaded), ("save", time.time() - fitted)]
    write_table(spark.createDataFrame(timings, "stage string, seconds double"), f"{out_dir}/timings")

    clusters = F.array_sort(F.collect_list(F.struct("cluster_id", "size", "centroid")))
    results = fit.centroids().groupBy(F.col("run_id").alias("file_id"), "iterations").agg(clusters.alias("_clusters"))
    results = accepted.join(results, "file_id").select(
        "file_id", "n", "d", "k", "iterations",
        F.transform("_clusters", lambda c: c["size"]).alias("sizes"),
        F.flatten(F.transform("_clusters", lambda c: c["centroid"])).alias("centroids"),
    )
    judged = commands.join(files.select("file_id", "status"), "file_id", "left").join(results, "file_id", "left")
    return judged.select(
        "command_id", F.coalesce("refusal", "status").alias("status"), "n", "d", "k", "iterations", "sizes", "centroids"
    )


def fit_files_by_path(spark: SparkSession, folder: str) -> DataFrame:
    """Status and fit of every command that names a point file by its path."""
    return fit_files_by_path_job(spark, folder, Workspace(spark, folder).out_dir("fit_files_by_path"))
