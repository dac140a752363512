"""Point files on shared storage, read with Spark's file sources.

* Header-led text files are read with ``spark.read.text``.  A line's place in
  its file comes from the split it was read in (``_metadata.file_block_start``)
  and its order within that split, turned into an exact line number by
  :func:`kforge.operators.ordering.running_offsets`; the lines then go through
  the same parser as uploaded files.
* Binary point files written by :func:`kforge.sources.writers.write_binary_files`
  are folders of ordered parts.  Each part is read with the ``binaryFile``
  source as one chunk at its byte offset in the file, and the chunks go through
  the same decoder as uploaded binary chunks.

Files are identified by ``file_id = xxhash64(path)``; ``names`` maps ids back to paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kforge.operators.ordering import running_offsets
from kforge.sources import binary_points, text_points


def text_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Lines of the text files at ``path``: (file_id, line_no, text) and (file_id, path)."""
    raw = spark.read.text(path).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("text"),
        F.lit(1).cast("bigint").alias("_one"),
    )
    placed = running_offsets(raw, ["file_id"], ["_block", "_row"], ["_one"])
    lines = placed.select("file_id", F.col("_pos__one").alias("line_no"), "text")
    names = placed.select("file_id", "path").distinct()
    return lines, names


def read_text_point_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse header-led text point files: (points, status, names)."""
    lines, names = text_lines(spark, path)
    points, status = text_points.read_points_text(lines)
    return points, status, names


def binary_chunks(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Chunks ``(file_id, chunk_no, byte_offset, payload)`` of the binary file folders matching ``path``."""
    parts = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "part-*.bin")
        .option("recursiveFileLookup", "false")
        .load(path)
        .select(
            F.regexp_extract("path", "^(.*)/[^/]+$", 1).alias("folder"),
            F.regexp_extract("path", "part-([0-9]+)\\.bin$", 1).cast("bigint").alias("_part"),
            F.col("content").alias("payload"),
            F.col("length").cast("bigint").alias("_len"),
            F.lit(1).cast("bigint").alias("_one"),
        )
        .withColumn("file_id", F.xxhash64("folder"))
    )
    placed = running_offsets(parts, ["file_id"], ["_part"], ["_one", "_len"])
    chunks = placed.select(
        "file_id",
        F.col("_pos__one").cast("int").alias("chunk_no"),
        F.col("_pos__len").alias("byte_offset"),
        "payload",
    )
    names = placed.select("file_id", F.col("folder").alias("path")).distinct()
    return chunks, names


def read_binary_point_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decode binary point file folders: (points, status, names)."""
    chunks, names = binary_chunks(spark, path)
    points, status = binary_points.read_points_binary(chunks)
    return points, status, names
