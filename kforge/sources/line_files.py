"""Line-oriented point files: numbered point lines and fit result files.

* Numbered files hold one point per line: a 1-based row number, then the
  coordinates, separated by spaces or tabs, with no header.
* Result files hold K centroid lines (each value with four decimals followed by
  a space) and then one label line per point.

Both are read from the table of lines ``(file_id, line_no, text)``; positions
among a file's lines come from :func:`kforge.operators.ordering.running_offsets`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kforge.operators.ordering import running_offsets
from kforge.sources.text_points import DECIMAL

ROW_NUMBER = "^[+]?[0-9]+$"


def _strip_cr(text):
    return F.regexp_replace(text, "\r$", "")


def read_numbered(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse numbered point files.

    Returns ``(points, status)``: points ``file_id, point_index, features`` of
    accepted files; status ``file_id, lines, d, status`` where status is
    ``ok``, ``ragged`` (lines differ in token count), ``bad_row_number`` (row
    numbers are not 1..L in line order) or ``bad_token`` (a coordinate is not a
    number), the first that applies.
    """
    body = lines.select(
        "file_id",
        "line_no",
        F.filter(F.split(F.trim(_strip_cr(F.col("text")), F.lit(" \t")), "[ \t]+"), lambda t: t != F.lit("")).alias(
            "tokens"
        ),
    ).filter(F.size("tokens") > 0)
    body = body.withColumn("_one", F.lit(1).cast("bigint"))
    placed = running_offsets(body, ["file_id"], ["line_no"], ["_one"])
    parsed = placed.select(
        "file_id",
        "tokens",
        F.col("_pos__one").alias("pos"),
        F.size("tokens").alias("ntok"),
        F.col("tokens")[0].alias("_r"),
        F.slice("tokens", 2, F.size("tokens")).alias("_vals"),
    ).withColumn(
        "_row_ok",
        F.col("_r").rlike(ROW_NUMBER)
        & (F.expr("try_cast(_r as bigint)") == F.col("pos") + 1),
    ).withColumn("_num_ok", F.forall("_vals", lambda t: t.rlike(DECIMAL)))
    per_file = parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("ntok").alias("_min"),
        F.max("ntok").alias("_max"),
        F.bool_and("_row_ok").alias("_rows"),
        F.bool_and("_num_ok").alias("_nums"),
    )
    status = per_file.select(
        "file_id",
        "lines",
        (F.col("_max") - 1).cast("int").alias("d"),
        F.when(F.col("_min") != F.col("_max"), F.lit("ragged"))
        .when(~F.col("_rows"), F.lit("bad_row_number"))
        .when(~F.col("_nums"), F.lit("bad_token"))
        .otherwise(F.lit("ok"))
        .alias("status"),
    )
    ok = status.filter(F.col("status") == "ok").select("file_id")
    points = parsed.join(ok, "file_id", "left_semi").select(
        "file_id",
        F.col("pos").alias("point_index"),
        F.transform("_vals", lambda t: t.cast("double")).alias("features"),
    )
    return points, status


def read_result(lines: DataFrame) -> DataFrame:
    """Parse result files into ``file_id, kind, idx, values``.

    Blank lines are skipped; a line ending in a space is a centroid line, any
    other line holds one label.  ``idx`` counts lines of the same kind in order.
    """
    body = lines.select("file_id", "line_no", _strip_cr(F.col("text")).alias("_t")).filter(
        F.trim(F.col("_t"), F.lit(" \t")) != F.lit("")
    )
    body = body.withColumn("_c", F.col("_t").endswith(" ").cast("bigint")).withColumn(
        "_l", (F.lit(1) - F.col("_c")).cast("bigint")
    )
    placed = running_offsets(body, ["file_id"], ["line_no"], ["_c", "_l"])
    tokens = F.filter(F.split(F.trim(F.col("_t"), F.lit(" \t")), "[ \t]+"), lambda t: t != F.lit(""))
    return placed.select(
        "file_id",
        F.when(F.col("_c") == 1, F.lit("centroid")).otherwise(F.lit("label")).alias("kind"),
        F.when(F.col("_c") == 1, F.col("_pos__c")).otherwise(F.col("_pos__l")).alias("idx"),
        F.transform(tokens, lambda t: t.try_cast("double")).alias("values"),
    )
