"""Header-led text point files: ``N D K`` then N*D numbers, line breaks meaningless.

Files arrive as a table of lines ``(file_id, line_no, text)``.  Each line is
split into tokens (runs of characters other than space, tab, carriage return
and newline); the global token number of a line's first token is the running
total of token counts of the earlier lines of its file
(:func:`kforge.operators.ordering.running_offsets`, which never puts a whole
file into one task).  Tokens 0-2 are the header; token ``3 + i*D + j`` is
coordinate j of point i.  Work stays at one row per line: a point whose values
share a line is sliced out of it, and only the pieces of points cut by line
breaks (at most two per line) are grouped by ``(file_id, point_index)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kforge.functions.joins import small_side
from kforge.operators.ordering import running_offsets

SEPARATORS = "[ \\t\\r\\n]+"
INTEGER = "^[+-]?[0-9]+$"
DECIMAL = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"

TEXT_STATUS = ("bad_header", "bad_token", "too_few_values", "ok")


def line_tokens(lines: DataFrame) -> DataFrame:
    """Tokens of every line: file_id, line_no, tokens, ntok."""
    toks = F.filter(F.split(F.col("text"), SEPARATORS), lambda t: t != F.lit(""))
    return lines.select("file_id", "line_no", toks.alias("tokens")).withColumn(
        "ntok", F.size("tokens").cast("bigint")
    )


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Every line with its tokens and the global number of its first token: file_id, line_no, tokens, ntok, t0."""
    per_line = running_offsets(line_tokens(lines), ["file_id"], ["line_no"], ["ntok"])
    return per_line.select("file_id", "line_no", "tokens", "ntok", F.col("_pos_ntok").alias("t0"))


def text_headers(numbered: DataFrame) -> DataFrame:
    """Per file: n, d, k (null when the header is unusable), total token count and status of the header."""
    counts = numbered.groupBy("file_id").agg(F.sum("ntok").alias("total"))
    # The header tokens 0-2 sit on the few lines whose first token number is below 3.
    head = (
        numbered.filter(F.col("t0") < 3)
        .select("file_id", "t0", F.posexplode(F.slice("tokens", 1, 3)).alias("_j", "tok"))
        .select("file_id", (F.col("t0") + F.col("_j")).alias("t"), "tok")
        .filter(F.col("t") < 3)
    )
    first3 = head.groupBy("file_id").agg(
        *[F.max(F.when(F.col("t") == i, F.col("tok"))).alias(f"h{i}") for i in range(3)]
    )
    h = counts.join(first3, "file_id", "left")
    n = F.when(F.col("h0").rlike(INTEGER), F.expr("try_cast(h0 as bigint)"))
    d = F.when(F.col("h1").rlike(INTEGER), F.expr("try_cast(h1 as int)"))
    k = F.when(F.col("h2").rlike(INTEGER), F.expr("try_cast(h2 as int)"))
    h = h.select("file_id", "total", n.alias("n"), d.alias("d"), k.alias("k"))
    good = (
        (F.col("total") >= 3)
        & F.col("n").isNotNull()
        & F.col("d").isNotNull()
        & F.col("k").isNotNull()
        & (F.col("n") >= 1)
        & (F.col("d") >= 1)
        & (F.col("k") >= 1)
    )
    return h.withColumn("header_ok", F.coalesce(good, F.lit(False)))


def declared_values() -> Column:
    """Values a header promises; a product beyond 64 bits counts as the greatest number."""
    return F.coalesce(F.try_multiply("n", "d"), F.lit(2**63 - 1))


def _line_values(numbered: DataFrame, good: DataFrame) -> DataFrame:
    """Value tokens of every line of a file with a usable header.

    Adds ``vs`` (value number of the line's first value token) and ``vals``
    (its value tokens as strings, header tokens and tokens past the N*D values
    left out).
    """
    vs = F.greatest(F.col("t0"), F.lit(3)) - 3
    skip = F.greatest(F.lit(0), F.lit(3) - F.col("t0"))
    avail = F.least(F.col("ntok") - skip, declared_values() - vs)
    vals = F.when(avail > 0, F.slice("tokens", (skip + 1).cast("int"), avail.cast("int"))).otherwise(
        F.array().cast("array<string>")
    )
    return numbered.join(small_side(good, 32), "file_id").select(
        "file_id", "n", "d", vs.alias("vs"), vals.alias("vals")
    )


def _assemble(values: DataFrame) -> DataFrame:
    """Points ``file_id, point_index, features`` of lines whose value tokens are all numbers.

    A point whose D values lie on one line is sliced out of that line.  A point
    cut by line breaks leaves a head piece (the end of a line) and a tail piece
    (the start of a line, and whole lines in between); only those pieces, at
    most two per line, are grouped by ``(file_id, point_index)`` and joined in
    dimension order.
    """
    x = F.transform("vals", lambda t: t.cast("double"))
    d, vs = F.col("d"), F.col("vs")
    o = (vs % d).cast("int")
    head = F.when(o > 0, F.least(d - o, F.size("_x"))).otherwise(F.lit(0))
    laid = values.select("file_id", "d", "vs", x.alias("_x")).select(
        "*", o.alias("_o"), head.alias("_head")
    )
    body = F.size("_x") - F.col("_head")
    full = (body / d).cast("int")
    laid = laid.select("*", full.alias("_full"), (body - full * d).alias("_tail"))
    first_full = ((vs + F.col("_head")) / d).cast("bigint")
    whole = F.when(
        F.col("_full") > 0,
        F.transform(
            F.sequence(F.lit(0), F.col("_full") - 1),
            lambda i: F.struct(
                (first_full + i).alias("point_index"),
                F.slice("_x", F.col("_head") + i * d + 1, d).alias("features"),
            ),
        ),
    )
    complete = laid.select("file_id", F.explode(whole).alias("_p")).select(
        "file_id", "_p.point_index", "_p.features"
    )
    head_piece = F.when(
        F.col("_head") > 0,
        F.struct(
            (vs / d).cast("bigint").alias("point_index"),
            F.col("_o").alias("dim"),
            F.slice("_x", 1, F.col("_head")).alias("values"),
        ),
    )
    tail_piece = F.when(
        F.col("_tail") > 0,
        F.struct(
            (first_full + F.col("_full")).alias("point_index"),
            F.lit(0).alias("dim"),
            F.slice("_x", F.col("_head") + F.col("_full") * d + 1, F.col("_tail")).alias("values"),
        ),
    )
    pieces = laid.select(
        "file_id", F.explode(F.filter(F.array(head_piece, tail_piece), lambda p: p.isNotNull())).alias("_p")
    )
    joined = (
        pieces.groupBy("file_id", F.col("_p.point_index").alias("point_index"))
        .agg(F.array_sort(F.collect_list(F.struct(F.col("_p.dim"), F.col("_p.values")))).alias("_ps"))
        .select("file_id", "point_index", F.flatten(F.transform("_ps", lambda p: p["values"])).alias("features"))
    )
    return complete.unionByName(joined)


def read_points_text(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse every file of ``lines`` into points and a per-file status.

    Returns ``(points, status)``: points ``file_id, point_index, features`` for
    accepted files only; status ``file_id, n, d, k, status, extra`` for every
    file, where status is the first failing check of ``bad_header``,
    ``bad_token`` (a non-number among the N*D value tokens), ``too_few_values``
    or ``ok``, and ``extra`` counts trailing tokens of accepted files.
    """
    numbered = numbered_lines(lines).persist()
    headers = text_headers(numbered)
    good = headers.filter("header_ok").select("file_id", "n", "d")
    values = _line_values(numbered, good)
    bad = values.groupBy("file_id").agg(
        F.sum(F.size(F.filter("vals", lambda t: ~t.rlike(DECIMAL)))).alias("_bad")
    )
    status = (
        headers.join(bad, "file_id", "left")
        .withColumn("_need", declared_values())
        .withColumn(
            "status",
            F.when(~F.col("header_ok"), F.lit("bad_header"))
            .when(F.coalesce("_bad", F.lit(0)) > 0, F.lit("bad_token"))
            .when(F.col("total") - 3 < F.col("_need"), F.lit("too_few_values"))
            .otherwise(F.lit("ok")),
        )
        .select(
            "file_id",
            F.when(F.col("header_ok"), F.col("n")).alias("n"),
            F.when(F.col("header_ok"), F.col("d")).alias("d"),
            F.when(F.col("header_ok"), F.col("k")).alias("k"),
            "status",
            F.when(F.col("status") == "ok", F.col("total") - 3 - F.col("_need"))
            .otherwise(F.lit(0))
            .cast("bigint")
            .alias("extra"),
        )
    )
    ok = small_side(status.filter(F.col("status") == "ok").select("file_id"), 16)
    points = _assemble(values.join(ok, "file_id", "left_semi"))
    return points, status
