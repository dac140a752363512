"""Binary point files: little-endian int32 ``N D K``, then N*D little-endian float64, point after point.

Files arrive as chunks ``(file_id, chunk_no, byte_offset, payload)`` of up to
64 KiB, in no order and possibly repeated.  The header is decoded from chunk 0
with SQL byte arithmetic.  An Arrow kernel decodes the points that lie whole in a
chunk with ``numpy.frombuffer``.  A point cut by chunk borders leaves a piece in
each chunk it touches, at most two per chunk; the pieces are grouped by
``(file_id, point_index)``, joined in order and decoded by the same kernel.  So a
point may be of any width, and nothing larger than a chunk or a point is in one row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kforge.session import ship_package

CHUNK = 65536
HEADER_BYTES = 12


def _byte(payload: Column, pos: int) -> Column:
    return F.conv(F.hex(F.substring(payload, pos, 1)), 16, 10).cast("bigint")


def le_int32(payload: Column, start: int) -> Column:
    """Signed little-endian int32 at 1-based byte ``start`` of a binary column."""
    u = (
        _byte(payload, start)
        + _byte(payload, start + 1) * F.lit(256)
        + _byte(payload, start + 2) * F.lit(65536)
        + _byte(payload, start + 3) * F.lit(16777216)
    )
    return F.when(u >= F.lit(2147483648), u - F.lit(4294967296)).otherwise(u)


def distinct_chunks(chunks: DataFrame) -> DataFrame:
    """One row per (file_id, chunk_no); repeated chunk rows are copies."""
    return chunks.groupBy("file_id", "chunk_no").agg(
        F.first("byte_offset").alias("byte_offset"), F.first("payload").alias("payload")
    )


def binary_headers(chunks: DataFrame) -> DataFrame:
    """Per file: n, d, k, byte length and status (bad_header, too_few_values, ok) with extra bytes."""
    sizes = chunks.groupBy("file_id").agg(
        F.max(F.col("byte_offset") + F.octet_length("payload")).alias("nbytes"),
        F.count_distinct("chunk_no").alias("_chunks"),
        F.max("chunk_no").alias("_last"),
    )
    first = (
        chunks.filter(F.col("chunk_no") == 0)
        .groupBy("file_id")
        .agg(F.first("payload").alias("_p0"))
        .select(
            "file_id",
            F.octet_length("_p0").alias("_len0"),
            le_int32(F.col("_p0"), 1).alias("_n"),
            le_int32(F.col("_p0"), 5).alias("_d"),
            le_int32(F.col("_p0"), 9).alias("_k"),
        )
    )
    h = sizes.join(first, "file_id", "left")
    header_ok = (
        (F.col("nbytes") >= HEADER_BYTES)
        & F.col("_len0").isNotNull()
        & (F.col("_len0") >= HEADER_BYTES)
        & (F.col("_n") >= 1)
        & (F.col("_d") >= 1)
    )
    header_ok = F.coalesce(header_ok, F.lit(False))
    exact = "decimal(20,0)"
    need = F.col("_n").cast(exact) * F.col("_d").cast(exact) * 8 + HEADER_BYTES
    complete = F.col("_chunks") == F.col("_last") + 1
    status = (
        F.when(~header_ok, F.lit("bad_header"))
        .when(~complete | (F.col("nbytes") < need), F.lit("too_few_values"))
        .otherwise(F.lit("ok"))
    )
    return h.select(
        "file_id",
        F.when(header_ok, F.col("_n")).cast("bigint").alias("n"),
        F.when(header_ok, F.col("_d")).cast("int").alias("d"),
        F.when(header_ok, F.col("_k")).cast("int").alias("k"),
        "nbytes",
        status.alias("status"),
        F.when(status == "ok", F.col("nbytes") - need).otherwise(F.lit(0)).cast("bigint").alias("extra"),
    )


def cut_points(rows: DataFrame) -> DataFrame:
    """Points that no chunk holds whole, each joined from its pieces as a chunk of its own.

    ``rows`` and the result have file_id, byte_offset, payload, n, d.
    """
    stride = F.col("d").cast("bigint") * 8
    values = F.lit(HEADER_BYTES).cast("bigint")
    start = F.greatest("byte_offset", values)
    end = F.least(F.col("byte_offset") + F.octet_length("payload"), values + F.col("n") * stride)
    laid = rows.select("*", stride.alias("_stride"), start.alias("_start"), end.alias("_end")).filter("_start < _end")
    touched = F.array_distinct(
        F.array(F.expr(f"(_start - {HEADER_BYTES}) div _stride"), F.expr(f"(_end - 1 - {HEADER_BYTES}) div _stride"))
    )
    place = values + F.col("_point") * F.col("_stride")
    pieces = laid.select("*", F.explode(touched).alias("_point")).select(
        "file_id", "n", "d", "byte_offset", "payload", "_stride", place.alias("_place"),
        F.greatest("_start", place).alias("_from"), F.least("_end", place + F.col("_stride")).alias("_to"),
    )
    pieces = pieces.filter("_to - _from < _stride").select(
        "file_id", "n", "d", "_place",
        F.struct(
            F.col("_from").alias("at"),
            F.expr("substring(payload, int(_from - byte_offset + 1), int(_to - _from))").alias("bytes"),
        ).alias("_piece"),
    )
    joined = F.aggregate(
        F.array_sort(F.collect_list("_piece")), F.lit(b""), lambda bytes_, piece: F.concat(bytes_, piece["bytes"])
    )
    return pieces.groupBy("file_id", "n", "d", F.col("_place").alias("byte_offset")).agg(joined.alias("payload")).select(
        "file_id", "byte_offset", "payload", "n", "d"
    )


DECODED_DDL = "file_id bigint, point_index bigint, features array<double>"


def _decode(batches):
    for batch in batches:
        cols = {name: batch.column(name) for name in batch.schema.names}
        file_ids = cols["file_id"].to_numpy(zero_copy_only=False)
        offsets = cols["byte_offset"].to_numpy(zero_copy_only=False)
        ns = cols["n"].to_numpy(zero_copy_only=False)
        ds = cols["d"].to_numpy(zero_copy_only=False)
        payloads = cols["payload"].to_pylist()
        out_f, out_i, out_offs, out_vals = [], [], [0], []
        for r in range(batch.num_rows):
            g0, n, d = int(offsets[r]), int(ns[r]), int(ds[r])
            buf = payloads[r] or b""
            stride = 8 * d
            first = max(0, -(-(g0 - HEADER_BYTES) // stride))
            last = min(n, (g0 + len(buf) - HEADER_BYTES) // stride)
            if last <= first:
                continue
            start = HEADER_BYTES + stride * first - g0
            count = last - first
            vals = np.frombuffer(buf, dtype="<f8", count=count * d, offset=start)
            out_f.append(np.full(count, file_ids[r], dtype=np.int64))
            out_i.append(np.arange(first, last, dtype=np.int64))
            out_vals.append(vals.astype(np.float64))
        if not out_f:
            continue
        fids = np.concatenate(out_f)
        idx = np.concatenate(out_i)
        flat = np.concatenate(out_vals)
        d_per_row = np.concatenate(
            [np.full(len(a), len(v) // max(len(a), 1), dtype=np.int64) for a, v in zip(out_f, out_vals)]
        )
        list_offsets = np.concatenate([[0], np.cumsum(d_per_row)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(fids),
                pa.array(idx),
                pa.ListArray.from_arrays(pa.array(list_offsets), pa.array(flat)),
            ],
            names=["file_id", "point_index", "features"],
        )


def read_points_binary(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assemble and decode every file of ``chunks``.

    Returns ``(points, status)``: points ``file_id, point_index, features`` for
    accepted files (values bit for bit); status ``file_id, n, d, k, status,
    extra`` for every file.
    """
    ship_package(chunks.sparkSession)
    status = binary_headers(chunks)
    ok = status.filter(F.col("status") == "ok").select("file_id", "n", "d")
    rows = distinct_chunks(chunks).join(ok, "file_id").select("file_id", "byte_offset", "payload", "n", "d")
    points = rows.unionByName(cut_points(rows)).mapInArrow(_decode, DECODED_DDL)
    return points, status.select("file_id", "n", "d", "k", "status", "extra")
