"""Packing of tokenised documents into fixed windows with next to no padding.

Documents are packed in blocks as they are read, so nothing is shuffled and a
task holds one block at a time.  In each block the documents shorter than a
window are counted by length, in ``UNITS`` steps per window.  All combinations
of up to ``MAX_PARTS`` lengths that fill a window are enumerated, and
non-negative least squares finds how often to use each so that together they
use up the length histogram.  The counts are rounded down and filled with
documents.  Everything left (long documents, and documents that rounding left
over) is then poured greedily into the gaps and into further windows, cut where
a window ends.  What does not fill a window moves on to the next block, so each
task pads one sequence at most.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kforge.llm.tokens import byte_level_codec, shared_tokenizer
from kforge.session import ship_package

WINDOW = 2048
END_ID = 1
UNITS = 32
MAX_PARTS = 4
BLOCK_TOKENS = 2_000_000


@lru_cache(maxsize=1)
def window_combinations(units: int = UNITS, parts: int = MAX_PARTS) -> np.ndarray:
    """Matrix of length counts: one column per way to write ``units`` as up to ``parts`` lengths."""

    def ways(left: int, most: int, depth: int) -> Iterator[list[int]]:
        if left == 0:
            yield []
        elif depth:
            for size in range(min(left, most), 0, -1):
                for rest in ways(left - size, size, depth - 1):
                    yield [size, *rest]

    columns = [np.bincount(way, minlength=units + 1)[1:] for way in ways(units, units, parts)]
    return np.array(columns, dtype=float).T


def nonnegative_least_squares(
    matrix: np.ndarray, target: np.ndarray, steps: int = 300
) -> np.ndarray:
    """x >= 0 that nearly minimises |matrix x - target|, for matrices without negative entries.

    Multiplicative updates keep x non-negative and never increase the error.
    """
    x = np.full(matrix.shape[1], target.sum() / matrix.sum())
    gram, aim = matrix.T @ matrix, matrix.T @ target
    for _ in range(steps):
        x *= aim / (gram @ x + 1e-12)
    return x


def pack_block(lengths: list[int], window: int = WINDOW) -> tuple[list[list[tuple]], list[tuple]]:
    """Full windows over documents of these lengths, and the pieces that fill none.

    A piece is (document, start, length).  The pieces cover each document
    exactly once; those left over hold less than a window.
    """
    unit = window // UNITS
    by_size: dict[int, list[int]] = {}
    pour: deque[tuple] = deque()
    for i, n in enumerate(lengths):
        if n > window:
            pour.append((i, 0, n))
        elif n:
            by_size.setdefault(-(-n // unit), []).append(i)
    windows: list[list[tuple]] = []
    if by_size:
        matrix = window_combinations()
        counts = np.array([len(by_size.get(size, ())) for size in range(1, UNITS + 1)], dtype=float)
        repeats = np.floor(nonnegative_least_squares(matrix, counts) + 1e-6).astype(int)
        for column in np.flatnonzero(repeats):
            sizes = [s + 1 for s in range(UNITS) for _ in range(int(matrix[s, column]))]
            for _ in range(repeats[column]):
                if any(len(by_size.get(s, ())) < sizes.count(s) for s in set(sizes)):
                    break
                chosen = [by_size[s].pop() for s in sizes]
                windows.append([(i, 0, lengths[i]) for i in chosen])
    pour.extend((i, 0, lengths[i]) for size in sorted(by_size, reverse=True) for i in by_size[size])

    done = 0
    while done < len(windows) or pour:
        if done == len(windows):
            windows.append([])
        room = window - sum(piece[2] for piece in windows[done])
        while room:
            if not pour:
                if done == len(windows) - 1:
                    return windows[:done], windows[done]
                pour.extend(windows.pop())
            i, start, n = pour.popleft()
            taken = min(n, room)
            windows[done].append((i, start, taken))
            room -= taken
            if taken < n:
                pour.appendleft((i, start + taken, n - taken))
        done += 1
    return windows, []


def pack_documents(
    docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID
) -> DataFrame:
    """Pieces of the tokenised documents and their places in sequences of ``window`` ids.

    Each document is its ids followed by ``end_id``; a null text counts as
    empty.  Returns one row per piece: ``doc_id``, ``start`` (ids of the document
    before it), ``token_bytes`` (its ids, packed), ``doc_tokens`` (ids of the
    whole document), ``sequence_id`` and ``offset`` in that sequence.  Every row
    of ``docs`` is a document of its own, repeated rows included.  Columns other
    than ``doc_id`` and ``text`` are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = shared_tokenizer(spark, tokenizer_path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_level_codec(definition.value)
        sequence = TaskContext.get().partitionId() << 40
        # Open documents: (doc_id, ids not placed yet, ids placed before, ids of the document)
        block: list[tuple] = []
        held = 0

        def rows(windows: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal sequence
            out: list[tuple] = []
            for pieces in windows:
                offset = 0
                for i, start, n in pieces:
                    doc_id, ids, before, total = block[i]
                    part = ids[start : start + n].tobytes()
                    out.append((doc_id, before + start, part, total, sequence, offset))
                    offset += n
                sequence += 1
            columns = zip(*out) if out else [[]] * 6
            kinds = (id_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds)]
            return pa.RecordBatch.from_arrays(
                arrays, ["doc_id", "start", "token_bytes", "doc_tokens", "sequence_id", "offset"]
            )

        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(codec.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                block.append((doc_id, ids, 0, len(ids)))
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    windows, rest = pack_block([len(x[1]) for x in block], window)
                    yield rows(windows)
                    block = [
                        (block[i][0], block[i][1][s : s + n].copy(), block[i][2] + s, block[i][3])
                        for i, s, n in rest
                    ]
                    held = sum(len(x[1]) for x in block)
        if block:
            windows, rest = pack_block([len(x[1]) for x in block], window)
            yield rows(windows + [rest] * bool(rest))

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        pack,
        f"doc_id {key}, start bigint, token_bytes binary, doc_tokens bigint,"
        " sequence_id bigint, offset bigint",
    )


def packed_pieces(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Place, length and checksum of every piece of ``pack_documents``."""
    return pack_documents(docs, tokenizer_path).select(
        "doc_id",
        "start",
        (F.octet_length("token_bytes") / 4).cast("bigint").alias("length"),
        F.crc32("token_bytes").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
