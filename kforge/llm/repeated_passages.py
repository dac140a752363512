"""Removal of passages that stand more than once in a collection of texts.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts anywhere
else.  In a sorted list of all suffixes such a string shows up as two neighbours
that share their first ``LENGTH`` bytes.  Sorting every suffix of every text would
move each text ``LENGTH`` times, so the suffixes are sorted by tokens, 64-bit
hashes of stretches of text, in three steps from coarse to fine:

1. Every string of ``LENGTH`` bytes picks, by content alone, one anchor inside it.
   Neighbouring strings mostly pick the same one and form a run.  A run's first token
   is the text at its anchor, its second all text that the run covers.
2. A run that shares only its anchor with others is cut to blocks of ``BLOCK`` strings.
3. Blocks that share only their common middle are cut to single strings.

In each step sampled splitters range-partition the rows by their leading tokens, each
bucket sorts its own by multikey quicksort, and neighbours are compared, across the
borders of buckets too.  Rows alike in both tokens are repeats.  Rows alike in the
first only go on to the next step, one or two for each different text.  Ties may be
split between buckets anywhere, so a passage that half of all texts hold is no hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kforge.llm.components import stored
from kforge.session import ship_package

LENGTH = 200
ANCHOR = 64
BLOCK = 12
#: Strings of a long text that are looked at together.
SLICE = 1 << 20
PLACE = np.uint64((1 << 21) - 1)

OWNER = ["id", "copy"]
TOKENS_DDL = "id bigint, copy int, base bigint, start bigint, strings int, anchor bigint, lead bigint, rest bigint"
TOKENS = pa.schema(
    [(name, pa.int32() if kind == "int" else pa.int64()) for name, kind in (c.split() for c in TOKENS_DDL.split(", "))]
)


@cache
def powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, and the powers of an odd base and of its inverse modulo 2**64."""
    codes = np.random.default_rng(200).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    base = 0x9E3779B97F4A7C15
    up = np.full(SLICE + LENGTH + 1, base, dtype=np.uint64)
    down = np.full(SLICE + LENGTH + 1, pow(base, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return codes, np.multiply.accumulate(up), np.multiply.accumulate(down)


class Hashes:
    """Hashes of any stretches of one text, equal for equal stretches."""

    def __init__(self, data: np.ndarray):
        codes, up, self.down = powers()
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(codes[data] * up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]

    def all_of(self, length: int) -> np.ndarray:
        found = self.sums[length:] - self.sums[:-length]
        found *= self.down[: len(found)]
        return found


def anchored_runs(data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``(start, strings, anchor, lead, rest)`` of the runs of a text, slice by slice."""
    for at in range(0, len(data) - LENGTH + 1, SLICE):
        hashes = Hashes(data[at : at + SLICE + LENGTH - 1])
        grams = hashes.all_of(ANCHOR)
        least = grams * np.uint64(0xD6E8FEB86659FD93)
        least ^= least >> np.uint64(32)
        least *= np.uint64(0xD6E8FEB86659FD93)
        # The place in the low bits lets the leftmost of equal anchors win.
        least = (least & ~PLACE) | np.arange(len(least), dtype=np.uint64)
        width, reach = LENGTH - ANCHOR + 1, 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        cuts = np.flatnonzero(least[1:] != least[:-1]) + 1
        start, end = np.append(0, cuts), np.append(cuts, len(least))
        anchor = (least[start] & PLACE).astype(np.int64)
        yield start + at, end - start, anchor + at, grams[anchor], hashes.of(start, end + LENGTH - 1)


def blocks_of_run(data: np.ndarray, base: int, anchor: int) -> tuple[np.ndarray, ...]:
    """A run's strings in blocks whose borders lie at multiples of ``BLOCK`` from its anchor.

    ``data`` is the text of the run and starts at ``base``.  The first token is what all strings
    of a whole block have in common, also where the run holds only a part of the block.
    """
    strings = len(data) - LENGTH + 1
    shift = base - anchor
    edges = np.arange(shift // BLOCK, (shift + strings - 1) // BLOCK + 2) * BLOCK - shift
    start, end = np.maximum(edges[:-1], 0), np.minimum(edges[1:], strings)
    hashes = Hashes(data)
    lead = hashes.of(edges[1:] - 1, edges[:-1] + LENGTH)
    return start + base, end - start, np.full(len(start), anchor), lead, hashes.of(start, end + LENGTH - 1)


def single_strings(data: np.ndarray, base: int, spans: list[dict]) -> tuple[np.ndarray, ...]:
    """The strings of blocks, each with its two halves as tokens."""
    start = np.concatenate([np.arange(s["start"], s["start"] + s["strings"]) for s in spans])
    at, half = start - base, LENGTH // 2
    hashes = Hashes(data)
    one = np.ones(len(start), dtype=np.int64)
    return start, one, start, hashes.of(at, at + half), hashes.of(at + half, at + LENGTH)


def token_rows(cut: Callable[[dict, np.ndarray], Iterator[tuple[np.ndarray, ...]]]) -> Callable:
    """An Arrow function that cuts texts to rows of ``TOKENS``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            keys = batch.drop_columns(["text"]).to_pylist()
            rows, held = [], 0
            for key, text in zip(keys, texts):
                data = np.frombuffer(text.as_buffer() or b"", dtype=np.uint8)
                for start, strings, anchor, lead, rest in cut(key, data):
                    owner = [np.full(len(start), key[name], dtype=np.int64) for name in ("id", "copy", "base")]
                    rows.append([*owner, start, strings, anchor, lead.view(np.int64), rest.view(np.int64)])
                    held += len(start)
                if held > 100_000:
                    yield token_batch(rows)
                    rows, held = [], 0
            if rows:
                yield token_batch(rows)

    return run


def token_batch(rows: list[list[np.ndarray]]) -> pa.RecordBatch:
    columns = [np.concatenate(column) for column in zip(*rows)]
    return pa.RecordBatch.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, TOKENS)], schema=TOKENS)


def multikey_order(tokens: list[np.ndarray]) -> np.ndarray:
    """Order of suffixes by multikey quicksort: each pass sorts by one token what is still tied before it."""
    order = np.argsort(tokens[0])
    tied_before = np.zeros(max(len(order) - 1, 0), dtype=bool)
    same = np.ones_like(tied_before)
    for done, following in zip(tokens, tokens[1:]):
        same &= done[order[1:]] == done[order[:-1]]
        tied = np.append(same, False) | np.append(False, same) if len(order) else tied_before
        places = np.flatnonzero(tied)
        group = np.cumsum(~np.append(False, same))[places] if len(order) else places
        order[places] = order[places][np.lexsort((following[order[places]], group))]
    return order


def compare_in_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort a bucket and keep the rows that share a token with a neighbour, and its first and last row."""
    bucket = pa.Table.from_batches(batches, TOKENS)
    if not bucket.num_rows:
        return
    lead, rest = (bucket[name].to_numpy() for name in ("lead", "rest"))
    order = multikey_order([lead, rest])
    lead, rest = lead[order], rest[order]
    alike = lead[1:] == lead[:-1]
    both = alike & (rest[1:] == rest[:-1])
    apart = alike & ~both
    repeated = np.append(both, False) | np.append(False, both)
    open_ = np.append(apart, False) | np.append(False, apart)
    edge = np.zeros(len(order), dtype=bool)
    edge[[0, -1]] = True
    kept = np.flatnonzero(repeated | open_ | edge)
    found = bucket.take(order[kept])
    number = TaskContext.get().partitionId()
    for name, values in (("repeated", repeated), ("open", open_), ("edge", edge)):
        found = found.append_column(name, pa.array(values[kept]))
    found = found.append_column("bucket", pa.array(np.full(len(kept), number, dtype=np.int32)))
    found = found.append_column("place", pa.array(kept))
    yield from found.to_batches(max_chunksize=100_000)


def alike_neighbours(tokens: DataFrame, name: str) -> DataFrame:
    """Rows of ``tokens`` that equal a neighbour in the order of suffixes.

    ``repeated``: both tokens are found elsewhere.  ``open``: a neighbour has the same
    first and another second token; every different text with a shared first token has
    such a row.
    """
    ranged = tokens.repartitionByRange("lead", "rest", "id", "start")
    compared = ranged.mapInArrow(
        compare_in_bucket, f"{TOKENS_DDL}, repeated boolean, open boolean, edge boolean, bucket int, place bigint"
    )
    compared = stored(compared, name)
    # Two rows a bucket, whatever the data: the only rows whose neighbours lie elsewhere.
    beside = Window.orderBy("bucket", "place")

    def neighbour(same_rest: bool) -> Column:
        def one(side: Callable) -> Column:
            rest = side("rest").over(beside) == F.col("rest")
            return F.coalesce((side("lead").over(beside) == F.col("lead")) & (rest if same_rest else ~rest), F.lit(False))

        return one(F.lag) | one(F.lead)

    edges = compared.where("edge").select(
        *TOKENS.names, (F.col("repeated") | neighbour(True)).alias("repeated"),
        (F.col("open") | neighbour(False)).alias("open"),
    )
    return compared.where("not edge").select(edges.columns).unionByName(edges)


def with_spans(texts: DataFrame, spans: DataFrame, how: str = "inner") -> DataFrame:
    """``texts`` with the array ``spans`` of those rows of ``spans`` that belong to each."""
    keys = [c for c in (*OWNER, "base") if c in texts.columns]
    span = F.struct("start", "strings", "anchor")
    return texts.join(spans.groupBy(*keys).agg(F.collect_set(span).alias("spans")), keys, how)


def runs_with_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each span of a text: where it starts, its anchor and the text it covers."""
    for batch in batches:
        for row in batch.to_pylist():
            spans = row["spans"]
            yield pa.RecordBatch.from_pydict(
                {
                    "id": pa.array([row["id"]] * len(spans), pa.int64()),
                    "copy": pa.array([row["copy"]] * len(spans), pa.int32()),
                    "base": pa.array([s["start"] for s in spans], pa.int64()),
                    "anchor": pa.array([s["anchor"] for s in spans], pa.int64()),
                    "text": pa.array(
                        [row["text"][s["start"] : s["start"] + s["strings"] + LENGTH - 1] for s in spans], pa.binary()
                    ),
                }
            )


def repeated_strings(texts: DataFrame) -> DataFrame:
    """``start`` and number of adjoining strings of ``LENGTH`` bytes that also start elsewhere, per text.

    ``texts`` has the key ``id`` and ``copy`` and the binary column ``text``.
    """
    whole = texts.withColumn("base", F.lit(0).cast("bigint"))
    runs = alike_neighbours(whole.mapInArrow(token_rows(lambda key, data: anchored_runs(data)), TOKENS_DDL), "runs")
    pieces = with_spans(texts, runs.where("open")).mapInArrow(
        runs_with_text, "id bigint, copy int, base bigint, anchor bigint, text binary"
    )
    pieces = stored(pieces, "pieces")
    blocks = alike_neighbours(
        pieces.mapInArrow(
            token_rows(lambda key, data: [blocks_of_run(data, key["base"], key["anchor"])]), TOKENS_DDL
        ),
        "blocks",
    )
    strings = with_spans(pieces, blocks.where("open")).mapInArrow(
        token_rows(lambda key, data: [single_strings(data, key["base"], key["spans"])]), TOKENS_DDL
    )
    found = [level.where("repeated") for level in (runs, blocks, alike_neighbours(strings, "strings"))]
    return found[0].unionByName(found[1]).unionByName(found[2])


def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes that its spans cover, and counts of what went."""
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data = np.frombuffer(text.as_buffer() or b"", dtype=np.uint8)
            change = np.zeros(len(data) + 1, dtype=np.int64)
            if spans.is_valid:
                start, strings = (spans.values.field(n).to_numpy() for n in ("start", "strings"))
                np.add.at(change, start, 1)
                np.add.at(change, start + strings + LENGTH - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            kept.append(data[~gone].tobytes())
            removed.append(int(gone.sum()))
            runs.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
        rest = batch.drop_columns(["text", "spans"])
        columns = [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())]
        yield pa.RecordBatch.from_arrays([*rest.columns, *columns], [*rest.schema.names, "kept", "n_removed", "n_spans"])


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """The texts of ``documents`` without every passage that also stands elsewhere.

    Returns one row per row of ``documents`` (``doc_id`` integer, ``text``; other columns
    are ignored): ``doc_id``, ``n_bytes`` of the UTF-8 text, ``kept`` (the remaining bytes;
    a cut may fall inside a character), ``n_removed`` bytes and ``n_spans``, the number of
    stretches they formed.  Null texts count as empty.  Texts under ``LENGTH`` bytes stay
    whole.  A repeated row counts as a text of its own, so both lose what they share; so do
    rows without an id.
    """
    ship_package(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    # Rows with the same id and text have the same repeats, so they may share a key.
    texts = documents.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64(text)).alias("id"),
        F.hash(text).alias("copy"),
        text.cast("binary").alias("text"),
    )
    spans = repeated_strings(texts.select("id", "copy", "text").where(F.length("text") >= LENGTH))
    key = documents.schema["doc_id"].dataType.simpleString()
    joined = with_spans(texts, spans, "left").select("doc_id", F.length("text").cast("bigint").alias("n_bytes"), "text", "spans")
    return joined.mapInArrow(
        cut_texts, f"doc_id {key}, n_bytes bigint, kept binary, n_removed bigint, n_spans bigint"
    )


def removal_digests(documents: DataFrame) -> DataFrame:
    """What :func:`without_repeated_passages` leaves of each document, as counts and a SHA-256."""
    return without_repeated_passages(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
