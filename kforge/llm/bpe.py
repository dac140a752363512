"""Byte-level BPE encoding that encodes repeated passages once, and decoding.

A rolling hash over the characters cuts each text into chunks whose borders
depend only on the characters around them, so documents that share a passage
share its chunks wherever the passage stands.  Each Python worker keeps the ids
of chunks it has met more than once and reuses them in every later document;
nothing is shuffled for this, and a lost worker only loses its store.

A cut may fall inside a word.  The text on both sides of a cut is therefore
encoded again as one join.  A join grows, over whole chunks if need be, until
both its ends are single blanks between two words: the tokenizer always starts
a new piece there, so the ids outside the join agree exactly with those of the
whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kforge.llm.tokens import ByteLevelCodec, byte_level_codec, shared_tokenizer
from kforge.session import ship_package

MEAN_CHUNK_CHARS = 512
ROLLING_WINDOW = 16
MULTIPLIER = 0x9E3779B1
STORE_CHARS = 16_000_000
STORE_KEYS = 400_000
ROWS_PER_BATCH = 500

BORDER = re.compile(r"(?<=\S) (?=\S)")
LAST_BORDER = re.compile(r"(?s:.*)(?<=\S)( )(?=\S)")


def chunk_ends(text: str, mean: int = MEAN_CHUNK_CHARS) -> list[int]:
    """End positions of the content-defined chunks of a text, the last being its length."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    rolled = codes * np.uint32(MULTIPLIER)
    width, power = 1, MULTIPLIER
    while width < ROLLING_WINDOW:
        longer = rolled.copy()
        longer[width:] += rolled[:-width] * np.uint32(power)
        rolled, width, power = longer, 2 * width, power * power % 2**32
    ends = np.flatnonzero((rolled >> np.uint32(7)) % np.uint32(mean) == 0) + 1
    return [*ends[ends < len(text)].tolist(), len(text)]


class ChunkStore:
    """Ids of chunks met at least twice, within a fixed number of characters and keys."""

    def __init__(self, codec: ByteLevelCodec):
        self.codec = codec
        self.met: set[int] = set()
        self.ids: dict[str, np.ndarray] = {}
        self.chars = 0

    def encode(self, text: str) -> np.ndarray:
        ids = self.ids.get(text)
        if ids is None:
            ids = self.codec.encode(text)
            key = hash(text)
            if key in self.met:
                if self.chars > STORE_CHARS:
                    self.ids, self.chars = {}, 0
                self.ids[text] = ids
                self.chars += len(text)
            else:
                if len(self.met) >= STORE_KEYS:
                    self.met = set()
                self.met.add(key)
        return ids


def encode_text(text: str, store: ChunkStore, mean: int = MEAN_CHUNK_CHARS) -> np.ndarray:
    """Ids of a whole text, equal to encoding it in one piece."""
    parts, start, joined = [], 0, 0
    for end in chunk_ends(text, mean):
        chunk = text[start:end]
        first, last = BORDER.search(chunk), LAST_BORDER.match(chunk)
        if first and last and last.start(1) > first.start():
            parts.append(store.codec.encode(text[joined : start + first.start()]))
            joined = start + last.start(1)
            parts.append(store.encode(text[start + first.start() : joined]))
        start = end
    parts.append(store.codec.encode(text[joined:]))
    return np.concatenate(parts)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(
        pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays).astype(np.int32))
    )


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of each row's whole ``text``.

    Every row gives one row, repeated rows included.  A null or empty text has
    no ids.  Columns other than ``doc_id`` and ``text`` are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = shared_tokenizer(spark, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = ChunkStore(byte_level_codec(definition.value))
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(at, ROWS_PER_BATCH)
                ids = [encode_text(t or "", store) for t in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), _lists(ids)], ["doc_id", "ids"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {key}, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """The rows of ``encoded`` with the text of their ``ids`` in a column ``decoded``.

    Other columns are kept; one already named ``decoded`` is replaced.  Null or
    empty ids give an empty text.
    """
    spark = encoded.sparkSession
    ship_package(spark)
    definition = shared_tokenizer(spark, tokenizer_path)
    kept = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_level_codec(definition.value)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(at, ROWS_PER_BATCH)
                texts = [
                    codec.decode(ids.values.to_numpy()) if ids.is_valid else ""
                    for ids in batch.column("ids")
                ]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"]
                )

    return kept.mapInArrow(decode, kept.withColumn("decoded", F.lit("")).schema)


def round_trip_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded from them."""
    encoded = encode_documents(docs, tokenizer_path).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        "ids",
    )
    return decode_documents(encoded, tokenizer_path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )
