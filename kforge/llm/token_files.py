"""Token ids of documents in compressed, checksummed files, in the order of ids.

The files are a Parquet table, so they can lie in any store that Spark writes
to, and a retried task leaves one copy.  Each row is one segment: whole documents in
order, with their ids and lengths, and their token ids coded by
``range_coder``.  Segments can be read apart from each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kforge.llm.range_coder import compress, decompress
from kforge.llm.tokens import load_tokenizer, shared_tokenizer
from kforge.session import ship_package

END_ID = 2
SEGMENT_IDS = 2_000_000
KNOWN_CHUNKS = 300_000
LONGEST_KNOWN = 60

#: Characters with the Unicode property White_Space.
BLANKS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(f"[^{BLANKS}]+")


class WordEncoder:
    """Encodes with a tokenizer that drops blanks, so each run of other characters stands alone.

    The ids of runs are kept, within a fixed number of runs; those not known yet
    are encoded together.
    """

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        chunks = [CHUNK.findall(text) for text in texts]
        new = list({c for found in chunks for c in found if c not in self.known})
        if len(self.known) + len(new) > KNOWN_CHUNKS:
            self.known = {}
            new = list({c for found in chunks for c in found})
        if new:
            ends = np.cumsum([len(c) + 1 for c in new])
            encoded = self.tokenizer.encode(" ".join(new), add_special_tokens=False)
            ids = np.array(encoded.ids, dtype="<u4")
            starts = np.array([start for start, _ in encoded.offsets], dtype=np.int64)
            cuts = np.searchsorted(starts, [0, *ends]) * 4
            packed = ids.tobytes()
            self.known.update(
                (c, packed[cuts[i] : cuts[i + 1]]) for i, c in enumerate(new)
            )
        out = [b"".join(map(self.known.__getitem__, found)) for found in chunks]
        if len(self.known) > KNOWN_CHUNKS:
            self.known = {}
        return out


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per worker process, whose known runs serve all its tasks."""
    return WordEncoder(definition)


def tokenised(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id`` and ``token_bytes`` (packed ids and ``end_id``) of each row; null texts are empty."""
    spark = docs.sparkSession
    ship_package(spark)
    definition = shared_tokenizer(spark, tokenizer_path)
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                packed = encoder.encode([text or "" for text in batch.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([p + end for p in packed], pa.binary())],
                    ["doc_id", "token_bytes"],
                )

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {key}, token_bytes binary")


def write_token_files(tokens: DataFrame, folder: str) -> None:
    """Write rows of ``doc_id`` and ``token_bytes``, which come range-partitioned and sorted by ``doc_id``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held = TaskContext.get().partitionId(), 0, 0
        ids: list = []
        texts: list[bytes] = []

        def segment() -> pa.RecordBatch:
            data = compress(np.frombuffer(b"".join(texts), dtype="<u4"))
            row = {
                "part": part,
                "segment": number,
                "doc_ids": ids,
                "lengths": [len(t) // 4 for t in texts],
                "data": data,
            }
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            schema = pa.schema(
                [
                    ("part", pa.int32()),
                    ("segment", pa.int32()),
                    ("doc_ids", pa.list_(batch.schema.field(0).type)),
                    ("lengths", pa.list_(pa.int64())),
                    ("data", pa.binary()),
                ]
            )
            for doc_id, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(doc_id)
                texts.append(packed)
                held += len(packed) // 4
                if held >= SEGMENT_IDS:
                    yield segment()
                    number, held, ids, texts = number + 1, 0, [], []
        if ids:
            yield segment()

    key = tokens.schema["doc_id"].dataType.simpleString()
    tokens.mapInArrow(
        pack, f"part int, segment int, doc_ids array<{key}>, lengths array<bigint>, data binary"
    ).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``token_bytes`` of each document."""
    ship_package(spark)
    files = spark.read.parquet(folder)
    total = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n)
    sizes = files.select("part", "segment", total.alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))

    def sum_before(window) -> Column:
        earlier = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(earlier), F.lit(0))

    part_starts = parts.select("part", sum_before(Window.orderBy("part")).alias("part_start"))
    in_part = sum_before(Window.partitionBy("part").orderBy("segment"))
    starts = sizes.join(part_starts, "part").select(
        "part", "segment", (F.col("part_start") + in_part).alias("start")
    )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, lengths, data = (c[row] for c in batch.columns)
                packed = decompress(data.as_py()).tobytes()
                ends = np.cumsum([0, *lengths.as_py()])
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_ids.values,
                        pa.array(ends[:-1] + start.as_py()),
                        pa.array([packed[4 * a : 4 * b] for a, b in zip(ends, ends[1:])], pa.binary()),
                    ],
                    ["doc_id", "start", "token_bytes"],
                )

    key = files.schema["doc_ids"].dataType.elementType.simpleString()
    return (
        files.join(starts, ["part", "segment"])
        .select("start", "doc_ids", "lengths", "data")
        .mapInArrow(unpack, f"doc_id {key}, start bigint, token_bytes binary")
    )


def file_round_trip(docs: DataFrame, tokenizer_path: str, folder: str) -> DataFrame:
    """Write the tokenised documents to ``folder`` and return each one's place and checksum as read.

    Documents stand in ascending order of ``doc_id``, nulls first.  They are put in order before
    they are tokenised: finding the borders of the partitions then reads ids alone.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    write_token_files(tokenised(ordered, tokenizer_path), folder)
    return read_token_files(docs.sparkSession, folder).select(
        "doc_id",
        "start",
        (F.octet_length("token_bytes") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("token_bytes").alias("ids_crc32"),
    )
