"""Binary point files as a Spark data source named ``pointfile``.

    register(spark)
    points = spark.read.format("pointfile").load("hdfs://host/sets/iris")
    points.write.format("pointfile").option("k", 3).mode("append").save("hdfs://host/sets/new")

A file is little-endian int32 ``N D K``, then N * D float64, point after point: either one
plain file or a folder of ordered parts whose contents follow each other.  Reading makes one
partition per range of points and seeks to it.  Writing makes a part per task, in the order of
partitions; sort the points by range to have them in order.  Parts get their names, and the
file its header, when all tasks are done; if one fails for good, none stays behind.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)

from kforge.session import ship_package
from kforge.sources.binary_points import HEADER_BYTES
from kforge.sources.fs import task_filesystem
from kforge.sources.writers import HEADER_PART, PartFile

#: Bytes of points in one partition and in one Arrow batch.
RANGE_BYTES = 64 * 1024 * 1024
BATCH_BYTES = 4 * 1024 * 1024
#: Attempts to remove the folder of a write while its last tasks end.
DROP_TRIES = 50


def register(spark: SparkSession) -> None:
    """Make the format known to a session."""
    ship_package(spark)
    spark.dataSource.register(PointFileSource)


@dataclass
class PointRange(InputPartition):
    """Points ``first`` to ``last`` (excluded) of a file whose parts start at ``starts``."""

    first: int
    last: int
    dims: int
    parts: tuple[str, ...]
    starts: tuple[int, ...]


@dataclass
class WrittenPart(WriterCommitMessage):
    temporary: str
    path: str
    rows: int
    dims: int


def with_scheme(path: str) -> str:
    return path if ":" in path else f"file:{path}"


def parts_of(path: str) -> tuple[pafs.FileSystem, list[pafs.FileInfo]]:
    """The file at ``path``, or the parts in the folder there, in order."""
    fs, place = task_filesystem(with_scheme(path))
    info = fs.get_file_info(place)
    if info.type == pafs.FileType.File:
        return fs, [info]
    found = fs.get_file_info(pafs.FileSelector(place, allow_not_found=True))
    return fs, sorted((i for i in found if i.base_name.startswith("part-")), key=lambda i: i.base_name)


def read_range(fs: pafs.FileSystem, parts: tuple[str, ...], starts: tuple[int, ...], at: int, size: int) -> bytes:
    """``size`` bytes from byte ``at`` of the whole file."""
    found = []
    number = int(np.searchsorted(starts, at, side="right")) - 1
    while size > 0 and number < len(parts):
        with fs.open_input_file(parts[number]) as source:
            source.seek(at - starts[number])
            data = source.read(min(size, starts[number + 1] - at))
        found.append(data)
        at, size, number = at + len(data), size - len(data), number + 1
    return b"".join(found)


def _opened(path: str) -> tuple[tuple[str, ...], tuple[int, ...], tuple[int, int, int]]:
    """Parts of the file at ``path``, where each starts and the last ends, and its header."""
    fs, infos = parts_of(path)
    parts = tuple(i.path for i in infos)
    starts = tuple(int(s) for s in np.cumsum([0, *(i.size for i in infos)]))
    header = read_range(fs, parts, starts, 0, HEADER_BYTES)
    if len(header) < HEADER_BYTES:
        raise ValueError(f"{path} has no header")
    n, d, k = (int(v) for v in np.frombuffer(header, "<i4"))
    return parts, starts, (n, d, k)


def header_of(path: str) -> tuple[int, int, int]:
    """``N``, ``D`` and ``K`` of the file at ``path``."""
    return _opened(path)[2]


class PointFileReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[PointRange]:
        parts, starts, (n, d, _) = _opened(self.path)
        if n < 1 or d < 1 or starts[-1] < HEADER_BYTES + 8 * n * d:
            raise ValueError(f"{self.path} holds fewer values than its header says, or none")
        step = max(RANGE_BYTES // (8 * d), 1)
        return [PointRange(a, min(a + step, n), d, parts, starts) for a in range(0, n, step)]

    def read(self, partition: PointRange) -> Iterator[pa.RecordBatch]:
        fs, _ = task_filesystem(with_scheme(self.path))
        stride = 8 * partition.dims
        step = max(BATCH_BYTES // stride, 1)
        for first in range(partition.first, partition.last, step):
            rows = min(step, partition.last - first)
            data = read_range(fs, partition.parts, partition.starts, HEADER_BYTES + stride * first, stride * rows)
            offsets = np.arange(rows + 1, dtype=np.int32) * partition.dims
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(first, first + rows, dtype=np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(data, "<f8"))),
                ],
                names=["point_id", "features"],
            )


class PointFileWriter(DataSourceArrowWriter):
    def __init__(self, path: str, k: int):
        self.path, self.k = with_scheme(path), k
        # Tasks write into a folder of this write alone.  Once it is gone, a task that outlives
        # a failed write can leave nothing.
        self.scratch = f"{self.path}/.tmp-{uuid.uuid4().hex}"
        fs, place = task_filesystem(self.scratch)
        fs.create_dir(place, recursive=True)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenPart:
        name = f"part-{TaskContext.get().partitionId() + 1:014d}.bin"
        part = PartFile(f"{self.path}/{name}", self.scratch)
        rows, dims = 0, 0
        try:
            for batch in iterator:
                if not batch.num_rows:
                    continue
                features = batch.column("features")
                lengths = np.diff(features.offsets.to_numpy())
                dims = dims or int(lengths[0])
                if features.null_count or features.values.null_count or (lengths != dims).any():
                    raise ValueError("points of one file need the same number of values, none of them null")
                part.write(features.flatten().to_numpy().astype("<f8", copy=False).tobytes())
                rows += batch.num_rows
            part.out.close()
        except BaseException:
            part.discard()
            raise
        return WrittenPart(part.temporary, part.path, rows, dims)

    def commit(self, messages: list[WrittenPart | None]) -> None:
        written = [m for m in messages if m is not None]
        n, dims = sum(m.rows for m in written), {m.dims for m in written if m.rows}
        if len(dims) != 1 or n >= 1 << 31:
            self.abort(messages)
            raise ValueError("a point file holds 1 to 2**31 - 1 points, all with the same number of values")
        fs, _ = task_filesystem(self.path)
        for m in written:
            fs.move(m.temporary, m.path)
        self._drop_scratch()
        header = PartFile(f"{self.path}/{HEADER_PART}")
        header.write(np.array([n, dims.pop(), self.k], dtype="<i4").tobytes())
        header.finish()

    def abort(self, messages: list[WrittenPart | None]) -> None:
        self._drop_scratch()

    def _drop_scratch(self) -> None:
        fs, place = task_filesystem(self.scratch)
        for _ in range(DROP_TRIES):
            if fs.get_file_info(place).type == pafs.FileType.NotFound:
                return
            try:
                fs.delete_dir(place)
            except OSError:
                # A task that has not ended yet made a file meanwhile.
                time.sleep(0.1)


class PointFileSource(DataSource):
    """The format ``pointfile``: rows of ``point_id`` and ``features``.  Option ``k`` goes into the header."""

    @classmethod
    def name(cls) -> str:
        return "pointfile"

    def schema(self) -> str:
        return "point_id bigint, features array<double>"

    def reader(self, schema) -> PointFileReader:
        return PointFileReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> PointFileWriter:
        path = self.options["path"]
        if parts_of(path)[1]:
            raise ValueError(f"{path} already holds a point file")
        return PointFileWriter(path, int(self.options.get("k", 1)))
