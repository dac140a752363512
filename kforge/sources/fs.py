"""Small file-system helpers that resolve paths as Spark does.

The functions for the driver use Hadoop's file systems, so a path without a scheme lies on
the cluster's default file system and every scheme that Spark reads works.  Tasks run in
Python without Hadoop: they get a full URI from :func:`full_uri` and open it with
:func:`task_filesystem`.
"""

from __future__ import annotations

from pyarrow import fs as pafs
from pyspark.sql import SparkSession


def _hadoop(path: str):
    """(file system, path on it) of Hadoop."""
    sc = SparkSession.builder.getOrCreate().sparkContext
    place = sc._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(sc._jsc.hadoopConfiguration()), place


def full_uri(path: str) -> str:
    """``path`` with the scheme and host of the file system that Spark finds it on."""
    fs, place = _hadoop(path)
    return fs.makeQualified(place).toString()


def exists(path: str) -> bool:
    fs, place = _hadoop(path)
    return fs.exists(place)


def is_file(path: str) -> bool:
    fs, place = _hadoop(path)
    return fs.exists(place) and fs.getFileStatus(place).isFile()


def list_names(folder: str) -> list[str]:
    fs, place = _hadoop(folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(place)) if fs.exists(place) else []


def make_dir(path: str) -> None:
    fs, place = _hadoop(path)
    fs.mkdirs(place)


def write_bytes(path: str, data: bytes) -> None:
    fs, place = _hadoop(path)
    out = fs.create(place, True)
    out.write(bytearray(data))
    out.close()


def read_bytes(path: str) -> bytes:
    fs, place = _hadoop(path)
    source = fs.open(place)
    try:
        return bytes(source.readAllBytes())
    finally:
        source.close()


def touch(path: str) -> None:
    write_bytes(path, b"")


def task_filesystem(uri: str):
    """(pyarrow file system, path on it) of a URI from :func:`full_uri`, for use inside tasks."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    scheme, _, rest = uri.partition("://")
    return pafs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest}")
