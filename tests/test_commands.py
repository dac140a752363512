"""Fits of files named by path: each status, and whole results against the sequential fit."""

from __future__ import annotations

import os
import struct
from datetime import datetime

import numpy as np
import pytest

from kforge.plans.commands import fit_files_by_path_job
from tests import brute


def binary(n: int, d: int, k: int, values: list[float], more: bytes = b"") -> bytes:
    return struct.pack("<iii", n, d, k) + struct.pack(f"<{len(values)}d", *values) + more


# Contents made up for the test, sound and damaged, under the path a command names.
X = np.random.default_rng(1).normal(size=(30, 2)).round(3)
NUMBERS = " ".join(map(str, X.ravel().tolist()))
FILES = {
    "in/a b.TXT": f"30 2 3\r\n{NUMBERS}\r\nthe end".encode(),
    "in/é.bin": binary(30, 2, 3, X.ravel().tolist(), b"stray"),
    "empty": b"",
    "short header": b"30 2\n1.5",
    "token": f"30 2 3 n/a {NUMBERS}".encode(),
    "few": b"9000000000000000000 6 6 1 2 3",
    "few.bin": binary(2**31 - 1, 2**31 - 1, 1, [1.0]),
    "huge": b"2 1 1 1e999 1",
    "nan": binary(2, 1, 1, [1.0, float("nan")]),
    "k0": binary(2, 1, 0, [1.0, 2.0]),
    "k above n": b"2 1 3 1 2",
    "old": b"1 1 1 5",
}
COMMANDS = [
    ("txt", "cpu", "in/a b.TXT", "ok"), ("bin", "gpu1", "in/é.bin", "ok"), ("txt", "gpu2", "in/a b.TXT", "ok"),
    ("csv", "tpu", "nowhere", "bad_format"), (" txt", "cpu", "old", "bad_format"), ("txt", "CPU", "nowhere", "bad_engine"),
    ("txt", "cpu", "IN/A B.TXT", "no_file"), ("txt", "cpu", "empty", "bad_header"), ("bin", "cpu", "empty", "bad_header"),
    ("txt", "cpu", "short header", "bad_header"), ("txt", "cpu", "in/é.bin", "bad_header"), ("txt", "cpu", "token", "bad_token"),
    ("txt", "cpu", "few", "too_few_values"), ("bin", "cpu", "few.bin", "too_few_values"), ("txt", "cpu", "huge", "non_finite"),
    ("bin", "cpu", "nan", "non_finite"), ("bin", "cpu", "k0", "bad_k"), ("txt", "cpu", "k above n", "bad_k"),
    ("txt", "cpu", "old", "ok"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("stored"))
    now = datetime(2026, 3, 1)
    files = [(i, now, p, c) for i, (p, c) in enumerate(FILES.items())] + [(99, now, "old", b"2 1 1 1 3")]
    spark.createDataFrame(files, "stored_id bigint, stored_at timestamp, path string, content binary").write.parquet(
        f"{path}/stored_files.parquet"
    )
    commands = [(i, now, *c[:3]) for i, c in enumerate(COMMANDS)]
    spark.createDataFrame(
        commands, "command_id bigint, given_at timestamp, data_format string, engine string, data_path string"
    ).write.parquet(f"{path}/fit_commands.parquet")
    return path


def test_every_status_and_the_fits(spark, folder, scratch):
    rows = {r.command_id: r for r in fit_files_by_path_job(spark, folder, scratch).collect()}
    assert [rows[i].status for i in range(len(COMMANDS))] == [c[3] for c in COMMANDS]
    assert all(r[2:] == (None,) * 6 for r in rows.values() if r.status != "ok")
    centroids, labels, history, _ = brute.lloyd(X, 3)
    for command in (0, 1, 2):
        r = rows[command]
        assert (r.n, r.d, r.k, r.iterations) == (30, 2, 3, len(history))
        assert r.sizes == np.bincount(labels, minlength=3).tolist()
        assert np.allclose(r.centroids, centroids.ravel(), rtol=1e-12)
        parts = sorted(p for p in os.listdir(f"{scratch}/files/command_id={command}") if p.startswith("part-"))
        text = "".join(open(f"{scratch}/files/command_id={command}/{p}").read() for p in parts)
        assert text.split("\n")[3:-1] == [str(c) for c in labels]
    changes = spark.read.parquet(f"{scratch}/history").filter("command_id = 1").orderBy("iteration").collect()
    assert [r.changes for r in changes] == history
    assert (rows[18].n, rows[18].centroids) == (2, [2.0])
    assert {r.stage for r in spark.read.parquet(f"{scratch}/timings").collect()} == {"load", "fit", "save"}
