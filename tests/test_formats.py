"""Point file readers and writers on small files built here, damaged ones included.

Every file in this module is made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import struct

import numpy as np
import pytest

from kforge.sources import binary_points, line_files, text_points


def _lines(spark, files: dict[int, str]):
    rows = []
    for fid, text in files.items():
        for i, line in enumerate(text.split("\n")):
            rows.append((fid, i, line))
    return spark.createDataFrame(rows, "file_id bigint, line_no bigint, text string")


TEXT_FILES = {
    1: "2 2 1\n1 2\n3 4\n",
    2: "2 2 1 1\n2 3\n\n4 99",
    3: "2 2\n1.5 2 3 4",
    4: "2 2 1\n1 n/a 3 4",
    5: "2 2 1\n1 2 3",
    6: "1 2 1\n1 2 abc",
    7: "1\t2  1\r\n-1.5e3\t+.5\r\n",
    8: "-1 2 1\n1 2",
    9: "2 2 1\n1,25 2 3 4",
}


def test_text_reader_statuses_and_values(spark):
    points, status = text_points.read_points_text(_lines(spark, TEXT_FILES))
    st = {r.file_id: (r.status, r.n, r.d, r.k, r.extra) for r in status.collect()}
    assert st[1] == ("ok", 2, 2, 1, 0)
    assert st[2] == ("ok", 2, 2, 1, 1)
    assert st[3][0] == "bad_header" and st[3][1:4] == (None, None, None)
    assert st[4][0] == "bad_token"
    assert st[5][0] == "too_few_values"
    assert st[6] == ("ok", 1, 2, 1, 1)
    assert st[7] == ("ok", 1, 2, 1, 0)
    assert st[8][0] == "bad_header"
    assert st[9][0] == "bad_token"
    pts = {(r.file_id, r.point_index): list(r.features) for r in points.collect()}
    assert pts[(1, 0)] == [1.0, 2.0] and pts[(1, 1)] == [3.0, 4.0]
    assert pts[(2, 0)] == [1.0, 2.0] and pts[(2, 1)] == [3.0, 4.0]
    assert pts[(7, 0)] == [-1500.0, 0.5]
    assert {f for f, _ in pts} == {1, 2, 6, 7}


@pytest.mark.parametrize("n, d, longest", [(1500, 3, 9), (400, 7, 4), (300, 2, 25)])
def test_text_reader_long_ragged_file(spark, n, d, longest):
    """A file whose numbers are spread over many lines of random lengths reads in file order.

    Lines hold from none to ``longest`` tokens, so points lie within a line,
    span two lines, or (when D exceeds the line length) span several.
    """
    rng = random.Random(7)
    values = [rng.uniform(-1e3, 1e3) for _ in range(n * d)]
    spelled = [repr(v) if i % 3 else f"{v:.6e}" for i, v in enumerate(values)]
    tokens = [str(n), str(d), "4"] + spelled
    lines, i = [], 0
    while i < len(tokens):
        step = rng.randint(0, longest)
        lines.append(("\t" if step % 2 else "  ").join(tokens[i : i + step]))
        i += step
    points, status = text_points.read_points_text(_lines(spark, {42: "\n".join(lines)}))
    assert status.collect()[0].status == "ok"
    got = sorted((r.point_index, list(r.features)) for r in points.collect())
    expect = [float(t) for t in spelled]
    assert [i for i, _ in got] == list(range(n))
    assert [v for _, f in got for v in f] == expect


def _chunk_rows(fid: int, data: bytes, dup: int | None = None):
    rows = [(fid, i, i * 65536, data[i * 65536 : (i + 1) * 65536]) for i in range((len(data) + 65535) // 65536)]
    if dup is not None:
        rows.append(rows[dup])
    random.Random(fid).shuffle(rows)
    return rows


def test_binary_example_bytes(spark):
    head = bytes.fromhex("02000000" "02000000" "01000000")
    body = bytes.fromhex("000000000000f03f" "0000000000000040" "0000000000000840" "0000000000001040")
    chunks = spark.createDataFrame(_chunk_rows(1, head + body), "file_id bigint, chunk_no int, byte_offset bigint, payload binary")
    points, status = binary_points.read_points_binary(chunks)
    assert [(r.status, r.n, r.d, r.k, r.extra) for r in status.collect()] == [("ok", 2, 2, 1, 0)]
    assert sorted((r.point_index, list(r.features)) for r in points.collect()) == [(0, [1.0, 2.0]), (1, [3.0, 4.0])]


def test_binary_chunks_straddle_repeat_and_damage(spark):
    rng = np.random.default_rng(3)
    n, d = 5000, 7
    x = rng.normal(size=(n, d)) * 1e3
    x[5, 2] = -0.0
    good = struct.pack("<iii", n, d, 4) + x.astype("<f8").tobytes()
    rows = _chunk_rows(1, good, dup=2)
    rows += _chunk_rows(2, good[: len(good) - 9])
    rows += _chunk_rows(3, good + b"\x01\x02\x03")
    rows += _chunk_rows(4, good[:10])
    rows += _chunk_rows(5, struct.pack("<iii", 0, 3, 1))
    chunks = spark.createDataFrame(rows, "file_id bigint, chunk_no int, byte_offset bigint, payload binary")
    points, status = binary_points.read_points_binary(chunks)
    st = {r.file_id: (r.status, r.extra) for r in status.collect()}
    assert st == {1: ("ok", 0), 2: ("too_few_values", 0), 3: ("ok", 3), 4: ("bad_header", 0), 5: ("bad_header", 0)}
    for fid in (1, 3):
        got = sorted((r.point_index, r.features) for r in points.filter(f"file_id = {fid}").collect())
        assert [i for i, _ in got] == list(range(n))
        back = np.array([f for _, f in got], dtype=np.float64)
        assert back.tobytes() == x.tobytes()


def test_numbered_reader(spark):
    files = {
        1: "1 1.0 2.0\n2 3.0 4.0\n",
        2: "1 1 2\n2 3\n",
        3: "2 1 2\n1 3 4\n",
        4: "1 1 x\n2 3 4\n",
        5: "1\t5e-1 -2\r\n\n2 +3 4.\r\n",
    }
    points, status = line_files.read_numbered(_lines(spark, files))
    st = {r.file_id: r.status for r in status.collect()}
    assert st == {1: "ok", 2: "ragged", 3: "bad_row_number", 4: "bad_token", 5: "ok"}
    got = sorted((r.file_id, r.point_index, list(r.features)) for r in points.collect())
    assert got == [(1, 0, [1.0, 2.0]), (1, 1, [3.0, 4.0]), (5, 0, [0.5, -2.0]), (5, 1, [3.0, 4.0])]


def test_result_reader(spark):
    files = {1: "2.0000 3.0000 \n0\n0\n", 2: "1.5000 \r\n-0.0000 \r\n\n1\n0\n1\n"}
    rows = line_files.read_result(_lines(spark, files)).collect()
    got = sorted((r.file_id, r.kind, r.idx, list(r.values)) for r in rows)
    assert got == [
        (1, "centroid", 0, [2.0, 3.0]),
        (1, "label", 0, [0.0]),
        (1, "label", 1, [0.0]),
        (2, "centroid", 0, [1.5]),
        (2, "centroid", 1, [-0.0]),
        (2, "label", 0, [1.0]),
        (2, "label", 1, [0.0]),
        (2, "label", 2, [1.0]),
    ]


def test_text_point_files_on_storage_across_many_splits(spark, scratch):
    """Files read in many small splits keep their line order."""
    from kforge.sources import point_files

    rng = np.random.default_rng(13)
    x = rng.normal(size=(800, 3)) * 100
    body = "\n".join(" ".join(repr(float(v)) for v in row) for row in x)
    with open(f"{scratch}/a.txt", "w") as f:
        f.write(f"800 3 4\n{body}\n")
    with open(f"{scratch}/b.txt", "w") as f:
        f.write("2 2\n1.5 2 3 4\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        points, status, names = point_files.read_text_point_files(spark, scratch)
        by_name = {r.path.rsplit("/", 1)[1]: r.file_id for r in names.collect()}
        st = {r.file_id: r.status for r in status.collect()}
        assert st[by_name["a.txt"]] == "ok" and st[by_name["b.txt"]] == "bad_header"
        got = np.array([r.features for r in points.filter(f"file_id = {by_name['a.txt']}").orderBy("point_index").collect()])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got.tobytes() == x.tobytes()


def test_binary_points_wider_than_chunks(spark):
    """A point of 20,000 values covers three chunks; the last chunk repeats and stray bytes follow."""
    rng = np.random.default_rng(19)
    x = rng.normal(size=(4, 20_000))
    narrow = rng.normal(size=(9_000, 3))
    rows = []
    for fid, values in ((1, x), (2, narrow)):
        data = struct.pack("<iii", *values.shape, 2) + values.astype("<f8").tobytes() + b"stray"
        rows += _chunk_rows(fid, data, dup=1)
    schema = "file_id bigint, chunk_no int, byte_offset bigint, payload binary"
    points, status = binary_points.read_points_binary(spark.createDataFrame(rows[::-1], schema))
    assert {(r.file_id, r.status, r.extra) for r in status.collect()} == {(1, "ok", 5), (2, "ok", 5)}
    for fid, values in ((1, x), (2, narrow)):
        got = points.filter(f"file_id = {fid}").orderBy("point_index").collect()
        assert [r.point_index for r in got] == list(range(len(values)))
        assert np.array([r.features for r in got]).tobytes() == values.tobytes()
