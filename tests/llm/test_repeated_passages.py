"""Repeated passages against a plain count of all strings, on made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np

from kforge.llm import repeated_passages
from kforge.llm.repeated_passages import LENGTH, multikey_order, removal_digests, without_repeated_passages


def plain_removal(texts: list[str | None]) -> list[tuple[int, int, int, str]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    rows = []
    for d in data:
        gone = np.zeros(len(d) + 1, dtype=bool)
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        rows.append((len(d), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return rows


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)

    def prose(n: int) -> str:
        return "".join(rng.choices("abcdefgh äß", k=n))

    passages = [prose(n) for n in (199, 200, 201, 260, 900)]
    texts: list[str | None] = [None, "", "short", "x" * 199, "x" * 200, "y" * 201, "ab" * 400, "ä" * 150]
    for _ in range(60):
        texts.append(prose(rng.randrange(400)) + rng.choice(passages) + prose(rng.randrange(400)) + rng.choice(passages))
    for passage in passages:
        for cut in range(0, 12, 3):
            texts.append(prose(30) + passage[cut:] + prose(3))
            texts.append(passage[: len(passage) - cut])
    whole = prose(3000)
    edited = whole[:1500] + "#" + whole[1500:]
    return [*texts, whole, whole, edited, edited[700:2000]]


def test_same_as_a_count_of_all_strings(spark):
    texts = made_up_texts()
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, id string")
    rows = sorted(removal_digests(table).collect())
    assert [tuple(r)[1:] for r in rows] == plain_removal(texts)


def test_slices_of_a_long_text_hold_every_string_once(monkeypatch):
    data = np.frombuffer(random.Random(6).randbytes(3000), dtype=np.uint8)
    monkeypatch.setattr(repeated_passages, "SLICE", 256)
    starts = [s + i for run in repeated_passages.anchored_runs(data) for s, n in zip(*run[:2]) for i in range(n)]
    assert starts == list(range(3000 - LENGTH + 1))


def test_repeated_rows_and_rows_without_an_id(spark):
    rng = random.Random(5)
    one, two = ("".join(rng.choices("abcdef", k=400)) for _ in range(2))
    rows = [(1, one), (1, one), (2, two), (None, two), (None, "short"), (3, None)]
    found = without_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in found) == [
        (0, 5, 0), (0, 400, 400), (1, 400, 400), (1, 400, 400), (2, 400, 400), (3, 0, 0),
    ]


def test_empty_table(spark):
    assert removal_digests(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_multikey_order():
    rng = np.random.default_rng(1)
    tokens = [rng.integers(0, n, 500) for n in (4, 5, 1000)]
    order = multikey_order(tokens)
    assert [tuple(t[i] for t in tokens) for i in order] == sorted(zip(*tokens))
    assert len(multikey_order([np.array([], dtype=np.int64)] * 2)) == 0
