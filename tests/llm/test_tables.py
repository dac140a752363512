"""The operators as Spark jobs, on small made-up tables with odd rows."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest

from kforge.llm.fingerprints import fingerprint_documents, with_next_document, with_ranges
from kforge.llm.licenses import scan_licenses
from kforge.llm.near_duplicates import (
    agreeing_in_other_classes,
    joining_pairs,
    near_duplicate_classes,
    without_near_duplicates,
)
from kforge.llm.near_vectors import near_duplicate_vectors
from kforge.llm.packing import packed_pieces
from kforge.llm.quality import score_quality
from kforge.llm.token_files import file_round_trip
from kforge.llm.tokens import BYTE_BPE, WORD_BPE, load_tokenizer, tokenizer_file
from kforge.llm.toxicity import score_toxicity

SCHEMA = "doc_id bigint, text string, score string"


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with a clashing column name, near copies, and null, empty and repeated texts."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    texts = [rng.choices(words, k=300) for _ in range(6)]
    near = [*texts[0]]
    near[150] = "changed"
    texts = [" ".join(t) for t in [*texts, near, texts[1]]] + [None, "", "one", "All rights reserved."]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)


def test_near_duplicates(docs):
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert classes == {i: {6: 0, 7: 1, 9: 8}.get(i, i) for i in range(12)}


def test_near_copies_of_a_text_that_fills_a_third_of_the_rows(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(5000)]
    base = rng.choices(vocabulary, k=200)
    texts = [rng.choices(vocabulary, k=200) for _ in range(200)] + [[*base] for _ in range(100)]
    for edits, text in enumerate(texts[200:260]):
        for place in (30, 90, 150)[: 1 + edits % 3]:
            text[place] = f"edit{edits}x{place}"
    shingles = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    alike = [len(s & shingles[-1]) / len(s | shingles[-1]) >= 0.8 for s in shingles]
    assert alike == [False] * 200 + [True] * 100
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(table).collect()}
    assert classes == {i: min(i, 200) for i in range(300)}


def test_one_row_of_each_class_stays(spark):
    rng = random.Random(9)
    a, b, c, d = (" ".join(rng.choices([f"w{i}" for i in range(900)], k=60)) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (5, b), (5, a), (5, c), (7, c + " end"), (8, d), (8, d + " end"), (None, a), (3, None)]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id int, text string, digest string")
    kept = without_near_duplicates(table)
    assert kept.columns == table.columns
    found = sorted((r.doc_id or 0, (r.text or "").removesuffix(" end")) for r in kept.collect())
    assert found == sorted([(0, a), (1, a), (3, ""), (5, b), (5, c), (8, d)])
    assert without_near_duplicates(table.limit(0)).count() == 0


@pytest.mark.parametrize("ids", [[*range(3000), 10**15], [-(2**63), *range(2000), 2**63 - 1], [None, None, 5], []])
def test_next_document_with_widely_spread_ids(spark, ids):
    table = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id bigint, text string")
    found = {r.doc_id: r.next_text for r in with_next_document(table).collect() if r.doc_id is not None}
    order = sorted((i for i in ids if i is not None), reverse=True)
    order += [None] * (len(order) < len(ids))
    assert found == {i: f"text {after}" for i, after in zip(order, [*order[1:], order[0]] if order else []) if i is not None}
    ranges = with_ranges(table).groupBy("range").count().collect()
    assert all(r["count"] < 800 for r in ranges)


def test_fingerprints_estimate_shared_shingles(docs):
    rows = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    assert len(rows) == 12
    assert rows[1].fingerprint == rows[7].fingerprint and rows[8].fingerprint == rows[9].fingerprint
    assert 0.2 < rows[2].near_edited < 0.5 and rows[3].near_next < 0.15
    assert all(re.fullmatch("[0-9a-f]{128}", r.fingerprint) for r in rows.values())


def test_licenses_by_ordered_rules(spark, docs):
    text = "Copyright 2020 X.\nLicensed under the Apache License, Version 2.0.\nReleased under the MIT License."
    extra = spark.createDataFrame([(99, text, "x")], SCHEMA)
    found = {r.doc_id: r.licenses for r in scan_licenses(docs.union(extra)).collect()}
    assert found[99] == ["Apache-2.0", "MIT"]
    assert found[11] == ["All-Rights-Reserved"] and found[8] == found[9] == found[0] == []


WRAPPED_NOTICES = {
    "GPL-2.0-or-later": """
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    "BSD-2-Clause": """Copyright (c) 2020, Someone

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DAMAGES.""",
    "MIT": """Copyright (c) 2020 Someone
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE.""",
    "Apache-2.0": """# Licensed under the Apache
# License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.""",
}


def test_wrapped_notices_are_recognised(spark):
    rows = [(name, text.replace("\n", end)) for name, text in WRAPPED_NOTICES.items() for end in ("\n", "\r\n")]
    rows += [("GPL-2.0-or-later", " ".join(WRAPPED_NOTICES["GPL-2.0-or-later"].split()))]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(found) == 11
    assert all(r.licenses == [r.doc_id] for r in found), found


def test_statements_on_lines_of_their_own_stay_apart(spark):
    text = "The MIT License (MIT)\nCopyright (c) 2020 X\nLicensed under the Apache License 2.0\nCC BY 4.0"
    row = scan_licenses(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert row.licenses == ["Apache-2.0", "MIT", "CC-BY-4.0"]
    assert row.sentences == ["MIT-TITLE", "COPYRIGHT", "APACHE-2.0", "CC-BY-4.0"]


NAMED_LICENSES = {
    "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
    "/* SPDX-License-Identifier: (LGPL-2.1+ AND MPL-2.0) OR ISC */": ["ISC", "LGPL-2.1-or-later", "MPL-2.0"],
    "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0": ["GPL-2.0"],
    "See SPDX-License-Identifier: Python-2.0. More text.": ["Python-2.0"],
    "This library is free software; you can redistribute it under the terms of the GNU Lesser General Public "
    "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) "
    "any later version.": ["LGPL-2.1-or-later"],
    "Dual-licensed under the MIT License or the Apache License, Version 2.0.": ["Apache-2.0", "MIT"],
    "This file is not licensed under the MIT License.": [],
    "It is not released under the GPL v2 but under the Apache License 2.0.": ["Apache-2.0"],
    "Licensed under GPLv3.": ["GPL-3.0"],
    "Released under the GPLv2+.": ["GPL-2.0-or-later"],
    "Covered by version 2 of the GNU General Public License.": ["GPL-2.0"],
    "GNU General Public License (GPL) version 3 or later": ["GPL-3.0-or-later"],
    "Available under the 3-Clause BSD License.": ["BSD-3-Clause"],
    "This project is MIT licensed.": ["MIT"],
    "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
    "CC BY-ND 4.0": ["CC-BY-ND-4.0"],
    "Text is available under CC-BY-SA 3.0.": ["CC-BY-SA-3.0"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": ["CC-BY-NC-SA-4.0"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
    "Many people like the MIT License.": [],
    "Eine Lizenz mit Folgen, under one roof, for 3 of 4 people.": [],
}


def test_named_licenses_are_recognised(spark):
    found = scan_licenses(spark.createDataFrame([(t, t) for t in NAMED_LICENSES], "doc_id string, text string"))
    assert {r.doc_id: r.licenses for r in found.collect()} == NAMED_LICENSES


def test_pieces_cover_all_tokens(docs):
    rows = packed_pieces(docs, tokenizer_file(BYTE_BPE)).collect()
    for doc_id in range(12):
        own = [r for r in rows if r.doc_id == doc_id]
        assert sum(r.length for r in own) == own[0].doc_tokens


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((60, 16))
    vectors[40:] = vectors[:20] + 0.15 * rng.standard_normal((20, 16))
    vectors[1] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(60, None), (61, [0.0] * 16), (62, [float("nan")] * 16), (63, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = [*((unit @ unit.T >= 0.9).sum(axis=1) - 1), 0, 0, 0, 0]
    found = near_duplicate_vectors(table).orderBy("vec_id").collect()
    assert [r.n_links for r in found] == links


@pytest.mark.parametrize("score, label", [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_scores_without_labels_and_without_rows(spark, docs, score, label):
    labels = spark.createDataFrame([], f"doc_id bigint, {label} int")
    assert score(docs, labels).count() == 12
    assert score(docs.limit(0), labels).count() == 0


def test_search_of_a_group_compares_agreeing_texts_of_other_classes():
    base = np.arange(30, dtype=np.int8)
    near, far = base.copy(), base.copy()
    near[:5], far[:20] = -1, -2
    signatures = np.stack([base, base, near, far])
    one_block, two_blocks = np.zeros(4, dtype=int), np.array([0, 1, 0, 1])
    classes = np.array([7, 8, 8, 9])
    pairs = {tuple(pair) for pair in np.argwhere(agreeing_in_other_classes(signatures, classes, one_block))}
    assert pairs == {(0, 1), (1, 0), (0, 2), (2, 0)}
    pairs = {tuple(pair) for pair in np.argwhere(agreeing_in_other_classes(signatures, classes, two_blocks))}
    assert pairs == {(0, 1), (1, 0)}


def test_classes_join_by_a_pair_that_looks_less_alike_than_a_failing_one():
    text = np.arange(100, dtype=np.uint64)
    once = np.ones(100, dtype=np.int64)
    failing, alike = text.copy(), text.copy()
    failing[:15] += np.uint64(1000)
    alike[:10] += np.uint64(2000)
    agreeing = np.zeros((3, 3), dtype=np.int8)
    agreeing[0, 1:] = agreeing[1:, 0] = 29, 20
    classes = np.array([4, 5, 5])
    assert joining_pairs(agreeing, classes, [(text, once), (failing, once), (alike, once)]) == [(0, 2)]


def test_token_files_read_back_as_the_library_encodes(spark, scratch):
    rng = random.Random(12)
    words = [f"word{i}" for i in range(400)] + ["ä-b", "x\u3000y", "(1,5)"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(998)] + [None, ""]
    rows = [(7 * i - 900, t) for i, t in enumerate(texts)] + [(7, "same id"), (7, "same id")]
    rng.shuffle(rows)
    path = tokenizer_file(WORD_BPE)
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    found = file_round_trip(table, path, f"{scratch}/tokens").orderBy("start").collect()
    library, start = load_tokenizer(open(path, encoding="utf-8").read()), 0
    assert len(found) == len(rows)
    for row, (doc_id, text) in zip(found, sorted(rows, key=lambda r: (r[0], r[1] or ""))):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        packed = np.array(ids, dtype="<u4").tobytes()
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(packed))
        start += len(ids)
