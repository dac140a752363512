"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Two vectors that point the same way stay close on every line they are projected
to.  Each vector is projected to many random lines.  The signs on a few of them
deal the vectors to cells, in ``tables`` different ways, so that a close pair
meets in some cell.  Inside a cell each vector opens a window around its own
place on every further line and counts, for each other vector, the windows that
hold it.  Pairs with enough collisions are verified by their cosine.  The number
of tables and the least count follow from the recall asked for at the threshold.

A cell with many vectors is split into blocks, and pairs of blocks are compared
in tasks of their own, so no task holds more than two blocks.  Links are summed
per vector where they are found; pairs are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, comb, erf, log, log2, pi, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kforge.llm.components import connected_components, stored
from kforge.session import ship_package

COSINE = 0.9
MISSED = 0.002
CELL_ROWS = 128
BLOCK_ROWS = 1500
WINDOWS = 16
WINDOW_SPREADS = 1.5


def least_collisions(missed: float = MISSED) -> int:
    """Greatest count that a pair at the threshold reaches but for a share ``missed``."""
    hit = erf(WINDOW_SPREADS / sqrt(2))
    below = 0.0
    for count in range(WINDOWS + 1):
        below += comb(WINDOWS, count) * hit**count * (1 - hit) ** (WINDOWS - count)
        if below > missed:
            return count
    return WINDOWS


def lines(dimensions: int, count: int) -> np.ndarray:
    """Random directions, the same on every executor."""
    return np.random.default_rng([dimensions, 77]).standard_normal((dimensions, count))


def local_components(linked: np.ndarray) -> np.ndarray:
    """Smallest position that each row of a symmetric link matrix reaches."""
    labels = np.arange(len(linked))
    while True:
        reached = np.where(linked, labels, len(labels)).min(axis=1, initial=len(labels))
        lower = np.minimum(labels, reached)
        if (lower == labels).all():
            return labels
        labels = lower


def near_duplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """Links and components of all vectors at a cosine of ``COSINE`` or more.

    Returns one row per row of ``embeddings`` (``vec_id`` unique, ``embedding`` an
    array of numbers): ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` that links reach) and ``kept``.  Null and
    zero vectors and those with null or non-finite components link with nothing,
    nor do vectors of different lengths.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound &= F.exists(vector, lambda x: x != 0)
    given = embeddings.select("vec_id", F.when(sound, vector).alias("vector"))
    members = given.where("vector is not null").select(
        "vec_id", F.sha2(F.to_json(F.struct("vector")).cast("binary"), 256).alias("digest"), "vector"
    )
    members = stored(members, "vectors")
    groups = members.groupBy("digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    groups = stored(groups, "groups")
    different = members.join(groups, "digest").where("vec_id = id").select("id", "copies", "vector")

    rows = groups.count()
    signs = max(ceil(log2(max(rows, 1) / CELL_ROWS)), 1)
    meeting = (1 - acos(COSINE) / pi) ** signs
    tables = ceil(log(MISSED) / log(1 - meeting))
    half_window = WINDOW_SPREADS * sqrt(2 - 2 * COSINE)
    least = least_collisions()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = 1 << np.arange(signs)
        for batch in batches:
            cells = []
            for x in batch.column(2):
                x = x.values.to_numpy()
                places = x @ lines(len(x), WINDOWS + signs * tables)[:, WINDOWS:]
                cells.append((places.reshape(tables, signs) > 0) @ powers + (len(x) << signs))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cells, pa.list_(pa.int64()))], [*batch.schema.names, "cells"]
            )

    key = embeddings.schema["vec_id"].dataType.simpleString()
    dealt = different.mapInArrow(
        deal, f"id {key}, copies bigint, vector array<double>, cells array<bigint>"
    )
    dealt = stored(dealt, "cells")
    placed = dealt.select("id", F.posexplode("cells").alias("table", "cell"))
    sizes = placed.groupBy("table", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    block = F.pmod(F.xxhash64("id", "table"), F.col("blocks"))
    tasks = (
        dealt.select("*", F.posexplode("cells").alias("table", "cell"))
        .join(sizes, ["table", "cell"])
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "partner"))
        .withColumn("high", F.greatest("block", "partner"))
    )

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("id")
        x = np.stack(frame["vector"].to_numpy())
        x = x / np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        places = (x @ lines(x.shape[1], WINDOWS + signs * tables)[:, :WINDOWS]).astype(np.float32)
        collisions = np.zeros((len(x), len(x)), dtype=np.int8)
        for line in places.T:
            collisions += np.abs(line[:, None] - line) <= half_window
        one, other = np.nonzero(np.triu(collisions >= least, 1))
        blocks = frame["block"].to_numpy()
        if frame["low"].iat[0] != frame["high"].iat[0]:
            apart = blocks[one] != blocks[other]
            one, other = one[apart], other[apart]
        cells, table = np.stack(frame["cells"].to_numpy()), frame["table"].iat[0]
        linked = np.zeros(collisions.shape, dtype=bool)
        for at in range(0, len(one), 100_000):
            a, b = one[at : at + 100_000], other[at : at + 100_000]
            near = np.einsum("ij,ij->i", x[a], x[b]) >= COSINE
            a, b = a[near], b[near]
            met_before = (cells[a, :table] == cells[b, :table]).any(axis=1)
            linked[a[~met_before], b[~met_before]] = True
        linked |= linked.T
        ids = frame["id"].to_numpy()
        found = pd.DataFrame(
            {"id": ids, "n": linked @ frame["copies"].to_numpy(), "root": ids[local_components(linked)]}
        )
        return found[found["n"] > 0]

    found = stored(
        tasks.groupBy("table", "cell", "low", "high").applyInPandas(link, f"id {key}, n bigint, root {key}"),
        "links",
    )
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    labels = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = groups.join(counts, "id", "left").join(labels, "id", "left")
    linked = members.select("vec_id", "digest").join(classes, "digest").select(
        "vec_id",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    alone = given.where("vector is null").select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
