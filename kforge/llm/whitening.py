"""Whitened principal components of embeddings with MLlib's distributed block matrices.

The centred vectors become a ``BlockMatrix``.  Its transpose times itself is the scatter
matrix, which has one row and column per dimension and is the only thing that the driver
decomposes.  A second multiplication, by the whitening matrix, projects every vector.

Components are read as whole multiples of 1/256, so that counts and sums are exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kforge.llm.components import stored

SCALE = 256
COMPONENTS = 4
BLOCK_ROWS = 4096
#: Share of the whole variance from which a component counts as one.
LEAST_SHARE = 1e-12

COLUMNS = {
    "component": "int", "n": "bigint", "deviation": "bigint",
    "whitened": "double", "explained": "double", "identity_error": "double",
}


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the work folder and read back with a gapless ``row`` from 0."""
    first = stored(df.withColumn("_id", F.monotonically_increasing_id()), name)
    part = F.shiftright("_id", 33)
    # One row per written partition.
    counts = {r.part: r.n for r in first.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    before, offsets = 0, []
    for number in sorted(counts):
        offsets.append((number, before))
        before += counts[number]
    starts = df.sparkSession.createDataFrame(offsets, "_part bigint, _before bigint")
    place = F.col("_id").bitwiseAND((1 << 33) - 1)
    joined = first.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return joined.withColumn("row", F.col("_before") + place).drop("_id", "_part", "_before")


def centred_blocks(vectors: DataFrame, sums: list[int], n: int) -> BlockMatrix:
    """The rows ``x - sums / n`` of ``vectors`` (``row``, ``x``) as a distributed matrix."""
    mean = F.array(*[F.lit(s / n) for s in sums])
    centred = array_to_vector(F.zip_with("x", mean, lambda x, m: x - m)).alias("vector")
    rows = MLUtils.convertVectorColumnsFromML(vectors.select("row", centred), "vector")
    return IndexedRowMatrix(rows, numCols=len(sums)).toBlockMatrix(BLOCK_ROWS, len(sums))


def scatter_matrix(rows: BlockMatrix, tasks: int) -> np.ndarray:
    """Transpose of ``rows`` times ``rows``.

    The product is a single block, which ``BlockMatrix.multiply`` would sum up in one task; the
    second argument of the method beneath it spreads the rows over ``tasks`` partial sums.
    """
    turned = rows.transpose()._java_matrix_wrapper
    product = turned.call("multiply", rows._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def whitening_matrix(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Columns that turn centred vectors into up to ``COMPONENTS`` components of variance 1, and the variances."""
    values, directions = np.linalg.eigh(covariance)
    order = np.argsort(values)[::-1][:COMPONENTS]
    order = order[values[order] > LEAST_SHARE * np.trace(covariance)]
    return directions[:, order] / np.sqrt(values[order]), values[order]


def whiten_vectors(embeddings: DataFrame) -> DataFrame:
    """The first whitened components of every vector.

    ``embeddings`` has ``vec_id`` and ``embedding``, an array of numbers; a component ``c`` counts as
    ``floor(256 * c)``.  Mean and covariance are those of the distinct vectors.

    Returns a row for each vector and component, numbered from 1 by falling variance: ``vec_id``,
    ``component``, ``n`` (distinct vectors), ``deviation`` (squared distance of ``n`` times the vector
    from the sum of all; null beyond 64 bits), ``whitened``, ``explained`` (share of the variance) and
    ``identity_error`` (how far the covariance of ``whitened`` is from the identity at most).

    Rows whose vector is null, empty or holds null or non-finite components have no result, nor have
    vectors of another length than the commonest one.  Components without variance are left out, so
    equal vectors alone give no rows.
    """
    spark = embeddings.sparkSession
    key = embeddings.schema["vec_id"].dataType.simpleString()
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(vector, lambda c: F.floor(c * SCALE).cast("bigint")).alias("x")
    given = embeddings.where(sound & (F.size(vector) > 0)).select("vec_id", whole)
    common = given.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if common is None:
        return spark.createDataFrame([], ", ".join([f"vec_id {key}", *(f"{c} {t}" for c, t in COLUMNS.items())]))
    dimensions = common.d
    rows = numbered(given.where(F.size("x") == dimensions), "whole-vectors")
    distinct = stored(rows.groupBy("x").agg(F.min("row").alias("row")), "distinct-vectors")
    n, *sums = distinct.agg(F.count("*"), *[F.sum(F.col("x")[i]) for i in range(dimensions)]).first()

    tasks = max(distinct.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    covariance = scatter_matrix(centred_blocks(distinct, sums, n), tasks) / n
    matrix, variances = whitening_matrix(covariance)
    found = len(variances)
    if not found:
        return spark.createDataFrame([], ", ".join([f"vec_id {key}", *(f"{c} {t}" for c, t in COLUMNS.items())]))
    block = Matrices.dense(dimensions, found, matrix.ravel(order="F"))
    right = BlockMatrix(spark.sparkContext.parallelize([((0, 0), block)], 1), dimensions, found)
    projected = centred_blocks(rows, sums, n).multiply(right).toIndexedRowMatrix()
    places = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
    places = places.select(F.col("index").alias("row"), vector_to_array("vector").alias("places"))
    places = stored(places, "whitened")

    pairs = [(a, b) for a in range(found) for b in range(a, found)]
    products = places.join(distinct.select("row"), "row").agg(
        *[F.sum(F.col("places")[a] * F.col("places")[b]) for a, b in pairs]
    )
    error = max(abs(total / n - (a == b)) for (a, b), total in zip(pairs, products.first()))

    exact = "decimal(38,0)"
    total = F.array(*[F.lit(s).cast("bigint") for s in sums])
    squares = F.zip_with("x", total, lambda x, s: (x * F.lit(n) - s).cast(exact))
    deviation = F.aggregate(squares, F.lit(0).cast(exact), lambda a, d: (a + d * d).cast(exact))
    shares = F.array(*[F.lit(float(v / np.trace(covariance))) for v in variances])
    return (
        rows.select("row", "vec_id", deviation.try_cast("bigint").alias("deviation"))
        .join(places, "row")
        .select("vec_id", "deviation", F.posexplode("places").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(n).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            shares[F.col("at")].alias("explained"),
            F.lit(float(error)).alias("identity_error"),
        )
    )
