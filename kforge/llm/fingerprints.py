"""Fixed-size fingerprints of texts by one-permutation MinHash.

Every run of ``SHINGLE_WORDS`` words is hashed once.  The hash picks one of
``BINS`` bins, and each bin keeps its smallest value.  An empty bin borrows from
another bin that a hash of its own number picks, trying again until it finds a
filled one, so that all bins of two texts stay comparable.  Only the lowest four
bits of each bin are kept, one hexadecimal digit per bin; likeness is corrected
for the matches that four bits give by chance.  Only SQL functions are involved.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BINS = 128
CHANCE = 1 / 16
QUICK_TRIES = 6
DOCUMENTS_PER_RANGE = 400
MOST_RANGES = 50_000


def borrowing_order(bins: int = BINS) -> np.ndarray:
    """For each bin (row), all bins in the order in which it looks for a filled one."""
    random = np.random.default_rng(20240229)
    return np.array([random.permutation(bins) for _ in range(bins)])


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it many times."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text: one hexadecimal digit per bin.

    Words are lower-cased and separated by anything but letters and digits.  A
    text of fewer words than a shingle has one shingle of all its words, so an
    empty or null text has a fingerprint too.
    """
    cleaned = F.lower(F.coalesce(text, F.lit("")))
    words = F.transform(F.split(cleaned, r"[^\p{L}\p{N}]+"), lambda w: F.xxhash64(w))

    def shingles(hashes: Column) -> Column:
        last = F.greatest(F.size(hashes) - SHINGLE_WORDS, F.lit(0))
        return F.transform(
            F.sequence(F.lit(0), last),
            lambda i: F.xxhash64(*(F.get(hashes, i + step) for step in range(SHINGLE_WORDS))),
        )

    def smallest(values: Column) -> Column:
        """Smallest value of each filled bin: values are sorted, so the first of each bin."""
        return F.filter(
            values,
            lambda v, i: (i == 0)
            | (F.shiftright(v, 57) != F.shiftright(F.get(values, i - 1), 57)),
        )

    def digits(minima: Column) -> Column:
        filled = F.map_from_arrays(
            F.transform(minima, lambda v: (F.shiftright(v, 57) + BINS // 2).cast("int")),
            F.transform(minima, lambda v: F.lower(F.hex(v.bitwiseAND(F.lit(15))))),
        )
        every = F.sequence(F.lit(0), F.lit(BINS - 1))
        spread = bind(filled, lambda m: F.transform(every, lambda i: F.element_at(m, i)))
        return bind(spread, densified)

    return bind(words, lambda w: bind(F.array_sort(shingles(w)), lambda v: bind(smallest(v), digits)))


def densified(bins: Column) -> Column:
    """Digits of all bins as one string, empty bins filled from others."""
    order = borrowing_order()
    tries = [F.lit(order[:, step].tolist()) for step in range(QUICK_TRIES)]
    whole = F.lit([" ".join(map(str, row)) for row in order.tolist()])

    def search(i: Column) -> Column:
        places = F.split(F.get(whole, i), " ")
        found = F.filter(places, lambda p: F.get(bins, p.cast("int")).isNotNull())
        return F.get(bins, found[0].cast("int"))

    return F.array_join(
        F.transform(
            bins,
            lambda digit, i: F.coalesce(
                digit, *(F.get(bins, F.get(step, i)) for step in tries), search(i)
            ),
        ),
        "",
    )


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common shingles of two fingerprints, from 0 to 1."""
    same = reduce(
        lambda a, b: a + b,
        [
            (F.substring(one, i + 1, 1) == F.substring(other, i + 1, 1)).cast("int")
            for i in range(BINS)
        ],
    )
    return F.greatest(F.lit(0.0), (same / BINS - CHANCE) / (1 - CHANCE))


def with_ranges(rows: DataFrame) -> DataFrame:
    """``rows`` with a ``range`` of ids each, about ``DOCUMENTS_PER_RANGE`` rows in every range.

    The borders are quantiles of the ids, so it does not matter how ids are spread.
    Greater ids have greater ranges; null ids have the least.
    """
    ids = rows.select(F.col("doc_id").cast("double").alias("id"))
    ranges = min(max(rows.count() // DOCUMENTS_PER_RANGE, 1), MOST_RANGES)
    shares = [i / ranges for i in range(1, ranges)]
    borders = sorted(set(ids.approxQuantile("id", shares, 0.25 / ranges))) if shares else []
    splits = [-float("inf"), *(borders or [0.0]), float("inf")]
    place = Bucketizer(splits=splits, inputCol="id", outputCol="place", handleInvalid="keep")
    placed = place.transform(rows.withColumn("id", F.coalesce(F.col("doc_id").cast("double"), F.lit(0.0))))
    return placed.select(
        *rows.columns, F.when(F.col("doc_id").isNull(), -1).otherwise(F.col("place")).cast("bigint").alias("range")
    )


def with_next_document(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``fingerprint`` of each row, and those of the next lower id.

    After the lowest id comes the highest.  Rows are dealt to ranges of ids and
    ordered inside each; every range also gets a copy of the first row of the
    range after it, so the texts are shuffled once and no task sees all rows.
    Ids are numbers.  Null ids come after all others, rows of one id in the order of
    their texts.
    """
    rows = with_ranges(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    firsts = rows.groupBy("range").agg(F.max("doc_id").alias("first_id"))
    after = Window.partitionBy(F.lit(0)).orderBy(F.desc("range"))
    whole = after.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    receivers = firsts.select(
        "range",
        "first_id",
        F.coalesce(F.lag("range").over(after), F.last("range").over(whole)).alias("receiver"),
    )
    copies = (
        rows.join(F.broadcast(receivers), "range")
        .where(F.col("doc_id").eqNullSafe(F.col("first_id")))
        .groupBy("receiver")
        .agg(F.min("text").alias("text"))
        .select(F.lit(None).cast(rows.schema["doc_id"].dataType).alias("doc_id"), "text",
                F.col("receiver").alias("range"), F.lit(True).alias("copied"))
    )
    order = Window.partitionBy("range").orderBy("copied", F.desc_nulls_last("doc_id"), "text")
    return (
        rows.withColumn("copied", F.lit(False))
        .unionByName(copies)
        .withColumn("fingerprint", fingerprint(F.col("text")))
        .withColumn("next_text", F.lead("text").over(order))
        .withColumn("next_fingerprint", F.lead("fingerprint").over(order))
        .where(~F.col("copied"))
        .drop("range", "copied")
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The edited copy replaces the second half of a text by the start of the next
    document (see ``with_next_document``).  One row per row of ``docs``; a null
    text counts as empty.  Columns other than ``doc_id`` and ``text`` are not read.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(
        F.expr("substring(text, 1, cast(n_chars - floor(n_chars / 2) as int))"),
        F.substring("next_text", F.lit(1), half),
    )
    return (
        with_next_document(docs)
        .withColumn("n_chars", F.length("text").cast("bigint"))
        .withColumn("edited", edited)
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            "fingerprint",
            fingerprint(F.col("edited")).alias("edited_fingerprint"),
            "next_fingerprint",
        )
        .withColumns(
            {
                "near_edited": likeness(F.col("fingerprint"), F.col("edited_fingerprint")),
                "near_next": likeness(F.col("fingerprint"), F.col("next_fingerprint")),
            }
        )
        .drop("next_fingerprint")
    )
