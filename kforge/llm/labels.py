"""Joining human labels to documents, the folds kept out of training, and filters by score."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column | str, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")), F.lit(0)) % folds


def document_labels(labels: DataFrame, name: str) -> DataFrame:
    """One row per labelled document: ``doc_id`` and its ``label`` (0 or 1).

    Null ids and labels are left out; of differing labels of a document the
    greatest counts.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(name).isin(0, 1))
    return known.groupBy("doc_id").agg(F.max(name).cast("int").alias("label"))


def rows_by_score(
    docs: DataFrame, scorer: Callable[[], Callable[[pa.Array], np.ndarray]], keep: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """The rows of ``docs`` whose text has a score that ``keep`` accepts, in one pass without a shuffle.

    ``scorer`` is called once per task and returns a function from texts to scores.
    Ids play no part, so rows without an id and repeated ids are judged by their own text.
    """
    at = docs.columns.index("text")

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer()
        for batch in batches:
            yield batch.filter(pa.array(keep(score(batch.column(at))), pa.bool_()))

    return docs.mapInArrow(filtered, docs.schema)
