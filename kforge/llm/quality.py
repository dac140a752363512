"""Text quality by a regularised quadratic discriminant over document statistics.

Each document becomes a short vector of transformed statistics: shares of
letters, capitals, digits and symbols, length, word length and repetition.  The
two classes are Gaussians over these vectors.  Their covariances are shrunk
towards the pooled covariance and its diagonal, which keeps them invertible when
a class is small or a statistic is constant.  The score is the posterior of the
good class, from the difference of the log densities; the Cholesky factor of
each covariance is computed once and serves every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kforge.llm.components import stored
from kforge.llm.labels import document_labels, fold, rows_by_score
from kforge.session import ship_package

FOLDS = 5
HELD_OUT_FOLD = 0
THRESHOLD = 0.3
POOLED_SHARE = 0.1
DIAGONAL_SHARE = 0.05
LEAST_VARIANCE = 1e-3

STATISTICS = (
    "length", "capitals", "digits", "stops", "symbols", "blanks", "accents",
    "word_length", "distinct_words", "distinct_lines", "echoes",
)


def _bytes_of(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


CAPITALS = _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LOWER = _bytes_of("abcdefghijklmnopqrstuvwxyz")
DIGITS = _bytes_of("0123456789")
STOPS = _bytes_of(".,;:?'\"-()")
BLANKS = _bytes_of(" \t\r\n")
BEYOND_ASCII = np.arange(256) >= 128
SYMBOLS = ~(CAPITALS | LOWER | DIGITS | STOPS | BLANKS | BEYOND_ASCII)


def document_statistics(text: str) -> list[float]:
    """The values of ``STATISTICS`` for one text; an empty text has all shares 0."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    counts = np.bincount(data, minlength=256)
    total = max(len(data), 1)

    def share(group: np.ndarray) -> float:
        return float(np.log(counts[group].sum() / total + 0.002))

    words, lines = text.split(), text.splitlines()
    echoes = sum(map(str.__eq__, words, words[1:]))
    return [
        float(np.log1p(len(data))),
        share(CAPITALS),
        share(DIGITS),
        share(STOPS),
        share(SYMBOLS),
        share(BLANKS),
        share(BEYOND_ASCII),
        float(np.log1p(len(text) / max(len(words), 1))),
        float(np.log((len(set(words)) + 1) / (len(words) + 1))),
        float(np.log((len(set(lines)) + 1) / (len(lines) + 1))),
        float(np.log(echoes / max(len(words), 1) + 0.01)),
    ]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; a null text counts as empty."""
    rows = [document_statistics(text.as_py() or "") for text in texts]
    return np.array(rows, dtype=float).reshape(-1, len(STATISTICS))


def measure_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and one column per name in ``STATISTICS`` for each row's whole text.

    A null text counts as empty.  Columns other than ``doc_id`` and ``text`` are
    not read.
    """
    ship_package(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = map(pa.array, text_statistics(batch.column(1)).T)
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *STATISTICS])

    key = docs.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{name} double" for name in STATISTICS)
    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {key}, {columns}")


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Per class (0, 1): log prior, mean and inverse Cholesky factor of the covariance."""

    log_priors: np.ndarray
    means: np.ndarray
    whiteners: np.ndarray

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Posterior of class 1 for each row."""
        logs = []
        for prior, mean, whitener in zip(self.log_priors, self.means, self.whiteners):
            distance = (((vectors - mean) @ whitener.T) ** 2).sum(axis=1)
            logs.append(prior + np.log(np.diag(whitener)).sum() - distance / 2)
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit_discriminant(measured: DataFrame) -> QuadraticDiscriminant:
    """Fit on rows with the ``STATISTICS`` columns and a ``label`` of 0 or 1.

    Counts, means and covariances are aggregated by Spark over all rows; two
    rows reach the driver.  With no row of a class, that class takes the other's
    shape, and with no rows at all every score is one half.
    """
    pairs = [(a, b) for i, a in enumerate(STATISTICS) for b in STATISTICS[: i + 1]]
    rows = (
        measured.groupBy("label")
        .agg(
            F.count("*"), *map(F.avg, STATISTICS), *(F.covar_pop(a, b) for a, b in pairs)
        )
        .collect()
    )
    size = len(STATISTICS)
    counts = np.zeros(2)
    means, covariances = np.zeros((2, size)), np.zeros((2, size, size))
    lower = np.tril_indices(size)
    for row in rows:
        label, values = row[0], np.array(row[1:], dtype=float)
        counts[label], means[label] = values[0], values[1 : size + 1]
        covariances[label][lower] = values[size + 1 :]
        covariances[label] += np.tril(covariances[label], -1).T
    for label in (0, 1):
        if not counts[label]:
            means[label], covariances[label] = means[1 - label], covariances[1 - label]
    pooled = np.average(covariances, axis=0, weights=counts + 1e-9)
    whiteners = []
    for own in covariances:
        shrunk = (1 - POOLED_SHARE) * own + POOLED_SHARE * pooled
        shrunk += DIAGONAL_SHARE * (np.diag(np.diag(shrunk)) - shrunk)
        whiteners.append(
            np.linalg.inv(np.linalg.cholesky(shrunk + LEAST_VARIANCE * np.eye(size)))
        )
    priors = np.log((counts + 1) / (counts.sum() + 2))
    return QuadraticDiscriminant(priors, means, np.array(whiteners))


def fit_quality(measured: DataFrame, labels: DataFrame) -> QuadraticDiscriminant:
    """Learn from ``labels.quality`` outside the held-out fold; ``measured`` is from ``measure_documents``."""
    training = measured.where(fold("doc_id", FOLDS) != HELD_OUT_FOLD)
    return fit_discriminant(training.join(document_labels(labels, "quality"), "doc_id"))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document, learnt from ``labels.quality``.

    Returns one row per row of ``docs``: ``doc_id``, ``held_out`` (its label took
    no part in training), ``score`` (0 to 1) and ``predicted`` (1 from
    ``THRESHOLD`` on).  Null and empty texts are scored by their statistics.
    """
    measured = stored(measure_documents(docs), "quality")
    model = fit_quality(measured, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.column_stack([c.to_numpy() for c in batch.columns[1:]])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.scores(vectors))], ["doc_id", "score"]
            )

    key = measured.schema["doc_id"].dataType.simpleString()
    return measured.mapInArrow(score, f"doc_id {key}, score double").select(
        "doc_id",
        (fold("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def without_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` would call good, with all their columns."""
    model = fit_quality(stored(measure_documents(docs), "quality"), labels)
    return rows_by_score(
        docs, lambda: lambda texts: model.scores(text_statistics(texts)), lambda scores: scores >= THRESHOLD
    )
