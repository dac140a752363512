"""Toxicity by two Kneser-Ney language models, one of toxic and one of ordinary text.

A text is scored by how much likelier its words are under the toxic model, per
word.  A word is predicted step by step: by its first letters, by longer
beginnings, by the whole word, and by the word together with the one before it.
At each step a model discounts its own count and fills the rest from the step
before, in proportion to a count over the whole corpus that both models share.
So a word that the labelled documents hardly show is judged by its beginning, as
inflected and compound words need.

The discount is ``DISCOUNT`` times the square root of a count, the size of chance
differences, so evidence grows with support.  Likelihoods within a factor
``SAME_USE`` of each other count as equal, so a language or topic that one class
holds more of is no evidence.

The class models are learnt from equally many labelled documents of each class, at most
``SAMPLE_PER_CLASS``, which bounds their size; the shared counts cover every word of every
document.  A share ``SCALE_SHARE`` of the labelled documents is kept out of the
models and sets the scale of the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat
from math import log, sqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kforge.functions.joins import small_side
from kforge.llm.labels import document_labels, fold, rows_by_score
from kforge.session import ship_package

FOLDS = 3
HELD_OUT_FOLD = 1
THRESHOLD = 0.7
SAMPLE_PER_CLASS = 4_000
SCALE_SHARE = 0.25
DISCOUNT = 2.0
SAME_USE = 5.0
LEAST_CHANCE = 0.01
SHORTEST, LONGEST = 3, 20
COUNTED_WORDS = 200_000

WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def steps(word: str) -> list[str]:
    """Beginnings of a word from short to long, then the whole word, marked by a blank."""
    return [*(word[:i] for i in range(SHORTEST, min(len(word), LONGEST + 1))), word + " "]


def sum_counts(keys_of_rows: Iterator[tuple[Iterable[str], int]]) -> Iterator[pa.RecordBatch]:
    """Rows of ``expression``, ``ordinary`` and ``toxic``: how many texts of each label hold it.

    Counts are handed on whenever many are held, so memory stays bounded.
    """
    counts: tuple[Counter, Counter] = (Counter(), Counter())

    def rows() -> pa.RecordBatch:
        keys = list(counts[0] | counts[1])
        columns = [pa.array(keys, pa.string()), *(pa.array([c[k] for k in keys], pa.int64()) for c in counts)]
        return pa.RecordBatch.from_arrays(columns, ["expression", "ordinary", "toxic"])

    for keys, label in keys_of_rows:
        counts[label].update(keys)
        if len(counts[label]) > COUNTED_WORDS:
            yield rows()
            for c in counts:
                c.clear()
    yield rows()


def corpus_counts(docs: DataFrame) -> DataFrame:
    """``word`` and the number ``n`` of texts that hold it, over all texts, summed per task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (text.as_py() for batch in batches for text in batch.column(0))
        for rows in sum_counts((set(words_of(text)), 0) for text in texts):
            yield rows.select(["expression", "ordinary"]).rename_columns(["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def class_counts(training: DataFrame) -> DataFrame:
    """In how many ordinary and toxic texts each step of a word, and each pair of words, stands."""

    def expressions(text: str | None) -> set[str]:
        words = words_of(text)
        pairs = {f"{word} {before} " for before, word in zip(words, words[1:])}
        return pairs.union(*map(steps, set(words)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        yield from sum_counts((expressions(text), label) for text, label in rows)

    counted = training.select("text", "label").mapInArrow(count, "expression string, ordinary bigint, toxic bigint")
    return counted.groupBy("expression").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def with_shared_counts(expressions: DataFrame, corpus: DataFrame) -> DataFrame:
    """``expressions`` with ``shared``: the corpus counts of all words that begin so (0 for pairs of words)."""
    size = F.length("word")
    ends = F.when(size > SHORTEST, F.sequence(F.lit(SHORTEST), F.least(size - 1, F.lit(LONGEST))))
    begun = F.transform(F.coalesce(ends, F.array().cast("array<int>")), lambda i: F.col("word").substr(F.lit(1), i))
    whole = F.array(F.concat("word", F.lit(" ")))
    shared = (
        corpus.select(F.explode(F.concat(begun, whole)).alias("expression"), "n")
        .join(expressions.select("expression"), "expression")
        .groupBy("expression")
        .agg(F.sum("n").alias("shared"))
    )
    return expressions.join(shared, "expression", "left").fillna(0, ["shared"])


def likelihood_ratios(rows: Iterable[tuple[str, float, float, float]]) -> dict[str, float]:
    """Log-likelihood ratio of toxic to ordinary text for each expression that differs from its step before.

    ``rows`` hold an expression, its ordinary and toxic counts and its shared
    count, scaled to the number of documents of a class.
    """
    counts = {expression: values for expression, *values in rows}
    chances: dict[str, float] = {}
    ratios: dict[str, float] = {}
    for expression in sorted(counts, key=lambda e: (e.count(" "), len(e))):
        word, _, before = expression.partition(" ")
        earlier = steps(word) if before else steps(word)[:-1] if expression.endswith(" ") else steps(expression)[:-1]
        known = next((e for e in reversed(earlier) if e in chances), None)
        backoff = chances.get(known, 0.5)
        ordinary, toxic, shared = counts[expression]
        own = [max(n - DISCOUNT * sqrt(n), 0.0) for n in (ordinary, toxic)]
        left = (1 - sum(own) / (ordinary + toxic)) * max(shared, ordinary + toxic)
        chances[expression] = chance = (own[1] + left * backoff) / (sum(own) + left)
        ratio = log((chance + LEAST_CHANCE) / (1 - chance + LEAST_CHANCE))
        ratios[expression] = max(ratio - log(SAME_USE), 0.0) + min(ratio + log(SAME_USE), 0.0)
    return ratios


class Evidence(dict):
    """Log-likelihood ratio of each word met so far, by its longest known step."""

    def __init__(self, ratios: dict[str, float]):
        super().__init__()
        self.ratios = ratios
        self.pairs = {}
        for expression, ratio in ratios.items():
            word, _, before = expression.partition(" ")
            if before:
                self.pairs[before[:-1], word] = ratio - self[word]

    def __missing__(self, word: str) -> float:
        found = next((self.ratios[e] for e in reversed(steps(word)) if e in self.ratios), 0.0)
        self[word] = found
        return found

    def per_word(self, text: str | None) -> float:
        """Mean log-likelihood ratio of a text's words; 0 without words."""
        words = words_of(text)
        if len(self) > COUNTED_WORDS:
            self.clear()
        total = sum(map(self.__getitem__, words)) + sum(map(self.pairs.get, zip(words, words[1:]), repeat(0.0)))
        return total / max(len(words), 1)


def logistic_scale(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Spread of ordinary evidence, and slope and intercept of a logistic curve over ``asinh(evidence / spread)``.

    The inverse hyperbolic sine keeps a few texts with much evidence, or toxic ones without any,
    from flattening the curve where the classes part.  The curve is fitted by Newton's method.
    """
    spread = max(float(np.sqrt((evidence[toxic == 0] ** 2).mean())), float(evidence.std()) / 10) or 1.0
    x = np.column_stack([np.arcsinh(evidence / spread), np.ones(len(evidence))])
    weights = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (toxic - p) - 0.01 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        weights += np.clip(np.linalg.solve(curve, gradient), -3, 3)
    return spread, float(weights[0]), float(weights[1])


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratios of expressions, and the curve from a text's evidence to its score."""

    ratios: Broadcast
    spread: float = 1.0
    slope: float = 0.0
    intercept: float = -30.0

    def evidence(self) -> Callable[[pa.Array], np.ndarray]:
        """A function from texts to their evidence, with a store of words of its own."""
        known = Evidence(self.ratios.value)
        return lambda texts: np.array([known.per_word(text.as_py()) for text in texts], dtype=float)

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        """A function from texts to their scores."""
        evidence = self.evidence()

        def score(texts: pa.Array) -> np.ndarray:
            place = np.arcsinh(evidence(texts) / self.spread) * self.slope + self.intercept
            return 1 / (1 + np.exp(-np.clip(place, -500, 500)))

        return score


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels.toxic`` outside the held-out fold, and from the words of all ``docs``."""
    spark = docs.sparkSession
    ship_package(spark)
    known = document_labels(labels, "toxic").where(fold("doc_id", FOLDS) != HELD_OUT_FOLD)
    order = F.xxhash64("doc_id")
    chosen = [
        known.where(F.col("label") == label)
        .select("doc_id", "label", (F.pmod(order, F.lit(round(1 / SCALE_SHARE))) == 0).alias("for_scale"))
        .orderBy(order, "doc_id")
        .limit(SAMPLE_PER_CLASS)
        .collect()
        for label in (0, 1)
    ]
    used = min(map(len, chosen))
    key = docs.schema["doc_id"].dataType.simpleString()
    sample = spark.createDataFrame(
        chosen[0][:used] + chosen[1][:used], f"doc_id {key}, label int, for_scale boolean"
    )
    training = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    # A count up to the square of DISCOUNT is discounted whole, so such an expression is its step before.
    supported = F.greatest("ordinary", "toxic") > DISCOUNT**2
    supported_counts = class_counts(training.where(~F.col("for_scale"))).where(supported)
    expressions = small_side(supported_counts, F.octet_length("expression") + 40)
    counted = with_shared_counts(expressions, corpus_counts(docs)).toPandas()
    supported_counts.unpersist()
    counted["shared"] *= (1 - SCALE_SHARE) * used / max(docs.count(), 1)
    columns = (counted[name].tolist() for name in ("expression", "ordinary", "toxic", "shared"))
    ratios = spark.sparkContext.broadcast(likelihood_ratios(zip(*columns)))

    model = ToxicityModel(ratios)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence = model.evidence()
        for batch in batches:
            found = pa.array(evidence(batch.column(1)), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["label", "evidence"])

    fitting = (
        training.where("for_scale")
        .select("label", "text")
        .mapInArrow(measure, "label int, evidence double")
        .toPandas()
    )
    if fitting["label"].nunique() < 2:
        return model
    return ToxicityModel(
        ratios, *logistic_scale(fitting["evidence"].to_numpy(), fitting["label"].to_numpy(dtype=float))
    )


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, learnt from ``labels.toxic``.

    Returns one row per row of ``docs``: ``doc_id``, ``held_out`` (its label took
    no part in training), ``score`` (0 to 1) and ``predicted`` (1 from
    ``THRESHOLD`` on).  The score is the chance that a text is toxic if both classes were
    equally common.  A text without words, null included, has no evidence and
    gets the score of zero evidence.  Without labelled rows every score is 0.
    """
    model = fit_toxicity(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = model.scorer()
        for batch in batches:
            found = pa.array(scores(batch.column(1)), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "score"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {key}, score double").select(
        "doc_id",
        (fold("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``score_toxicity`` would not call toxic, with all their columns."""
    return rows_by_score(docs, fit_toxicity(docs, labels).scorer, lambda scores: scores < THRESHOLD)
