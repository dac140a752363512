"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns a table.
All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kforge.llm.components import stored
from kforge.llm.near_duplicates import without_near_duplicates
from kforge.llm.packing import packed_pieces
from kforge.llm.pseudonyms import pseudonym_key, pseudonymise
from kforge.llm.quality import without_low_quality
from kforge.llm.tokens import BYTE_BPE, tokenizer_file
from kforge.llm.toxicity import without_toxic
from kforge.sources.tables import tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models do not reject."""
    return without_toxic(docs, tables(spark, sf_dir).labels)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return without_low_quality(docs, tables(spark, sf_dir).labels)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return without_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with pseudonyms in place of personal data."""
    return pseudonymise(docs, pseudonym_key(spark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all tokens in training sequences."""
    return packed_pieces(docs, tokenizer_file(BYTE_BPE))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written to the shared folder and read again."""
    docs = tables(spark, sf_dir).documents
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
