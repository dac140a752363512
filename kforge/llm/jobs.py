"""Jobs over the tables of a folder: each is a function of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kforge.llm.bpe import round_trip_digests
from kforge.llm.centroid_search import cluster_vectors
from kforge.llm.fingerprints import fingerprint_documents
from kforge.llm.licenses import scan_licenses
from kforge.llm.near_duplicates import near_duplicate_classes
from kforge.llm.near_vectors import near_duplicate_vectors
from kforge.llm.packing import packed_pieces
from kforge.llm.pseudonyms import pseudonym_key, pseudonymise
from kforge.llm.quality import score_quality
from kforge.llm.repeated_passages import removal_digests
from kforge.llm.token_files import file_round_trip
from kforge.llm.tokens import BYTE_BPE, WORD_BPE, tokenizer_file
from kforge.llm.toxicity import score_toxicity
from kforge.llm.whitening import whiten_vectors
from kforge.session import work_dir
from kforge.sources.tables import tables


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document declares."""
    return scan_licenses(tables(spark, folder).documents)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    return round_trip_digests(tables(spark, folder).documents, tokenizer_file(BYTE_BPE))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(tables(spark, folder).documents, tables(spark, folder).labels)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents tokenised and packed into training sequences."""
    return packed_pieces(tables(spark, folder).documents, tokenizer_file(BYTE_BPE))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(tables(spark, folder).documents, tables(spark, folder).labels)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with pseudonyms for personal data, and their number."""
    docs = tables(spark, folder).documents.select("doc_id", "text")
    return pseudonymise(docs, pseudonym_key(spark), "replaced")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicate texts of every document, and which document is kept."""
    return near_duplicate_classes(tables(spark, folder).documents)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, with their likeness."""
    return fingerprint_documents(tables(spark, folder).documents)


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids written to compressed files and read back."""
    files = work_dir(spark, "token-files")
    return file_round_trip(tables(spark, folder).documents, tokenizer_file(WORD_BPE), files)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding among all others."""
    return near_duplicate_vectors(tables(spark, folder).embeddings)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding by exact integer k-means."""
    return cluster_vectors(tables(spark, folder).embeddings)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first whitened principal components of every embedding."""
    return whiten_vectors(tables(spark, folder).embeddings)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that stand elsewhere too are removed."""
    return removal_digests(tables(spark, folder).documents)
