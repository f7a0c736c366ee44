"""Prepares a documents table for training, from raw texts to token pieces.

Each stage takes the documents that the one before kept, and the data folder
for further tables. All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwright.llm.common import read_documents, stored
from tripwright.llm.mixing import mixed_documents
from tripwright.llm.near_duplicates import without_near_duplicates
from tripwright.llm.piece_codec import default_model, encode_pieces
from tripwright.llm.quality_rules import keep_good
from tripwright.llm.secret_scan import redact_secrets


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good(docs)


def unique_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Shingles of five words keep texts that merely share much of their wording.
    """
    return without_near_duplicates(docs, width=5)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with their secrets replaced by a mark."""
    return redact_secrets(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def token_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token pieces of each document."""
    return encode_pieces(docs, default_model())


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicate removal", unique_documents),
    ("secret redaction", documents_without_secrets),
    ("source mixing", mixed_sources),
    ("piece encoding", token_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder, each to a written table."""
    docs = read_documents(spark, data_dir)
    for i, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, data_dir)
        if i < len(STAGES):
            docs = stored(docs, f"stage-{i}")
    return docs
