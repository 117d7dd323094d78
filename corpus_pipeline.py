"""From stored documents to training sequences: clean a collection, then pack it.

Each stage takes (spark, docs, sf_dir) and works on everything its predecessor kept; all but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from jobmart.llm.exact import exact_duplicates
from jobmart.llm.jaccard import similar_documents
from jobmart.llm.language import identified
from jobmart.llm.packing import pack_documents
from jobmart.llm.passages import repeated_passages, without_passages
from jobmart.llm.shipping import ship_package
from jobmart.session import checkpoint_root


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Identify each document's language; those without text or without a letter have none and go."""
    ship_package(spark)
    return identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, keep the longest original."""
    return docs.join(exact_duplicates(docs).where("kept").select("doc_id"), "doc_id", "leftsemi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    return docs.join(similar_documents(docs).where("doc_id = component_id").select("doc_id"), "doc_id", "leftsemi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each long passage only in the first document that holds it."""
    return without_passages(docs, repeated_passages(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's tokens in sequences of 2048."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_identified),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, each written to the shared folder and read again."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
