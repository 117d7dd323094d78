"""The training-data operators applied to the stored tables; each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm import alignment, exact, jaccard, language, licences, neighbours, ngrams, packing, passages, pieces, quality, urls
from jobmart.llm.components import kept
from jobmart.llm.shipping import ship_package
from jobmart.sources.tables import read_table as stored_table


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table, for operators whose Python runs on the executors."""
    ship_package(spark)
    return stored_table(spark, folder, name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of those with the same text."""
    return exact.exact_duplicates(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the smallest id that chains of near copies lead to."""
    return jaccard.similar_documents(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def _part(rows: int) -> Column:
    """Which of ``rows`` parts a document belongs to, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(rows))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by profiles of two thirds of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    found = language.identify(documents, language.learn_profiles(documents.where(_part(3) != 1)))
    return found.select("doc_id", (_part(3) == 1).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by trees fitted on four fifths of the labels."""
    statistics = kept(quality.document_statistics(read_table(spark, folder, "documents")))
    trees = quality.learn_quality(statistics, read_table(spark, folder, "labels").where(_part(5) != 0))
    found = quality.score_quality(statistics, trees)
    return found.select("doc_id", (_part(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def licence_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents are, or hold as a line."""
    return licences.find_licences(read_table(spark, folder, "documents"), licences.known_licences(spark))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The passages of all documents that an earlier one holds too."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of all documents, and the texts that they decode to."""
    return pieces.decode(pieces.encode(read_table(spark, folder, "documents")))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a model of nine tenths of them."""
    documents = read_table(spark, folder, "documents")
    model = ngrams.learn(documents.where(_part(10) != 0))
    found = ngrams.score(documents, model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
    return found.select("doc_id", (_part(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


# Sites whose pages are wanted or not, known beforehand.
KNOWN_SITES = [
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
]


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each stored page, by its address."""
    return urls.judge_urls(stored_table(spark, folder, "pages"), KNOWN_SITES)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut each document, and how usual their links are."""
    return alignment.align(read_table(spark, folder, "documents"))
