"""The batch flow from the landing log to the fact, as one lazy plan.

``landing log -> clean -> enrich -> one row per current record -> fact``

Current uploads are chosen and copies of a record merged after enrichment rather than
before cleaning: the rules are row-wise and deterministic, so the result is the same, and
the shuffles then move narrow derived rows (keys, labels, numbers and flags) instead of
raw descriptions that can be tens of kilobytes each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobmart.operators.clean import clean_postings
from jobmart.operators.enrich import enrich_postings
from jobmart.operators.landing import current_records, raw_records
from jobmart.operators.star import build_fact
from jobmart.sources.tables import landing_log, read_dimensions


def clean_from_log(log: DataFrame, by_day: bool = False) -> DataFrame:
    """Clean postings of the current raw files: 15 columns, one row per record."""
    return current_records(clean_postings(raw_records(log)), log, by_day)


def enriched_from_log(log: DataFrame, keep_commas: bool = False) -> DataFrame:
    """Enriched postings of the current raw files, one row per record."""
    return current_records(enrich_postings(clean_postings(raw_records(log)), keep_commas), log)


def fact_from_log(log: DataFrame, dims: dict[str, DataFrame],
                  keep_commas: bool = False) -> DataFrame:
    """The star-schema fact of the current raw files."""
    return build_fact(enriched_from_log(log, keep_commas), dims)


def load_inputs(spark: SparkSession, folder: str):
    """The landing log and the nine dimensions stored under ``folder``."""
    return landing_log(spark, folder), read_dimensions(spark, folder)


def fact_of(spark: SparkSession, folder: str, keep_commas: bool = False) -> DataFrame:
    """Fact built from the tables stored under ``folder``."""
    log, dims = load_inputs(spark, folder)
    return fact_from_log(log, dims, keep_commas)
