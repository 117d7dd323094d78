"""Reading the stored tables: the landing log, stored pages and the dimensions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def landing_log(spark: SparkSession, folder: str) -> DataFrame:
    """The raw landing log: one row per record of every landed upload."""
    return read_table(spark, folder, "raw_postings")


def stored_pages(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stored HTML pages (``posting_pages`` or ``search_pages``)."""
    return read_table(spark, folder, name)


@dataclass(frozen=True)
class Dimension:
    """A star-schema dimension and how the fact looks it up.

    ``source`` is the enriched column matched against ``label``; ``conform`` says
    whether an unmatched or NULL value falls back to the ``Other / Unknown`` row.
    """

    table: str
    key: str
    label: str
    source: str
    conform: bool


# In the order the fact lookups are applied.
DIMENSIONS = (
    Dimension("dim_cities", "citykey", "cityname", "jobcity", True),
    Dimension("dim_states", "statekey", "stateabbrev", "jobstate", True),
    Dimension("dim_size", "sizekey", "size", "companysize", True),
    Dimension("dim_sector", "sectorkey", "sector", "companysector", True),
    Dimension("dim_industry", "industrykey", "industry", "companyindustry", True),
    Dimension("dim_revenue", "revenuekey", "revenue", "companyrevenue", True),
    Dimension("dim_type", "typekey", "type", "companytype", True),
    Dimension("dim_education", "educationkey", "education", "educationlevel", False),
    Dimension("dim_experience", "experiencekey", "experience", "experiencelevel", False),
)

DIMENSION_BY_TABLE = {d.table: d for d in DIMENSIONS}


def read_dimensions(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The nine dimension tables by name."""
    return {d.table: read_table(spark, folder, d.table) for d in DIMENSIONS}
