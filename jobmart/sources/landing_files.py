"""Raw JSON landing files: writing day batches and reading landed files back.

A landed raw file is JSON whose records carry the 13 posting fields as text. Its
scrape day is the ``Raw_YYYYMMDD`` in its path (the file name for uploads, the
folder name for day batches written here). Unfinished ``.json.part`` uploads are
ignored; a name with an impossible date is quarantined: listed, with no rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart.vocab import RAW_FIELDS

RAW_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RAW_FIELDS])

_DAY_IN_PATH = r"Raw_([0-9]{8})"


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every finished ``.json`` file under ``root`` at any depth.

    Columns: ``source_file`` (path relative to ``root``), ``landed_at`` (the file's
    modification time), ``day_text`` (the ``YYYYMMDD`` its path names, if any),
    ``batch_date`` (that day, NULL when impossible) and the 13 fields as text.
    """
    root = root.rstrip("/")
    raw = (
        spark.read.schema(RAW_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .json(root)
    )
    marker = root.split(":", 1)[-1].lstrip("/")
    path = F.col("_metadata.file_path")
    rel = F.regexp_extract(path, "^.*?" + _escape(marker) + "/(.*)$", 1)
    day_text = F.regexp_extract(rel, _DAY_IN_PATH, 1)
    day_text = F.when(day_text != "", day_text)
    return raw.select(
        rel.alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        day_text.alias("day_text"),
        F.try_to_date(day_text, "yyyyMMdd").alias("batch_date"),
        *RAW_FIELDS,
    )


def _escape(text: str) -> str:
    return "".join("\\" + c if not c.isalnum() and c not in "/_-" else c for c in text)


def read_raw_landing(spark: SparkSession, root: str) -> DataFrame:
    """Records of landed raw files whose name carries a valid day."""
    landed = read_landed(spark, root)
    return landed.where(F.col("batch_date").isNotNull()).select(
        "source_file", "batch_date", *RAW_FIELDS
    )


def quarantined_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files whose name carries ``Raw_YYYYMMDD`` with an impossible date."""
    landed = read_landed(spark, root)
    return landed.where(
        F.col("day_text").isNotNull() & F.col("batch_date").isNull()
    ).select("source_file").distinct()


def write_day_batches(records: DataFrame, root: str, staging: str,
                      parallel_days: int = 8) -> list[str]:
    """Write each day's records as JSON under ``<root>/Raw_YYYYMMDD``.

    ``records`` carries ``raw_day`` (``YYYYMMDD``) and the 13 fields. Null fields
    are written as explicit nulls. The records are staged once in ``staging``
    (partitioned by day), then every day is written from its own partition, a few
    days at a time; a day written again replaces its folder and no other.
    """
    spark = records.sparkSession
    records.select("raw_day", *RAW_FIELDS).write.mode("overwrite").partitionBy(
        "raw_day").parquet(staging)
    staged = spark.read.parquet(staging)
    days = [r[0] for r in staged.select("raw_day").distinct().collect()]

    def write(day):
        (staged.where(F.col("raw_day") == day).select(*RAW_FIELDS)
         .write.mode("overwrite").option("ignoreNullFields", "false")
         .json(f"{root.rstrip('/')}/Raw_{day}"))
        return day

    with ThreadPoolExecutor(max_workers=parallel_days) as pool:
        return sorted(pool.map(write, [str(d) for d in days]))


def read_day_batches(spark: SparkSession, root: str) -> DataFrame:
    """Records of the day batches under ``root``: ``raw_day`` and the 13 fields."""
    landed = read_landed(spark, root)
    return landed.where(F.col("day_text").isNotNull()).select(
        F.col("day_text").alias("raw_day"), *RAW_FIELDS
    )


def register_raw_table(spark: SparkSession, root: str, table: str = "landing.raw_postings"):
    """Register the landed ``.json`` files under ``root`` in place, as a typed table.

    A JSON table over the files keeps the board's field names (JSON keys are
    case-sensitive); a view on top gives lower-case columns, the rating as a number
    and the year founded as an integer when it is only ASCII digits. Registering
    again replaces the earlier entry.
    """
    files_table = f"{table}_files"
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.', 1)[0]}")
    cols = ", ".join(f"`{f}` STRING" for f in RAW_FIELDS)
    spark.sql(f"DROP TABLE IF EXISTS {files_table}")
    spark.sql(
        f"CREATE TABLE {files_table} ({cols}) USING json "
        "OPTIONS ('recursiveFileLookup' 'true', 'pathGlobFilter' '*.json') "
        f"LOCATION '{root.rstrip('/')}'"
    )
    spark.sql(f"DROP VIEW IF EXISTS {table}")
    spark.sql(
        f"CREATE VIEW {table} AS SELECT "
        + ", ".join(_typed_sql(f) for f in RAW_FIELDS)
        + f" FROM {files_table}"
    )
    return spark.table(table)


def typed_records(records: DataFrame, keep=()) -> DataFrame:
    """Raw records with the columns and types of the registered table; ``keep`` names more columns."""
    return records.selectExpr(*[_typed_sql(f) for f in RAW_FIELDS], *keep)


def _typed_sql(field: str) -> str:
    name = field.lower()
    if field == "CompanyRating":
        return (f"CASE WHEN isnan(try_cast(`{field}` AS DOUBLE)) THEN NULL "
                f"ELSE try_cast(`{field}` AS DOUBLE) END AS {name}")
    if field == "CompanyYearFounded":
        return (f"CASE WHEN `{field}` RLIKE '\\\\A[0-9]+\\\\z' "
                f"THEN try_cast(`{field}` AS BIGINT) END AS {name}")
    return f"`{field}` AS {name}"
