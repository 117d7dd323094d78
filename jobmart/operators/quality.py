"""Checks the warehouse declares but does not enforce, and zone reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.sources.tables import DIMENSIONS
from jobmart.vocab import KEY_COLUMNS

PROBLEM_SCHEMA = "table_name string, column_name string, problem string, value string, occurrences bigint"


def check_primary_keys(dims: dict[str, DataFrame]) -> DataFrame:
    """NULL or repeated keys and repeated lookup labels of every dimension."""
    parts = []
    for d in DIMENSIONS:
        t = dims[d.table]
        nulls = t.where(F.col(d.key).isNull()).agg(F.count(F.lit(1)).alias("occurrences")).where(
            F.col("occurrences") > 0
        ).select(
            F.lit(d.table).alias("table_name"), F.lit(d.key).alias("column_name"),
            F.lit("null key").alias("problem"), F.lit(None).cast("string").alias("value"),
            "occurrences",
        )
        parts.append(nulls)
        for col, problem in ((d.key, "repeated key"), (d.label, "repeated label")):
            rep = t.where(F.col(col).isNotNull()).groupBy(col).agg(
                F.count(F.lit(1)).alias("occurrences")
            ).where(F.col("occurrences") > 1).select(
                F.lit(d.table).alias("table_name"), F.lit(col).alias("column_name"),
                F.lit(problem).alias("problem"), F.col(col).cast("string").alias("value"),
                "occurrences",
            )
            parts.append(rep)
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL fact keys that no dimension row holds, with their fact row counts.

    The nine key columns are unpivoted and counted in one aggregation (combined
    map-side, so its output is one row per distinct key value), then anti-joined
    to the dimension keys.
    """
    longform = fact.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("key_column"), F.col(k).cast("int").alias("key_value"))
        for k in KEY_COLUMNS
    ]))).where(F.col("key_value").isNotNull())
    counts = longform.groupBy("key_column", "key_value").agg(
        F.count(F.lit(1)).alias("fact_rows")
    )
    known = reduce(DataFrame.unionByName, [
        dims[d.table].select(
            F.lit(d.key).alias("_col"), F.col(d.key).cast("int").alias("_val")
        )
        for d in DIMENSIONS
    ]).where(F.col("_val").isNotNull()).distinct()
    return counts.join(
        known,
        (F.col("key_column") == F.col("_col")) & (F.col("key_value") == F.col("_val")),
        "left_anti",
    )


CLEAN_15 = (
    "companyname", "jobtitle", "joblocation", "easyapply", "jobdescription", "jobsalary",
    "companyrating", "companysize", "companytype", "companysector", "companyyearfounded",
    "companyindustry", "companyrevenue", "date", "batch_date",
)


def repeated_postings(clean: DataFrame, merged=lambda rows: rows) -> DataFrame:
    """Groups of clean rows equal in all 15 columns (NULLs equal) on one day.

    Comparing whole rows would shuffle every description. Instead a 64-bit hash of
    the 15 columns is counted per day first; only rows whose hash occurs twice or more
    are then grouped on the columns themselves, so hash collisions can add candidates
    but never change the result. ``merged`` leaves one row for each record where ``clean``
    still holds copies and replaced uploads; it sees hashes, then candidates only.
    """
    hashed = clean.withColumn("_h", F.xxhash64(*CLEAN_15))
    narrow = merged(hashed.drop(*(c for c in CLEAN_15 if c != "batch_date")))
    candidates = narrow.groupBy("batch_date", "_h").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > 1).select("batch_date", "_h")
    return (
        merged(hashed.join(candidates, ["batch_date", "_h"], "left_semi"))
        .groupBy(*CLEAN_15).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("batch_date", "companyname", "jobtitle", "joblocation", "jobsalary", "copies")
    )


def reconcile_zones(records: DataFrame, clean: DataFrame, fact: DataFrame) -> DataFrame:
    """Per valid scrape day: current raw records, clean rows and fact rows."""
    def per_day(df, name):
        return df.groupBy("batch_date").agg(F.count(F.lit(1)).alias(name))

    out = per_day(records, "raw_records")
    for df, name in ((clean, "clean_rows"), (fact, "fact_rows")):
        out = out.join(per_day(df, name), "batch_date", "left")
    return out.select(
        "batch_date", "raw_records",
        F.coalesce("clean_rows", F.lit(0)).cast("bigint").alias("clean_rows"),
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
    )
