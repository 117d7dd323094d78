"""The company summary table, maintained by merging processed days into it.

Each processing of a set of days stores, per day and company, that day's
contribution (postings, rated postings and their rating sum, salaried postings and
their salary sum; sums are doubles, so no digit is cut).
Reprocessing a day replaces its contribution. The summary is then upserted by
company. A day that is new adds its totals to those of its companies. For a day that
was processed before, the companies whose contributions changed are recomputed from all
their days. Everything else is carried over, and the result becomes a new version of the
table. Its files also hold the sums behind the means, so that a later day can add to them.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart.plans.flow import fact_of
from jobmart.session import job_root
from jobmart.sources.lake import Lake, _ddl, ensure_zones

CONTRIB_SCHEMA = T.StructType([
    T.StructField("companyname", T.StringType()),
    T.StructField("postings", T.LongType()),
    T.StructField("rated_postings", T.LongType()),
    T.StructField("rating_sum", T.DoubleType()),
    T.StructField("salaried_postings", T.LongType()),
    T.StructField("salary_sum", T.DoubleType()),
    T.StructField("batch_date", T.DateType()),
])

SUMMARY_SCHEMA = T.StructType([
    T.StructField("companyname", T.StringType()),
    T.StructField("postings", T.LongType()),
    T.StructField("rated_postings", T.LongType()),
    T.StructField("mean_rating", T.DoubleType()),
    T.StructField("salaried_postings", T.LongType()),
    T.StructField("mean_salary", T.DoubleType()),
    T.StructField("first_day", T.DateType()),
    T.StructField("last_day", T.DateType()),
])

# What a version's files hold: the summary and the sums behind its means.
VERSION_SCHEMA = T.StructType([
    *SUMMARY_SCHEMA.fields,
    T.StructField("rating_sum", T.DoubleType()),
    T.StructField("salary_sum", T.DoubleType()),
])

# What adds up over days.
TOTALS = ("companyname", "postings", "rated_postings", "rating_sum", "salaried_postings", "salary_sum",
          "first_day", "last_day")


def day_contributions(fact: DataFrame) -> DataFrame:
    """Per day and company: the totals that day adds to the summary."""
    return fact.sparkSession.sql("""
        SELECT companyname, count(*) AS postings, count(companyrating) AS rated_postings, sum(companyrating) AS rating_sum,
               count(averagesalary) AS salaried_postings, sum(averagesalary) AS salary_sum, batch_date
        FROM {fact} GROUP BY batch_date, companyname""", fact=fact)


def as_totals(contrib: DataFrame) -> DataFrame:
    """Per-day contributions as totals of the one day they come from."""
    return contrib.selectExpr(*TOTALS[:-2], "batch_date AS first_day", "batch_date AS last_day")


def summarise(totals: DataFrame) -> DataFrame:
    """One row per company with the columns of a version, from totals of disjoint days."""
    return totals.sparkSession.sql("""
        SELECT companyname, sum(postings) AS postings, sum(rated_postings) AS rated_postings,
               try_divide(sum(rating_sum), sum(rated_postings)) AS mean_rating,
               sum(salaried_postings) AS salaried_postings,
               try_divide(sum(salary_sum), sum(salaried_postings)) AS mean_salary,
               min(first_day) AS first_day, max(last_day) AS last_day,
               sum(rating_sum) AS rating_sum, sum(salary_sum) AS salary_sum
        FROM {totals} GROUP BY companyname""", totals=totals)


class CompanySummary:
    """The contributions table and the versioned summary under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lake = Lake(spark, self.root)
        self.contrib_table = "warehouse.company_day_totals"
        self.summary_table = "warehouse.company_summary"
        self.version_path: str | None = None
        ensure_zones(spark, ("warehouse",))
        self.lake.register(self.contrib_table, f"{self.root}/contributions",
                           CONTRIB_SCHEMA, "parquet")

    def merge(self, fact: DataFrame, days) -> DataFrame:
        """Process ``days`` of ``fact``: replace their contributions, upsert companies."""
        days = sorted(set(days))
        new = day_contributions(fact.where(F.col("batch_date").isin(days)))
        if self.version_path is None:  # a new process: every day stored so far counts
            self.lake.replace_days(new, self.contrib_table, days)
            path = self._write(summarise(as_totals(self.spark.table(self.contrib_table))))
        elif self.lake.partitions(self.contrib_table) & set(days):
            path = self._write(self._replace(new, days))
        else:
            # The next version needs nothing of what is stored for the day, so both are written at once.
            with ThreadPoolExecutor(1) as pool:
                stored = pool.submit(self.lake.replace_days, new, self.contrib_table, days)
                path = self._write(summarise(self._version().select(*TOTALS).union(as_totals(new))))
                stored.result()
        self.version_path = path
        self.spark.sql(f"DROP TABLE IF EXISTS {self.summary_table}")
        self.spark.sql(f"CREATE TABLE {self.summary_table} ({_ddl(SUMMARY_SCHEMA)}) USING parquet LOCATION '{path}'")
        return self.spark.table(self.summary_table)

    def _write(self, version: DataFrame) -> str:
        path = f"{self.root}/summary/v-{uuid.uuid4().hex}"
        version.write.parquet(path)
        return path

    def _version(self) -> DataFrame:
        return self.spark.read.schema(VERSION_SCHEMA).parquet(self.version_path)

    def _replace(self, new: DataFrame, days) -> DataFrame:
        """The next version when some of ``days`` have contributions that ``new`` replaces."""
        old = self.spark.table(self.contrib_table).where(F.col("batch_date").isin(days))
        affected_path = f"{self.root}/affected/{uuid.uuid4().hex}"
        # Materialise the affected companies before their old contributions go.
        old.select("companyname").union(new.select("companyname")).distinct() \
            .write.parquet(affected_path)
        self.lake.replace_days(new, self.contrib_table, days)
        affected = self.spark.read.schema("companyname string").parquet(affected_path)
        contrib = self.spark.table(self.contrib_table).join(affected, "companyname", "left_semi")
        kept = self._version().join(affected, "companyname", "left_anti")
        return kept.unionByName(summarise(as_totals(contrib)))


def merge_company_summary(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Process every day with raw files, one after another, and every seventh once more.

    The fact is computed and stored once, by day, so each processing reads its own day. The
    table ends equal to the company summary of the whole fact.
    """
    root = root or job_root(spark, "company-summary")
    fact_of(spark, folder).hint("rebalance", "batch_date").write.partitionBy("batch_date").parquet(f"{root}/fact")
    fact = spark.read.parquet(f"{root}/fact")
    days = sorted(r[0] for r in fact.select("batch_date").distinct().collect())
    summary = CompanySummary(spark, root)
    for day in [*days, *days[::7]]:
        merged = summary.merge(fact, [day])
    return merged if days else summary.merge(fact, [])
