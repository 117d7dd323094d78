"""The warehouse as a whole: setting it up, bulk loads, the database export and the dashboard's tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.operators.star import denormalize_star, export_types
from jobmart.plans import reports
from jobmart.plans.batches import write_clean_zone, write_curated
from jobmart.plans.flow import (
    enriched_from_log,
    fact_from_log,
    fact_of,
    load_inputs,
)
from jobmart.session import job_root
from jobmart.sources.lake import (
    WAREHOUSE_SCHEMA,
    Lake,
    create_star_tables,
    ensure_zones,
    load_parquet_files,
)
from jobmart.sources.tables import landing_log, read_dimensions


def fill_star_tables(spark: SparkSession, database: str, dims: dict[str, DataFrame], fact: DataFrame) -> None:
    """Fill the star tables that hold no rows yet; the others stay as they are.

    Columns go by name. A number outside its column's range becomes NULL. A run that was
    stopped between two tables can be repeated: it fills those that are left.
    """
    for name, source in [*dims.items(), ("fact", fact)]:
        table = spark.table(f"{database}.{name}")
        if table.isEmpty():
            rows = source.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in table.schema])
            if name == "fact":
                rows = rows.hint("rebalance", "batch_date")  # few files a day, however many tasks
            rows.write.insertInto(f"{database}.{name}")


def describe_tables(spark: SparkSession, database: str, names) -> DataFrame:
    """One row per table and column: its position, name, type and the table's number of rows."""
    parts = []
    for name in names:
        table = spark.table(f"{database}.{name}")
        columns = F.array(*[
            F.struct(F.lit(i).alias("position"), F.lit(f.name.lower()).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"))
            for i, f in enumerate(table.schema, 1)
        ])
        parts.append(table.agg(F.count(F.lit(1)).alias("table_rows")).select(
            F.lit(name).alias("table_name"), F.inline(columns), "table_rows"))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "position", "column_name", "data_type", "table_rows")


def set_up_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Create the nine dimension tables and the fact where absent, fill them, and describe them.

    Each ``root`` (default: a new folder) is a warehouse with a database of its own. Setting it
    up again changes nothing.
    """
    root = root or job_root(spark, "star")
    database = f"warehouse_{uuid.uuid5(uuid.NAMESPACE_URL, root).hex[:12]}"
    log, dims = load_inputs(spark, folder)
    create_star_tables(spark, root, database)
    fill_star_tables(spark, database, dims, fact_from_log(log, dims))
    return describe_tables(spark, database, [*dims, "fact"])


def load_fact_from_parquet(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Curate every day to Parquet, then append the files to the warehouse fact; returns the fact.

    The fact is created if absent. Company names keep their commas, as in the files.
    """
    lake = Lake(spark, root or job_root(spark, "load-parquet"))
    write_clean_zone(lake, landing_log(spark, folder))
    write_curated(lake, read_dimensions(spark, folder), fmt="parquet")
    table = lake.warehouse_table()
    load_parquet_files(spark, lake.curated_parquet_path, table)
    return lake.rows(table)


def stage_fact_export(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the fact with the database export's types to a new staging folder; returns its rows.

    Parquet keeps line breaks, quotes and the difference between NULL and empty text. The folder
    counts as complete when Spark's commit has written its ``_SUCCESS`` file.
    """
    staged = f"{root or job_root(spark, 'export')}/fact-{uuid.uuid4().hex}"
    export_types(fact_of(spark, folder)).write.parquet(staged)
    return spark.read.parquet(staged)


def publish(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Point a table's name at the Parquet files of a new folder; returns their rows."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    return spark.read.parquet(path)


class DashboardTables:
    """The four tables that the dashboard reads, under one root.

    A refresh writes every table to a new folder and then points the table's name at it, so a
    reader sees the old rows or the new ones, whole in either case.
    """

    NAMES = ("companies", "requirements", "salaries", "postings")

    def __init__(self, spark: SparkSession, root: str, database: str = "dashboard"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def refresh(self, fact: DataFrame, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace the four tables with those of ``fact``, which is computed and stored once."""
        version = uuid.uuid4().hex
        fact.write.parquet(f"{self.root}/fact/{version}")
        fact = self.spark.read.parquet(f"{self.root}/fact/{version}")
        tables = dict(zip(self.NAMES, (
            reports.company_summary(fact),
            reports.requirement_trend(fact, dims, "month"),
            reports.salary_trend(fact, "month"),
            denormalize_star(fact, dims),
        ), strict=True))
        for name, rows in tables.items():
            rows.write.parquet(f"{self.root}/{name}/{version}")
        return {name: publish(self.spark, f"{self.database}.{name}", f"{self.root}/{name}/{version}") for name in tables}


def refresh_dashboard_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rebuild the dashboard's four tables; returns each one's rows and the postings they count."""
    log, dims = load_inputs(spark, folder)
    tables = DashboardTables(spark, root or job_root(spark, "dashboard")).refresh(fact_from_log(log, dims), dims)
    counted = []
    for name, rows in tables.items():
        postings = F.count(F.lit(1)) if name == "postings" else F.coalesce(F.sum("postings"), F.lit(0))
        counted.append(rows.agg(F.count(F.lit(1)).alias("table_rows"), postings.cast("bigint").alias("postings"))
                       .select(F.lit(name).alias("table_name"), "table_rows", "postings"))
    return reduce(DataFrame.unionByName, counted)


def company_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the company dimension, a dated version for each change, as ``warehouse.dim_company``.

    Each run writes a new folder and then points the table at it, so readers never see half of it.
    """
    path = f"{root or job_root(spark, 'companies')}/dim_company/{uuid.uuid4().hex}"
    reports.company_history(enriched_from_log(landing_log(spark, folder))).write.parquet(path)
    ensure_zones(spark, ("warehouse",))
    return publish(spark, "warehouse.dim_company", path)
