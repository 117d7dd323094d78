"""Zones of the lake and the warehouse: where each table lives and how days are replaced.

A lake root holds the clean zone (Parquet, partitioned by ``batch_date``), the curated
zone (one CSV or one Snappy Parquet file per day) and the warehouse fact. Tables are
registered in the session catalog under the ``landing``, ``clean``, ``curated`` and
``warehouse`` databases, pointing at their folder under the root.

Replacing a day uses Spark's dynamic partition overwrite, which rewrites exactly the
days present in the new rows. A day that must become empty gets a static
``INSERT OVERWRITE ... PARTITION`` with no rows, which clears it. Nothing else is
ever deleted.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart.vocab import FACT_COLUMNS, RAW_FIELDS, SKILLS

ZONES = ("landing", "clean", "curated", "warehouse")

CLEAN_SCHEMA = T.StructType(
    [T.StructField(f.lower(), T.DoubleType() if f == "CompanyRating" else T.StringType())
     for f in RAW_FIELDS]
    + [T.StructField("date", T.StringType()), T.StructField("batch_date", T.DateType())]
)


def _fact_type(c: str, small: bool):
    if c in ("date", "companyname", "easyapply"):
        return T.StringType()
    if c in ("companyrating", "minsalary", "maxsalary", "averagesalary"):
        return T.DoubleType()
    return T.ShortType() if small else T.IntegerType()


# Curated fact: keys, year, age and flags int; the day also as a partition column.
CURATED_SCHEMA = T.StructType(
    [T.StructField(c, _fact_type(c, False)) for c in FACT_COLUMNS]
    + [T.StructField("batch_date", T.DateType())]
)

# Warehouse fact: keys, year, age and flags smallint.
WAREHOUSE_SCHEMA = T.StructType(
    [T.StructField(c, _fact_type(c, True)) for c in FACT_COLUMNS]
    + [T.StructField("batch_date", T.DateType())]
)

# CSV dialect of the curated files: header, RFC 4180 quoting, and NULL written as
# \N so that an empty string and a missing value stay apart. Fields may hold line breaks.
CSV_OPTIONS = {"header": "true", "nullValue": "\\N", "escape": '"', "quote": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def ensure_zones(spark: SparkSession, names=ZONES) -> None:
    """Create the zone databases if absent."""
    for name in names:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")


def _sql_text(value: str) -> str:
    """A value written inside a single-quoted SQL string literal."""
    return value.replace("\\", "\\\\").replace("'", "\\'")


def _ddl(schema: T.StructType, skip=()) -> str:
    return ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name not in skip
    )


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Let the catalog find the partitions stored in the table's folder."""
    try:
        spark.sql(f"MSCK REPAIR TABLE {table}")
    except Exception as err:
        # A table whose folder does not exist yet has no partitions to recover.
        if "does not exist" not in str(err):
            raise


@contextmanager
def dynamic_overwrite(spark: SparkSession):
    """Overwrite only the partitions a write produces, for the duration of the block."""
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        if previous is not None:
            spark.conf.set(key, previous)
        else:
            spark.conf.unset(key)


@dataclass
class Lake:
    """Paths and table names of one lake root."""

    spark: SparkSession
    root: str

    @property
    def clean_path(self) -> str:
        return f"{self.root}/clean/postings"

    @property
    def curated_csv_path(self) -> str:
        return f"{self.root}/curated/fact_csv"

    @property
    def curated_parquet_path(self) -> str:
        return f"{self.root}/curated/fact_parquet"

    @property
    def warehouse_path(self) -> str:
        return f"{self.root}/warehouse/fact"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/landing/quarantine"

    # ---------------------------------------------------------------- registration

    def register(self, table: str, path: str, schema: T.StructType, fmt: str,
                 options: dict | None = None) -> None:
        """(Re)register an external table partitioned by ``batch_date``."""
        ensure_zones(self.spark)
        opts = ", ".join(
            f"'{k}' '{_sql_text(v)}'" for k, v in (options or {}).items()
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(
            f"CREATE TABLE {table} ({_ddl(schema)}) USING {fmt} "
            + (f"OPTIONS ({opts}) " if opts else "")
            + f"PARTITIONED BY (batch_date) LOCATION '{path}'"
        )
        recover_partitions(self.spark, table)

    def clean_table(self) -> str:
        self.register("clean.postings", self.clean_path, CLEAN_SCHEMA, "parquet")
        return "clean.postings"

    def curated_csv_table(self) -> str:
        self.register("curated.fact", self.curated_csv_path, CURATED_SCHEMA, "csv", CSV_OPTIONS)
        return "curated.fact"

    def curated_parquet_table(self) -> str:
        self.register("curated.fact_parquet", self.curated_parquet_path, CURATED_SCHEMA, "parquet")
        return "curated.fact_parquet"

    def warehouse_table(self) -> str:
        """The warehouse fact over this lake's folder; rows already there are kept."""
        self.register("warehouse.fact", self.warehouse_path, WAREHOUSE_SCHEMA, "parquet")
        return "warehouse.fact"

    def rows(self, table: str) -> DataFrame:
        """The rows this lake holds now; they stay these when the name moves to another lake."""
        return self.stored_rows(*{
            "clean.postings": (self.clean_path, CLEAN_SCHEMA, "parquet"),
            "curated.fact": (self.curated_csv_path, CURATED_SCHEMA, "csv", CSV_OPTIONS),
            "curated.fact_parquet": (self.curated_parquet_path, CURATED_SCHEMA, "parquet"),
            "warehouse.fact": (self.warehouse_path, WAREHOUSE_SCHEMA, "parquet"),
        }[table])

    def stored_rows(self, path: str, schema: T.StructType, fmt: str, options: dict | None = None) -> DataFrame:
        """The rows of a folder partitioned by ``batch_date``; none when nothing was written yet."""
        # An empty append creates the folder.
        empty = self.spark.createDataFrame([], schema)
        empty.write.mode("append").partitionBy("batch_date").format(fmt).options(**(options or {})).save(path)
        return self.spark.read.schema(schema).options(**(options or {})).format(fmt).load(path).select(*schema.names)

    # ---------------------------------------------------------------- day replacement

    def partitions(self, table: str) -> set:
        """Days that currently have a partition in ``table``."""
        rows = self.spark.sql(f"SHOW PARTITIONS {table}").collect()
        return {dt.date.fromisoformat(r[0].split("=", 1)[1]) for r in rows}

    def replace_days(self, rows: DataFrame, table: str, days=None,
                     one_file_per_day: bool = False) -> None:
        """Replace the partitions of ``table`` for the days in ``rows``.

        ``days`` (a collection of dates, or None for "all days") is what the caller
        recomputed: a day in it that has a partition but no new rows is cleared, so
        a rerun never leaves a stale day behind. Columns go by position.
        """
        existing = self.partitions(table)
        stale = existing if days is None else existing & set(days)
        cols = self.spark.table(table).columns
        out = rows.select(*cols)
        if one_file_per_day:
            out = out.repartition("batch_date")
        if stale:
            present = {r[0] for r in rows.select("batch_date").distinct().collect()}
            stale = stale - present
        # Only the days present are replaced, whatever the default mode. The rows of a
        # micro-batch belong to the stream's own session, whose settings count for the write.
        with dynamic_overwrite(out.sparkSession):
            out.write.insertInto(table, overwrite=True)
        schema = self.spark.table(table).schema
        no_rows = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema.fields if f.name != "batch_date"
        )
        for day in sorted(stale):
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (batch_date = DATE'{day}') "
                f"SELECT {no_rows} WHERE false"
            )

    def append(self, rows: DataFrame, table: str) -> None:
        """Append rows by position."""
        cols = self.spark.table(table).columns
        rows.select(*cols).write.insertInto(table, overwrite=False)


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every calendar day from ``first`` to ``last``, both included."""
    n = (last - first).days
    return [first + dt.timedelta(days=i) for i in range(n + 1)]


def read_curated_csv(spark: SparkSession, path: str, schema: T.StructType = CURATED_SCHEMA,
                     positional: bool = True) -> DataFrame:
    """Curated CSV files read by position with the given types (header skipped)."""
    reader = spark.read.schema(schema)
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.option("enforceSchema", str(positional).lower()).csv(path)


def read_day(spark: SparkSession, table: str, day) -> DataFrame:
    """One scrape day of a zone table (a partition filter, so only that day is read)."""
    return spark.table(table).where(F.col("batch_date") == F.lit(day))


def union_daily_batches(batches) -> DataFrame:
    """The history as the bag union of daily outputs (duplicates stay)."""
    batches = list(batches)
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out


def create_star_tables(spark: SparkSession, root: str, database: str = "warehouse") -> list[str]:
    """Create the nine dimension tables and the fact under ``root`` where absent.

    Tables that exist stay as they are, rows included. New ones are external, so they show
    the rows already stored at ``root``.
    """
    from jobmart.sources.dimension_files import DECLARED

    ensure_zones(spark, (database,))
    for table, cols in DECLARED.items():
        ddl = ", ".join(f"`{n}` {t.simpleString()}" for n, t, _ in cols)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table} ({ddl}) USING parquet "
                  f"LOCATION '{root.rstrip('/')}/{table}'")
    if not spark.catalog.tableExists(f"{database}.fact"):
        spark.sql(f"CREATE TABLE {database}.fact ({_ddl(WAREHOUSE_SCHEMA)}) USING parquet "
                  f"PARTITIONED BY (batch_date) LOCATION '{root.rstrip('/')}/fact'")
        recover_partitions(spark, f"{database}.fact")
    return [f"{database}.{table}" for table in (*DECLARED, "fact")]


def load_parquet_files(spark: SparkSession, path, table: str = "warehouse.fact") -> None:
    """Append curated Parquet files to the warehouse fact by position, with its types.

    ``batch_date`` comes from each row's ``date`` (``MM-dd-yyyy``).
    """
    rows = spark.read.parquet(*([path] if isinstance(path, str) else path))
    cols = [F.col(f.name).try_cast(f.dataType).alias(f.name)
            for f in WAREHOUSE_SCHEMA.fields if f.name != "batch_date"]
    rows.select(*cols, F.try_to_date(F.col("date"), "MM-dd-yyyy").alias("batch_date")) \
        .write.insertInto(table)
