"""Dimension CSV files: typed positional loads, load errors, and schema inference.

The nine dimensions arrive as comma-delimited files with one header line. The
warehouse declares their types and text widths but enforces neither keys nor widths,
so the load errors a strict warehouse would raise are computed here as a query.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, L, STR = T.ShortType(), T.DoubleType(), T.LongType(), T.StringType()

# Declared warehouse columns of each dimension: (name, type, text width or None).
DECLARED = {
    "dim_cities": [("citykey", S, None), ("cityname", STR, 16), ("stateabbrev", STR, 15),
                   ("statename", STR, 20), ("statefips", S, None), ("lat", D, None),
                   ("lon", D, None), ("city_pop2019", L, None)],
    "dim_states": [("statekey", S, None), ("statename", STR, 20), ("stateabbrev", STR, 15),
                   ("state_pop2019", L, None)],
    "dim_size": [("sizekey", S, None), ("size", STR, 23)],
    "dim_type": [("typekey", S, None), ("type", STR, 15)],
    "dim_revenue": [("revenuekey", S, None), ("revenue", STR, 32)],
    "dim_sector": [("sectorkey", S, None), ("sector", STR, 32)],
    "dim_industry": [("industrykey", S, None), ("industry", STR, 40)],
    "dim_education": [("educationkey", S, None), ("education", STR, 15)],
    "dim_experience": [("experiencekey", S, None), ("experience", STR, 15)],
}

CSV_READ = {"header": "true", "escape": '"', "quote": '"'}


def declared_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t, _ in DECLARED[table]])


def _reader(spark: SparkSession, schema: T.StructType):
    r = spark.read.schema(schema).option("enforceSchema", "true")
    for k, v in CSV_READ.items():
        r = r.option(k, v)
    return r


def load_dimension_file(spark: SparkSession, table: str, path: str, location: str) -> str:
    """Append one dimension file to its warehouse table by position.

    The table lives at ``location``: it is registered there (rows already loaded
    at that location stay, so loading the same file again appends it again).
    """
    name = f"warehouse.{table}"
    spark.sql("CREATE DATABASE IF NOT EXISTS warehouse")
    cols = ", ".join(f"`{n}` {t.simpleString()}" for n, t, _ in DECLARED[table])
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{location}'")
    _reader(spark, declared_schema(table)).csv(path).write.insertInto(name)
    return name


def load_dimension_files(spark: SparkSession, files: dict[str, str], root: str) -> DataFrame:
    """Load every dimension file; one row per loaded row: table, key and label."""
    parts = []
    for table, path in files.items():
        name = load_dimension_file(spark, table, path, f"{root.rstrip('/')}/{table}")
        key, label = DECLARED[table][0][0], DECLARED[table][1][0]
        parts.append(spark.table(name).select(
            F.lit(table).alias("table_name"), F.col(key).alias("key"),
            F.col(label).cast("string").alias("label")))
    return reduce(DataFrame.unionByName, parts)


def dimension_load_errors(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Values a typed load would reject: not an integer, out of range, too long, field count."""
    parts = []
    for table, path in files.items():
        decl = DECLARED[table]
        schema = T.StructType([T.StructField(n, STR) for n, _, _ in decl]
                              + [T.StructField("_corrupt_record", STR)])
        rows = (_reader(spark, schema).option("mode", "PERMISSIVE")
                .option("columnNameOfCorruptRecord", "_corrupt_record").csv(path))
        key_text = F.col(decl[0][0])
        bad_shape = F.col("_corrupt_record").isNotNull()
        checks = [F.when(bad_shape, F.struct(
            F.lit(None).cast("string").alias("column_name"),
            F.col("_corrupt_record").alias("value"), F.lit("field count").alias("reason")))]
        for n, t, width in decl:
            v = F.col(n)
            if isinstance(t, T.ShortType):
                is_int = v.rlike(r"^[+-]?[0-9]+$")
                as_num = v.try_cast("decimal(38,0)")
                checks.append(F.when(~bad_shape & v.isNotNull() & ~is_int, F.struct(
                    F.lit(n).alias("column_name"), v.alias("value"),
                    F.lit("not an integer").alias("reason"))))
                checks.append(F.when(~bad_shape & is_int & (
                    as_num.isNull() | (as_num < -32768) | (as_num > 32767)), F.struct(
                    F.lit(n).alias("column_name"), v.alias("value"),
                    F.lit("out of range").alias("reason"))))
            elif width is not None:
                checks.append(F.when(~bad_shape & (F.char_length(v) > width), F.struct(
                    F.lit(n).alias("column_name"), v.alias("value"),
                    F.lit("too long").alias("reason"))))
        found = rows.select(key_text.alias("key"), F.explode(F.filter(
            F.array(*checks), lambda c: c.isNotNull())).alias("e"))
        parts.append(found.select(F.lit(table).alias("table_name"), "key",
                                  "e.column_name", "e.value", "e.reason"))
    return reduce(DataFrame.unionByName, parts)


def infer_file_schema(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """(column, type) inferred from a CSV file's header and values in one pass.

    ``int`` when every non-NULL value is an integer within 32 bits, ``bigint``
    within 64 bits, ``double`` when every value is a number, else ``string``
    (also for a column with only NULLs).
    """
    raw = spark.read.options(**CSV_READ).option("inferSchema", "false").csv(path)
    aggs = []
    for c in raw.columns:
        v = F.col(f"`{c}`")
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.count_if(v.rlike(r"^\s*[+-]?[0-9]+\s*$") & v.try_cast("int").isNotNull()).alias(f"{c}__i"),
            F.count_if(v.rlike(r"^\s*[+-]?[0-9]+\s*$") & v.try_cast("bigint").isNotNull()).alias(f"{c}__l"),
            F.count_if(v.try_cast("double").isNotNull()).alias(f"{c}__d"),
        ]
    stats = raw.agg(*aggs).first()
    out = []
    for c in raw.columns:
        n = stats[f"{c}__n"]
        if n == 0:
            kind = "string"
        elif stats[f"{c}__i"] == n:
            kind = "int"
        elif stats[f"{c}__l"] == n:
            kind = "bigint"
        elif stats[f"{c}__d"] == n:
            kind = "double"
        else:
            kind = "string"
        out.append((c, kind))
    return out


def infer_dimension_schema(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Infer and register each file as ``landing.<table>``; one row per column."""
    spark.sql("CREATE DATABASE IF NOT EXISTS landing")
    rows = []
    for table, path in files.items():
        cols = infer_file_schema(spark, path)
        ddl = ", ".join(f"`{c}` {t}" for c, t in cols)
        spark.sql(f"DROP TABLE IF EXISTS landing.{table}")
        spark.sql(f"CREATE TABLE landing.{table} ({ddl}) USING csv "
                  f"OPTIONS ('header' 'true') LOCATION '{path}'")
        rows += [(table, i + 1, c, t) for i, (c, t) in enumerate(cols)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string")
