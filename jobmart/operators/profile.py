"""What the columns of a table hold: missing, blank and different values, and the longest text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart.functions.text import strip_outer

# Longer texts are told apart by their digest, which is longer than this itself.
SHORT_TEXT = 64


def column_cells(schema: T.StructType) -> Column:
    """A row's cells, each with its column's position, its value in short, and its measures.

    Equal cells have equal structs, and a long text leaves the row as a digest, so that cells
    are cheap to shuffle and to count.
    """
    cells = []
    for position, field in enumerate(schema, 1):
        value = F.col(field.name)
        is_text = isinstance(field.dataType, T.StringType)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = value + F.lit(0.0)  # minus zero equals zero
        text = value.cast("string")
        short = F.when(F.length(text) > SHORT_TEXT, F.concat(F.lit("sha256:"), F.sha2(text, 256))).otherwise(text)
        cells.append(F.struct(
            F.lit(position).alias("position"), short.alias("value"),
            (F.coalesce(strip_outer(text) == "", F.lit(False)) if is_text else F.lit(False)).alias("blank"),
            (F.length(text) if is_text else F.lit(None).cast("int")).alias("length"),
        ))
    return F.array(*cells)


def profile_columns(cells: DataFrame, schema: T.StructType) -> DataFrame:
    """One row per column of ``schema``, from rows whose ``cells`` are those of :func:`column_cells`.

    Cells are counted per value first, so all columns take one pass, and a value that fills a
    column is one row a task. A table without rows still lists its columns.
    """
    values = cells.select(F.inline("cells")).groupBy("position", "value", "blank", "length").agg(
        F.count(F.lit(1)).alias("rows"))
    zero = F.lit(0).cast("bigint")

    def rows(condition=None):
        counted = F.col("rows") if condition is None else F.when(condition, F.col("rows"))
        return F.coalesce(F.sum(counted), zero)

    measured = values.groupBy("position").agg(
        rows().alias("table_rows"), rows(F.col("value").isNull()).alias("null_values"),
        rows(F.col("blank")).alias("blank_values"), F.count("value").alias("distinct_values"),
        F.max("length").alias("longest_text"))
    columns = cells.sparkSession.createDataFrame(
        [(i, f.name.lower(), f.dataType.simpleString()) for i, f in enumerate(schema, 1)],
        "position int, column_name string, data_type string")
    return columns.join(measured, "position", "left").select(
        "position", "column_name", "data_type",
        *[F.coalesce(c, zero).alias(c) for c in ("table_rows", "null_values", "blank_values", "distinct_values")],
        "longest_text")
