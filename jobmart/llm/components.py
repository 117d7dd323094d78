"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node, component: the smallest node that the links (a, b) reach from it.

    Nodes without a link to another node are absent. Each step hangs every node's
    neighbours on the smallest of them, first the larger ones, then the smaller, so the
    steps grow with the logarithm of the longest path. Only two numbers a step come to the
    driver; each step's links are kept in the session's checkpoint folder, so a lost
    executor repeats one step.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, state = _kept(links.distinct())
    while True:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("to"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("to"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("to").alias("b"))
        links, now = _kept(small.where("a <> b").distinct())
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now


def kept(rows: DataFrame) -> DataFrame:
    """The rows, stored once in the checkpoint folder that all executors share."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """As ``kept``, but as a Parquet table: far smaller for many narrow rows or long texts."""
    spark = rows.sparkSession
    path = f"{checkpoint_root(spark)}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _kept(links: DataFrame) -> tuple[DataFrame, tuple]:
    links = kept(links)
    return links, tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
