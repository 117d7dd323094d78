"""Approximate nearest neighbours by cross-polytope hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.llm.components import kept

TABLES, PROBES = 16, 8
# Vectors that a bucket's task holds at once, about; larger buckets are searched in blocks.
BLOCK_ROWS = 20_000


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Unit vectors after three rounds of random signs and a fast Hadamard transform."""
    count, size = vectors.shape
    width = 1 << max(1, (size - 1).bit_length())
    turned = np.zeros((count, width))
    turned[:, :size] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, width))
    for row in signs:
        turned *= row
        half = 1
        while half < width:
            pairs = turned.reshape(count, -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, width)
            half *= 2
    return turned / np.linalg.norm(turned, axis=1, keepdims=True)


def buckets(vectors: np.ndarray, table: int, probes: int | None) -> np.ndarray:
    """The signed axes nearest to each vector, nearest first."""
    turned = rotated(vectors, table)
    return np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")[:, :probes]


def _usable(vector: Column) -> Column:
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & fine & F.exists(vector, lambda x: x != 0)


def _hashed(rows: DataFrame, probes: int | None, tables: int = TABLES) -> DataFrame:
    """A row for each table and probed bucket: size, table, bucket, name, vector and ids.

    Without a number of probes every bucket is probed.
    """

    def run(batches):
        for batch in batches:
            vectors = batch.column("vector")
            sizes = pa.compute.list_value_length(vectors).to_numpy()
            for size in np.unique(sizes):
                part = pa.Table.from_batches([batch.filter(pa.array(sizes == size))])
                values = part["vector"].combine_chunks().flatten().to_numpy().astype(float).reshape(-1, size)
                for table in range(tables):
                    found = buckets(values, table, probes)
                    for probe in range(found.shape[1]):
                        n = len(part)
                        yield from pa.table({
                            "size": pa.array(np.full(n, size, np.int32)), "table": pa.array(np.full(n, table, np.int32)),
                            "bucket": pa.array(found[:, probe].astype(np.int32)), "name": part["name"], "vector": part["vector"], "ids": part["ids"],
                        }).to_batches()

    return rows.mapInArrow(run, "size int, table int, bucket int, name long, vector array<double>, ids array<long>")


def nearest(vectors: DataFrame, wanted: Column, count: int = 10) -> DataFrame:
    """The ``count`` nearest other vectors found for each row that ``wanted`` selects.

    ``vectors`` needs vec_id (unique) and embedding; other columns are ignored. Nearness is
    the Euclidean distance of the original vectors in double precision, ties go to the
    smaller vec_id. Vectors that are null, empty, zero or hold a null or non-finite value
    take no part, and only vectors of equal size are compared. Returns query_id, rank (from
    1), vec_id and score; a lone vector gives no row.

    Each vector is in one bucket of every table and a query looks into several. Equal
    vectors are searched as one with the smallest ids it can need, so a vector that a third
    of all rows share costs one row. Within a bucket distances are computed in blocks and
    only the nearest of each query leave it. A query whose buckets hold too few others then
    looks into all buckets of one table, which hold every vector.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), wanted.alias("asks")).where(_usable(F.col("vector")))
    rows = rows.select("vec_id", F.transform("vector", lambda x: x + 0.0).alias("vector"), "asks")
    first = Window.partitionBy("vector").orderBy("vec_id")
    ids = rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= count + 1)
    groups = kept(ids.groupBy("vector").agg(F.min("vec_id").alias("name"), F.sort_array(F.collect_list("vec_id")).alias("ids")))
    asking = kept(rows.where("asks").join(groups.select("vector", "name"), "vector").select("vec_id", "name", "vector"))
    queries = asking.groupBy("name").agg(F.first("vector").alias("vector")).withColumn("ids", F.array().cast("array<long>"))
    blocks = 1 + groups.count() // (32 * BLOCK_ROWS)

    def search(found: pa.Table) -> pa.Table:
        sizes = pa.compute.list_value_length(found["ids"]).to_numpy()
        names = found["name"].to_numpy()
        values = found["vector"].combine_chunks().flatten().to_numpy().reshape(len(names), -1)
        stored = np.flatnonzero(sizes > 0)
        own, ids = values[stored], found["ids"].to_pylist()
        out: tuple[list, list, list] = ([], [], [])
        for q in np.flatnonzero(sizes == 0) if len(stored) else ():
            away = np.sqrt(np.square(own - values[q]).sum(axis=1))
            limit = np.partition(away, count)[count] if len(away) > count + 1 else np.inf
            near = [(away[i], v) for i in np.flatnonzero(away <= limit) for v in ids[stored[i]]]
            for distance, v in sorted(near)[: count + 1]:
                for column, x in zip(out, (names[q], v, distance), strict=True):
                    column.append(x)
        return pa.table({"name": pa.array(out[0], pa.int64()), "found": pa.array(out[1], pa.int64()), "score": pa.array(out[2], pa.float64())})

    best = Window.partitionBy("name").orderBy("score", "found")

    def nearby(stored: DataFrame, asking: DataFrame, probes: int | None, tables: int) -> DataFrame:
        held = _hashed(stored.select("name", "vector", "ids"), 1, tables).withColumn("block", F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int"))
        asked = _hashed(asking, probes, tables).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        near = held.unionByName(asked).groupBy("size", "table", "bucket", "block").applyInArrow(search, "name long, found long, score double")
        return near.distinct().withColumn("place", F.row_number().over(best)).where(F.col("place") <= count + 1).drop("place")

    near = kept(nearby(groups, queries, PROBES, TABLES))
    enough = near.groupBy("name").agg(F.count("*").alias("n")).where(F.col("n") > count)
    few = kept(queries.join(enough, "name", "leftanti").select(queries.columns))
    if not few.isEmpty():
        sizes = few.select(F.size("vector").alias("size")).distinct()
        alike = groups.withColumn("size", F.size("vector")).join(sizes, "size", "leftsemi")
        near = near.join(few, "name", "leftanti").union(nearby(alike, few, None, 1))
    others = asking.select(F.col("vec_id").alias("query_id"), "name").join(near, "name").where("query_id <> found")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "found"))
    return others.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", F.col("found").alias("vec_id"), "score")
