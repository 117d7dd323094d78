"""Exact self-join of documents by the Jaccard similarity of their word shingles.

The universe of shingles is cut into segments by hash. Two sets that differ in at most H
shingles, spread over enough segments, must agree on one of them, or nearly agree on one
whose one-deletion neighbours are indexed too; so documents that share no such key needn't
be compared. H follows from the sizes, which is why documents meet in pools of like size.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from functools import lru_cache, reduce
from operator import add, or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.llm.components import connected_components, stored
from jobmart.llm.marks import marked, marks_of
from jobmart.llm.texts import map_texts, mix, shingles_of, words_of

WIDTH = 5
SIMILAR = 80  # percent of the union that the intersection must reach
EMPTY = np.uint64(0x1F83D9ABFB41BD6B)
LEADERS = 6  # that a set is compared with before all that are still apart
CELLS = 256  # of a set's profile: how many of its shingles fall into each
ODD = ("odd_0", "odd_1", "odd_2", "odd_3")  # one bit for each cell: whether its count is odd
EARLIER = ("before_1", "before_2", "before_3")  # a set's keys just before a key, in rising order
NODE = "doc_id long, n_shingles long, set_id long, profile binary, " + ", ".join(f"{name} long" for name in ODD)


class Pool(NamedTuple):
    """How the documents of a size band and the next one are cut into segments."""

    number: int
    smallest: int
    differ: int  # most shingles in which two similar sets of the pool differ
    segments: int
    doubled: int  # of these, how many are indexed with their one-deletion neighbours


@lru_cache(1)
def _bounds() -> list[int]:
    """The smallest size of each band; a similar set is at most one band away."""
    sizes = [1]
    while sizes[-1] < 1 << 40:
        sizes.append(sizes[-1] * 100 // SIMILAR + 1)
    return sizes


@lru_cache(None)
def pool(number: int) -> Pool:
    smallest = _bounds()[number]
    largest = smallest * 100 // SIMILAR
    # |r ^ s| <= (1 - t) / (1 + t) * (|r| + |s|), where |s| <= |r| / t.
    differ = (100 - SIMILAR) * (largest + largest * 100 // SIMILAR) // (100 + SIMILAR)
    return Pool(number, smallest, differ, *_allocation(smallest, differ))


def _allocation(size: int, differ: int) -> tuple[int, int]:
    """Segments and doubled segments of least cost for sets of ``size`` shingles.

    The cost counts a document's keys, and the segments of few shingles, whose keys are
    the likeliest to be shared by chance. Capacity beyond ``differ`` makes up for the
    segments that a document leaves empty.
    """
    if differ == 0:
        return 0, 0
    best = None
    step = max(1, differ // 100)
    for segments in range(max(1, (differ + 1) // 2), 2 * differ + 8, step):
        mean = size / segments
        empty = math.exp(-mean)
        few = empty * (1 + mean)
        spare = math.ceil(segments * empty + 3.5 * math.sqrt(segments * empty))
        doubled = differ + 1 + spare - segments
        if doubled > segments:
            continue
        doubled = max(0, doubled)
        cost = segments + doubled * (1 + mean) + 2 * segments * few
        if best is None or cost < best[0]:
            best = cost, segments, doubled
    return best[1:] if best else (differ + 1, differ + 1)


def segment_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of a document, given its distinct shingles in rising order.

    Of two similar documents with different shingles, at least one key is the same.
    """
    band = bisect_right(_bounds(), len(shingles)) - 1
    keys = [_pool_keys(shingles, pool(k)) for k in (band - 1, band) if k >= 0 and pool(k).differ]
    return np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)


def _pool_keys(shingles: np.ndarray, p: Pool) -> np.ndarray:
    segment = ((shingles >> np.uint64(32)) * np.uint64(p.segments)) >> np.uint64(32)  # rises with the shingles
    begins = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
    mixed = mix(shingles, 1)
    names = segment[begins]
    sums = np.add.reduceat(mixed, begins)
    salt = mix(np.arange(p.segments, dtype=np.uint64), 2 * p.number + 3)
    keys = [mix(sums ^ salt[names])]
    near = segment < np.uint64(p.doubled)
    if near.any():
        whole = np.repeat(sums, np.diff(np.append(begins, len(shingles))))
        less = whole[near] - mixed[near]
        keys.append(mix(less ^ salt[segment[near]])[less != 0])
    # What the document can't vouch for: segments where the other set may be empty too.
    size = np.zeros(p.segments, np.int64)
    size[names.astype(np.int64)] = np.diff(np.append(begins, len(shingles)))
    lost = (size == 0) + (size <= 1) * (np.arange(p.segments) < p.doubled)
    if lost.sum() > p.segments + p.doubled - p.differ - 1:
        keys.append(mix(salt[lost > 0] ^ EMPTY))
    return np.concatenate(keys)


def _sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    values, first = shingles_of(words_of(batch.column("text")), WIDTH)
    return [np.unique(values[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def _name(shingles: np.ndarray) -> int:
    """Identifies a set: the same for equal sets; not 0, which stands for the empty one."""
    if not len(shingles):
        return 0
    return int(mix(np.array([mix(shingles, 7).sum(dtype=np.uint64)]), len(shingles))[0].view(np.int64)) or 1


def _describe(batch: pa.RecordBatch) -> dict:
    sets = _sets(batch)
    counts = np.array([np.bincount(s.view(np.int64) & (CELLS - 1), minlength=CELLS) for s in sets]).reshape(-1, CELLS)
    odd = np.packbits(counts.astype(np.uint8) & 1, axis=1).view(np.int64)
    profiles = [row.tobytes() for row in np.minimum(counts, 255).astype(np.uint8)]
    columns = {"doc_id": batch.column("doc_id"), "n_shingles": [len(s) for s in sets], "set_id": [_name(s) for s in sets], "profile": profiles}
    return columns | {name: odd[:, i].copy() for i, name in enumerate(ODD)}


def _index(batch: pa.RecordBatch) -> dict:
    sets = {_name(s): s for s in _sets(batch)}  # copies in one batch are indexed once
    keys = [segment_keys(s) for s in sets.values()]
    names = np.array(list(sets), np.int64)
    key = np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)
    return {"key": key, "set_id": np.repeat(names, [len(k) for k in keys])}


def similar_documents(documents: DataFrame) -> DataFrame:
    """Group documents whose shingle sets are linked, directly or over others.

    ``documents`` needs doc_id (unique) and text; other columns are ignored. Words are
    split at ASCII white space with A-Z lower-cased, shingles are runs of five words, and a
    shorter text is one shingle. Two documents link when the intersection of their sets is
    at least 80 percent of the union. Returns doc_id, n_shingles (distinct) and
    component_id, the smallest doc_id reachable. Null and empty texts have no shingles and
    no links. An empty table gives an empty result.

    Documents with equal sets stand for one another throughout, so copies cost one row
    each. In each bucket of equal keys every set is first compared with the smallest one, and
    then a few sets of each component with a few of another; only sets that are still in
    different components meet one another afterwards, so a large group of near copies never
    gives all its pairs, and no link is missed.
    """
    texts = documents.select("doc_id", "text")
    nodes = stored(map_texts(texts, _describe, NODE))
    links = _similar_sets(texts, nodes)
    component = connected_components(links).withColumnRenamed("node", "set_id")
    placed = nodes.join(component, "set_id", "left").withColumn("root", F.coalesce("component", "set_id"))
    least = placed.where("set_id <> 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    linked = placed.where("set_id <> 0").join(least, "root").select("doc_id", "n_shingles", "component_id")
    return linked.union(nodes.where("set_id = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def _similar_sets(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links (a, b) between sets, enough of them to connect all that similarity connects."""
    keys = map_texts(texts, _index, "key long, set_id long")
    bucket = Window.partitionBy("key").orderBy("set_id")
    whole = Window.partitionBy("key")
    shared = stored(
        keys.withColumn("lead", F.first("set_id").over(bucket)).withColumn("last", F.max("set_id").over(whole))
        .where("lead < last").select("key", "set_id", "lead").distinct()
    )
    # First each set with the few leaders that most of its keys have, which joins most groups;
    # then whatever is still apart.
    most = Window.partitionBy("set_id").orderBy(F.desc("count"), "lead")
    agreed = shared.where("lead < set_id").groupBy("set_id", "lead").count().withColumn("place", F.row_number().over(most))
    first = agreed.where(F.col("place") <= LEADERS).select(F.col("lead").alias("a"), F.col("set_id").alias("b"))
    links = _verified(texts, nodes, first)
    # Then a few sets of each two components that share buckets: large ones mostly join here.
    apart = _apart(shared, nodes, links)
    links = stored(links.union(_verified(texts, nodes, _between_components(apart))))
    rising = Window.partitionBy("set_id").orderBy("key")
    apart = _apart(shared, nodes, links).withColumns({c: F.lag("key", i).over(rising) for i, c in enumerate(EARLIER, 1)})
    met = _side(apart, "a", EARLIER).join(_side(apart, "b", EARLIER), "key").where("component_a < component_b").where(_near_by_parity()).where(~_met_before())
    return links.union(_verified(texts, nodes, met.select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct()))


def _apart(shared: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The sets in buckets that hold several components, with their component, size and parities."""
    part = connected_components(links).withColumnRenamed("node", "set_id")
    placed = shared.select("key", "set_id").join(part, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    span = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    sketch = nodes.where("set_id <> 0").groupBy("set_id").agg(*(F.first(c).alias(c) for c in ("n_shingles", *ODD)))
    return placed.join(span, "key").join(sketch, "set_id")


def _side(sets: DataFrame, side: str, more: tuple = ()) -> DataFrame:
    return sets.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("set_id", "component", "n_shingles", *ODD, *more)))


def _between_components(apart: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets, at most LEADERS for two components: those that most buckets suggest.

    In a bucket the smallest set of each component meets that of the first component, so the
    pairs grow with the components and not with their sets.
    """
    sketch = F.struct("set_id", "n_shingles", *ODD)
    smallest = apart.groupBy("key", "component").agg(F.min(sketch).alias("s")).select("key", "component", "s.*")
    first = smallest.groupBy("key").agg(F.min(F.struct("component", sketch.alias("s"))).alias("f")).select("key", "f.component", "f.s.*")
    met = _side(first, "a").join(_side(smallest, "b"), "key").where("component_a < component_b").where(_near_by_parity())
    counted = met.groupBy("component_a", "component_b", F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).count()
    most = Window.partitionBy("component_a", "component_b").orderBy(F.desc("count"), "a", "b")
    return counted.withColumn("place", F.row_number().over(most)).where(F.col("place") <= LEADERS).select("a", "b")


def _near_by_parity() -> Column:
    """Whether two sets of a bucket may be similar, by the parity of their profiles' cells.

    Sets differ in at least one shingle for each cell whose parity differs, so no similar
    pair is lost. Spark checks this within the join: sets that merely share a passage
    give no row, however many they are.
    """
    differ = reduce(add, (F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in ODD))
    return (100 + SIMILAR) * differ <= (100 - SIMILAR) * (F.col("n_shingles_a") + F.col("n_shingles_b"))


def _met_before() -> Column:
    """Whether two sets of a bucket share one of the keys just before this one, and so met there.

    At the smallest key that they share this is false, so each pair comes at least once.
    """
    same = reduce(or_, (F.col(f"{c}_a") == F.col(f"{d}_b") for c in EARLIER for d in EARLIER))
    return F.coalesce(same, F.lit(False))


def _verified(texts: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that are similar, by their shingles."""
    pairs = stored(_plausible(pairs, nodes))
    sets = stored(_with_shingles(texts, nodes, pairs.select("a").union(pairs.select("b")).distinct().toDF("set_id")))
    of_a, of_b = (sets.select(F.col("set_id").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
    return stored(pairs.join(of_b, "b").join(of_a, "a").where(_similar("of_a", "of_b")).select("a", "b"))


def _plausible(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) that may be similar by their profiles alone.

    Two sets differ in at least as many shingles as their profiles do, cell by cell, so no
    similar pair is lost, and the shingles of most others needn't be fetched.
    """
    profiles = nodes.where("set_id <> 0").groupBy("set_id").agg(F.first("profile").alias("profile"), F.first("n_shingles").alias("n"))
    of_a, of_b = (profiles.select(F.col("set_id").alias(x), F.col("profile").alias(f"profile_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")

    def near(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(f"profile_{x}").to_pylist()), np.uint8).reshape(-1, CELLS).astype(np.int16) for x in "ab")
            size = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            keep = (100 + SIMILAR) * np.abs(a - b).sum(axis=1, dtype=np.int64) <= (100 - SIMILAR) * size
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return pairs.join(of_a, "a").join(of_b, "b").select("a", "b", "profile_a", "profile_b", "n_a", "n_b").mapInArrow(near, "a long, b long")


def _similar(a: str, b: str) -> Column:
    both = F.size(F.array_intersect(a, b))
    return 100 * both >= SIMILAR * (F.size(a) + F.size(b) - both)


def _with_shingles(texts: DataFrame, nodes: DataFrame, names: DataFrame) -> DataFrame:
    """The sets that ``names`` lists by set_id, with their shingles.

    One document stands for each set. A bitmap of fixed size keeps most others from being cut
    into shingles again; the join with the documents then is exact.
    """
    chosen = stored(nodes.join(names, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")))
    held = marks_of(chosen.select("doc_id"))

    def wanted(batch: pa.RecordBatch) -> dict:
        batch = batch.filter(pa.array(marked(held.value, batch.column("doc_id").to_numpy())))
        return {"doc_id": batch.column("doc_id"), "shingles": [s.view(np.int64) for s in _sets(batch)]}

    return map_texts(texts, wanted, "doc_id long, shingles array<long>").join(chosen, "doc_id").select("set_id", "shingles")
