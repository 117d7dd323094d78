"""A hash tree over all documents, and the root that each altered document would give it.

Documents are the leaves of a tree for each source; the sources' roots are the leaves of one
more tree. Every three neighbours become one node. A tree is never changed: an altered leaf
makes a new version, which copies only the leaf's ancestors and shares every other node.

Aligned blocks of leaves are built and versioned together, each in memory of its own. Their
top nodes are the leaves of further blocks above, so very large trees take a few rounds of
blocks. Going down again, each block learns the path from its top to the root, along which
its versions continue.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.llm.components import stored

FAN = 3
BLOCK_LEVELS = 6  # a block holds 3 ** 6 leaves
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# From a node up to the root: at each level, the siblings' digests before and after it.
PATH = "array<struct<before: string, after: string>>"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")).cast("binary") for t in texts]), 256)


class Tree:
    """The levels of a block of neighbouring leaves, from the leaves to the block's top."""

    def __init__(self, leaves: list[str], height: int):
        self.levels = [leaves]
        for _ in range(height):
            below = self.levels[-1]
            self.levels.append([digest(*below[i : i + FAN]) for i in range(0, len(below), FAN)])

    def siblings(self, at: int) -> list[tuple[str, str]]:
        """The path from leaf ``at`` to the top: what precedes and what follows it in each run."""
        path = []
        for level in self.levels[:-1]:
            first = at - at % FAN
            path.append(("".join(level[first:at]), "".join(level[at + 1 : first + FAN])))
            at //= FAN
        return path


def version(leaf: str, path: list[tuple[str, str]]) -> list[str]:
    """The nodes that a new leaf copies, from the leaf to the root; all others are shared."""
    copied = [leaf]
    for before, after in path:
        copied.append(digest(before, copied[-1], after))
    return copied


def ranked(rows: DataFrame, tree: str | None, order: list[str]) -> DataFrame:
    """The rows with ``at``, their place from 0 within each value of ``tree``, and ``size``, its rows.

    Rows are dealt out by ranges and stored in order; only counts for each range and tree are
    then summed up, so a tree of any size is numbered by many tasks.
    """
    keys = [tree] if tree else []
    placed = stored(rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order).withColumn("at", F.monotonically_increasing_id()))
    placed = placed.withColumn("range", F.shiftright("at", 33))
    runs = placed.groupBy("range", *keys).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    own = Window.partitionBy(*keys)
    before = F.coalesce(F.sum("n").over(own.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("range", *[F.col(k).alias("of") for k in keys], (before - F.col("first")).alias("shift"), F.sum("n").over(own).alias("size"))
    same = placed["range"] == runs["range"]
    if tree:
        same &= placed[tree].eqNullSafe(runs["of"])
    return placed.join(runs, same).select(*rows.columns, (F.col("at") + F.col("shift")).alias("at"), "size")


def _block_tops(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("at")
    first = group.iloc[0]
    top = Tree(group["digest"].tolist(), first["height"]).levels[-1][0]
    return pd.DataFrame({"tree": [first["tree"]], "at": [first["block"]], "size": [first["blocks"]], "digest": [top]})


def _paths(group: pd.DataFrame, above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    tree = Tree(group["digest"].tolist(), group["height"].iloc[0])
    return [tree.siblings(i) + above for i in range(len(group))]


def _above(tops: pd.DataFrame) -> list[tuple[str, str]]:
    return [(p["before"], p["after"]) for p in tops["path"].iloc[0]]


def _block_paths(group: pd.DataFrame, tops: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("at")
    paths = [[{"before": b, "after": a} for b, a in path] for path in _paths(group, _above(tops))]
    return pd.DataFrame({"tree": group["tree"], "at": group["at"], "root": tops["root"].iloc[0], "path": paths})


def _block_versions(group: pd.DataFrame, tops: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("at")
    paths = _paths(group, _above(tops))
    roots = [version(new if isinstance(new, str) else old, path)[-1] for old, new, path in zip(group["digest"], group["altered"], paths, strict=True)]
    siblings = [digest(*[part for level in path for part in level]) for path in paths]
    return pd.DataFrame({"doc_id": group["doc_id"], "leaf": group["digest"], "subroot": tops["subroot"].iloc[0], "root": tops["root"].iloc[0], "siblings": siblings, "new_root": roots})


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """The nodes with their block, its levels above them, and how many blocks their tree has."""
    height = sum(((F.col("size") > FAN**k).cast("int") for k in range(levels)), F.lit(0))  # until one node is left
    return nodes.withColumns({"block": F.floor(F.col("at") / FAN**levels), "height": height, "blocks": F.ceil(F.col("size") / FAN**levels)})


def rounds_of(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Nodes tree, at, size, digest and those above them, round by round, up to one top a tree.

    A finished tree's top stays in later rounds, where it has no levels left.
    """
    rounds = [nodes]
    while (rounds[-1].agg(F.max("size")).first()[0] or 0) > 1:
        rounds.append(stored(_blocks(rounds[-1], levels).groupBy("tree", "block").applyInPandas(_block_tops, "tree long, at long, size long, digest string")))
    return rounds


def paths_to(rounds: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """For each node of the first round its path, given tree, root and path of every tree's top."""
    found = tops.select("tree", F.lit(0).cast("long").alias("at"), "root", "path")
    for nodes in rounds[-2::-1]:
        below = _blocks(nodes, levels).groupBy("tree", "block")
        found = below.cogroup(found.withColumnRenamed("at", "block").groupBy("tree", "block")).applyInPandas(_block_paths, f"tree long, at long, root string, path {PATH}")
        found = stored(found)
    return found


def build_manifest(documents: DataFrame, altered: Column, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Each document's place in the hash tree: doc_id, leaf, subroot, root, siblings, new_root.

    ``documents`` needs the columns of ``FIELDS``; others are ignored. ``altered`` is the text
    that a document has now, or null where it is the same or null itself. Leaf is the digest of
    the row as it was, subroot its source's and root the whole tree's; siblings is the digest of
    all siblings on the leaf's path, from the leaf up. New_root is the root of the version in
    which the document alone has its text of now: it equals root only if nothing was altered.

    Null fields differ from empty ones, and a null source is a source. Leaves are in order of
    doc_id, repeated ids in order of their digests. A single leaf is its source's root, and a
    single source's root the whole root. An empty table gives an empty result. Texts are hashed
    where they are read and never moved. A block has ``levels`` levels above its leaves.
    """
    fields = [F.col(f) for f in FIELDS]
    changed = F.when(F.col("text").isNotNull() & altered.isNotNull(), row_digest([*fields[:-1], altered]))
    leaves = ranked(documents.select("doc_id", F.col("source").cast("string").alias("source"), row_digest(fields).alias("digest"), changed.alias("altered")), "source", ["doc_id", "digest"])
    # The sources' own places, by bytes and null first, number their trees.
    sources = stored(ranked(leaves.where("at = 0").select("source"), None, ["source"]))
    numbered = sources.select(F.col("source").alias("of"), F.col("at").alias("tree"))
    leaves = stored(leaves.join(numbered, leaves["source"].eqNullSafe(numbered["of"])).select("tree", "at", "size", "doc_id", "digest", "altered"))

    rounds = rounds_of(leaves.select("tree", "at", "size", "digest"), levels)
    subroots = rounds[-1].select("tree", F.col("digest").alias("subroot"))
    upper = subroots.join(sources.withColumnRenamed("at", "tree"), "tree").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), "size", F.col("subroot").alias("digest"))
    upper = rounds_of(stored(upper), levels)
    top = upper[-1].select("tree", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    tops = paths_to(upper, top, levels).select(F.col("at").alias("tree"), "root", "path")

    blocks = paths_to(rounds[1:], tops, levels) if len(rounds) > 1 else tops.withColumn("at", F.lit(0).cast("long"))
    blocks = blocks.join(subroots, "tree").withColumnRenamed("at", "block")
    schema = "doc_id long, leaf string, subroot string, root string, siblings string, new_root string"
    return _blocks(leaves, levels).groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInPandas(_block_versions, schema)
