"""The hash tree over documents against a plain one, built level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from jobmart.llm import manifest


def h(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def climb(nodes, at):
    """The root, and the siblings of node ``at`` from below with its place among them."""
    path = []
    while len(nodes) > 1:
        run = nodes[at // 3 * 3 : at // 3 * 3 + 3]
        path.append((run[: at % 3], run[at % 3 + 1 :]))
        nodes, at = [h(nodes[i : i + 3]) for i in range(0, len(nodes), 3)], at // 3
    return nodes[0], path


def expected(rows):
    """doc_id -> leaf, subroot, root, digest of siblings, root with the text's line breaks gone."""
    trees = {}
    for r in sorted(rows):
        trees.setdefault(r[1], []).append(r)
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    subroots = [climb([leaf(r) for r in trees[s]], 0)[0] for s in order]
    out = {}
    for s, subroot in zip(order, subroots, strict=True):
        leaves = [leaf(r) for r in trees[s]]
        root, upper = climb(subroots, order.index(s))
        for i, r in enumerate(trees[s]):
            path = climb(leaves, i)[1] + upper
            node = leaf((*r[:4], r[4] and r[4].replace("\n", "")))
            for before, after in path:
                node = h([*before, node, *after])
            out[r[0]] = leaves[i], subroot, root, h(x for before, after in path for x in before + after), node
    return out


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 30, "": 10, "é": 1, "z": 2, "b": 4}, {"only": 28}])
def test_tree_equals_a_plain_one(spark, sizes):
    texts = [None, "", "\n", "one\ntwo", "no break", "ü\n\n😀", "x" * 10_000 + "\n"]
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            i += 7
            rows.append((i * 31 % 1009, source, None if i % 5 else "en", None if i % 3 else i, texts[i % len(texts) if n > 2 else 3]))
    data = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, root string, at string").repartition(4)
    found = manifest.build_manifest(data, F.replace("text", F.lit("\n"), F.lit("")), levels=2)  # several rounds of blocks
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == expected(rows)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert manifest.build_manifest(none, F.col("text")).count() == 0
