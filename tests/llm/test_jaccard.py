import random

import numpy as np
import pyarrow as pa

from jobmart.llm.jaccard import segment_keys, similar_documents
from jobmart.llm.texts import words_of


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_all_pairs(rows):
    """Sizes and components from every pair of documents."""
    sets = {k: shingles(t) for k, t in rows}
    root = {k: k for k in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((root[a], root[b]))
                root = {k: x if r == y else r for k, r in root.items()}
    return {k: (len(sets[k]), root[k]) for k in sets}


def made_up_texts(seed, groups=25):
    """Random words, copied with a few changes, so that similarities lie around the limit."""
    draw = random.Random(seed)
    texts = [None, "", " \t\n", "one", "One ", "one two three four", "one two three four five", "été Été ÉTÉ", "a b c d e f"]
    for _ in range(groups):
        size = draw.choice([5, 6, 8, 12, 20, 40, 90, 200, 500])
        words = [f"w{draw.randrange(400)}" for _ in range(size)]
        texts.append(" ".join(words))
        for _ in range(draw.randrange(6)):
            words = list(words)
            for _ in range(draw.randrange(1 + size // 40 + 1)):
                at = draw.randrange(len(words))
                words[at : at + draw.randrange(2)] = [f"W{draw.randrange(400)}"]
            texts.append("\n".join(words))
    draw.shuffle(texts)
    return list(enumerate(texts))


def test_components_equal_those_of_all_pairs(spark):
    for seed in range(2):
        rows = made_up_texts(seed)
        # A clashing column and rows over several partitions.
        table = spark.createDataFrame([(k, t, k % 3) for k, t in rows], "doc_id long, text string, component_id int").repartition(5)
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(table).collect()}
        assert found == by_all_pairs(rows)


def test_similar_sets_share_a_key():
    draw = np.random.default_rng(3)
    for _ in range(3000):
        size = int(draw.integers(1, 1500) ** 1.0 if draw.random() < 0.5 else draw.integers(1, 60))
        a = np.unique(draw.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2))
        gone = int(draw.integers(0, len(a) // 4 + 1))
        new = int(draw.integers(0, len(a) // 4 + 1))
        b = np.unique(np.concatenate([draw.permutation(a)[gone:], draw.integers(0, 2**63, new, dtype=np.uint64)]))
        both = len(np.intersect1d(a, b))
        if 100 * both >= 80 * (len(a) + len(b) - both) and both < max(len(a), len(b)):
            assert len(np.intersect1d(segment_keys(a), segment_keys(b)))


def test_large_group_of_near_copies(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*words, f"tail{i}"])) for i in range(400)] + [(1000 + i, "the same text in many rows") for i in range(400)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).groupBy("component_id").count().collect()
    assert sorted(map(tuple, found)) == [(0, 400), (1000, 400)]


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_words_are_split_and_lower_cased_as_bytes():
    texts = ["The cat", None, "", "the\x0bCAT  ", "x" * 700_000 + " cat", "Été"]
    words = words_of(pa.array(texts))
    counts = np.diff(words.first).tolist()
    assert counts == [2, 0, 0, 2, 2, 1]
    h = words.hashes.tolist()
    assert h[0] == h[2] and h[1] == h[3] == h[5] and len(set(h)) == 4
