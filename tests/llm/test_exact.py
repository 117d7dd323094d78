import hashlib
import random
import re

from jobmart.llm.exact import exact_duplicates


def by_hand(rows):
    groups = {}
    for k, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), k))
    return {k: (min(g)[1], len(g), min(g)[1] == k, hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, k in g}


def check(spark, rows, parts):
    table = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, text_sha256 string").repartition(parts)
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(table).collect()}
    assert found == by_hand(rows)


def test_groups_of_equal_texts(spark):
    draw = random.Random(5)
    texts = [None, "", "  ", " ", "a b", "ab", " a\tb ", "A b", "é\x0b😀", "é 😀", "x" * 70_000, "x" * 69_999 + " x"]
    rows = [(i, draw.choice(texts)) for i in range(300)] + [(1000 + i, f"only {i}") for i in range(50)]
    check(spark, rows, 7)


def test_group_over_many_partitions(spark):
    check(spark, [(i, "same  text" if i % 3 else f"other {i}") for i in range(2000)], 9)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
