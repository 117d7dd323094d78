"""Operators without an exact counterpart in SQL, on small tables with odd rows."""

import math
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobmart.llm import language, licences, neighbours, ngrams, passages, quality
from jobmart.llm.texts import mix

ODD = [None, "", " \n\t ", "12 !! --", "x" * 50_000, "😀 \x00 \x1f", "one", "one"]


def table(spark, texts, **more):
    """Documents with a column whose name clashes with an output."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string").repartition(3)


def test_nearest_neighbours_against_all_distances(spark):
    draw = np.random.default_rng(4)
    points = [[float(x) for x in draw.normal(size=16)] for _ in range(300)] + [[1.0, *[0.0] * 15]] * 200
    odd = [None, [], [0.0] * 16, [math.nan, *[1.0] * 15], [math.inf, *[1.0] * 15], [None, *[1.0] * 15], [1.0, 2.0]]
    rows = [(i, v, i) for i, v in enumerate([*points, *odd])]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    found = {}
    for r in neighbours.nearest(data, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(found) == list(range(0, 500, 20))
    values, hits = np.array(points), 0
    for q, near in found.items():
        away = np.sqrt(np.square(values - values[q]).sum(axis=1))
        away[q] = np.inf
        assert [n for n, _, _ in sorted(near)] == list(range(1, 11))
        assert [(v, s) for _, v, s in sorted(near)] == sorted(((v, s) for _, v, s in near), key=lambda x: (x[1], x[0]))
        assert all(s == pytest.approx(away[v], abs=1e-12) for _, v, s in near)
        hits += len({v for _, v, _ in near} & set(np.lexsort((np.arange(500), away))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)


def test_neighbours_in_small_tables_and_of_rare_sizes(spark):
    draw = np.random.default_rng(5)
    sizes = [64] * 12 + [32] * 11 + [8] * 4 + [16] * 200
    rows = [(i, [float(x) for x in draw.normal(size=n)]) for i, n in enumerate(sizes)]
    found = {}
    for r in neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") < 40).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    assert [len(found[i]) for i in range(40)] == [10] * 23 + [3] * 4 + [10] * 13
    for i in range(27):
        others = {k for k, n in enumerate(sizes) if k != i and n == sizes[i]}
        assert {v for _, v in found[i]} <= others and [n for n, _ in sorted(found[i])] == list(range(1, len(found[i]) + 1))


def test_languages_of_held_out_and_odd_texts(spark):
    known = [("the cat sat on the mat with the other cats", "en"), ("le chat est sur la table avec les autres", "fr"), (None, "en"), ("x", None)]
    profiles = language.learn_profiles(spark.createDataFrame(known * 3, "text string, lang string"))
    assert sorted(profiles) == ["en", "fr"]
    texts = ["that is the mat", "la table est avec", *ODD]
    found = {r.doc_id: r for r in language.identify(table(spark, texts), profiles).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 3, 4, 5)] == ["en", "fr", "und", "und", "und", "und"]
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in language.identify(table(spark, texts), {}).collect()} == {"und"}


def ranked_ngrams(texts):
    """The most frequent n-grams of all texts, counted one by one; ties in the order of their hashes."""
    counts = Counter()
    for text in texts:
        codes = []
        for c in text or "":
            code = ord(c.lower()[0]) if c.isalpha() else 1
            if code != 1 or codes[-1:] != [1]:
                codes.append(code)
        counts.update(tuple(codes[i : i + n]) for n in (1, 2, 3) for i in range(len(codes) - n + 1) if codes[i : i + n] != [1])
    packed = {g: sum(c << 21 * k for k, c in enumerate(reversed(g))) for g in counts}
    hashed = {g: int(mix(np.array([p], np.uint64))[0]) >> 16 for g, p in packed.items()}
    return sorted(counts, key=lambda g: (-counts[g], hashed[g]))[: language.PROFILE]


def test_out_of_place_distances_equal_plain_ones(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(language, "BLOCK", 50)  # most texts span several blocks
    draw = np.random.default_rng(2)
    word = lambda letters: "".join(draw.choice(list(letters), draw.integers(1, 7)))
    known = {"en": ["the cat sat on the mat", "cats, mats"], "ja": ["猫はマットの上に座った"], "zh": ["𠀀𠀁𠀂 𠀃𠀄"]}
    profiles = {lang: np.array([int(mix(np.array([sum(c << 21 * k for k, c in enumerate(reversed(g)))], np.uint64))[0]) >> 16 for g in ranked_ngrams(t)], np.uint64) for lang, t in known.items()}
    texts = [None, "", "🤣 🤣!", "12", "𠀀", "𠀃𠀄𠀁", "é", "The CAT", "猫"] + [" ".join(word("abcthe猫 -𠀀") for _ in range(draw.integers(1, 60))) for _ in range(60)]
    found, scores = language.nearest_profile(pa.array(texts), profiles)
    for text, lang, score in zip(texts, found, scores, strict=True):
        own = ranked_ngrams([text])
        if not own:
            assert (lang, score) == ("und", 0)
            continue
        away = {name: sum(min(abs(p.index(g) - i), language.PROFILE) if g in p else language.PROFILE for i, g in enumerate(own)) for name, p in ((n, ranked_ngrams(t)) for n, t in known.items())}
        assert lang == min(away, key=away.get) and score == pytest.approx(1 - away[lang] / len(own) / language.PROFILE)
    assert found[4] == "zh"


def test_quality_of_unseen_documents(spark):
    draw = np.random.default_rng(0)
    word = lambda: "".join(draw.choice(list("abcdefgh"), draw.integers(2, 9)))
    good = [" ".join(word() for _ in range(draw.integers(5, 80))) + "." for _ in range(300)]
    texts = [t if i % 2 else t.upper().replace(" ", "!! ") for i, t in enumerate(good)] + ODD
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(200, None), (9999, 1)], "doc_id long, quality int")
    data = quality.document_statistics(table(spark, texts))
    found = {r.doc_id: r.score for r in quality.score_quality(data, quality.learn_quality(data, labels)).collect()}
    assert len(found) == len(texts) and all(0 <= s <= 1 for s in found.values())
    assert np.mean([(found[i] > 0.5) == i % 2 for i in range(200, 300)]) > 0.95
    assert quality.learn_quality(data, labels.limit(0)).score(np.zeros((2, 17), np.float32)).tolist() == [0.5, 0.5]


def test_licences(spark):
    mit = dict(licences.KNOWN)["MIT"]
    texts = [
        "Copyright (c) 2020 Some One\n\n" + mit.upper().replace(",", " ;"), "All words\nReleased  under the MIT Licence!\nmore", mit + " And more.",
        "released under the mit license", *ODD,
    ]
    found = {r.doc_id: (r.licence, r.notices) for r in licences.find_licences(table(spark, texts), licences.known_licences(spark)).collect()}
    assert [found[i] for i in range(4)] == [("MIT", []), (None, ["MIT-notice"]), (None, []), ("MIT-notice", ["MIT-notice"])]
    assert len(found) == len(texts) and all(found[i] == (None, []) for i in range(4, len(texts)))


def test_notices_of_any_wording(spark):
    known = spark.createDataFrame([("CC0", "Dedicated to the public domain."), ("house", "Per cent licence"), ("none", " -- "), ("short", "As is")], "licence string, text string")
    texts = ["text\n# DEDICATED, to the public  domain\nmore", "a\nPercent license!\nb", "x\n(as is)\r\n", "public domain", *ODD]
    found = {r.doc_id: r.notices for r in licences.find_licences(table(spark, texts), known).collect()}
    assert [found[i] for i in range(4)] == [["CC0"], ["house"], ["short"], []] and len(found) == len(texts)


def test_full_licence_texts_in_usual_forms(spark):
    known = [(r.licence, r.text) for r in licences.known_licences(spark).collect()]
    whole = dict(reversed(known))  # the first text of each licence
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= set(whole)
    # Made-up owners, in the forms that copyright lines take.
    owners = ["Copyright Jane Doe 2020", "Copyright (c) 2020 Jane Doe", "© Jane Doe", "(c) Jane Doe, 2020", "Copyright: 2019-2020, Jane Doe", "Copyright Jane Doe"]
    cases = [(name, f"{title}\n\n{owner}\n\n{whole[name]}") for name, title in (("MIT", "MIT License"), ("MIT", "The MIT License (MIT)"), ("ISC", "ISC License")) for owner in owners]
    cases += [("BSD-3-Clause", "BSD 3-Clause License\n\n" + re.sub(r"(?m)^\d\. ", "* ", whole["BSD-3-Clause"]))]
    wrap = lambda text, width: "\n\n".join(textwrap.fill(" ".join(p.split()), width, break_long_words=False, break_on_hyphens=False) for p in re.split(r"\n\s*\n", text))
    # Where lines break must not matter, save in the header and the advice after the terms.
    cases += [(name, text) for name, text in whole.items()]
    cases += [(name, wrap(whole[name], width)) for name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "MPL-2.0") for width in range(50, 110, 7)]
    found = {r.doc_id: r.licence for r in licences.find_licences(table(spark, [text for _, text in cases]), licences.known_licences(spark)).collect()}
    assert [(name, i, text[:60]) for i, (name, text) in enumerate(cases) if found[i] != name] == []


def test_language_model_counts_and_probabilities(spark):
    texts = [*ODD, "the cat sat", "The cat ran", "the dog sat on the cat"] * 3
    data = table(spark, texts)
    model = ngrams.learn(data)
    split = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(w for t in texts for w in split(t))
    assert (model.tokens, model.distinct) == (sum(counts.values()), len(counts))
    new = [*texts, "unseen words", "cat the"]
    for r in ngrams.score(table(spark, new), model).collect():
        words = split(new[r.doc_id])
        base = sum(math.log10((counts[w] + 0.1) / (model.tokens + 0.1 * (model.distinct + 1))) for w in words)
        assert (r.n_tokens, r.n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert r.base_score == pytest.approx(base) and base - 0.302 <= r.score <= 0
    # All texts of one word, and the empty one, have less than the whole probability.
    words = [w.decode() for w in counts if w and b"\x00" not in w]
    alone = [r.score for r in ngrams.score(table(spark, ["", *words]), model).collect()]
    assert 0 < sum(10**s for s in alone) <= 1


def test_windows_without_a_partner_are_left_out(spark):
    """Made-up keys: of many windows, three share theirs with another document."""
    windows = spark.range(50_000).selectExpr("id * 7919 - 90000000 AS key", "id AS doc_id", "0 AS at")
    leads = windows.where("doc_id IN (5, 70, 40000)").select("key")
    assert sorted(r.doc_id for r in passages._sharing(windows, leads).collect()) == [5, 70, 40000]


def test_repeated_passages(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    shared = words("s", 80)
    changed = shared.replace("s40 ", "other ")
    texts = [words("a", 70) + " " + shared, "Été " + shared.upper() + "\n" + words("b", 60), words("c", 200), changed + " end", words("s", 48), *ODD]
    texts += [shared + f" tail{i}" for i in range(200)]
    data = table(spark, texts)
    found = passages.repeated_passages(data)
    rows = {}
    for r in found.collect():
        rows.setdefault(r.doc_id, []).append(r)
    assert sorted(rows) == [1, 3, *range(5 + len(ODD), len(texts))]
    assert {r.source_id for r in rows[1]} == {0} and texts[1][rows[1][0].start : rows[1][0].end] == shared.upper()
    left = {r.doc_id: r.text for r in passages.without_passages(data, found).collect()}
    assert left[1] == "Été \n" + words("b", 60) and left[0] == texts[0] and left[2] == texts[2] and left[5] is None


def test_empty_tables(spark):
    empty = table(spark, ["x"]).limit(0)
    assert passages.repeated_passages(empty).count() == 0
    assert ngrams.score(empty, ngrams.learn(empty)).count() == 0
    assert language.identify(empty, language.learn_profiles(empty.withColumn("lang", F.lit("en")))).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(vectors, F.lit(True)).count() == 0
    assert licences.find_licences(empty, licences.known_licences(spark)).count() == 0


def test_unchanged_part_of_an_altered_copy(spark):
    # Made-up texts: a copy with so many changed words that only its middle counts as repeated.
    first = [f"w{i}" for i in range(200)]
    copy = [w if 60 <= i < 130 or i % 7 else "new" for i, w in enumerate(first)]
    data = table(spark, [" ".join(first), " ".join(copy), " ".join(f"z{i}" for i in range(200))])
    (found,) = passages.repeated_passages(data).collect()
    assert (found.doc_id, found.source_id) == (1, 0)
    held = " ".join(copy)[found.start : found.end].split()
    assert set(first[60:130]) <= set(held) and "new" not in held


def test_nearly_unchanged_part_of_an_altered_copy(spark):
    # Made-up texts: between stretches with many changed words, 70 words with a single one.
    first = [f"w{i}" for i in range(200)]
    copy = [w if 60 <= i < 130 and i != 95 or i % 7 and i != 95 else "new" for i, w in enumerate(first)]
    (found,) = passages.repeated_passages(table(spark, [" ".join(first), " ".join(copy)])).collect()
    held = " ".join(copy)[found.start : found.end].split()
    assert (found.doc_id, found.source_id) == (1, 0) and found.similarity >= 0.8
    assert set(copy[60:130]) <= set(held) and held.count("new") == 1


def test_repeats_behind_earlier_versions(spark):
    # Made-up texts: fifty altered versions of each passage, then two documents that share it word for word.
    draw, texts = np.random.default_rng(9), []
    for p in range(10):
        passage = [f"p{p}_{i}" for i in range(60 + 10 * p)]
        for v in range(50):
            shift = int(draw.integers(0, 20))
            texts.append(" ".join(f"new{p}_{v}_{i}" if i % 20 == shift else w for i, w in enumerate(passage)))
        texts += [" ".join([f"{name}{p}_{i}" for i in range(30)] + passage) for name in "ab"]
    found = {}
    for r in passages.repeated_passages(table(spark, texts)).collect():
        found.setdefault(r.doc_id, []).append((r.source_id, texts[r.doc_id][r.start : r.end]))
    for p in range(10):
        later = 52 * p + 51
        assert (later - 1, texts[later].split(" ", 30)[30]) in found.get(later, [])


def test_every_short_near_repeat_shares_a_key():
    import pyarrow as pa

    from jobmart.llm.texts import shingles_of, words_of

    # Made-up texts: passages of 50 to 60 words, and each again with one word changed, added or left out.
    draw, missed = np.random.default_rng(8), 0
    for i in range(1500):
        size = int(draw.integers(50, 61))
        words = [f"p{i}_{k}" for k in range(size)]
        at = int(draw.integers(0, size))
        other = [*words[:at], *([], ["new"], ["new", words[at]])[0 if size > 50 and i % 3 == 0 else 1 + i % 2], *words[at + 1 :]]
        around = lambda part, name: " ".join([f"{name}{i}_{k}" for k in range(60)] + part + [f"{name}{i}_{k}" for k in range(60, 120)])
        one, two = (shingles_of(words_of(pa.array([around(part, name)]))) for part, name in ((words, "a"), (other, "b")))
        keys = [[set(key.tolist()) for _, key in passages.window_keys(*text)] for text in (one, two)]
        missed += not any(a & b for a, b in zip(*keys, strict=True))
    assert missed == 0


def test_compact_windows_are_the_minima_of_all_windows():
    draw = np.random.default_rng(6)
    sizes = [0, 10, 46, 47, 300, 0, 120]
    one, two = (draw.permutation(np.arange(1, sum(sizes) + 1)).astype(np.uint64) for _ in "ab")
    first = np.append(0, np.cumsum(sizes))
    windows = [slice(a + i, a + i + 46) for a, n in zip(first, sizes) for i in range(n - 45)]
    wanted = {(w.start + int(np.argmin(one[w])), int(two[w].min())) for w in windows}
    at, key = passages.compact_windows(one, two, first)
    assert sorted(at.tolist()) == sorted(place for place, _ in wanted) and len(set(key.tolist())) == len(wanted)
