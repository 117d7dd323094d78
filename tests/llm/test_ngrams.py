"""The n-gram model against one of plain dictionaries, on made-up texts."""

import math
import random
from collections import Counter, defaultdict

import pytest

from jobmart.llm import ngrams


def split(text):
    return [*(text or "").lower().split(), None]  # None ends a text, and stands before its first word


class PlainModel:
    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for text in texts:
            words = split(text)
            for before, word in zip([None, *words], words):
                self.after[before][word] += 1
        self.counts = {w: sum(c.values()) for w, c in self.after.items()}
        self.tokens = sum(self.counts.values())
        known, total = Counter(), Counter()
        for word, count in self.counts.items():
            if count > 1:
                size = int(math.log2(count - 1))
                known[size] += sum(n for n in self.after[word].values() if n > 1)
                total[size] += count
        self.seen = {size: min(known[size] / n, 0.99) for size, n in total.items()}

    def score(self, text):
        words, alone, paired = split(text), 0.0, 0.0
        for before, word in zip([None, *words], words):
            p = (self.counts.get(word, 0) + 0.1) / (self.tokens + 0.1 * (len(self.counts) + 1))
            share = weight = 0.0
            if before in self.counts:
                weight = self.seen.get(int(math.log2(self.counts[before])), 0.0)
                if n := self.after[before][word]:
                    steps = math.ceil(math.log2(self.counts[before] / n) * ngrams.STEPS)
                    share = 2 ** (-steps / ngrams.STEPS)
            alone += math.log10(p)
            paired += math.log10(weight * share + (1 - weight) * p)
        return math.log10((10**alone + 10**paired) / 2)


def test_scores_equal_those_of_plain_dictionaries(spark):
    draw = random.Random(5)
    texts = [None, "", "one"] + [" ".join(draw.choices(["the", "The", *(f"w{i}" for i in range(30))], k=draw.randrange(1, 25))) for _ in range(300)]
    new = [*texts, "the unseen word", "w1 w2 the the"]
    frame = lambda rows: spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    plain = PlainModel(texts)
    # Many partitions, so that pairs are summed in several steps.
    model = ngrams.learn(frame(texts).repartition(ngrams.MERGED**2 + 3))
    assert (model.tokens, model.distinct) == (plain.tokens, len(plain.counts))
    for row in ngrams.score(frame(new), model).collect():
        assert row.score == pytest.approx(plain.score(new[row.doc_id]), abs=1e-6), new[row.doc_id]


def test_counts_pass_32_bits():
    import numpy as np

    data, total, _ = ngrams.Trie.build(np.array([7], np.uint64), np.array([1], np.uint32), np.array([1 << 40]))
    trie = ngrams.Trie(np.frombuffer(data, np.uint8))
    assert total.tolist() == [1 << 40] and trie.find(np.array([7], np.uint64))[0].tolist() == [1 << 40]


def test_only_what_follows_common_words_is_summed_in_steps():
    """Made-up words: one stands before every other word, each of which occurs once."""
    import numpy as np

    from jobmart.llm.texts import mix

    tokens = np.full(20_000, 5, np.uint64)
    tokens[1::2] = mix(np.arange(10_000, dtype=np.uint64))
    rows = ngrams._by_file(tokens, 4)
    assert rows["shard"][rows["crowded"]].tolist() == [0] and len(rows["shard"]) == 16


def test_many_files_give_the_same_scores(spark, monkeypatch):
    draw = random.Random(6)
    texts = [" ".join(w for i in range(30) for w in ("the", f"w{draw.randrange(900)}")) for _ in range(200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(ngrams.MERGED + 3)
    monkeypatch.setattr(ngrams, "FILE_BYTES", 3000)
    model, plain = ngrams.learn(rows), PlainModel(texts)
    assert len(model.files) == 32 and model.tokens == plain.tokens
    for row in ngrams.score(rows.limit(20), model).collect():
        assert row.score == pytest.approx(plain.score(texts[row.doc_id]), abs=1e-6)
