"""Scoring texts with an n-gram language model kept as a compact, memory-mapped trie.

The trie's first level holds the words, its second the words seen after each. It is cut by
word hash into files of like size, which Spark tasks write to the shared folder and scoring
tasks map into memory, reading only the pages that their words touch.
"""

from __future__ import annotations

import io
import math
import uuid
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.texts import map_texts, words_of
from jobmart.session import checkpoint_root

END = np.uint64(0x7C15F39CC0605CED)  # ends a text, and stands before its first word
FILE_BYTES = 16 << 20  # text that one file of the trie is learnt from, about
STEPS = 8  # quantised probabilities an octave
MERGED = 8  # partitions whose pairs one task sums up at a time
CROWDED = 4  # times its even share of a slice's pairs that a file may get without such sums
PAIRS = "shard long, part int, words binary, sizes binary, after binary, counts binary"


class Model(NamedTuple):
    """What the driver knows of a trie: its files and a few sums."""

    files: list[str]  # by the leading bits of the word's hash; "" where there is no word
    tokens: int
    distinct: int
    seen: np.ndarray  # by the logarithm of a word's count: how often its next word was known


class Rising:
    """A rising sequence after Elias and Fano: low bytes, and how many values each high part has before it."""

    def __init__(self, low: np.ndarray, before: np.ndarray):
        self.low, self.before = low, before

    @staticmethod
    def parts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        high = values >> 8
        return (values & 255).astype(np.uint8), np.searchsorted(high, np.arange(high[-1] + 1)).astype(np.uint32)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (np.searchsorted(self.before, at, side="right") - 1 << 8) | self.low[at]


def _summed(words: np.ndarray, after: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each different pair of words in rising order, with its counts added up."""
    order = np.lexsort((after, words))
    words, after, counts = words[order], after[order], counts[order]
    new = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (after[1:] != after[:-1])))
    return words[new], after[new], np.add.reduceat(counts, new)


def _packed(words: np.ndarray, after: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    """Pairs in rising order as few bytes: a word stands once for all words after it."""
    heads = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
    sizes = np.diff(np.append(heads, len(words))).astype(np.uint32)
    return {"words": words[heads].tobytes(), "sizes": sizes.tobytes(), "after": after.tobytes(), "counts": counts.tobytes()}


def _by_file(tokens: np.ndarray, bits: int) -> dict[str, list]:
    """The pairs of a slice of text, one row for each file of the trie.

    A row is crowded when a common word gives it far more than an even share of the pairs. The
    others of a file are no more than CROWDED even shares in all, however long the text.
    """
    before = np.append(END, tokens[:-1])[: len(tokens)]
    after = (tokens >> np.uint64(32)).astype(np.uint32)
    before, after, count = _summed(before, after, np.ones(len(before), np.int64))
    shard = (before >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(before), np.int64)
    cuts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
    ends = np.append(cuts[1:], len(before))
    rows = [_packed(before[a:b], after[a:b], count[a:b]) for a, b in zip(cuts, ends, strict=True)]
    crowded = (ends - cuts) << bits > CROWDED * len(before)
    return {"shard": shard[cuts], "crowded": crowded} | {name: [row[name] for row in rows] for name in ("words", "sizes", "after", "counts")}


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of all rows, each different one once."""
    words, sizes, after, counts = (
        np.frombuffer(b"".join(table[name].to_pylist()), kind)
        for name, kind in (("words", np.uint64), ("sizes", np.uint32), ("after", np.uint32), ("counts", np.int64)))
    return _summed(np.repeat(words, sizes), after, counts)


class Trie:
    """One file of the trie: words, their counts, and the words seen after each."""

    def __init__(self, data: np.ndarray):
        arrays, at = [], 0
        sizes = data[:48].view(np.int64)
        for size, kind in zip(sizes, (np.uint64, np.int64, np.uint8, np.uint32, np.uint32, np.uint8), strict=True):
            begin = 48 + at
            at += (int(size) * np.dtype(kind).itemsize + 7) // 8 * 8
            arrays.append(data[begin : begin + int(size) * np.dtype(kind).itemsize].view(kind))
        self.words, self.counts, low, before, self.after, self.share = arrays
        self.first = Rising(low, before)

    @staticmethod
    def build(words: np.ndarray, after: np.ndarray, counts: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The file for different pairs in rising order, the words' counts, and those of pairs seen twice."""
        first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
        total = np.add.reduceat(counts, first)
        share = np.log2(np.repeat(total, np.diff(np.append(first, len(words)))) / counts)
        low, before = Rising.parts(np.append(first, len(words)))
        levels = [words[first], total, low, before, after, np.minimum(np.ceil(share * STEPS), 255).astype(np.uint8)]
        out = io.BytesIO()
        out.write(np.array([len(x) for x in levels], np.int64).tobytes())
        for x in levels:
            out.write(x.tobytes() + bytes(-x.nbytes % 8))
        return out.getvalue(), total, np.add.reduceat(np.where(counts > 1, counts, 0), first)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word its count (0 if unknown) and where the words after it begin and end."""
        at = np.searchsorted(self.words, words).clip(max=len(self.words) - 1)
        known = self.words[at] == words
        return np.where(known, self.counts[at], 0), np.where(known, self.first[at], 0), np.where(known, self.first[at + 1], 0)

    def shares(self, low: np.ndarray, high: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The share of each word among those after another one, searching its range for the successor."""
        end = high
        while (open_ := low < high).any():
            middle = (low + high) // 2
            less = open_ & (self.after[np.minimum(middle, len(self.after) - 1)] < after)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        at = np.minimum(low, len(self.after) - 1)
        return np.where((low < end) & (self.after[at] == after), np.exp2(-self.share[at].astype(float) / STEPS), 0.0)


@lru_cache(4096)
def _opened(uri: str) -> Trie:
    system, path = fs.FileSystem.from_uri(uri)
    if isinstance(system, fs.LocalFileSystem):
        return Trie(np.memmap(path, np.uint8, "r"))
    with system.open_input_file(path) as file:
        return Trie(np.frombuffer(file.read(), np.uint8))


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text with an end after them, and where each text's tokens begin."""
    words = words_of(batch.column("text"))
    first = words.first + np.arange(len(words.first))
    tokens = np.full(first[-1], END, np.uint64)
    is_word = np.ones(first[-1], bool)
    is_word[first[1:] - 1] = False
    tokens[is_word] = words.hashes
    return tokens, first


def _shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder as an address, on the file system where Spark itself looks for it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_root(spark))
    address = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return address if "://" in address else address.replace("file:/", "file:///", 1)


def learn(documents: DataFrame) -> Model:
    """Count all words, and all pairs of neighbours, of the texts, and store them as a trie.

    Pairs are summed before they are shuffled, so a pair that fills the corpus is one row a
    slice of text. Those of common words are then summed a few partitions at a time, in as many
    steps as it takes, so that no task holds what follows such a word in all slices; the others
    go to their file at once. The driver gets one row for each file.
    """
    measured = documents.select(F.octet_length("text").alias("size"), F.spark_partition_id().alias("part"))
    size, last = measured.agg(F.sum("size"), F.max("part")).first()
    bits = max(0, math.ceil(math.log2(max(1, (size or 0) / FILE_BYTES))))
    folder = f"{_shared_folder(documents.sparkSession)}/ngrams-{uuid.uuid4().hex}"

    def pairs(batch: pa.RecordBatch) -> dict:
        return _by_file(_tokens(batch)[0], bits)

    def merge(table: pa.Table) -> pa.Table:
        row = {"shard": table["shard"][0].as_py(), "part": table["part"][0].as_py() // MERGED, **_packed(*_unpacked(table))}
        return pa.Table.from_pylist([row], table.schema)

    def store(table: pa.Table) -> pa.Table:
        data, total, twice = Trie.build(*_unpacked(table))
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path)
        name = f"{uuid.uuid4().hex}.trie"  # a repeated task writes another file
        with system.open_output_stream(f"{path}/{name}") as file:
            file.write(data)
        size = np.log2(np.maximum(total - 1, 1)).astype(int)
        several = total > 1
        sums = [np.bincount(size[several], x[several], 64).tolist() for x in (twice, total)]
        return pa.table({"shard": pa.array([table["shard"][0].as_py()]), "file": [f"{folder}/{name}"], "tokens": [int(total.sum())], "distinct": [len(total)], "twice": [sums[0]], "total": [sums[1]]})

    packed = map_texts(documents.select("text"), pairs, "shard long, crowded boolean, words binary, sizes binary, after binary, counts binary")
    packed = packed.select("shard", "crowded", F.spark_partition_id().alias("part"), "words", "sizes", "after", "counts")
    even, packed = packed.where("not crowded").drop("crowded"), packed.where("crowded").drop("crowded")
    parts = (last or 0) + 1
    while parts > MERGED:
        packed = packed.groupBy("shard", F.floor(F.col("part") / MERGED)).applyInArrow(merge, PAIRS)
        parts = -(-parts // MERGED)
    rows = even.union(packed).groupBy("shard").applyInArrow(store, "shard long, file string, tokens long, distinct long, twice array<double>, total array<double>").collect()
    files = [""] * (1 << bits)
    for row in rows:
        files[row.shard] = row.file
    twice, total = (np.sum([r[c] for r in rows], axis=0) if rows else np.zeros(64) for c in ("twice", "total"))
    return Model(files, sum(r.tokens for r in rows), sum(r.distinct for r in rows), np.clip(twice / np.maximum(total, 1), 0, 0.99))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """The log10 probability of every whole text.

    ``documents`` needs doc_id (unique) and text; other columns are ignored. Words are split
    at ASCII white space with A-Z lower-cased, and an end follows them; null and empty texts
    are an end alone. Returns doc_id, n_tokens, n_known, base_score (words by themselves, 0.1
    added to each count) and score. An empty table gives an empty result.

    After a known word, the words seen after it have as much weight as such words had in
    learning when one occurrence was left out; the rest goes to the words by themselves. A
    text is as likely to follow these pairs as to be words by themselves, so the score is
    never much lower than the base score.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> dict:
        files, total, distinct, seen = held.value
        tokens, first = _tokens(batch)
        words, at = np.unique(np.append(tokens, END), return_inverse=True)
        count, low, high = (np.zeros(len(words), np.int64) for _ in range(3))
        before = np.append(at[-1], at[:-2])  # every text ends with END, which begins the next one
        after = (tokens >> np.uint64(32)).astype(np.uint32)
        order = np.argsort(before, kind="stable")
        sorted_before, share = before[order], np.zeros(len(tokens))
        bits = len(files).bit_length() - 1
        edges = np.searchsorted(words >> np.uint64(64 - bits), np.arange(len(files) + 1)) if bits else np.array([0, len(words)])
        for file, a, b in zip(files, edges[:-1], edges[1:], strict=True):
            if file and a < b:
                trie = _opened(file)
                count[a:b], low[a:b], high[a:b] = trie.find(words[a:b])
                x = order[slice(*np.searchsorted(sorted_before, [a, b]))]
                share[x] = trie.shares(low[before[x]], high[before[x]], after[x])
        alone = (count[at[:-1]] + 0.1) / (total + 0.1 * (distinct + 1))
        weight = np.where(count[before] > 0, seen[np.log2(np.maximum(count[before], 1)).astype(int)], 0)
        sums = lambda x: np.add.reduceat(x, first[:-1]) if len(batch) else np.zeros(0)
        base, paired = sums(np.log10(alone)), sums(np.log10(weight * share + (1 - weight) * alone))
        return {
            "doc_id": batch.column("doc_id"), "n_tokens": np.diff(first), "n_known": sums((count[at[:-1]] > 0).astype(np.int64)),
            "base_score": base, "score": np.logaddexp2(base * math.log2(10) - 1, paired * math.log2(10) - 1) / math.log2(10),
        }

    return map_texts(documents.select("doc_id", "text"), run, "doc_id long, n_tokens long, n_known long, base_score double, score double")
