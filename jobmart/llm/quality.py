"""Text quality by gradient-boosted trees over histograms of document statistics."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.texts import map_texts, raw_bytes, words_of

# The trees are fitted on at most about this many labelled documents, drawn by hash.
TRAINING_ROWS = 60_000
BINS, TREES, DEPTH, RATE, LEAST_LEAF = 64, 80, 4, 0.2, 20

STATISTICS = (
    "words", "word_length", "distinct", "repeated_next", "commonest", "upper", "digits", "marks", "unusual_marks",
    "bars", "commas_and_stops", "lines", "upper_run", "marks_run", "repeated_run", "long_words", "non_ascii",
)


def statistics_of(column: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text; shares lie between 0 and 1, empty texts give zeros."""
    data, offsets = raw_bytes(column)
    words = words_of(column)
    size, n = np.diff(offsets), np.diff(words.first)
    per_byte, per_word = np.maximum(size, 1), np.maximum(n, 1)

    def total(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[at])

    kind = np.zeros(256, np.uint8)
    for k, chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?\"'()-:;", b"#$%&*+/<=>@[\\]^_`{}~", b"|", b",.", b"\n"), 1):
        kind[list(chars)] = k
    kind[128:] = 8
    kinds = kind[data]
    upper, digits, marks, unusual, bars, stops, lines, high = (total(kinds == k, offsets) for k in range(1, 9))
    length = words.ends - words.starts
    text = np.repeat(np.arange(len(n)), n)
    inner = lambda flags: np.append(0, np.cumsum(flags, dtype=np.int64))
    shout = inner(kinds == 1)
    odd = inner((kinds == 3) | (kinds == 4) | (kinds == 5))
    loud = shout[words.ends] - shout[words.starts] >= np.maximum(length // 2, 2)
    marked = odd[words.ends] > odd[words.starts]
    same = np.zeros(len(length), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort((words.hashes, text))
    new = np.ones(len(order), bool)
    new[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    begins = np.flatnonzero(new)
    commonest = np.zeros(len(n), np.int64)
    np.maximum.at(commonest, text[order][begins], np.diff(np.append(begins, len(order))))

    def densest(flags: np.ndarray) -> np.ndarray:
        """The largest share of flagged words in any run of 16 words."""
        sums = inner(flags)
        share = np.zeros(len(n))
        at = np.arange(len(flags))
        end = np.minimum(at + 16, words.first[1:][text])
        np.maximum.at(share, text, (sums[end] - sums[at]) / 16)
        return share

    return np.column_stack([
        np.log1p(n), total(length, words.first) / per_word, total(new, words.first) / per_word, total(same, words.first) / per_word,
        commonest / per_word, upper / per_byte, digits / per_byte, marks / per_byte, unusual / per_byte, bars / per_word, stops / per_word,
        lines / per_word, densest(loud), densest(marked), densest(same), total(length > 20, words.first) / per_word, high / per_byte,
    ]).astype(np.float32)


class Trees(NamedTuple):
    """All trees end to end: nodes of complete binary trees, level by level."""

    feature: np.ndarray  # trees x inner nodes
    limit: np.ndarray
    leaf: np.ndarray  # trees x leaves, in log odds
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        total = np.full(len(rows), self.base)
        every, inner = np.arange(len(rows)), self.feature.shape[1]
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > limit[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boosted trees for 0/1 labels; each split maximises the gain over binned statistics."""
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, BINS)[1:-1])) if len(x) else np.zeros(1) for x in rows.T]
    binned = np.column_stack([np.searchsorted(e, x, side="left") for e, x in zip(edges, rows.T, strict=True)]).astype(np.int64)
    feature, limit = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf)
    leaf, total = np.zeros((TREES, leaves)), np.full(len(labels), base)
    for t in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight, node = labels - chance, chance * (1 - chance), np.zeros(len(labels), np.int64)
        for depth in range(DEPTH):
            first, width = 2**depth - 1, 2**depth
            gains = []
            for f in range(rows.shape[1]):
                cell = (node - first) * BINS + binned[:, f]
                g, w, c = (np.cumsum(np.bincount(cell, x, width * BINS).reshape(width, BINS), axis=1) for x in (gradient, weight, None))
                worth = lambda g, w: g * g / (w + 1)
                gain = worth(g, w) + worth(g[:, -1:] - g, w[:, -1:] - w) - worth(g[:, -1:], w[:, -1:])
                gains.append(np.where((c >= LEAST_LEAF) & (c[:, -1:] - c >= LEAST_LEAF), gain, 0))
            gains = np.stack(gains, axis=1).reshape(width, -1)
            best = gains.argmax(axis=1)
            for k in np.flatnonzero(gains.max(axis=1) > 1e-6):
                f, b = divmod(int(best[k]), BINS)
                feature[t, first + k], limit[t, first + k] = f, edges[f][min(b, len(edges[f]) - 1)]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[t, node]] > limit[t, node])
        at = node - inner
        leaf[t] = RATE * np.bincount(at, gradient, leaves) / (np.bincount(at, weight, leaves) + 1)
        total += leaf[t, at]
    return Trees(feature, limit, leaf, base)


def document_statistics(documents: DataFrame) -> DataFrame:
    """doc_id and its statistics, over whole texts; null counts as empty."""
    return map_texts(
        documents.select("doc_id", "text"),
        lambda batch: {"doc_id": batch.column("doc_id"), "statistics": list(statistics_of(batch.column("text")))},
        "doc_id long, statistics array<float>",
    )


def learn_quality(statistics: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Fit on the documents that ``labels`` (doc_id, quality 0/1) names, about ``rows`` at most.

    Rows with a null label are left out. If there are more, a hash of the id chooses.
    """
    labels = labels.where("quality in (0, 1)").select("doc_id", "quality")
    share = min(1.0, rows / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    found = statistics.join(drawn, "doc_id").orderBy("doc_id").select("statistics", "quality").toArrow()
    values = found["statistics"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return fit_trees(values.reshape(-1, len(STATISTICS)), found["quality"].to_numpy().astype(float))


def score_quality(statistics: DataFrame, trees: Trees) -> DataFrame:
    """doc_id and score, the probability (0 to 1) that a document is of good quality."""

    def score(batches):
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(trees.score(values))], names=["doc_id", "score"])

    return statistics.mapInArrow(score, "doc_id long, score double")
