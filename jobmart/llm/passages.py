"""Passages that near-repeat across documents, found by compact windows of min-hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.components import stored
from jobmart.llm.marks import BITS, marked, marks_of, only_marked
from jobmart.llm.texts import map_rows, map_texts, mix, raw_bytes, shingles_of, words_of

WORDS, WIDTH, SIMILAR = 50, 5, 0.8
SHORTEST = WORDS - WIDTH + 1  # in shingles
PAIRS = 2  # of hashes; windows meet where both hashes of a pair agree
# Passages of 50 words that are 0.8 alike have 20 shingles without a change in a row, longer
# ones more, unless words moved. One run of RUN shingles is picked from each 20 in a row.
RUN, RUNS = 10, 11
GAP = 2 * WIDTH  # shingles that two changed words can break, between parts of one passage
REACH = SHORTEST + GAP  # how far a passage may go on beyond its last meeting
BLOCK = 64
HASHED = 1 << 20  # bytes of text whose windows are hashed together; their hashes take many times as much memory


def compact_windows(
    one: np.ndarray, two: np.ndarray, first: np.ndarray, size: int = SHORTEST, reach: int = SHORTEST
) -> tuple[np.ndarray, np.ndarray]:
    """Where texts end to end have new least values of two hashes, and a key for each such pair.

    Over all windows of ``size`` values, which depend on ``reach`` places of the same text, a hash's least values are the nodes of each text's
    Cartesian tree whose range is that long; a node stands for all windows in its range that
    hold it. The windows in the ranges of a node of each hash share a key. The place given is
    that of the first hash's least value.
    """
    if len(one) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least, other = _sliding(one, size), _sliding(two, size)  # of the window that begins at each place
    new = np.append(True, (least[1:] != least[:-1]) | (other[1:] != other[:-1]))
    new[first[first < len(new)]] = True
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(one))
    begin = np.flatnonzero(new & (left[: len(new)] >= reach))  # else it would go on in the next text
    at = begin + np.lib.stride_tricks.sliding_window_view(one, size)[begin].argmin(axis=1)
    return at, mix(least[begin] ^ mix(other[begin], 5))


def _sliding(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbours, from spans that double."""
    span = 1
    while 2 * span <= size:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = size - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _sums(values: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` neighbours, one for each value; the last ones lack neighbours."""
    total = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
    return mix(total[np.minimum(np.arange(len(values)) + size, len(values))] - total[:-1])


def window_keys(values: np.ndarray, first: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Places and keys under which the shingles of texts end to end meet, for each kind of key."""
    pairs = [compact_windows(mix(values, 11 + n), mix(values, 31 + n), first) for n in range(PAIRS)]
    runs = _sums(values, RUN)
    return [*pairs, compact_windows(runs, runs, first, RUNS, RUN + RUNS - 1)]


def _windows(batch: pa.RecordBatch) -> dict:
    values, first = shingles_of(words_of(batch.column("text")), WIDTH)
    docs, parts = batch.column("doc_id").to_numpy(), []
    for number, (at, key) in enumerate(window_keys(values, first)):
        text = np.searchsorted(first, at, side="right") - 1
        parts.append((mix(key, number).view(np.int64), docs[text], at - first[text]))
    return dict(zip(("key", "doc_id", "at"), map(np.concatenate, zip(*parts, strict=True)), strict=True))


def _same_windows(batch: pa.RecordBatch, bitmap: np.ndarray) -> dict:
    """A hash of all shingles of each window whose first pair of least values has a mark."""
    values, first = shingles_of(words_of(batch.column("text")), WIDTH)
    one, two = mix(values, 11), mix(values, 31)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(values))
    at = np.flatnonzero(left >= SHORTEST)
    if len(at):
        key = mix(mix(_sliding(one, SHORTEST)[at] ^ mix(_sliding(two, SHORTEST)[at], 5)), 0).view(np.int64)
        at = at[marked(bitmap, key)]
    text = np.searchsorted(first, at, side="right") - 1
    return {"key": _sums(values, SHORTEST)[at].view(np.int64), "doc_id": batch.column("doc_id").to_numpy()[text], "at": at - first[text]}


def _same_meets(texts: DataFrame, leads: DataFrame) -> DataFrame:
    """Where a window of 50 words stands that an earlier document holds word for word.

    Under a key of least values only the first document is met, which may hold another
    version of a passage. So wherever three or more windows share such a key, each meets the
    first one with the very same words. Of neighbouring windows with one distance, which
    are parts of one passage, the first and last shingle stay.
    """
    crowded = leads.where("n > 2").select("key")
    bits = max(BITS, 1 << (16 * crowded.count()).bit_length())
    marks = marks_of(crowded, min(bits, 1 << 30))
    windows = map_texts(texts, lambda batch: _same_windows(batch, marks.value), "key long, doc_id long, at int", most=HASHED)
    # As for the other keys: partial minima and a join, so no task sorts all copies of a window.
    earliest = windows.groupBy("key").agg(F.min(F.struct("doc_id", "at")).alias("lead"), F.max("doc_id").alias("last"))
    met = windows.join(earliest.where("lead.doc_id < last"), "key").where("doc_id <> lead.doc_id")
    place = [F.col("lead.doc_id").alias("source_id"), (F.col("at") - F.col("lead.at")).alias("apart"), F.floor(F.col("at") / SHORTEST).alias("block")]
    met = met.groupBy("doc_id", *place).agg(F.array(F.min("at"), F.max("at") + SHORTEST - 1).alias("ends"))
    return met.withColumn("at", F.explode("ends")).select("doc_id", "source_id", "at", (F.col("at") - F.col("apart")).alias("source_at"))


def _sharing(windows: DataFrame, leads: DataFrame) -> DataFrame:
    """The windows whose key several documents have, and few others, so that most are never shuffled again."""
    bits = max(BITS, 1 << (8 * leads.count()).bit_length())
    return only_marked(windows, "key", marks_of(leads.select("key"), min(bits, 1 << 28)))


def _around(shared: np.ndarray, at: int) -> tuple[int, int]:
    """The run of shared shingles around one of them, over gaps of at most GAP."""
    places = np.flatnonzero(shared)
    cuts = np.flatnonzero(np.diff(places) > GAP + 1)
    i = int(np.searchsorted(places, at))
    k = int(np.searchsorted(cuts, i))
    return int(places[cuts[k - 1] + 1 if k else 0]), int(places[cuts[k] if k < len(cuts) else -1]) + 1


def _parts(batch: pa.RecordBatch) -> dict:
    """Where two texts may have a passage in common: runs of meetings that keep their distance.

    A passage reaches less than REACH beyond its outermost meetings, as each of its windows
    has one. Ranges are rounded to BLOCK, so a text has few different ones however many
    others meet it.
    """
    rows: dict[str, list] = {c: [] for c in ("doc_id", "low", "high", "source_id", "source_low", "source_high", "meets")}
    columns = (batch.column(c).to_pylist() for c in ("doc_id", "source_id", "meets"))
    for doc, source, meets in zip(*columns, strict=True):
        at, other = np.array([(m["at"], m["source_at"]) for m in meets], np.int64).T
        apart = at - other
        order = np.argsort(apart, kind="stable")
        band = np.empty(len(at), np.int64)
        band[order] = np.append(0, np.cumsum(np.diff(apart[order]) > GAP))
        order = np.lexsort((at, band))
        at, other, band = at[order], other[order], band[order]
        cuts = np.flatnonzero((np.diff(band) > 0) | (np.diff(at) > REACH)) + 1
        for x, y in zip(np.split(at, cuts), np.split(other, cuts), strict=True):
            ends = [(max(0, int(p.min()) - REACH) // BLOCK * BLOCK, -(-(int(p.max()) + REACH) // BLOCK) * BLOCK) for p in (x, y)]
            meets = [{"at": int(i) - ends[0][0], "source_at": int(k) - ends[1][0]} for i, k in zip(x, y, strict=True)]
            for c, v in zip(rows, (doc, *ends[0], source, *ends[1], meets), strict=True):
                rows[c].append(v)
    return rows


def _cut(batch: pa.RecordBatch) -> dict:
    """The words under each wanted range of shingles, and the character where they begin."""
    words = words_of(batch.column("text"))
    data, _ = raw_bytes(batch.column("text"))
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    rows: dict[str, list] = {c: [] for c in ("doc_id", "low", "high", "begin", "part")}
    for i, (doc, ranges) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("ranges").to_pylist(), strict=True)):
        first, last = words.first[i], words.first[i + 1]
        for low, high in ((r["low"], r["high"]) for r in ranges):
            a, b = words.starts[first + low], words.ends[min(first + high + WIDTH - 1, last) - 1]
            for c, v in zip(rows, (doc, low, high, chars[a] - chars[words.offsets[i]], data[a:b].tobytes()), strict=True):
                rows[c].append(v)
    return rows


def _longest(shared: np.ndarray) -> tuple[int, int]:
    """The longest part in which at most one shingle in nine is not shared, without loose ends.

    That share makes two texts 0.8 alike. An end with more changed than shared shingles goes,
    as long as SHORTEST shingles stay.
    """
    total = np.append(0, np.cumsum(np.where(shared, 1, -8)))
    best = np.maximum.accumulate(total[::-1])[::-1]
    last = np.searchsorted(-best, -total, side="right") - 1
    low = int(np.argmax(last - np.arange(len(total))))
    high = int(last[low])
    if high - low < SHORTEST:
        return 0, 0
    total = np.append(0, np.cumsum(np.where(shared[low:high], 1, -1)))
    least = np.minimum.accumulate(total[: len(total) - SHORTEST])
    end = int(np.argmax(total[SHORTEST:] - least))
    return low + int(np.argmin(total[: end + 1])), low + end + SHORTEST


def _alike(x: np.ndarray, y: np.ndarray, shared: np.ndarray, low: int, high: int) -> list[tuple[int, int, float]]:
    """The longest parts of a range of x that are like a part of y, and how much."""
    found, left = [], [(low, high)]
    while left:
        low, high = left.pop()
        a, b = (low + i for i in _longest(shared[low:high]))
        if a == b:
            continue
        begin = a + int(np.argmax(shared[a:b]))
        alike = _similarity(x[a:b], y, int(np.argmax(y == x[begin])))
        if alike >= SIMILAR:
            found.append((a, b, alike))
        else:  # changed in more places than its own shingles tell: take what has no change
            edges = np.flatnonzero(np.diff(np.concatenate([[False], shared[a:b], [False]]))).reshape(-1, 2) + a
            found += [(int(i), int(k), _similarity(x[i:k], y, int(np.argmax(y == x[i])))) for i, k in edges if k - i >= SHORTEST]
        left += [(low, a), (b, high)]
    return found


def _similarity(passage: np.ndarray, source: np.ndarray, at: int) -> float:
    """Jaccard similarity of a passage and the part of the source around a common shingle."""
    low, high = _around(np.isin(source, passage), at)
    both = len(np.intersect1d(passage, source[low:high]))
    return both / (len(np.unique(passage)) + len(np.unique(source[low:high])) - both)


def _compare(batch: pa.RecordBatch) -> dict:
    """Passages of each part that are like one in the source's part around a common shingle."""
    own, other = words_of(batch.column("part")), words_of(batch.column("source_part"))
    (a, first_a), (b, first_b) = shingles_of(own, WIDTH), shingles_of(other, WIDTH)
    data, _ = raw_bytes(batch.column("part"))
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    rows: dict[str, list] = {c: [] for c in ("doc_id", "start", "end", "source_id", "similarity")}
    columns = (batch.column(c).to_pylist() for c in ("doc_id", "source_id", "begin", "meets"))
    for i, (doc, source, begin, meets) in enumerate(zip(*columns, strict=True)):
        x, y = a[first_a[i] : first_a[i + 1]], b[first_b[i] : first_b[i + 1]]
        shared, done = np.isin(x, y), -1
        for meet in sorted(meets, key=lambda m: m["at"]):
            if meet["at"] < done:
                continue
            low, high = _around(shared, meet["at"])
            if high - low < SHORTEST:
                continue
            done = high
            found = [(low, high, _similarity(x[low:high], y, meet["source_at"]))]
            if found[0][2] < SIMILAR:  # too much changed: take the long parts that are alike
                found = _alike(x, y, shared, low, high)
            for low, high, alike in found:
                if alike >= SIMILAR:
                    w, base = own.first[i], begin - chars[own.offsets[i]]
                    start, end = base + chars[own.starts[w + low]], base + chars[own.ends[w + high + WIDTH - 2]]
                    for c, v in zip(rows, (doc, start, end, source, alike), strict=True):
                        rows[c].append(v)
    return rows


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages of 50 words or more that an earlier document holds too, or nearly so.

    ``documents`` needs doc_id (unique) and text; other columns are ignored. Earlier means a
    smaller doc_id, so the first document with a passage never lists it for that passage.
    Passages are alike when their five-word shingles have a Jaccard similarity of 0.8 or
    more. Returns doc_id, start and end (characters of the text, end excluded), source_id
    and similarity; a document with no such passage has no row, nor has a null, empty or
    short text. An empty table gives an empty result.

    Windows with the same least values of two hashes meet under a key. In each key the
    occurrences meet the first one alone, so a passage in many documents costs one comparison
    for each; windows with the very same words also meet by themselves, so that other
    versions of a passage never hide a word-for-word repeat. Around meetings at like distances, that part of both texts is compared; the
    rest of the texts stays where it is. Where a key leads to a document that has only a
    common phrase, the other keys and the neighbouring windows find the passage. Besides pairs
    of least values, runs of unchanged shingles are keys: each near-repeat has at least one.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    windows = stored(map_texts(texts, _windows, "key long, doc_id long, at int", most=HASHED))
    # The first of a key by partial minima, then a join that splits frequent keys.
    leads = windows.groupBy("key").agg(F.min(F.struct("doc_id", "at")).alias("lead"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
    leads = stored(leads.where("lead.doc_id < last"))
    met = _sharing(windows, leads).join(leads.drop("n", "last"), "key").where("doc_id <> lead.doc_id")
    met = met.select("doc_id", F.col("lead.doc_id").alias("source_id"), "at", F.col("lead.at").alias("source_at"))
    meets = F.collect_set(F.struct("at", "source_at"))
    pairs = met.union(_same_meets(texts, leads)).groupBy("doc_id", "source_id").agg(meets.alias("meets"))
    parts = stored(map_rows(pairs, _parts, "doc_id long, low int, high int, source_id long, source_low int, source_high int, meets array<struct<at int, source_at int>>"))
    wanted = parts.select("doc_id", "low", "high").union(parts.select("source_id", "source_low", "source_high")).distinct()
    held = marks_of(wanted.select("doc_id").distinct())
    ranges = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    whole = only_marked(texts.where("text is not null"), "doc_id", held).join(ranges, "doc_id")
    cut = stored(map_texts(whole, _cut, "doc_id long, low int, high int, begin int, part string"))
    source = cut.select("doc_id", "low", "high", "part").toDF("source_id", "source_low", "source_high", "source_part")
    both = parts.join(cut, ["doc_id", "low", "high"]).join(source, ["source_id", "source_low", "source_high"])
    found = map_texts(both, _compare, "doc_id long, start int, end int, source_id long, similarity double", column="part")
    return found.groupBy("doc_id", "start", "end").agg(F.min("source_id").alias("source_id"), F.max("similarity").alias("similarity"))


def without_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents with the given passages (doc_id, start, end) cut out of their text.

    All columns stay; n_chars, where there is one, follows the text.
    """
    spans = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    joined = documents.join(spans.withColumnsRenamed({"doc_id": "_cut_id", "cuts": "_cuts"}), documents["doc_id"] == F.col("_cut_id"), "left")
    # From left to right: what lies between the cuts, and how far they reach.
    rest = F.aggregate(
        "_cuts", F.struct(F.lit("").alias("text"), F.lit(0).alias("done")),
        lambda so, cut: F.struct(
            F.concat(so["text"], F.substring("text", so["done"] + 1, F.greatest(cut["start"] - so["done"], F.lit(0)))).alias("text"),
            F.greatest(so["done"], cut["end"]).alias("done"),
        ),
        lambda so: F.concat(so["text"], F.substring("text", so["done"] + 1, F.length("text"))),
    )
    text = F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(rest)
    out = joined.withColumn("text", text)
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.when(F.col("_cuts").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(documents.schema["n_chars"].dataType))
    return out.select(documents.columns)
