"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart.llm.texts import map_texts, mix, raw_bytes, text_slices

# A profile is a language's, or a document's, most frequent n-grams of one to three characters.
PROFILE = 300
UNKNOWN = "und"
# Bytes of text whose n-grams are sorted at a time, so that a very long text needs no more memory.
BLOCK = 1 << 18
LAST_LETTER = 0x323B0


def _letters() -> np.ndarray:
    """For each code point its lower-cased letter, or 1 for anything else."""
    table = np.ones(0x110000, np.uint32)
    for code in range(128, LAST_LETTER):
        if chr(code).isalpha():
            table[code] = ord(chr(code).lower()[0])
    table[65:91] = table[97:123] = np.arange(97, 123)
    return table


_table: list[np.ndarray] = []


def _points(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The code points of UTF-8 text whose characters begin at ``starts``."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    if len(points) == len(starts):
        return points
    # Invalid bytes: character by character, each of one code point.
    return np.array([ord(data[i:j].tobytes().decode("utf-8", "replace")[0]) for i, j in zip(starts, [*starts[1:], len(data)], strict=True)], np.uint32)


def ngrams_of(column: pa.Array, part: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of each text, or of each ``part`` of the texts: part, n-gram, count.

    Runs of anything but letters count as one gap. An n-gram is given as 48 bits of its hash.
    """
    if not _table:
        _table.append(_letters())
    data, offsets = raw_bytes(column)
    keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    codes, texts, at = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        block = data[at:end]
        first = (block & 0xC0) != 0x80
        first[0] = True
        starts = np.flatnonzero(first)
        # The last two characters of the block before begin n-grams that end in this one.
        old = len(codes)
        codes = np.append(codes, _table[0][_points(block, starts)].astype(np.uint64))
        texts = np.append(texts, np.searchsorted(offsets, starts + at, side="right") - 1)
        keep = np.ones(len(codes), bool)
        keep[1:] = (codes[1:] != 1) | (codes[:-1] != 1) | (texts[1:] != texts[:-1])
        codes, texts = codes[keep], texts[keep]
        owner = (texts if part is None else part[texts]).astype(np.uint64) << np.uint64(48)
        grams = []
        for n in (1, 2, 3):
            begin = max(0, old - n + 1)
            size = len(codes) - n + 1 - begin
            if size <= 0:
                continue
            gram = codes[begin : begin + size].copy()
            for j in range(1, n):
                gram = gram << np.uint64(21) | codes[begin + j : begin + j + size]
            inside = texts[begin + n - 1 :] == texts[begin : begin + size]
            if n == 1:
                inside &= gram != 1
            grams.append(owner[begin : begin + size][inside] | mix(gram[inside]) >> np.uint64(16))
        found, times = np.unique(np.concatenate([*grams, keys[0][:0]]), return_counts=True)
        keys.append(found)
        counts.append(times)
        codes, texts, at = codes[-2:], texts[-2:], end
    found, counted = np.concatenate(keys), np.concatenate(counts)
    if len(keys) > 2:
        order = np.argsort(found, kind="stable")
        found, counted = found[order], counted[order]
        begins = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
        found, counted = found[begins], np.add.reduceat(counted, begins)
    return (found >> np.uint64(48)).astype(np.int64), found & np.uint64((1 << 48) - 1), counted


def learn_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Each language's most frequent n-grams, counted over all rows of text and lang.

    Rows with a null text or lang are left out. At most ``PROFILE`` n-grams a language
    come to the driver.
    """

    def count(batch: pa.RecordBatch) -> dict:
        lang = batch.column("lang").dictionary_encode()
        part, gram, n = ngrams_of(batch.column("text"), lang.indices.to_numpy())
        return {"lang": lang.dictionary.take(pa.array(part)), "gram": gram.view(np.int64), "n": n}

    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    total = map_texts(rows, count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = total.withColumn("rank", rank).where(F.col("rank") <= PROFILE).orderBy("lang", "rank").collect()
    profiles: dict[str, list[int]] = {}
    for row in top:
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams, np.uint64) for lang, grams in profiles.items()}


def nearest_profile(column: pa.Array, profiles: dict[str, np.ndarray]) -> tuple[list[str | None], np.ndarray]:
    """The language whose profile is least out of place with each text's, and a score.

    A text without a letter is ``und``; one with letters is null if there are no profiles.
    """
    size = len(column)
    part, gram, n = ngrams_of(column)
    order = np.lexsort((gram, -n, part))
    part, gram = part[order], gram[order]
    rank = np.arange(len(part)) - np.searchsorted(part, part)
    part, gram, rank = (x[rank < PROFILE] for x in (part, gram, rank))
    most = np.bincount(part, minlength=size) * float(PROFILE)
    if not profiles:
        return [None if m else UNKNOWN for m in most], np.zeros(size)
    away = np.empty((len(profiles), size))
    for i, known in enumerate(profiles.values()):
        by_gram = np.argsort(known)
        at = by_gram[np.searchsorted(known[by_gram], gram).clip(max=len(known) - 1)]
        distance = np.where(known[at] == gram, np.minimum(np.abs(at - rank), PROFILE), PROFILE)
        away[i] = np.bincount(part, weights=distance, minlength=size)
    best = away.argmin(axis=0)
    names = list(profiles)
    score = np.where(most > 0, 1 - away.min(axis=0) / np.maximum(most, 1), 0.0)
    return [names[b] if m else UNKNOWN for b, m in zip(best, most, strict=True)], score


def identify(documents: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred and score.

    The score is 1 when the document's profile equals the language's and 0 when they share
    nothing. A null text, or one without a letter, gives ``und`` and 0, and so does every text
    if there are no profiles; of equally near languages the first by name wins. Only doc_id
    and text are read. An empty table gives an empty result.
    """

    def predict(batch: pa.RecordBatch) -> dict:
        lang, score = nearest_profile(batch.column("text"), profiles)
        return {"doc_id": batch.column("doc_id"), "lang_pred": [x or UNKNOWN for x in lang], "score": score}

    return map_texts(documents.select("doc_id", "text"), predict, "doc_id long, lang_pred string, score double")


def identified(documents: DataFrame) -> DataFrame:
    """The documents that have a language, with all their columns; ``lang`` is filled in where null.

    Profiles come from the documents whose ``lang`` is known, neither null nor ``und``. Null texts and those without a letter
    go. Without any profile, texts with a letter stay as they are. An empty table stays empty.
    """
    profiles = learn_profiles(documents.where(F.col("lang") != UNKNOWN))

    def run(batches):
        for batch in batches:
            for part in text_slices(batch):
                found = pa.array(nearest_profile(part.column("text"), profiles)[0], pa.string())
                at = part.schema.get_field_index("lang")
                lang = part.column(at)
                part = part.set_column(at, part.schema.field(at), pc.coalesce(lang, found.cast(lang.type)))
                yield part.filter(pc.fill_null(pc.not_equal(found, UNKNOWN), True))

    return documents.mapInArrow(run, documents.schema)
