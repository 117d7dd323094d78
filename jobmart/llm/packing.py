"""Packing documents into training sequences of fixed length with little padding."""

from __future__ import annotations

import zlib
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobmart.llm.components import kept
from jobmart.llm.texts import map_texts
from jobmart.llm.tokens import WordTokens, tokenizer_file

LENGTH = 2048
# Groups in which pieces of one length are numbered, so that a common length is no hot key.
LANES = 64

@lru_cache(1)
def word_tokens(definition: str) -> WordTokens:
    """One for each worker, which remembers its words from task to task."""
    return WordTokens(definition)


class Slots(NamedTuple):
    """Places for pieces: those of a length numbered from ``key`` on fill successive sequences."""

    key: np.ndarray  # length << 40 | number
    sequence: np.ndarray
    offset: np.ndarray


def fullest(counts: np.ndarray, room: int) -> list[int]:
    """Lengths that together come nearest to ``room`` without exceeding it.

    Bit s of a stage tells that the lengths so far can add up to s. Long lengths come
    first and the search ends once the room is filled, so short ones are left for later.
    """
    reach, stages = 1, []
    mask = (1 << (room + 1)) - 1
    for length in np.flatnonzero(counts[: room + 1])[::-1].tolist():
        left, power = min(int(counts[length]), room // length), 1
        while left:
            take = min(power, left)
            stages.append((reach, length, take))
            reach |= (reach << (length * take)) & mask
            left, power = left - take, power * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for before, length, take in reversed(stages):
        if not before >> total & 1:
            chosen += [length] * take
            total -= length * take
    return chosen


def plan(counts: np.ndarray) -> Slots:
    """Fill sequences one after another, given how many pieces have each length.

    Each sequence takes the longest piece left and the fullest combination that fits beside
    it, and is repeated for as long as the pieces last; so the work depends on the number of
    lengths, not of pieces.
    """
    counts, used = counts.copy(), np.zeros(len(counts), np.int64)
    key, sequence, offset, number = [], [], [], 0
    while counts.any():
        longest = int(np.flatnonzero(counts)[-1])
        counts[longest] -= 1
        lengths = [longest, *fullest(counts, len(counts) - 1 - longest)]
        counts[longest] += 1
        kinds, uses = np.unique(lengths, return_counts=True)
        times, at = int((counts[kinds] // uses).min()), 0
        for length in lengths:
            key.append(length << 40 | int(used[length]))
            sequence.append(number)
            offset.append(at)
            used[length] += times
            at += length
        counts[kinds] -= uses * times
        number += times
    order = np.argsort(key)
    return Slots(*(np.array(x, np.int64)[order] for x in (key, sequence, offset)))


def pack_documents(documents: DataFrame, tokenizer: str | None = None, length: int = LENGTH) -> DataFrame:
    """Place every token of every document in as few sequences of ``length`` as it can.

    ``documents`` needs doc_id (unique) and text; other columns are ignored. A document's
    tokens end with id 0, so a null or empty text is one token. Longer documents are cut
    into pieces of ``length`` tokens, the last one shorter. Returns a row for each piece:
    doc_id, piece, start, length, ids_crc32, sequence_id and offset. An empty table gives an
    empty result. ``tokenizer`` is the path of a tokenizers JSON file.

    Only the number of pieces of each length comes to the driver, which plans the
    sequences by minimum bin slack; numbering the pieces and placing them is distributed.
    """
    with open(tokenizer or tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batch: pa.RecordBatch) -> dict:
        tokens = word_tokens(definition.value)
        rows: dict[str, list] = {c: [] for c in ("doc_id", "piece", "start", "length", "ids_crc32")}
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.large_binary()).to_pylist(), strict=True):
            ids = tokens.packed(text or b"") + bytes(4)
            for piece, at in enumerate(range(0, len(ids), 4 * length)):
                part = ids[at : at + 4 * length]
                for c, v in zip(rows, (doc, piece, at // 4, len(part) // 4, zlib.crc32(part)), strict=True):
                    rows[c].append(v)
        return rows

    found = kept(map_texts(documents.select("doc_id", "text"), pieces, "doc_id long, piece int, start long, length long, ids_crc32 long"))
    found = found.withColumn("lane", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(LANES)).cast("int"))
    sizes = found.groupBy("length", "lane").count().collect()  # at most length x LANES rows
    counts = np.zeros((length + 1, LANES), np.int64)
    for size, lane, n in sizes:
        counts[size, lane] = n
    before = np.cumsum(counts, axis=1) - counts
    held = documents.sparkSession.sparkContext.broadcast((plan(counts.sum(axis=1)), before))

    def place(batches):
        slots, first = held.value
        for batch in batches:
            size, lane, number = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "lane", "number"))
            key = size << 40 | (first[size, lane] + number - 1)
            at = np.searchsorted(slots.key, key, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(slots.sequence[at] + key - slots.key[at]), pa.array(slots.offset[at])],
                names=[*batch.schema.names[:5], "sequence_id", "offset"],
            )

    number = F.row_number().over(Window.partitionBy("length", "lane").orderBy("doc_id", "piece")).cast("long")
    return found.withColumn("number", number).mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
