"""Words, shingles and hashes of whole text columns, as numpy arrays over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Texts handled together, in bytes; a longer text is handled alone.
SLICE_BYTES = 4 << 20
# Rows that one Arrow batch hands back to Spark.
OUT_ROWS = 200_000
WINDOW = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(20230301).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C13  # 3 modulo 8, so that powers differ in their low bits
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Words of a run of texts: ``first[i]:first[i + 1]`` are those of text i."""

    starts: np.ndarray  # byte offsets in the run
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    offsets: np.ndarray  # byte offsets of the texts


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly; another salt gives another function."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (2 * salt + 1)) & (2**64 - 1))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def raw_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column end to end, and each text's offsets; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or at[0] == at[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[at[0] : at[-1]], at - at[0]


def words_of(column: pa.Array) -> Words:
    """Split texts at ASCII white space and hash each word with A-Z lower-cased."""
    data, offsets = raw_bytes(column)
    solid = ~_SPACE[data]
    edge = np.ones(len(data) + 1, bool)  # a word may begin here: after white space or at a text's start
    edge[1:] = ~np.append(solid, False)[:-1] if len(data) else True
    edge[offsets] = True
    starts = np.flatnonzero(solid & edge[:-1])
    after = np.append(~solid[1:], True) if len(data) else np.zeros(0, bool)
    ends = np.flatnonzero(solid & (after | _text_end(offsets, len(data)))) + 1
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + WINDOW)))
        a, b = int(starts[i]), int(ends[j - 1])
        up, down = _power(b - a)
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_BYTE[_LOWER[data[a:b]]] * up, out=sums[1:])
        hashes[i:j] = (sums[ends[i:j] - a] - sums[starts[i:j] - a]) * down[starts[i:j] - a]
        i = j
    return Words(starts, ends, mix(hashes), np.searchsorted(starts, offsets), offsets)


def _text_end(offsets: np.ndarray, size: int) -> np.ndarray:
    last = np.zeros(size, bool)
    last[offsets[offsets > 0] - 1] = True
    return last


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, at least n of each."""
    if len(_powers["up"]) < n:
        size = max(n, WINDOW * 2)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            x = np.full(size, base, np.uint64)
            x[0] = 1
            _powers[name] = np.cumprod(x, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def shingles_of(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``width`` words, in text order, and each text's offsets.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    n, first = len(words.hashes), words.first
    left = np.repeat(first[1:], np.diff(first)) - np.arange(n)  # words from here to the text's end
    total = np.zeros(n, np.uint64)
    for j in range(width):
        factor = np.uint64(pow(_BASE, 7 * j + 1, 2**64))
        total[: n - j] += np.where(left[: n - j] > j, words.hashes[j:] * factor, np.uint64(0)) if n > j else 0
    full = left >= width
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < width))
    full[first[:-1][short]] = True
    total[first[:-1][short]] += left[first[:-1][short]].astype(np.uint64)
    return mix(total[full]), np.append(0, np.cumsum(full))[first]


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch that hold at most so many text bytes, or one text."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.append(0, np.cumsum(size, dtype=np.int64))
    i = 0
    while i < len(batch):
        j = max(i + 1, int(np.searchsorted(total, total[i] + most, side="right")) - 1)
        yield batch.slice(i, j - i)
        i = j


def map_texts(
    texts: DataFrame, function: Callable[[pa.RecordBatch], Iterator[dict] | dict], schema: str, column: str = "text", most: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``function`` to slices of at most so many text bytes; it gives columns, whole or in parts."""
    return map_rows(texts, function, schema, lambda batch: text_slices(batch, column, most))


def map_rows(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Iterator[dict] | dict], schema: str,
    slices: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]] = lambda batch: iter([batch]),
) -> DataFrame:
    """Apply ``function`` to the slices of each batch; it gives columns, whole or in parts."""
    from pyspark.sql.pandas.types import to_arrow_schema

    wanted = to_arrow_schema(_struct(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                out = function(part)
                for columns in [out] if isinstance(out, dict) else out:
                    table = pa.table([_column(columns[f.name], f.type) for f in wanted], schema=wanted)
                    yield from table.to_batches(max_chunksize=OUT_ROWS)

    return rows.mapInArrow(run, schema)


def _column(values, kind: pa.DataType) -> pa.Array:
    nested = isinstance(values, list) and pa.types.is_nested(kind)
    return pa.array(values, kind) if nested else pa.array(values).cast(kind)


def _struct(schema: str):
    from pyspark.sql.types import StructType

    return StructType.fromDDL(schema)
