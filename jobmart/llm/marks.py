"""A bitmap that keeps rows without a partner out of a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24  # 2 MB, whatever the number of ids


def marks_of(ids: DataFrame, bits: int = BITS) -> Broadcast:
    """Marks for the one long column of ``ids``; other ids may share a mark, none is missed."""
    slot = F.pmod(F.col(ids.columns[0]), F.lit(bits)) + 1  # Spark counts positions from 1
    blocks = ids.groupBy(F.bitmap_bucket_number(slot).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bitmap = np.zeros(bits // 8, np.uint8)
    for at, bits in blocks.collect():  # at most bits / 32768 rows
        bitmap[(at - 1) * 4096 : at * 4096] = np.frombuffer(bits, np.uint8)
    return ids.sparkSession.sparkContext.broadcast(bitmap)


def marked(bitmap: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each id has a mark."""
    slot = ids % (8 * len(bitmap))
    return (bitmap[slot // 8] >> (slot % 8) & 1).astype(bool)


def only_marked(rows: DataFrame, column: str, marks: Broadcast) -> DataFrame:
    """The rows whose long ``column`` has a mark: all with a partner, and few without."""

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(marked(marks.value, batch.column(column).to_numpy())))

    return rows.mapInArrow(run, rows.schema)
