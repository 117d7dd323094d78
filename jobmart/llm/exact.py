"""Exact duplicates by sorting document contents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.components import kept

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Leading characters that the sampled splitters compare before the digest decides.
PREFIX = 24

_RUNS = "doc_id long, keep_id long, group_size long, text_sha256 string, length int, border boolean"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal neighbours in a sorted partition; the first row of a run is the one kept.

    Only the ids of the open run are held. The first and last run may go on in the next
    partition, so they are marked.
    """
    held, last, border = None, None, True
    for batch in batches:
        if not len(batch):
            continue
        text = batch.column("content")
        new = np.ones(len(batch), bool)
        new[1:] = ~pc.equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        new[0] = last is None or text[0].as_py() != last
        last = text[-1].as_py()
        rows = pa.table([batch.column(c) for c in ("doc_id", "text_sha256", "length")], names=["doc_id", "text_sha256", "length"])
        if held is not None:
            rows, new = pa.concat_tables([held, rows]), np.append(np.arange(len(held)) == 0, new)
        starts = np.flatnonzero(new)
        if len(starts) > 1:
            yield from _sized(rows.slice(0, starts[-1]), starts[:-1], border, False)
            border = False
        held = rows.slice(starts[-1])
    if held is not None:
        yield from _sized(held, np.zeros(1, np.int64), border, True)


def _sized(rows: pa.Table, starts: np.ndarray, first: bool, last: bool) -> list[pa.RecordBatch]:
    ids = rows["doc_id"].to_numpy()
    size = np.diff(np.append(starts, len(ids)))
    border = np.repeat(np.arange(len(starts)) == (0 if first else -1), size) | last
    columns = [ids, np.repeat(ids[starts], size), np.repeat(size, size), rows["text_sha256"].combine_chunks(), rows["length"].combine_chunks(), border]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.bool_()]
    names = ["doc_id", "keep_id", "group_size", "text_sha256", "length", "border"]
    return pa.table([pa.array(c).cast(k) if not isinstance(c, pa.ChunkedArray) else c for c, k in zip(columns, kinds, strict=True)], names=names).to_batches()


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Which document stands for each group of equal texts.

    ``documents`` needs doc_id (unique) and text; other columns are ignored. Texts are
    equal when they are the same without ASCII white space; null counts as empty, and all
    empty texts are one group. The longest original text stays, then the smallest doc_id.
    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the text without white
    space) for every document. An empty table gives an empty result.

    Sampled splitters deal the contents out by range and an external sort puts equals next
    to each other, where whole neighbours are compared. Length and id are part of the sort
    key, so a group with a third of all rows spreads over many partitions; the runs at
    their borders are then put together by digest, without the texts.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select("doc_id", F.translate(text, WHITE_SPACE, "").alias("content"), F.length(text).alias("length"))
    rows = rows.withColumn("text_sha256", F.sha2("content", 256))
    order = [F.substring("content", 1, PREFIX), F.col("text_sha256"), F.col("length").desc(), F.col("doc_id")]
    runs = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_runs, _RUNS)
    runs = kept(runs)
    border = runs.where("border")
    groups = border.groupBy("text_sha256").agg(
        F.min(F.struct((-F.col("length")).alias("length"), "doc_id")).getField("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    columns = ["doc_id", "keep_id", "group_size", "text_sha256"]
    found = runs.where("not border").select(columns).union(border.select("doc_id", "text_sha256").join(groups, "text_sha256").select(columns))
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
