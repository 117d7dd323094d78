"""The landing log: which uploads are current, and which file names are bad.

The landing log holds one row per record of every upload of a raw file, with the
file's path (``source_file``), the upload instant (``landed_at``) and the record's
position in that upload (``record_no``). A later upload of the same name replaces
the earlier one; rows equal in those three columns are copies of one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobmart.functions.dates import (
    file_name,
    is_json_file,
    local_day,
    named_day,
    named_day_text,
)

RECORD_KEY = ("source_file", "landed_at", "record_no")
MERGE_KEY = ("batch_date", *RECORD_KEY)  # the day follows from the file's name


def tag_files(log: DataFrame) -> DataFrame:
    """Add ``batch_date`` (the day the name carries) and ``file_status``.

    Status is ``raw`` for a finished ``.json`` upload whose name holds a valid
    ``Raw_YYYYMMDD``, ``quarantined`` when that date is impossible, ``partial`` for
    an unfinished upload and ``other`` for anything else.
    """
    path = F.col("source_file")
    day = named_day(path)
    status = (
        F.when(path.endswith(".json.part"), "partial")
        .when(~is_json_file(path) | named_day_text(path).isNull(), "other")
        .when(day.isNull(), "quarantined")
        .otherwise("raw")
    )
    return log.withColumns({"batch_date": day, "file_status": status})


def raw_records(log: DataFrame) -> DataFrame:
    """Records of valid raw files (every upload), with ``batch_date``."""
    return tag_files(log).where(F.col("file_status") == "raw").drop("file_status")


def latest_uploads(records: DataFrame) -> DataFrame:
    """``(source_file, landed_at)`` of the newest upload of each file.

    A small aggregate (one row per file), so the join back to the records is a
    broadcast whenever Spark measures it under the broadcast threshold.
    """
    return records.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))


def current_records(rows: DataFrame, log: DataFrame, by_day: bool = False) -> DataFrame:
    """One row per record of each file's newest upload, without the record key.

    ``rows`` are derived from :func:`raw_records` of ``log`` row by row and still carry the
    record key and ``batch_date``. Deriving first keeps raw descriptions out of the shuffle
    that merges copies, and conditions on the day pass below it. ``by_day`` deals the rows
    out in order of day, so that each task of a write by day holds few days.
    """
    dealt = rows.repartitionByRange(*MERGE_KEY) if by_day else rows.repartition(*MERGE_KEY)
    latest = latest_uploads(raw_records(log))
    # An inner join: Spark would move a semi join below the merge, to the raw rows.
    return dealt.dropDuplicates(list(MERGE_KEY)).join(latest, ["source_file", "landed_at"]).drop(*RECORD_KEY)


def quarantined_files(log: DataFrame) -> DataFrame:
    """Uploads whose name holds ``Raw_YYYYMMDD`` with an impossible date."""
    return (
        tag_files(log)
        .where(F.col("file_status") == "quarantined")
        .groupBy("source_file", "landed_at")
        .agg(F.count_distinct("record_no").alias("records"))
    )


def late_landings(log: DataFrame) -> DataFrame:
    """Every upload with its scrape day, landing day, delay and re-upload flag."""
    uploads = log.groupBy("source_file", "landed_at").agg(
        F.count_distinct("record_no").alias("records")
    )
    first_upload = F.min("landed_at").over(Window.partitionBy("source_file"))
    scrape_day = named_day(F.col("source_file"))
    landing_day = local_day(F.col("landed_at"))
    return uploads.select(
        "source_file",
        "landed_at",
        scrape_day.alias("scrape_day"),
        landing_day.alias("landing_day"),
        F.date_diff(landing_day, scrape_day).cast("int").alias("days_late"),
        (F.col("landed_at") > first_upload).alias("replaces_earlier"),
        "records",
    )


def route_landed_files(log: DataFrame) -> DataFrame:
    """Where each landed ``.json`` file goes: its raw table, its clean table and its scrape day.

    ``source_file`` is an object key encoded as in a URL, and is decoded first: percent escapes
    stand for UTF-8 bytes, a plus sign for a space. The raw table is named for the file, up to
    its first dot; the clean table for what follows the first four characters (``Raw_``). Names
    whose next eight characters are no date are quarantined. A key with a malformed escape
    can't be decoded and isn't routed.
    """
    key = F.try_url_decode(F.col("source_file"))
    raw_table = F.substring_index(file_name(key), ".", 1)
    rest = F.substring(raw_table, 5, 2**31 - 1)
    day = F.try_to_date(F.when(rest.rlike(r"\A[0-9]{8}"), F.left(rest, F.lit(8))), "yyyyMMdd")
    return log.select("source_file").distinct().where(is_json_file(key)).select(
        "source_file",
        raw_table.alias("raw_table"),
        F.concat(F.lit("Clean_"), rest).alias("clean_table"),
        day.alias("batch_date"),
        day.isNull().alias("quarantined"),
    )
