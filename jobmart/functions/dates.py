"""Calendar helpers: scrape days from file names, business days, report periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_ZONE = "America/Los_Angeles"

_RAW_NAME = r"Raw_([0-9]{8})"


def file_name(path: Column) -> Column:
    """Last path component."""
    return F.substring_index(path, "/", -1)


def named_day_text(path: Column) -> Column:
    """The ``YYYYMMDD`` after ``Raw_`` in a file's name, or NULL when absent."""
    text = F.regexp_extract(file_name(path), _RAW_NAME, 1)
    return F.when(text != "", text)


def named_day(path: Column) -> Column:
    """The scrape day a file name carries; NULL when absent or impossible."""
    return F.try_to_date(named_day_text(path), "yyyyMMdd")


def is_json_file(path: Column) -> Column:
    """A finished JSON upload (``.json``), as opposed to ``.json.part``."""
    return path.endswith(".json")


def local_day(ts: Column, zone: str = BUSINESS_ZONE) -> Column:
    """Calendar day of an instant in ``zone``, independent of the session zone."""
    shifted = F.from_utc_timestamp(ts, zone)
    return F.date_from_unix_date(F.floor(F.unix_seconds(shifted) / 86400).cast("int"))


def local_hour(ts: Column, zone: str = BUSINESS_ZONE) -> Column:
    """Hour of day (0 to 23) of an instant in ``zone``, independent of the session zone."""
    hours = F.floor(F.unix_seconds(F.from_utc_timestamp(ts, zone)) / 3600)
    return F.pmod(hours, F.lit(24)).cast("int")


def business_day_text(ts: Column, zone: str = BUSINESS_ZONE) -> Column:
    """``yyyyMMdd`` of the business day of an instant."""
    return F.date_format(local_day(ts, zone), "yyyyMMdd")


def us_date_text(day: Column) -> Column:
    """A date as ``MM-dd-yyyy``, the format the curated files carry."""
    return F.date_format(day, "MM-dd-yyyy")


def period_start(day: Column, grain: str) -> Column:
    """First day of the report period holding ``day``: day, ISO week or month."""
    grain = grain.lower()
    if grain == "day":
        return day
    if grain == "week":
        return F.date_trunc("week", day).cast("date")
    if grain == "month":
        return F.trunc(day, "month")
    raise ValueError(f"grain must be day, week or month, not {grain!r}")
