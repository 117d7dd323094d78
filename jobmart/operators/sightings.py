"""What happens to listings while their search is watched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.dates import local_day, local_hour

MICROS_PER_HOUR = 3_600_000_000


def listing_freshness(sightings: DataFrame) -> DataFrame:
    """Listings per search run and day of first sighting, by what became of them.

    A listing counts once in its search: as opened if it ever was, else as still listed if
    the search's last round shows it, else as disappeared. Mean hours run from the first
    sighting to the first opening, or to the last sighting of those that disappeared.
    """
    listings = sightings.groupBy("search_code", "listing_id").agg(
        F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"),
        F.min("opened_at").alias("first_opened"), F.max("round_no").alias("round_no"),
    )
    last = sightings.groupBy(F.col("search_code").alias("search")).agg(F.max("round_no").alias("last_round"))
    opened = F.col("first_opened").isNotNull()
    listed = ~opened & F.coalesce(F.col("round_no") == F.col("last_round"), F.lit(False))
    kinds = listings.join(last, F.col("search_code").eqNullSafe(F.col("search"))).select(
        "search_code", local_day(F.col("first_seen")).alias("day"), opened.alias("opened"), listed.alias("listed"),
        (F.unix_micros(F.coalesce("first_opened", "last_seen")) - F.unix_micros("first_seen")).alias("stay"),
    )
    gone = ~F.col("opened") & ~F.col("listed")

    def hours(kind):
        return F.try_divide(F.sum(F.when(kind, F.col("stay"))), F.count_if(kind & F.col("stay").isNotNull())) / MICROS_PER_HOUR

    return kinds.groupBy("search_code", "day").agg(
        F.count("*").alias("listings"), F.count_if("opened").alias("opened"), F.count_if(gone).alias("disappeared"),
        F.count_if("listed").alias("still_listed"), hours(F.col("opened")).alias("mean_hours_to_open"),
        hours(gone).alias("mean_hours_to_disappear"),
    )


def daily_crawl_loss(sightings: DataFrame) -> DataFrame:
    """Per search run and hour of day: listings that a crawl once a day at that hour would miss.

    A round's hour is that of its first page, in the business zone. A crawl at an hour sees what
    the search's rounds of that hour show. Of the listings that first appear between the first
    and the last of those rounds, the ones that none of them shows are missed.
    """
    rounds = sightings.groupBy("search_code", "round_no").agg(F.min("seen_at").alias("began"))
    rounds = rounds.select("search_code", "round_no", local_hour(F.col("began")).alias("crawl_hour"))
    hours = rounds.groupBy("search_code", "crawl_hour").agg(
        F.count(F.lit(1)).alias("crawls"), F.min("round_no").alias("first"), F.max("round_no").alias("last"))
    # One row per listing, with the hours (24 at most) at which it is shown.
    shown = sightings.join(rounds, ["search_code", "round_no"]).groupBy("search_code", "listing_id").agg(
        F.min("round_no").alias("appears"), F.collect_set("crawl_hour").alias("shown_at"))
    found = shown.join(hours, "search_code").where(F.col("appears").between(F.col("first"), F.col("last"))).groupBy(
        "search_code", "crawl_hour").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(~F.array_contains("shown_at", F.col("crawl_hour"))).alias("missed"))
    zero = F.lit(0).cast("bigint")
    return hours.join(found, ["search_code", "crawl_hour"], "left").select(
        "search_code", "crawl_hour", "crawls",
        F.coalesce("listings", zero).alias("listings"), F.coalesce("missed", zero).alias("missed"),
        F.try_divide("missed", "listings").alias("missed_share"),
    )
