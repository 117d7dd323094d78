"""Jobs over the stored pages: extraction, listings, crawl coverage and page-to-fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.functions.dates import business_day_text
from jobmart.operators.clean import clean_postings
from jobmart.plans.batches import write_curated
from jobmart.session import job_root
from jobmart.sources import pages as P
from jobmart.sources.lake import Lake
from jobmart.sources.landing_files import read_day_batches, read_landed, write_day_batches
from jobmart.sources.tables import read_dimensions, stored_pages
from jobmart.vocab import RAW_FIELDS


def extract_posting_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The 13 posting fields of every stored job page."""
    return P.extract_posting_fields(stored_pages(spark, folder, "posting_pages"))


def explode_result_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing on every stored search-results page, in page order."""
    return P.explode_listings(stored_pages(spark, folder, "search_pages"))


def result_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Announced number of result pages, from each page's footer."""
    return P.page_counts(stored_pages(spark, folder, "search_pages"))


def crawl_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per search run: pages stored, pages announced, listings and listings opened.

    Each page is parsed once. Its listings are counted per listing id, and the page itself
    counts with its first listing, or alone when it has none.
    """
    search = P.read_result_pages(stored_pages(spark, folder, "search_pages"), ["search_code"])
    listed = search.select("search_code", "page_count", F.posexplode_outer("items").alias("pos", "item"))
    per_listing = listed.groupBy("search_code", F.col("item.listing_id").alias("listing_id")).agg(
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("pages"),
        F.max("page_count").alias("announced_pages"),
        F.count("pos").alias("listings"),
    )
    opened_ids = stored_pages(spark, folder, "posting_pages").select(
        F.col("listing_id").alias("_opened")).distinct()
    return per_listing.join(
        opened_ids, F.col("listing_id") == F.col("_opened"), "left"
    ).groupBy("search_code").agg(
        F.sum("pages").alias("pages"),
        F.max("announced_pages").alias("announced_pages"),
        F.sum("listings").alias("listings"),
        F.count("listing_id").alias("distinct_listings"),
        F.count("_opened").alias("opened"),
    )


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted posting records with the business day their page was fetched."""
    fields = P.extract_posting_fields(stored_pages(spark, folder, "posting_pages"), keep=["fetched_at"])
    return fields.withColumn("raw_day", business_day_text(F.col("fetched_at"))).drop("fetched_at")


def land_raw_batches(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land the records of stored job pages as one raw JSON batch per scrape day.

    Returns the landed records read back: ``raw_day`` and the 13 fields.
    """
    root = root or job_root(spark, "landing")
    write_day_batches(page_records(spark, folder), root, job_root(spark, "landing-staging"))
    return read_day_batches(spark, root)


def pages_to_fact(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stored job pages to fact rows: extract, land per day, clean, enrich and encode.

    Writes the raw landing, the clean zone and the curated zone under one root and
    returns the curated fact.
    """
    lake = Lake(spark, root or job_root(spark, "pages"))
    landing = f"{lake.root}/landing/raw"
    write_day_batches(page_records(spark, folder), landing, f"{lake.root}/landing/_staging")
    records = read_landed(spark, landing).where(F.col("batch_date").isNotNull())
    clean = clean_postings(records.select(*RAW_FIELDS, "batch_date"))
    lake.replace_days(clean, lake.clean_table())
    table = write_curated(lake, read_dimensions(spark, folder), fmt="csv")
    return lake.rows(table)


def listing_page_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per search run: opened listings whose job page agrees with the result listing.

    A listing shown on several result pages, or a job page fetched several times,
    is first reduced to one row per listing id (the first place it was listed; the
    latest fetch of its page), so the comparison is a one-to-one join and never
    pairs every sighting with every fetch. Company names compare on the first line
    of the page's name block (the rating sits on the second line).
    """
    search = stored_pages(spark, folder, "search_pages")
    listed = P.explode_listings(search, ["search_code", "page_no"]).where(
        F.col("listing_id").isNotNull())
    first_seen = listed.groupBy("listing_id").agg(
        F.min(F.struct("search_code", "page_no", "position", "company", "title",
                       "location", "salary")).alias("l")
    ).select("listing_id", "l.*")
    pages = stored_pages(spark, folder, "posting_pages")
    fetched = P.extract_posting_fields(pages, keep=["listing_id", "fetched_at"])
    latest = fetched.groupBy("listing_id").agg(
        F.max(F.struct("fetched_at", "page_id", "CompanyName", "JobTitle", "JobLocation",
                       "JobSalary")).alias("p")
    ).select("listing_id", "p.*")
    pairs = first_seen.join(latest, "listing_id")
    same = {
        "same_company": F.substring_index("CompanyName", "\n", 1) == F.col("company"),
        "same_title": F.col("JobTitle") == F.col("title"),
        "same_location": F.col("JobLocation") == F.col("location"),
        "same_salary": F.col("JobSalary") == F.col("salary"),
    }
    return pairs.groupBy("search_code").agg(
        F.count(F.lit(1)).alias("opened_listings"),
        *[F.count_if(c).cast("bigint").alias(n) for n, c in same.items()],
    )
