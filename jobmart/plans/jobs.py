"""Runnable jobs: each takes a session and the folder holding the stored tables.

These are the entry points a scheduler calls. Each returns a lazy DataFrame
(writing jobs return what they wrote, read back from the written table).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.functions.dates import is_json_file
from jobmart.functions.salary import salary_columns
from jobmart.operators import keywords, landing, places, profile, quality, sightings, star
from jobmart.operators.clean import cleaning_audit as audit_records
from jobmart.operators.clean import clean_postings
from jobmart.operators.landing import current_records, raw_records
from jobmart.operators.star import denormalize_star as denormalize
from jobmart.plans import reports
from jobmart.plans.flow import (
    clean_from_log,
    enriched_from_log,
    fact_from_log,
    load_inputs,
)
from jobmart.sources.landing_files import typed_records
from jobmart.sources.tables import landing_log, read_dimensions, read_table


def _fact(spark, folder):
    log, dims = load_inputs(spark, folder)
    return fact_from_log(log, dims), dims


def enrich_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched postings of the current raw files."""
    return enriched_from_log(landing_log(spark, folder))


def build_star_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The star-schema fact of the current raw files."""
    return _fact(spark, folder)[0]


def clean_postings_view(spark: SparkSession, folder: str) -> DataFrame:
    """Clean postings of the current raw files (not written anywhere)."""
    return clean_from_log(landing_log(spark, folder))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension key and label problems."""
    return quality.check_primary_keys(read_dimensions(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys without a dimension row."""
    fact, dims = _fact(spark, folder)
    return quality.check_foreign_keys(fact, dims)


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days spanning the fact."""
    return reports.date_dimension(_fact(spark, folder)[0])


def late_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Every upload with its delay and re-upload flag."""
    return landing.late_landings(landing_log(spark, folder))


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day counts of dropped records and rejected values."""
    log = landing_log(spark, folder)
    return audit_records(current_records(raw_records(log), log))


def repeated_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean postings repeated on the same day."""
    log = landing_log(spark, folder)
    return quality.repeated_postings(clean_postings(raw_records(log)), lambda rows: current_records(rows, log))


def reconcile_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day raw, clean and fact row counts."""
    log, dims = load_inputs(spark, folder)
    records = current_records(raw_records(log), log)
    return quality.reconcile_zones(records, clean_from_log(log), fact_from_log(log, dims))


def denormalize_star(spark: SparkSession, folder: str) -> DataFrame:
    """The fact with every key replaced by its labels."""
    fact, dims = _fact(spark, folder)
    return denormalize(fact, dims)


def filter_by_skills(spark: SparkSession, folder: str, skills=("python", "sql"),
                     how: str = "all") -> DataFrame:
    """Fact postings needing all (or any) of the chosen skills."""
    return reports.filter_by_skills(_fact(spark, folder)[0], skills, how)


def description_search(spark: SparkSession, folder: str, phrase: str = "kafka") -> DataFrame:
    """Clean postings whose description mentions a phrase."""
    log = landing_log(spark, folder)
    hits = reports.description_search(clean_postings(raw_records(log)), phrase, landing.RECORD_KEY)
    return current_records(hits, log)


def company_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-company postings, rating, salary and active span."""
    return reports.company_summary(_fact(spark, folder)[0])


def skill_demand_trend(spark: SparkSession, folder: str, grain: str = "month") -> DataFrame:
    """Skill mentions and share per period."""
    return reports.skill_demand_trend(_fact(spark, folder)[0], grain)


def requirement_trend(spark: SparkSession, folder: str, grain: str = "month") -> DataFrame:
    """Postings per period by education and experience."""
    fact, dims = _fact(spark, folder)
    return reports.requirement_trend(fact, dims, grain)


def salary_trend(spark: SparkSession, folder: str, grain: str = "month") -> DataFrame:
    """Salaried postings and salary range per period."""
    return reports.salary_trend(_fact(spark, folder)[0], grain)


def slice_by_dimensions(spark: SparkSession, folder: str,
                        by=("sector", "experience")) -> DataFrame:
    """Postings and mean salary by chosen dimension attributes."""
    fact, dims = _fact(spark, folder)
    return reports.slice_by_dimensions(fact, dims, by)


def seniority_salary_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Postings and mean salary per seniority level."""
    fact, dims = _fact(spark, folder)
    return reports.seniority_salary_summary(fact, dims)


def daily_posting_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled daily postings, companies and salaried postings."""
    return reports.daily_posting_counts(_fact(spark, folder)[0])


def top_hiring_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten companies by postings per month, ties kept."""
    return reports.top_hiring_companies(_fact(spark, folder)[0])


def new_companies_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Active and first-time companies per month."""
    return reports.new_companies_per_month(_fact(spark, folder)[0])


def remote_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly share of remote postings."""
    return reports.remote_share_trend(enrich_postings(spark, folder))


def skill_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """How often each pair of skills is asked for together."""
    return reports.skill_cooccurrence(_fact(spark, folder)[0])


def salary_by_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary with and without each skill."""
    return reports.salary_by_skill(_fact(spark, folder)[0])


def salary_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Postings, mean and median salary per state."""
    fact, dims = _fact(spark, folder)
    return reports.salary_by_state(fact, dims)


def rolling_skill_share(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 28-day skill share for every calendar day."""
    return reports.rolling_skill_share(_fact(spark, folder)[0])


def skill_share_change(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month change of skill shares."""
    return reports.skill_share_change(_fact(spark, folder)[0])


def company_salary_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Companies ranked by mean salary within sectors."""
    fact, dims = _fact(spark, folder)
    return reports.company_salary_rank(fact, dims)


def education_experience_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Postings by education and experience as a pivot."""
    fact, dims = _fact(spark, folder)
    return reports.education_experience_matrix(fact, dims)


def skill_demand_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Skill share per state."""
    fact, dims = _fact(spark, folder)
    return reports.skill_demand_by_state(fact, dims)


def skill_rank_by_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Skills ranked by demand per experience level."""
    fact, dims = _fact(spark, folder)
    return reports.skill_rank_by_experience(fact, dims)


def approx_salary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based salary quantiles per experience level."""
    fact, dims = _fact(spark, folder)
    return reports.approx_salary_quantiles(fact, dims)


def approx_distinct_companies(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct companies per month."""
    return reports.approx_distinct_companies(_fact(spark, folder)[0])


def company_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Company spellings grouped by a normalised form."""
    return reports.company_name_variants(_fact(spark, folder)[0])


def dimension_domains(spark: SparkSession, folder: str) -> DataFrame:
    """The labels that each validated dimension accepts in postings."""
    return star.dimension_domains(read_dimensions(spark, folder))


def listing_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """How long listings of watched searches stay before they are opened or disappear."""
    return sightings.listing_freshness(read_table(spark, folder, "listing_sightings"))


def route_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where each landed raw file goes, by its name."""
    return landing.route_landed_files(landing_log(spark, folder))


def reposted_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Roles that a company posts again on later days."""
    return reports.reposted_roles(clean_postings_view(spark, folder))


def unmatched_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Posting values that the dimensions lack."""
    return reports.unmatched_labels(enrich_postings(spark, folder), read_dimensions(spark, folder))


def weekly_skill_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Skill share per state and ISO week."""
    fact, dims = _fact(spark, folder)
    return reports.weekly_skill_share_by_state(fact, dims)


def salary_by_company_size(spark: SparkSession, folder: str) -> DataFrame:
    """Median salary by company size band and seniority."""
    fact, dims = _fact(spark, folder)
    return reports.salary_by_company_size(fact, dims)


def daily_crawl_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Listings that a crawl once a day would miss, per watched search and hour."""
    return sightings.daily_crawl_loss(read_table(spark, folder, "listing_sightings"))


def locate_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings and pay per city, each posting placed by city and state together."""
    log = landing_log(spark, folder)
    rows = clean_postings(raw_records(log)).select(
        "joblocation", salary_columns(F.col("jobsalary"))["averagesalary"].alias("averagesalary"), *landing.MERGE_KEY)
    return places.locate_postings(current_records(rows, log), read_table(spark, folder, "dim_cities"))


def keyword_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The words through which the skill, education and seniority keywords match."""
    log = landing_log(spark, folder)
    hits = keywords.keyword_hits(clean_postings(raw_records(log)), landing.MERGE_KEY)
    return keywords.keyword_match_audit(current_records(hits, log))


def profile_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the raw, clean and curated tables with its type and what it holds."""
    log, dims = load_inputs(spark, folder)
    finished = log.where(is_json_file(F.col("source_file")))
    raw = typed_records(finished, landing.RECORD_KEY)
    clean = clean_postings(raw_records(log))
    fact = fact_from_log(log, dims)

    def cells(rows, keep=()):
        schema = rows.drop(*landing.RECORD_KEY).schema
        return schema, rows.select(profile.column_cells(schema).alias("cells"), *keep)

    raw_schema, raw_cells = cells(raw, landing.RECORD_KEY)
    latest = landing.latest_uploads(finished)
    clean_schema, clean_cells = cells(clean, landing.MERGE_KEY)
    zones = {
        "raw": (raw_schema, raw_cells.dropDuplicates(list(landing.RECORD_KEY)).join(latest, ["source_file", "landed_at"])),
        "clean": (clean_schema, current_records(clean_cells, log)),
        "curated": cells(fact),
    }
    return reduce(DataFrame.union, [
        profile.profile_columns(rows, schema).select(F.lit(zone).alias("zone"), "*") for zone, (schema, rows) in zones.items()])
