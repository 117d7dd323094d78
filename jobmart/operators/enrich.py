"""Clean postings to enriched postings: location, company, salary, age, levels, skills.

One projection of native expressions. The description is lower-cased once and
every classifier reads that value, so Spark evaluates it once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.classify import first_tier, flag
from jobmart.functions.salary import salary_columns
from jobmart.functions.text import first_token, last_token
from jobmart.vocab import EDUCATION_TIERS, ENRICHED_COLUMNS, EXPERIENCE_TIERS, SKILLS


def company_name(c, keep_commas: bool = False):
    """First line of the name, commas removed unless asked to keep them, trimmed."""
    first_line = F.substring_index(c, "\n", 1)
    if not keep_commas:
        first_line = F.translate(first_line, ",", "")
    return F.trim(first_line)


def enrich_postings(clean: DataFrame, keep_commas: bool = False) -> DataFrame:
    """Derive the enriched columns from clean postings.

    Columns not among the 15 clean ones (such as a record key) pass through at the
    end. ``keep_commas`` keeps commas in company names, as the Parquet-curated
    variant of the fact does.
    """
    lowered = clean.withColumns(
        {"_desc": F.lower("jobdescription"), "_title": F.lower("jobtitle")}
    )
    derived = {
        "companyname": company_name(F.col("companyname"), keep_commas),
        "companytype": last_token(F.col("companytype"), " - "),
        "jobcity": first_token(F.col("joblocation"), ","),
        "jobstate": last_token(F.col("joblocation"), ","),
        **salary_columns(F.col("jobsalary")),
        "companyage": (
            F.year("batch_date") - F.col("companyyearfounded").try_cast("int")
        ).cast("int"),
        "educationlevel": first_tier(F.col("_desc"), EDUCATION_TIERS),
        "experiencelevel": first_tier(F.col("_title"), EXPERIENCE_TIERS),
    }
    for skill in SKILLS:
        derived[skill] = flag(F.col("_desc"), skill)
    clean_cols = set(
        ("companyname jobtitle joblocation easyapply jobdescription jobsalary "
         "companyrating companysize companytype companysector companyyearfounded "
         "companyindustry companyrevenue date batch_date _desc _title").split()
    )
    extra = [c for c in clean.columns if c not in clean_cols]
    out = [
        (derived[c] if c in derived else F.col(c)).alias(c) for c in ENRICHED_COLUMNS
    ]
    return lowered.select(*out, *extra)
