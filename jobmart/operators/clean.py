"""Raw records to clean postings.

The order of the rules is observable and kept as is:

1. drop records without a company name, then those without a title or location;
2. keep the year founded only when it is all ASCII digits *before* stripping,
   so ``' 1999 '`` is rejected;
3. strip white space of every kind from both ends of every string;
4. cells equal to ``Unknown`` or ``Unknown / Non-Applicable`` become NULL;
5. size, type, sector, industry and revenue outside their vocabularies become NULL;
6. the rating becomes a number, and ``date`` the scrape day as ``MM-dd-yyyy``.

Every rule is a native column expression; the whole step is one projection and
one filter, so it pipelines with the scan and with enrichment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.dates import us_date_text
from jobmart.functions.text import (
    all_ascii_digits,
    keep_if_in,
    null_if_in,
    strip_outer,
    to_number,
)
from jobmart.vocab import CATEGORY_DOMAINS, MISSING_MARKERS, RAW_FIELDS

CLEAN_OUTPUT = tuple(f.lower() for f in RAW_FIELDS) + ("date", "batch_date")


def survives_cleaning(df: DataFrame):
    """Row condition of the two drop rules, on raw (unstripped) fields."""
    return (
        F.col("CompanyName").isNotNull()
        & F.col("JobTitle").isNotNull()
        & F.col("JobLocation").isNotNull()
    )


def cleaned_value(field: str):
    """The clean value of one raw field, before the vocabulary check."""
    raw = F.col(field)
    if field == "CompanyYearFounded":
        raw = F.when(all_ascii_digits(raw), raw)
    return null_if_in(strip_outer(raw), MISSING_MARKERS)


def clean_postings(records: DataFrame) -> DataFrame:
    """Validate and normalise raw records (13 fields plus ``batch_date``).

    Any other columns (such as the record key) pass through after the 15 clean
    columns.
    """
    kept = records.where(survives_cleaning(records))
    cols = {}
    for field in RAW_FIELDS:
        name = field.lower()
        value = cleaned_value(field)
        if name in CATEGORY_DOMAINS:
            value = keep_if_in(value, CATEGORY_DOMAINS[name])
        if name == "companyrating":
            value = to_number(value)
        cols[name] = value
    cols["date"] = us_date_text(F.col("batch_date"))
    extra = [c for c in records.columns if c not in RAW_FIELDS and c != "batch_date"]
    return kept.select(
        *[v.alias(k) for k, v in cols.items()], F.col("batch_date"), *extra
    )


def category_rejected(field: str):
    """True when a category cell is a real value that its vocabulary lacks."""
    value = cleaned_value(field)
    return value.isNotNull() & ~value.isin(*CATEGORY_DOMAINS[field.lower()])


def cleaning_audit(records: DataFrame) -> DataFrame:
    """Per scrape day: records, the drops by rule, and rejected values.

    ``records`` are distinct current records with ``batch_date``. One pass with
    conditional counts; the per-day aggregate is combined map-side.
    """
    no_company = F.col("CompanyName").isNull()
    no_title_loc = ~no_company & (F.col("JobTitle").isNull() | F.col("JobLocation").isNull())
    kept = ~no_company & ~no_title_loc
    year_rejected = kept & F.col("CompanyYearFounded").isNotNull() & cleaned_value(
        "CompanyYearFounded"
    ).isNull()
    cat_rejected = None
    for field in ("CompanySize", "CompanyType", "CompanySector", "CompanyIndustry", "CompanyRevenue"):
        r = category_rejected(field)
        cat_rejected = r if cat_rejected is None else (cat_rejected | r)
    cat_rejected = kept & cat_rejected

    def n(cond):
        return F.count_if(cond).cast("bigint")

    return records.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("records"),
        n(no_company).alias("no_company"),
        n(no_title_loc).alias("no_title_or_location"),
        n(kept).alias("kept"),
        n(year_rejected).alias("year_rejected"),
        n(cat_rejected).alias("category_rejected"),
    )
