"""Small hand-made inputs for tests. All company names and texts are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from jobmart.vocab import INDUSTRIES, RAW_FIELDS, REVENUES, SECTORS, SIZES

LOG_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("record_no", T.IntegerType()),
    ]
    + [T.StructField(f, T.StringType()) for f in RAW_FIELDS]
)

BASE = {
    "CompanyName": "Acme Data\n4.0",
    "JobTitle": "Analyst",
    "JobLocation": "Austin, TX",
    "EasyApply": None,
    "JobDescription": "plain text",
    "JobSalary": None,
    "CompanyRating": "4.0",
    "CompanySize": "51 to 200 Employees",
    "CompanyType": "Company - Private",
    "CompanySector": "Insurance",
    "CompanyYearFounded": "1999",
    "CompanyIndustry": "Insurance Carriers",
    "CompanyRevenue": "$1 to $5 million (USD)",
}

LANDED = dt.datetime(2023, 7, 20, 3, 0, 0)


def log_rows(records, source_file="landing/q1/Raw_20230719.json", landed_at=LANDED):
    """Landing-log rows: each record is a dict overriding fields of BASE."""
    rows = []
    for i, rec in enumerate(records):
        full = {**BASE, **rec}
        rows.append((source_file, landed_at, i, *[full[f] for f in RAW_FIELDS]))
    return rows


def landing_frame(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def default_dims(spark):
    """The documented default dimension rows: key 0 is the fallback label."""
    def simple(key, label, labels):
        schema = T.StructType([T.StructField(key, T.ShortType()), T.StructField(label, T.StringType())])
        return spark.createDataFrame(
            [(0, "Other / Unknown")] + [(i + 1, v) for i, v in enumerate(labels)], schema
        )

    cities = spark.createDataFrame(
        [(0, "Other / Unknown", "Other / Unknown"), (1, "Remote", "Remote"),
         (2, "Austin", "TX"), (3, "New York", "NY"), (4, "Portland", "OR")],
        "citykey short, cityname string, stateabbrev string",
    )
    states = spark.createDataFrame(
        [(0, "Other / Unknown", "Other / Unknown"), (1, "Remote", "Remote"),
         (2, "Maine", "ME"), (3, "New York", "NY"), (4, "Oregon", "OR"), (5, "Texas", "TX")],
        "statekey short, statename string, stateabbrev string",
    )
    return {
        "dim_cities": cities,
        "dim_states": states,
        "dim_size": simple("sizekey", "size", SIZES),
        "dim_type": simple("typekey", "type", ("Private", "Public", "Other")),
        "dim_revenue": simple("revenuekey", "revenue", REVENUES),
        "dim_sector": simple("sectorkey", "sector", SECTORS),
        "dim_industry": simple("industrykey", "industry", INDUSTRIES),
        "dim_education": simple("educationkey", "education", ("Undergraduate", "Masters", "PhD or higher")),
        "dim_experience": simple("experiencekey", "experience", ("Entry", "Mid", "Senior")),
    }
