"""Values and states that only show after a restart or in unusual fields."""

import datetime

import pytest
from pyspark.sql import functions as F

from jobmart.functions.salary import salary_columns
from jobmart.plans.summary import CompanySummary
from jobmart.sources.lake import CSV_OPTIONS


def test_salaries_that_are_no_numbers(spark):
    rows = spark.createDataFrame([("NaN",), ("Infinity",), ("$80K - $NaN",), ("$10 - $20 Per Hour",)], "s string")
    found = [tuple(r) for r in rows.select(*(c.alias(n) for n, c in salary_columns(F.col("s")).items())).collect()]
    assert found == [(None,) * 3, (None,) * 3, (80000.0, None, None), (20800.0, 41600.0, 31200.0)]


@pytest.mark.parametrize("text", ["Easy\nApply", "Easy\r\nApply", "name\r", "a\rb"])
def test_line_breaks_in_curated_fields(spark, tmp_path, text):
    path = str(tmp_path / "rows")
    spark.createDataFrame([(text, "next")], "a string, b string").write.options(**CSV_OPTIONS).csv(path)
    assert [tuple(r) for r in spark.read.schema("a string, b string").options(**CSV_OPTIONS).csv(path).collect()] == [(text, "next")]


def test_company_summary_goes_on_in_a_new_process(spark, tmp_path):
    day = datetime.date(2023, 7, 1)
    rows = [(day, "A", 4.0, 90000.5), (day + datetime.timedelta(1), "B", None, None), (day + datetime.timedelta(1), "A", 2.0, None)]
    fact = spark.createDataFrame(rows, "batch_date date, companyname string, companyrating double, averagesalary double")
    for d in (day, day + datetime.timedelta(1), day):
        found = CompanySummary(spark, str(tmp_path)).merge(fact, [d])  # a new object knows no version
    assert {r.companyname: r.postings for r in found.collect()} == {"A": 2, "B": 1}


def test_company_summary_recomputes_companies_of_repeated_days_only(spark, tmp_path):
    first, second = datetime.date(2023, 7, 1), datetime.date(2023, 7, 2)
    kinds = "batch_date date, companyname string, companyrating double, averagesalary double"
    fact = spark.createDataFrame([(first, "A", 4.0, 90000.5), (first, "B", None, None), (second, "A", 2.0, None)], kinds)
    later = spark.createDataFrame([(first, "C", 1.0, 10.0)], kinds)  # the first day, uploaded again
    summary, affected = CompanySummary(spark, str(tmp_path)), tmp_path / "affected"
    summary.merge(fact, [first])
    found = summary.merge(fact, [second])
    assert {tuple(r) for r in found.collect()} == {
        ("A", 2, 2, 3.0, 1, 90000.5, first, second), ("B", 1, 0, None, 0, None, first, first)}
    assert not affected.exists()
    found = summary.merge(later, [first])
    assert {tuple(r) for r in found.collect()} == {
        ("A", 1, 1, 2.0, 0, None, second, second), ("C", 1, 1, 1.0, 1, 10.0, first, first)}
    assert len(list(affected.iterdir())) == 1
