"""Warehouse set-up, bulk loads, the staged export, dashboard tables and reports on made-up postings."""

import datetime as dt
import tempfile
from collections import Counter

import pytest

from pyspark.sql import functions as F

from builders import default_dims, landing_frame, log_rows
from jobmart.plans import jobs, reports, warehouse
from jobmart.plans.summary import merge_company_summary
from jobmart.sources.dimension_files import DECLARED
from jobmart.sources.lake import WAREHOUSE_SCHEMA


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def folder(spark):
    """Stored tables with five made-up postings on three days."""
    path = tempfile.mkdtemp(prefix="tables-")
    name = "Acme, Data\n4.0"
    files = {
        "Raw_20230301.json": [{"CompanyName": name, "CompanyYearFounded": "40000", "EasyApply": 'a\nb "c"'}],
        "Raw_20230302.json": [{"CompanyName": "Acme Data\n3.1", "EasyApply": ""}],
        "Raw_20230310.json": [{"CompanyName": name, "JobSalary": "$80K - $100K"}, {"CompanyName": name},
                              {"CompanyName": "Other", "JobLocation": "Nowhere, TX"}],
    }
    rows = [row for file, records in files.items() for row in log_rows(records, file)]
    landing_frame(spark, rows).write.parquet(f"{path}/raw_postings.parquet")
    for table, dim in default_dims(spark).items():
        missing = {n: F.lit(None).cast(t) for n, t, _ in DECLARED[table] if n not in dim.columns}
        dim.withColumns(missing).write.parquet(f"{path}/{table}.parquet")
    return path


def test_setting_up_a_warehouse_again_changes_nothing(spark, folder):
    root = tempfile.mkdtemp(prefix="wh-")
    first = warehouse.set_up_warehouse(spark, folder, root)
    rows = {(r.table_name, r.column_name): r for r in first.collect()}
    assert len({t for t, _ in rows}) == 10
    assert rows["fact", "batch_date"].position == len(WAREHOUSE_SCHEMA) and rows["fact", "batch_date"].data_type == "date"
    assert rows["fact", "citykey"].data_type == "smallint" and rows["fact", "date"].table_rows == jobs.build_star_fact(spark, folder).count()
    assert rows["dim_size", "size"].table_rows == spark.read.parquet(f"{folder}/dim_size.parquet").count()
    assert bag(warehouse.set_up_warehouse(spark, folder, root)) == bag(first)


def test_parquet_load_keeps_names_and_appends(spark, folder):
    root = tempfile.mkdtemp(prefix="load-")
    once = bag(warehouse.load_fact_from_parquet(spark, folder, root))
    years = {(r.companyname, r.batch_date): r.companyyearfounded for r in warehouse.load_fact_from_parquet(spark, folder, root).collect()}
    assert years["Acme, Data", dt.date(2023, 3, 1)] is None  # beyond a smallint
    assert years["Acme Data", dt.date(2023, 3, 2)] == 1999
    again = bag(spark.table("warehouse.fact"))
    assert sum(once.values()) >= 5 and again == Counter({row: 2 * n for row, n in once.items()})


def test_staged_export_equals_the_fact(spark, folder):
    staged, fact = warehouse.stage_fact_export(spark, folder), jobs.build_star_fact(spark, folder)
    types = dict(staged.dtypes)
    assert types["date"] == "date" and types["sql"] == "boolean" and types["companyage"] == "smallint" and "batch_date" not in types
    same = ["companyname", "easyapply", "citykey", "averagesalary"]
    assert bag(staged.select("date", *same)) == bag(fact.select("batch_date", *same))
    assert {"a\nb \"c\"", "", None} <= {r.easyapply for r in staged.collect()}


def test_refreshing_twice_gives_the_same_dashboard(spark, folder):
    root = tempfile.mkdtemp(prefix="dash-")
    first = bag(warehouse.refresh_dashboard_tables(spark, folder, root))
    assert bag(warehouse.refresh_dashboard_tables(spark, folder, root)) == first
    totals = {name: postings for name, _, postings in first}
    assert totals["companies"] == totals["salaries"] == jobs.build_star_fact(spark, folder).count()
    assert spark.table("dashboard.companies").count() == next(n for name, n, _ in first if name == "companies")


def test_company_summary_day_by_day(spark, folder):
    merged = merge_company_summary(spark, folder)
    assert bag(merged) == bag(jobs.company_summary(spark, folder).select(merged.columns))


def test_reposted_roles(spark, folder):
    found = jobs.reposted_roles(spark, folder).collect()
    assert [(r.companyname, r.postings, r.days, r.first_day, r.last_day, r.longest_gap) for r in found] == [
        ("Acme Data", 4, 3, dt.date(2023, 3, 1), dt.date(2023, 3, 10), 8)]


def test_days_between_are_zero(spark):
    days = spark.createDataFrame([(dt.date(2024, 2, 28), 3), (dt.date(2024, 3, 2), 5)], "day date, postings long")
    assert [tuple(r) for r in reports.every_day(days).orderBy("day").collect()] == [
        (dt.date(2024, 2, 28), 3), (dt.date(2024, 2, 29), 0), (dt.date(2024, 3, 1), 0), (dt.date(2024, 3, 2), 5)]
