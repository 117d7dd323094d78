"""Spark jobs compared with reference SQL run by DuckDB over the same files."""

import datetime as dt
import os
from collections import Counter
from importlib import resources

import duckdb
import pytest

from jobmart.plans import jobs, warehouse
from jobmart.plans.reference_sql import COMPANY_HISTORY_SQL
from jobmart.sources.tables import DIMENSIONS


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in [d.table for d in DIMENSIONS] + ["raw_postings"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_dimension_key_problems(spark, data_dir, which):
    folder = os.path.join(data_dir, which)
    sql = resources.files("jobmart.operators").joinpath("dimension_key_problems.sql").read_text()
    _, want = duck(folder, sql)
    got = jobs.check_primary_keys(spark, folder).collect()
    assert bag(got) == bag(want)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_company_dimension_matches_reference_sql(spark, data_dir, which):
    folder = os.path.join(data_dir, which)
    cols, want = duck(folder, COMPANY_HISTORY_SQL)
    got = warehouse.company_history(spark, folder)
    assert cols == got.columns and bag(got.collect()) == bag(want)
    assert bag(spark.table("warehouse.dim_company").collect()) == bag(want)
