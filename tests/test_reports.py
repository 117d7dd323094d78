"""Reports checked against brute-force pandas over the same (small) fact."""

import itertools
import math

import pandas as pd
import pytest

from jobmart.plans import jobs, reports
from jobmart.plans.flow import load_inputs, fact_from_log
from jobmart.vocab import SKILLS


@pytest.fixture(scope="module")
def built(spark, odd):
    log, dims = load_inputs(spark, odd)
    fact = fact_from_log(log, dims)
    return fact, dims, fact.toPandas(), {k: v.toPandas() for k, v in dims.items()}


def close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return abs(a - b) <= 1e-6 * max(1.0, abs(b))


def test_company_summary(built):
    fact, _, pdf, _ = built
    got = {r.companyname: r for r in reports.company_summary(fact).collect()}
    assert set(got) == set(pdf.companyname)
    for name, g in pdf.groupby("companyname"):
        r = got[name]
        assert r.postings == len(g)
        assert r.rated_postings == g.companyrating.notna().sum()
        assert r.salaried_postings == g.averagesalary.notna().sum()
        if r.salaried_postings:
            assert close(r.mean_salary, g.averagesalary.mean())
        assert r.first_day == g.batch_date.min() and r.last_day == g.batch_date.max()


def test_salary_by_state_median_is_exact(built):
    fact, dims, pdf, pdims = built
    st = pdims["dim_states"][["statekey", "stateabbrev", "statename"]]
    joined = pdf.merge(st, on="statekey", how="left")
    got = {(r.stateabbrev, r.statename): r for r in reports.salary_by_state(fact, dims).collect()}
    for key, g in joined.groupby(["stateabbrev", "statename"], dropna=False):
        key = tuple(None if pd.isna(k) else k for k in key)
        r = got[key]
        assert r.postings == len(g)
        sal = g.averagesalary.dropna()
        assert r.salaried_postings == len(sal)
        if len(sal):
            assert close(r.median_salary, float(sal.median()))


def test_top_hiring_ranks_keep_ties(built):
    fact, _, pdf, _ = built
    got = {(r.month_start, r.companyname): r.rank for r in reports.top_hiring_companies(fact).collect()}
    pdf = pdf.assign(month=pdf.batch_date.map(lambda d: d.replace(day=1)))
    counts = pdf.groupby(["month", "companyname"]).size()
    want = {}
    for month, c in counts.groupby(level=0):
        for (m, name), n in c.items():
            rank = 1 + int((c > n).sum())
            if rank <= 10:
                want[(m, name)] = rank
    assert got == want


def test_skill_cooccurrence(built):
    fact, _, pdf, _ = built
    got = {(r.skill_a, r.skill_b): r for r in reports.skill_cooccurrence(fact).collect()}
    assert len(got) == 66
    for a, b in itertools.combinations(SKILLS, 2):
        both = int(((pdf[a] == 1) & (pdf[b] == 1)).sum())
        either = int(((pdf[a] == 1) | (pdf[b] == 1)).sum())
        assert (got[(a, b)].both, got[(a, b)].either) == (both, either)


def test_rolling_share_matches_window(built):
    fact, _, pdf, _ = built
    rows = reports.rolling_skill_share(fact).where("skill = 'python'").collect()
    days = sorted(r.day for r in rows)
    assert days == [min(pdf.batch_date) + pd.Timedelta(days=i) for i in range(len(days))] or \
        len(days) == (max(pdf.batch_date) - min(pdf.batch_date)).days + 1
    for r in rows[:40]:
        lo = r.day - pd.Timedelta(days=27)
        w = pdf[(pdf.batch_date >= lo) & (pdf.batch_date <= r.day)]
        assert r.window_postings == len(w)
        assert r.window_mentions == int((w.python == 1).sum())


def test_filter_by_skills_laws(spark, odd):
    all_rows = jobs.filter_by_skills(spark, odd, ("Python", "SQL"), "all").count()
    any_rows = jobs.filter_by_skills(spark, odd, ("python", "sql"), "any").count()
    one_all = jobs.filter_by_skills(spark, odd, ("dbt",), "all").count()
    one_any = jobs.filter_by_skills(spark, odd, ("dbt",), "any").count()
    assert all_rows <= any_rows
    assert one_all == one_any


def test_check_foreign_keys_empty_and_primary_keys_found(spark, odd):
    assert jobs.check_foreign_keys(spark, odd).count() == 0
    problems = {(r.table_name, r.problem) for r in jobs.check_primary_keys(spark, odd).collect()}
    assert ("dim_size", "repeated label") in problems


def test_company_name_forms(spark):
    df = spark.createDataFrame(
        [("Acme, Inc.",), ("ACME inc",), ("acme",), ("Acme Holdings GmbH Co",), ("Inc.",)],
        "companyname string")
    got = {r.companyname: (r.form, r.variants) for r in reports.company_name_variants(df).collect()}
    assert got["Acme, Inc."] == ("acme", 3)
    assert got["acme"] == ("acme", 3)
    assert got["Acme Holdings GmbH Co"] == ("acme holdings", 1)
    assert got["Inc."] == ("", 1)
