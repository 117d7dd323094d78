"""Value rules against plain-Python versions, on generated text; error bounds of sketches."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobmart.functions.classify import first_tier, flag
from jobmart.functions.salary import salary_columns
from jobmart.functions.text import strip_outer
from jobmart.vocab import EXPERIENCE_TIERS, SKILLS

ALPHABET = st.sampled_from(list(" \t\n\r\x0b\x0c\x1c\x1f\xa0 　$K.-,0123456789aIiXr") +
                           ["Per Hour", " - ", "K", "$", " (Jobboard est.)", "Employer Provided Salary:"])
TEXT = st.lists(ALPHABET, max_size=12).map("".join)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


# Spark's numeric cast ignores any characters up to U+0020 around the number.
CAST_TRIMS = "".join(chr(c) for c in range(0x21))


def py_number(t):
    t = t.strip(CAST_TRIMS)
    # Python's float() also maps Unicode spaces and digits to ASCII; Spark does not.
    if not t or not t.isascii():
        return None
    try:
        v = float(t)
    except ValueError:
        return None
    return None if math.isinf(v) and "inf" not in t.lower() else v


def py_bound(b):
    if b.endswith("K"):
        return py_number(b.replace("K", "000"))
    v = py_number(b)
    return None if v is None else v * 2080


def py_salary(s):
    s = s.replace("Employer Provided Salary:", "").replace(" (Jobboard est.)", "")
    s = s.split(" Per Hour")[0].replace("$", "")
    parts = s.split(" - ")
    lo, hi = py_bound(parts[0].strip(" ")), py_bound(parts[-1].strip(" "))
    return lo, hi


def run_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", expr(F.col("v"))).orderBy("i").collect()]


@given(st.lists(TEXT, min_size=1, max_size=60))
@SETTINGS
def test_strip_matches_python_isspace(spark, values):
    got = run_column(spark, values, strip_outer)
    assert got == [v.strip() for v in values]


@given(st.lists(TEXT, min_size=1, max_size=60))
@SETTINGS
def test_salary_matches_python(spark, values):
    cols = salary_columns(F.col("v"))
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", cols["minsalary"], cols["maxsalary"]).orderBy("i").collect()
    for v, r in zip(values, rows):
        lo, hi = py_salary(v)
        # Python accepts a few spellings Spark's cast does not (and the reverse),
        # such as '1_0' or '1d'; the generated text avoids both.
        assert (r[1], r[2]) == (lo, hi), v


@given(st.lists(st.text(alphabet="aeilmnrsdjvtu IVX", max_size=20), min_size=1, max_size=60))
@SETTINGS
def test_seniority_matches_python(spark, titles):
    got = run_column(spark, titles, lambda c: first_tier(F.lower(c), EXPERIENCE_TIERS))
    for t, g in zip(titles, got):
        low = t.lower()
        want = next((lab for lab, kws in EXPERIENCE_TIERS if any(k in low for k in kws)),
                    "Other / Unknown")
        assert g == want


def test_skill_flags_never_null(spark):
    df = spark.createDataFrame([(None,), ("",), ("PySpark and SQL",)], "v string")
    rows = df.select(*[flag(F.lower("v"), s).alias(s) for s in SKILLS]).collect()
    assert all(r[s] in (0, 1) for r in rows for s in SKILLS)
    assert rows[2]["spark"] == 1 and rows[2]["sql"] == 1 and rows[0]["sql"] == 0


def test_approx_quantiles_within_rank_bound(spark, odd):
    from jobmart.plans import jobs
    from jobmart.plans.flow import fact_of
    fact = fact_of(spark, odd)
    dims_exp = spark.read.parquet(f"{odd}/dim_experience.parquet")
    labelled = fact.where("averagesalary IS NOT NULL").join(
        dims_exp, fact.experiencekey == dims_exp.experiencekey, "left").toPandas()
    for r in jobs.approx_salary_quantiles(spark, odd).collect():
        g = labelled[labelled.experience.isna()] if r.experience is None \
            else labelled[labelled.experience == r.experience]
        vals = sorted(g.averagesalary)
        n = len(vals)
        assert r.salaried_postings == n
        for q, est in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            positions = [i + 1 for i, v in enumerate(vals) if v == est]
            assert positions, (q, est)
            assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark, odd):
    from jobmart.plans import jobs
    from jobmart.plans.flow import fact_of
    pdf = fact_of(spark, odd).select(
        F.trunc("batch_date", "month").alias("m"), "companyname").toPandas()
    exact = pdf.groupby("m").companyname.nunique()
    for r in jobs.approx_distinct_companies(spark, odd).collect():
        assert abs(r.approx_companies - exact[r.month_start]) <= 0.05 * exact[r.month_start]


def test_name_form_matches_python(spark):
    names = ["Acme, Inc.", "ACME  inc", "Zürich Data GmbH", "Co", "Beta Co. Ltd.", "Señor-Labs LLC",
             "Delta Corporation Inc", "42 Labs", "   "]
    df = spark.createDataFrame([(n,) for n in names], "companyname string")
    from jobmart.plans.reports import company_name_variants
    got = {r.companyname: r.form for r in company_name_variants(df).collect()}
    legal = {"inc", "llc", "corp", "corporation", "co", "ltd", "gmbh"}
    for n in names:
        toks = re.findall(r"[^\W_]+", n.lower())
        while toks and toks[-1] in legal:
            toks.pop()
        assert got[n] == " ".join(toks), n


FIELD_TEXT = st.one_of(st.none(), st.text(max_size=30), TEXT)


@given(st.lists(st.fixed_dictionaries({f: FIELD_TEXT for f in (
    "CompanyName", "JobTitle", "JobLocation", "EasyApply", "JobDescription", "JobSalary",
    "CompanyRating", "CompanySize", "CompanyType", "CompanySector", "CompanyYearFounded",
    "CompanyIndustry", "CompanyRevenue")}), min_size=1, max_size=40))
@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
def test_no_field_value_breaks_the_flow(spark, records):
    from builders import default_dims, landing_frame, log_rows
    from jobmart.plans.flow import enriched_from_log, fact_from_log

    log = landing_frame(spark, log_rows(records))
    enriched = enriched_from_log(log).collect()
    fact = fact_from_log(log, default_dims(spark)).collect()
    # the default dimensions hold each label once, so lookups keep the row count
    assert len(fact) == len(enriched)
    assert all(r[s] in (0, 1) for r in fact for s in SKILLS)
    assert all(r.citykey is not None and r.typekey is not None for r in fact)
