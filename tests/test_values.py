"""Value rules of cleaning, enrichment and lookups, on hand-made records."""

import datetime as dt

import pytest

from builders import default_dims, landing_frame, log_rows
from jobmart.plans.flow import clean_from_log, enriched_from_log, fact_from_log


def run(spark, records, what="enriched"):
    log = landing_frame(spark, log_rows(records))
    if what == "clean":
        df = clean_from_log(log)
    elif what == "fact":
        df = fact_from_log(log, default_dims(spark))
    else:
        df = enriched_from_log(log)
    return df


SALARIES = [
    ("$80K - $120K (Jobboard est.)", 80000, 120000, 100000),
    ("Employer Provided Salary:$95K", 95000, 95000, 95000),
    ("Employer Provided Salary:$45.50 - $60.00 Per Hour", 94640, 124800, 109720),
    ("$50.00 Per Hour (Jobboard est.)", 104000, 104000, 104000),
    ("$92.5K - $100K", 92.5, 100000, 50046.25),
    ("$120K - $80K", 120000, 80000, 100000),
    ("$900K - $1M", 900000, None, None),
    ("$70K - $90K (Employer est.)", 70000, None, None),
    ("$5000", 10400000, 10400000, 10400000),
    ("$85,000", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
]


def tagged(spark, records, dims=None):
    """Enriched rows (and the fact when ``dims`` is given) tagged by record number."""
    from jobmart.operators.clean import clean_postings
    from jobmart.operators.enrich import enrich_postings
    from jobmart.operators.landing import raw_records
    from jobmart.operators.star import build_fact

    log = landing_frame(spark, log_rows(records))
    enriched = enrich_postings(clean_postings(raw_records(log)))
    if dims is not None:
        return {r.record_no: r for r in build_fact(enriched, dims).collect()}
    return {r.record_no: r for r in enriched.collect()}


def test_salary_rules(spark):
    got = tagged(spark, [{"JobSalary": s} for s, *_r in SALARIES])
    for i, (_, lo, hi, avg) in enumerate(SALARIES):
        r = got[i]
        assert (r.minsalary, r.maxsalary, r.averagesalary) == (lo, hi, avg), SALARIES[i]


def test_location_and_keys(spark):
    cases = [
        ("Austin, TX", "Austin", "TX", 2, 5),
        ("Remote", "Remote", "Remote", 1, 1),
        ("Portland, ME", "Portland", "ME", 4, 2),
        ("Brooklyn, New York, NY", "Brooklyn", "NY", 0, 3),
        ("New York", "New York", "New York", 3, 0),
        ("austin, tx", "austin", "tx", 0, 0),
    ]
    recs = [{"JobLocation": loc} for loc, *_r in cases]
    e = tagged(spark, recs)
    f = tagged(spark, recs, default_dims(spark))
    for i, (_, city, state, ck, sk) in enumerate(cases):
        assert (e[i].jobcity, e[i].jobstate) == (city, state)
        assert (f[i].citykey, f[i].statekey) == (ck, sk)


def test_null_location_row_dropped_and_null_key(spark):
    recs = [{"JobLocation": None}, {"JobTitle": None}, {"CompanyName": None}, {}]
    assert run(spark, recs, "clean").count() == 1


def test_company_names(spark):
    cases = [
        ("Acme, Inc.\n4.1", "Acme Inc."),
        ("\n Globex\t", "Globex"),
        (" Unknown ", "Other / Unknown"),
        ("unknown", "unknown"),
        ("  ", ""),
    ]
    recs = [{"CompanyName": n} for n, _ in cases] + [{"CompanyName": None}]
    fact = run(spark, recs, "fact")
    got = sorted(r.companyname for r in fact.collect())
    assert got == sorted(v for _, v in cases)


def test_company_types(spark):
    cases = [
        ("Company - Private", "Private", 1),
        (" Company - Public ", "Public", 2),
        ("Other", "Other", 3),
        ("Nonprofit Organization", None, 0),
        ("Unknown", None, 0),
    ]
    f = tagged(spark, [{"CompanyType": t} for t, *_r in cases], default_dims(spark))
    e = tagged(spark, [{"CompanyType": t} for t, *_r in cases])
    for i, (_, label, key) in enumerate(cases):
        assert f[i].typekey == key
        assert (e[i].companytype == label) or label is None


def test_year_founded_and_age(spark):
    cases = [("1999", 24), ("2030", -7), (" 1999 ", None), ("1999\n", None),
             ("Company - Private", None), ("", None), (None, None), ("١٩٩٩", None)]
    got = tagged(spark, [{"CompanyYearFounded": y} for y, _ in cases])
    for i, (_, age) in enumerate(cases):
        assert got[i].companyage == age, cases[i]


@pytest.mark.parametrize("title,level", [
    ("Senior Data Engineer", "Senior"), ("Data Engineer IV", "Senior"),
    ("Privacy Analyst", "Senior"), ("Associate Manager", "Senior"),
    ("Data Engineer III", "Mid"), ("Middleware Developer", "Mid"),
    ("Data Engineer", "Entry"), ("Jr Data Analyst", "Entry"),
    ("Data Analyst", "Other / Unknown"),
])
def test_experience_level(spark, title, level):
    assert run(spark, [{"JobTitle": title}]).first().experiencelevel == level


@pytest.mark.parametrize("text,level,flags", [
    ("PhD or Masters; Python and SQL", "PhD or higher", "sql python"),
    ("Scrum master for scalable JavaScript apps", "Masters", "scala java"),
    ("Bachelors; Spark, Airflow, dbt, batch on GCP or Azure", "Undergraduate",
     "gcp dbt azure batch spark airflow"),
    ("Bachelor's degree; privacy laws; upstream NoSQL", "Other / Unknown", "stream sql aws"),
    ("Ph.D. preferred", "Other / Unknown", ""),
    (None, "Other / Unknown", ""),
])
def test_description_classifiers(spark, text, level, flags):
    from jobmart.vocab import SKILLS
    r = run(spark, [{"JobDescription": text}]).first()
    assert r.educationlevel == level
    assert {s for s in SKILLS if r[s] == 1} == set(flags.split())
    assert all(r[s] in (0, 1) for s in SKILLS)


def test_strip_sentinels_and_vocab(spark):
    rec = {"CompanySize": "  10000+ Employees\x1f", "CompanySector": "insurance",
           "CompanyRevenue": "Unknown / Non-Applicable", "CompanyRating": "N/A",
           "EasyApply": " Easy Apply\r\n", "JobTitle": "Unknown"}
    r = run(spark, [rec], "clean").first()
    assert r.companysize == "10000+ Employees"
    assert r.companysector is None
    assert r.companyrevenue is None
    assert r.companyrating is None
    assert r.easyapply == "Easy Apply"
    assert r.jobtitle is None
    assert r.date == "07-19-2023"


def test_current_upload_and_copies(spark):
    first = log_rows([{"JobTitle": "old"}], landed_at=dt.datetime(2023, 7, 20))
    later = log_rows([{"JobTitle": "new"}, {"JobTitle": "new"}],
                     landed_at=dt.datetime(2023, 7, 25))
    copy = later[:1]
    bad = log_rows([{}], source_file="landing/q1/Raw_20231340.json")
    part = log_rows([{}], source_file="landing/q1/Raw_20230719.json.part")
    log = landing_frame(spark, first + later + copy + bad + part)
    titles = sorted(r.jobtitle for r in clean_from_log(log).collect())
    assert titles == ["new", "new"]


def test_repeated_label_multiplies_and_missing_fallback(spark):
    dims = default_dims(spark)
    dims["dim_cities"] = dims["dim_cities"].unionByName(
        spark.createDataFrame([(9, "Portland", "ME")], "citykey short, cityname string, stateabbrev string"))
    dims["dim_type"] = dims["dim_type"].where("type != 'Other / Unknown'")
    log = landing_frame(spark, log_rows([{"JobLocation": "Portland, ME", "CompanyType": "bogus"}]))
    rows = fact_from_log(log, dims).collect()
    assert sorted(r.citykey for r in rows) == [4, 9]
    assert all(r.typekey is None for r in rows)
