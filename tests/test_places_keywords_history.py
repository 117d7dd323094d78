"""Placing postings, words behind keywords, company versions and column profiles, on made-up rows."""

import datetime as dt

from jobmart.operators import keywords, places, profile
from jobmart.plans import reports

CITIES = "citykey short, cityname string, stateabbrev string, statename string, lat double, lon double, city_pop2019 long"


def test_each_posting_lies_in_one_city(spark):
    cities = spark.createDataFrame([
        (0, "Other / Unknown", None, None, None, None, None),
        (1, "Portland", "OR", "Oregon", 45.5, -122.7, 650),
        (2, "Portland", "ME", "Maine", 43.7, -70.3, 66),
        (3, "Austin", "TX", "Texas", 30.3, -97.7, 978),
        (3, "Austin", "TX", "Texas", 30.3, -97.7, 978),  # loaded twice
        (4, "New York", "NY", "New York", 40.7, -74.0, 8336),
    ], CITIES)
    postings = spark.createDataFrame([
        ("Portland, or", 10.0), ("PORTLAND , Maine", None), ("Portland", 1.0), ("austin", 4.0), ("Austin,", 6.0),
        ("Brooklyn, New York, NY", 7.0), ("Austin, OR", None), (None, None), ("", 2.0),
    ], "joblocation string, averagesalary double")
    rows = {r.citykey: (r.postings, r.salaried_postings, r.mean_salary) for r in places.locate_postings(postings, cities).collect()}
    assert rows == {1: (1, 1, 10.0), 2: (1, 0, None), 3: (2, 2, 5.0), 4: (1, 1, 7.0), 0: (4, 2, 1.5)}
    lacking = places.locate_postings(postings, cities.where("citykey > 0")).where("citykey is null").collect()
    assert [(r.cityname, r.postings) for r in lacking] == [(None, 4)]
    assert places.locate_postings(postings.limit(0), cities).count() == 0


def test_words_behind_keywords(spark):
    postings = spark.createDataFrame([
        ("Laws, laws and AWS!", "Lead engineer"), ("in-laws", "Engineer II"), (None, None), ("", "x"),
    ], "jobdescription string, jobtitle string")
    found = {(r.classifier, r.keyword, r.word): (r.whole_word, r.postings, r.sole_postings)
             for r in keywords.keyword_match_audit(keywords.keyword_hits(postings)).collect()}
    assert found == {
        ("skill", "aws", "laws"): (False, 2, 1), ("skill", "aws", "aws"): (True, 1, 0),
        ("experience", "lead", "lead"): (True, 1, 1), ("experience", "i", "engineer"): (False, 2, 1),
        ("experience", "i", "ii"): (False, 1, 0), ("experience", "ii", "ii"): (True, 1, 1),
    }


def test_company_versions_follow_changes(spark):
    def posting(day, size, sector=None, name="Acme"):
        return (name, dt.date(2023, 3, day), size, "Private", sector, None, None)

    rows = [
        posting(1, "b"), posting(1, "a"),  # tied: the first in order
        posting(2, None), posting(2, None),  # not stated: stays
        posting(5, "b"), posting(5, "b"), posting(5, "a"),
        posting(9, "b", "Legal"), posting(9, None), posting(3, "c", name=""), posting(4, "c", name=None),
    ]
    schema = "companyname string, batch_date date, " + ", ".join(f"{a} string" for a in reports.COMPANY_ATTRIBUTES)
    found = reports.company_history(spark.createDataFrame(rows, schema)).orderBy("companyname", "version").collect()
    assert [(r.companyname, r.version, r.companysize, r.companysector, r.valid_from.day, r.valid_to and r.valid_to.day)
            for r in found] == [("", 1, "c", None, 3, None), ("Acme", 1, "a", None, 1, 4),
                                ("Acme", 2, "b", None, 5, 8), ("Acme", 3, "b", "Legal", 9, None)]


def test_profile_counts_each_column(spark):
    long = "x" * 70
    rows = spark.createDataFrame([("a", 0.0), ("a", -0.0), (" 　", None), ("", 1.5), (None, 1.5), (long, 2.0), (long + "y", 2.0)],
                                 "name string, pay double")

    def profiled(df):
        cells = df.select(profile.column_cells(df.schema).alias("cells"))
        return [tuple(r) for r in profile.profile_columns(cells, df.schema).orderBy("position").collect()]

    assert profiled(rows) == [(1, "name", "string", 7, 1, 2, 5, 71), (2, "pay", "double", 7, 1, 0, 3, None)]
    assert profiled(rows.limit(0)) == [(1, "name", "string", 0, 0, 0, 0, None), (2, "pay", "double", 0, 0, 0, 0, None)]
