"""HTML extraction on hand-made pages. All names and texts are made up for the tests."""

import pyarrow as pa
from pyspark.sql import types as T

from jobmart.sources import html_text as H
from jobmart.sources import pages as P

POSTING = (
    '<html><head><title>x</title><script>var t = "<div class=\\"css-87uc0g\\">Fake</div>";</script>'
    '<style>.a{}</style></head><body>'
    '<div id="MainCol"><div><ul>'
    + "".join(
        f'<li class="react-job-listing" data-id="{i}"><div><div><a><div>'
        f'<div class="css-8wag7x">Co {i}</div><div class="job-title">T{i}</div>'
        f'<div class="location">L</div><div class="salary-estimate"></div>'
        f'<div>{"<div>Easy Apply</div>" if i == 3 else ""}</div></div></a></div></div></li>'
        for i in (1, 2, 3)
    )
    + '</ul></div></div>'
    '<div id="JDCol"><div><article><div><div><div><div><div>'
    '<div class="css-16nw49e"><div class="css-87uc0g">Acme &amp; Sons'
    '<div class="css-1m5m32b">4.2</div></div></div><div></div>'
    '<div><div><div>Acme &amp; Sons</div><div>Senior   Data\nEngineer</div></div></div>'
    '<div class="css-56kyx5">Austin, TX</div><div class="css-1xe2xww">$80K - $120K (Jobboard est.)</div>'
    '</div></div></div></div>'
    '<div class="jobDescriptionContent desc"><p>First line<p>Second <b>bold</b> line<br>Third</div>'
    '</article></div></div>'
    '<div id="EmpBasicInfo"><div><div>'
    '<div><span>Size</span><span>51 to 200 Employees</span></div>'
    '<div><span>Founded</span><span>1999</span></div>'
    '<div><span>Type</span><span>Company - Private</span></div>'
    '<div><span>Industry</span><span>Insurance Carriers</span></div>'
    '<div><span>Sector</span><span>Insurance</span></div>'
    '</div></div></div></body></html>'
)


def test_posting_fields_by_class_path_and_box():
    f = P.posting_fields(POSTING)
    assert f["CompanyName"] == "Acme & Sons\n4.2"
    assert f["CompanyRating"] == "4.2"
    assert f["JobTitle"] == "Senior Data Engineer"
    assert f["JobLocation"] == "Austin, TX"
    assert f["JobSalary"] == "$80K - $120K (Jobboard est.)"
    assert f["EasyApply"] == "Easy Apply"
    assert f["JobDescription"] == "First line\nSecond bold line\nThird"
    assert (f["CompanySize"], f["CompanyYearFounded"], f["CompanyType"]) == (
        "51 to 200 Employees", "1999", "Company - Private")
    assert (f["CompanyIndustry"], f["CompanySector"], f["CompanyRevenue"]) == (
        "Insurance Carriers", "Insurance", None)


def test_missing_box_shifts_later_values():
    page = POSTING.replace('<div><span>Founded</span><span>1999</span></div>', "")
    f = P.posting_fields(page)
    assert f["CompanyYearFounded"] == "Company - Private"
    assert f["CompanySector"] is None


def test_listings_skip_script_markup_and_cut_off_listing():
    got = P.listings(POSTING)
    assert [x["listing_id"] for x in got] == [1, 2, 3]
    assert [x["easy_apply"] for x in got] == [False, False, True]
    assert got[0]["salary"] is None and got[0]["rating"] is None
    cut = POSTING[: POSTING.index('data-id="3"') + 40]
    assert [x["listing_id"] for x in P.listings(cut)] == [1, 2]


def test_rating_span_left_out_of_company():
    page = ('<ul><li class="react-job-listing x" data-id="7"><div class="css-8wag7x">'
            'Blue Co <span class="r">3.9</span></div></li></ul>')
    (item,) = P.listings(page)
    assert (item["company"], item["rating"]) == ("Blue Co", 3.9)


def test_footer_and_text_rules():
    assert P.footer_text('<div class="paginationFooter">Page 3 of 30</div>') == "Page 3 of 30"
    assert P.footer_text("<p>no footer") is None
    root = H.parse("<div>a&nbsp;&nbsp; b<p>c<p>d</div><div>\n\n</div>")
    assert H.text_of(root) == "a b\nc\nd"


def test_jobs_on_stored_pages(spark, small):
    from jobmart.plans import crawl
    fields = crawl.extract_posting_fields(spark, small)
    assert fields.count() == spark.read.parquet(f"{small}/posting_pages.parquet").count()
    counts = crawl.result_page_counts(spark, small).collect()
    assert all(c.page_count is None or c.page_count > 0 for c in counts)
    listings = crawl.explode_result_listings(spark, small)
    assert listings.where("position < 1").count() == 0


def test_listing_page_agreement_counts_each_listing_once(spark, small):
    from jobmart.plans import crawl
    rows = crawl.listing_page_agreement(spark, small).collect()
    coverage = {r.search_code: r for r in crawl.crawl_coverage(spark, small).collect()}
    for r in rows:
        assert r.opened_listings == coverage[r.search_code].opened or \
            r.opened_listings <= coverage[r.search_code].distinct_listings
        for c in ("same_company", "same_title", "same_location", "same_salary"):
            assert 0 <= r[c] <= r.opened_listings


def test_coverage_parses_each_page_once(spark, tmp_path):
    """Made-up result pages: two with listings, one of them repeated, and one cut off."""
    def page(ids, footer):
        items = "".join(f'<li class="react-job-listing" data-id="{i}"><div class="job-title">T</div></li>' for i in ids)
        return f"<ul>{items}</ul>" + (f'<div class="paginationFooter">Page 1 of {footer}</div>' if footer else "")

    rows = [(1, "a", page([1, 2, 2], 3)), (2, "a", page([2, 3, "x"], 4)), (3, "a", "<li class=react-job-"), (4, "b", page([], None))]
    spark.createDataFrame(rows, "page_id long, search_code string, html string").write.parquet(f"{tmp_path}/search_pages.parquet")
    spark.createDataFrame([(2,), (2,), (9,)], "listing_id long").write.parquet(f"{tmp_path}/posting_pages.parquet")
    from jobmart.plans import crawl
    found = crawl.crawl_coverage(spark, str(tmp_path))
    assert sorted(tuple(r) for r in found.collect()) == [("a", 3, 4, 6, 3, 1), ("b", 1, None, 0, 0, 0)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_pages_are_handed_back_a_few_at_a_time():
    class Pages:  # stands for a table whose rows all come in one batch
        schema = {"page_id": T.StructField("page_id", T.LongType())}

        def select(self, *columns):
            return self

        def mapInArrow(self, function, schema):
            size = 2 * P.PAGES_AT_ONCE + 1
            return list(function([pa.RecordBatch.from_pydict({"page_id": range(size), "html": ["<p>made up</p>"] * size})]))

    parts = P.extract_posting_fields(Pages())
    assert [len(p) for p in parts] == [P.PAGES_AT_ONCE, P.PAGES_AT_ONCE, 1]
    assert [*pa.Table.from_batches(parts)["page_id"].to_pylist()] == [*range(2 * P.PAGES_AT_ONCE + 1)]
