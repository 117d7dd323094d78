"""Stored pages to rows: posting fields, result listings and page counts.

Spark has no HTML parser, so each page is parsed by the small helper in
``html_text`` inside ``mapInArrow``: every task parses only its own pages. Only a few of
them are Python objects at a time, whatever the size of the batches Spark sends. The result
is an ordinary DataFrame (the listings of a page come back as an array and are exploded by Spark).
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from jobmart.sources import html_text as H
from jobmart.vocab import RAW_FIELDS

# The page parsers run in Python workers. Shipping these two modules by value with
# each task means executors need no copy of this package installed.
cloudpickle.register_pickle_by_value(H)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Where the scraper reads each posting field on a job view page: by class token,
# by an exact class attribute, or by a path of (tag, position) steps from an id.
POSTING_SELECTORS = {
    "CompanyName": ("class", "css-87uc0g"),
    "JobTitle": ("path", "JDCol", "div/article/div/div[1]/div/div/div[1]/div[3]/div[1]/div[2]"),
    "JobLocation": ("class", "css-56kyx5"),
    "EasyApply": ("path", "MainCol", "div[1]/ul/li[3]/div/div/a/div[1]/div[5]/div"),
    "JobDescription": ("class_attr", "div", "jobDescriptionContent desc"),
    "JobSalary": ("class", "css-1xe2xww"),
    "CompanyRating": ("class", "css-1m5m32b"),
    "CompanySize": ("box", 1),
    "CompanyType": ("box", 3),
    "CompanySector": ("box", 5),
    "CompanyYearFounded": ("box", 2),
    "CompanyIndustry": ("box", 4),
    "CompanyRevenue": ("box", 6),
}

# Pages whose fields a task holds before it hands them back to Spark.
PAGES_AT_ONCE = 64

# Company boxes: the n-th box under div#EmpBasicInfo, value in its second span.
_BOX_PATH = "div[1]/div/div[{n}]/span[2]"


def _select(root, selector):
    kind = selector[0]
    if kind == "class":
        return H.by_class(root, selector[1])
    if kind == "class_attr":
        return H.by_class_attr(root, selector[1], selector[2])
    if kind == "path":
        return H.by_path(root, selector[1], H.path(selector[2]))
    if kind == "box":
        return H.by_path(root, "EmpBasicInfo", H.path(_BOX_PATH.format(n=selector[1])), "div")
    raise ValueError(selector)


def posting_fields(html: str, selectors=None) -> dict:
    """The 13 posting fields of one job view page (NULL where nothing matches)."""
    root = H.parse(html)
    return {name: H.text_of(_select(root, sel))
            for name, sel in (selectors or POSTING_SELECTORS).items()}


def _parsed(pages: DataFrame, parse, fields: list[T.StructField], keep) -> DataFrame:
    """``page_id``, the page's own columns ``keep`` and what ``parse`` reads from its HTML.

    Each page is parsed once, and its own columns travel with it, so nothing has to be
    joined back to the pages.
    """
    own = ["page_id", *keep]
    schema = T.StructType([pages.schema[c] for c in own] + fields)
    found = to_arrow_schema(T.StructType(fields))

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), PAGES_AT_ONCE):
                part = batch.slice(at, PAGES_AT_ONCE)
                rows = [parse(h) for h in part.column("html").to_pylist()]
                columns = [pa.array([r[f.name] for r in rows], f.type) for f in found]
                yield pa.RecordBatch.from_arrays(part.columns[: len(own)] + columns, names=own + found.names)

    return pages.select(*own, "html").mapInArrow(run, schema)


def extract_posting_fields(pages: DataFrame, selectors=None, keep=()) -> DataFrame:
    """One row per stored job page: ``page_id``, the columns ``keep`` and the 13 posting fields."""
    return _parsed(pages, lambda h: posting_fields(h, selectors),
                   [T.StructField(f, T.StringType()) for f in RAW_FIELDS], keep)


def _number(text):
    try:
        v = float(text)
    except (TypeError, ValueError):
        return None
    return v if v == v else None


def _integer(text):
    try:
        return int(text.strip())
    except (AttributeError, ValueError):
        return None


def listings(html: str) -> list[dict]:
    """Complete job listings of a search-results page, in document order."""
    return _listings(H.parse(html))


def _listings(root) -> list[dict]:
    out = []
    for el in root.iter():
        if el.tag != "li" or "react-job-listing" not in el.classes or not el.closed:
            continue
        box = H.by_class(el, "css-8wag7x")
        rating_el = None
        if box is not None:
            rating_el = next((c for c in box.iter() if c.tag == "span"), None)
        company = H.text_of(box, skip=rating_el) if box is not None else None

        def field(token):
            t = H.text_of(H.by_class(el, token))
            return t or None

        out.append({
            "listing_id": _integer(el.attrs.get("data-id")),
            "company": company or None,
            "rating": _number(H.text_of(rating_el)) if rating_el is not None else None,
            "title": field("job-title"),
            "location": field("location"),
            "salary": field("salary-estimate"),
            "easy_apply": any(H.text_of(d) == "Easy Apply" for d in el.iter() if d is not el),
        })
    return out


LISTING_TYPE = T.ArrayType(T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("company", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("title", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("salary", T.StringType()),
    T.StructField("easy_apply", T.BooleanType()),
]))


def footer_text(html: str) -> str | None:
    """Text of the first pagination footer of a page."""
    return _footer(H.parse(html))


def _footer(root) -> str | None:
    return H.text_of(H.by_class(root, "paginationFooter"))


def result_page(html: str) -> dict:
    """The listings and the footer of one search-results page."""
    root = H.parse(html)
    return {"items": _listings(root), "footer": _footer(root)}


def read_result_pages(pages: DataFrame, keep=()) -> DataFrame:
    """One row per stored results page: ``page_id``, the columns ``keep``, page count and listings.

    The page count is the last token of the footer, as an integer; ``items`` is the array of
    listings in page order.
    """
    fields = [T.StructField("items", LISTING_TYPE), T.StructField("footer", T.StringType())]
    count = F.substring_index("footer", " ", -1).try_cast("int")
    return _parsed(pages, result_page, fields, keep).select("page_id", *keep, count.alias("page_count"), "items")


def explode_listings(pages: DataFrame, keep=()) -> DataFrame:
    """One row per listing per stored results page, with its 1-based position."""
    return read_result_pages(pages, keep).select(
        "page_id", *keep, F.posexplode("items").alias("pos", "item")
    ).select(
        "page_id", *keep, (F.col("pos") + 1).cast("int").alias("position"),
        "item.listing_id", "item.company", "item.rating", "item.title",
        "item.location", "item.salary", "item.easy_apply",
    )


def page_counts(pages: DataFrame) -> DataFrame:
    """Announced number of result pages: last token of the footer, as an integer."""
    return read_result_pages(pages).select("page_id", "page_count")
