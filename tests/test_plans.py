"""Plan shape: what runs where, and which shuffles the flow pays for."""

import contextlib
import datetime as dt
import io
import re
import tempfile

from pyspark.sql import functions as F

from jobmart.plans import jobs
from jobmart.plans.flow import clean_from_log, fact_of
from jobmart.sources.tables import landing_log


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_fact_flow_stays_in_the_jvm_with_broadcast_lookups(spark, small):
    text = plan_text(fact_of(spark, small))
    assert "Python" not in text
    assert len(re.findall(r"BroadcastHashJoin LeftOuter", text)) == 16
    # rows are hashed on the record key once, which merges copies; the only other
    # shuffle is the per-file latest upload
    shuffles = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", text)
    assert len(shuffles) == 2, shuffles
    assert any("record_no" in s for s in shuffles)


def carried(plan: str) -> str:
    """The columns that go into each shuffle and sort, from a formatted plan."""
    return "\n".join(re.findall(r"\(\d+\) (?:Exchange|Sort)\n(Input \[\d+\]: \[.*\])", plan))


def test_descriptions_stay_out_of_shuffles_at_any_size(spark, small):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in (fact_of(spark, small), jobs.cleaning_audit(spark, small), jobs.description_search(spark, small)):
            columns = carried(plan_text(df))
            assert "record_no" in columns
            assert "description" not in columns.lower()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_day_filter_passes_below_the_merge(spark, small):
    day = dt.date(2023, 7, 19)
    clean = clean_from_log(landing_log(spark, small), by_day=True).where(F.col("batch_date") == F.lit(day))
    plan = clean._jdf.queryExecution().optimizedPlan().toString()
    merge = plan.index("RepartitionByExpression")
    assert "2023-07-19" not in plan[:merge]
    assert "2023-07-19" in plan[merge:]


def test_null_filters_reach_the_scan(spark, small):
    text = plan_text(fact_of(spark, small))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)
    assert any("IsNotNull(CompanyName)" in p and "IsNotNull(JobLocation)" in p for p in pushed)


def test_reports_aggregate_before_the_shuffle(spark, small):
    text = plan_text(jobs.company_summary(spark, small))
    assert "HashAggregate" in text
    assert re.search(r"Functions \[\d+\]: \[partial_count", text)
