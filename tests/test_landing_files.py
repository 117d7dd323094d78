"""Raw landing files: reading arrays at any depth, unfinished uploads, bad names."""

import json
import os
import tempfile

from jobmart.sources.landing_files import (
    quarantined_landing_files,
    read_raw_landing,
    register_raw_table,
)
from jobmart.vocab import RAW_FIELDS


def write_array(path, records):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        json.dump([{f: r.get(f) for f in RAW_FIELDS} for r in records], fh, ensure_ascii=False)


def test_read_raw_landing_tree(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    # made-up postings
    write_array(f"{root}/landing/q1/Raw_20230719.json",
                [{"CompanyName": "Acme\n4.0", "JobTitle": "Engineer", "CompanyRating": "4.0"},
                 {"CompanyName": "Ünïcode Co\r\nx", "JobDescription": "line one\nline two"}])
    write_array(f"{root}/landing/q2/deeper/Raw_20240229.json", [{"JobTitle": "Leap"}])
    write_array(f"{root}/landing/q1/Raw_20230720.json.part", [{"JobTitle": "Unfinished"}])
    write_array(f"{root}/landing/q1/Raw_20231340.json", [{"JobTitle": "Bad date"}])
    rows = read_raw_landing(spark, root).collect()
    got = sorted((r.source_file, str(r.batch_date), r.JobTitle or "") for r in rows)
    assert got == [
        ("landing/q1/Raw_20230719.json", "2023-07-19", ""),
        ("landing/q1/Raw_20230719.json", "2023-07-19", "Engineer"),
        ("landing/q2/deeper/Raw_20240229.json", "2024-02-29", "Leap"),
    ]
    texts = {r.CompanyName for r in rows}
    assert "Ünïcode Co\r\nx" in texts
    bad = [r.source_file for r in quarantined_landing_files(spark, root).collect()]
    assert bad == ["landing/q1/Raw_20231340.json"]


def test_register_raw_table_types(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    write_array(f"{root}/q/Raw_20230719.json",
                [{"CompanyRating": "4.1", "CompanyYearFounded": "1999"},
                 {"CompanyRating": "n/a", "CompanyYearFounded": " 1999"},
                 {"CompanyRating": None, "CompanyYearFounded": "١٩٩٩"}])
    table = register_raw_table(spark, root)
    again = register_raw_table(spark, root)
    rows = sorted(((r.companyrating, r.companyyearfounded) for r in table.collect()),
                  key=lambda t: (t[0] is None, t))
    assert rows == [(4.1, 1999), (None, None), (None, None)]
    assert again.count() == 3
    assert table.columns == [f.lower() for f in RAW_FIELDS]
