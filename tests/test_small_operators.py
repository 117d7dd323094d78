"""Zone helpers, routing of landed names, dimension domains."""

import datetime as dt
import tempfile

from builders import default_dims
from jobmart.operators.landing import route_landed_files
from jobmart.operators.star import dimension_domains


def test_landed_files_go_to_the_tables_of_their_decoded_names(spark):
    keys = ["landing/q1/Raw_20230719.json", "landing/q%201/Raw_20231340.json", "q/Raw_20230719%2Ejson", "q/Raw%5F2023071%39.v2.json",
            "q+1/Raw+20230719.json", "Raw_20230719.JSON", "Raw_20230719.json.part", "q/Raw_2023+719.json", "q/abc.json", "q/Raw_202307199.json", "q/%C3%A9.json"]
    log = spark.createDataFrame([(k,) for k in keys * 2], "source_file string")
    found = route_landed_files(log)
    day = dt.date(2023, 7, 19)
    assert sorted(tuple(r) for r in found.collect()) == sorted([
        (keys[0], "Raw_20230719", "Clean_20230719", day, False),
        (keys[1], "Raw_20231340", "Clean_20231340", None, True),
        (keys[2], "Raw_20230719", "Clean_20230719", day, False),
        (keys[3], "Raw_20230719", "Clean_20230719", day, False),
        (keys[4], "Raw 20230719", "Clean_20230719", day, False),
        (keys[7], "Raw_2023 719", "Clean_2023 719", None, True),
        (keys[8], "abc", "Clean_", None, True),
        (keys[9], "Raw_202307199", "Clean_202307199", day, False),
        (keys[10], "é", "Clean_", None, True),
    ])


def test_dimension_domains(spark):
    dims = default_dims(spark)
    labels = {(r.table_name, r.label) for r in dimension_domains(dims).collect()}
    assert ("dim_type", "Private") in labels
    assert not any(t == "dim_education" for t, _ in labels)


def test_dimension_loads_start_empty_per_location_and_append_in_place(spark, data_dir):
    import os

    from jobmart.sources.dimension_files import load_dimension_files
    small = os.path.join(data_dir, "sf0.001")
    src = tempfile.mkdtemp(prefix="dims-")
    spark.read.parquet(f"{small}/dim_size.parquet").coalesce(1).write.option(
        "header", "true").csv(f"{src}/dim_size")
    files = {"dim_size": f"{src}/dim_size"}
    n = spark.read.parquet(f"{small}/dim_size.parquet").count()
    wh1 = tempfile.mkdtemp(prefix="wh-")
    assert load_dimension_files(spark, files, wh1).count() == n
    assert load_dimension_files(spark, files, wh1).count() == 2 * n
    wh2 = tempfile.mkdtemp(prefix="wh-")
    assert load_dimension_files(spark, files, wh2).count() == n


def test_dimension_load_errors_on_a_bad_file(spark):
    import os

    from jobmart.sources.dimension_files import dimension_load_errors
    folder = tempfile.mkdtemp(prefix="badcsv-")
    # made-up dimension rows with deliberate faults
    lines = [
        "sizekey,size",
        "1,51 to 200 Employees",
        "x1,Small",
        "40000,Big",
        "2,A size label that is far too long for its column",
        "3,Extra,Field",
        "4",
        ",",
    ]
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    got = sorted((r.key, r.column_name, r.reason)
                 for r in dimension_load_errors(spark, {"dim_size": folder}).collect())
    assert ("x1", "sizekey", "not an integer") in got
    assert ("40000", "sizekey", "out of range") in got
    assert ("2", "size", "too long") in got
    assert ("3", None, "field count") in got
    assert ("4", None, "field count") in got
    assert not any(k == "1" for k, _, _ in got)
    assert not any(k is None and reason != "field count" for k, _, reason in got)
