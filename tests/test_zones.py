"""Zone writes: reruns replace days, CSV keeps NULL and empty apart, loads append."""

import datetime as dt
import os
import tempfile


def test_land_raw_batches_round_trip(spark, small):
    import glob

    from jobmart.plans import crawl
    from jobmart.sources import pages as P
    root = tempfile.mkdtemp(prefix="landing-")
    landed = crawl.land_raw_batches(spark, small, root=root)
    expected = crawl.page_records(spark, small).select("raw_day", *P.RAW_FIELDS)
    def bag(df):
        from collections import Counter
        return Counter(tuple(r) for r in df.collect())
    assert bag(landed) == bag(expected)
    assert all(os.path.basename(d).startswith("Raw_") for d in glob.glob(f"{root}/*") if os.path.isdir(d))
    # null fields are written as explicit nulls, every key present
    import json
    first = glob.glob(f"{root}/Raw_*/*.json")[0]
    rec = json.loads(open(first, encoding="utf-8").readline())
    assert set(rec) == set(P.RAW_FIELDS)
