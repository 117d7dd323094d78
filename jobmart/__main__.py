"""Run one job by name: ``python -m jobmart <job> <folder> [--rows N] [--out PATH]``.

Prints the first rows, or writes the whole result as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse

from jobmart.plans import batches, crawl, jobs, model, summary
from jobmart.session import build_session

MODULES = (jobs, batches, crawl, model, summary)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m jobmart")
    parser.add_argument("job")
    parser.add_argument("folder", help="folder holding the stored tables")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--out", help="write the result as Parquet here instead of printing")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = find_job(args.job)(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=60)
    spark.stop()


if __name__ == "__main__":
    main()
