"""Run one shop job from the command line.

    python -m shopkeep JOB DATA_DIR [--out PATH] [--master local[8]] [--show N] [--strict]

``DATA_DIR`` holds one ``<table>.parquet`` per shop table.  With ``--out`` the result
is written as Parquet to that path, which must not exist yet; otherwise its first rows
are printed.  ``--strict`` makes ``integrity_suite`` exit with an error when any test
fails, after reporting all of them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shopkeep import jobs
from shopkeep.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_")
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"])


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="shopkeep", description="Run a shop job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--strict", action="store_true",
                        help="integrity_suite: fail when any test fails")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.job == "integrity_suite":
        report = jobs.integrity_suite(spark, args.data_dir)
        report.show(truncate=False)
        failed = [r["test"] for r in report.collect() if not r["passed"]]
        if args.strict and failed:
            print("failed: " + ", ".join(failed), file=sys.stderr)
            return 1
        return 0
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
