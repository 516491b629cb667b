"""Run one job from the command line: ``python -m tessera JOB RAW_DIR``.

Prints the job's result (first rows) and its row count. Use the name of any
function in ``tessera.plans.jobs``; ``python -m tessera --list`` lists them.
"""

from __future__ import annotations

import argparse
import inspect

from tessera.plans import jobs
from tessera.session import STORE_CONF


def _jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("raw_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--store", help="folder of tables that later runs continue; by default a run begins with none")
    args = parser.parse_args(argv)
    available = _jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            doc = inspect.getdoc(fn) or ""
            print(f"{name:32s} {doc.splitlines()[0] if doc else ''}")
        return 0
    if args.job not in available or not args.raw_dir:
        parser.error("give a job name from --list and the raw folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tessera-{args.job}").getOrCreate()
    if args.store:
        spark.conf.set(STORE_CONF, args.store)
    result = available[args.job](spark, args.raw_dir)
    result.show(args.show, truncate=80)
    print(f"{result.count()} rows")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
