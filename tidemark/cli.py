"""Run one job from the command line.

    python -m tidemark list
    python -m tidemark run JOB TABLES_FOLDER [--out FOLDER] [--show N]

The job reads the input tables in TABLES_FOLDER; its result is written as
Parquet to FOLDER, or its first N rows are printed.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    from tidemark.plans import (audit_log, daily, dimensions, employee_jobs, extract, histories, monitoring, people,
                                workforce)
    from tidemark.streaming import jobs as streams

    found: dict[str, Callable] = {}
    for module in (extract, audit_log, dimensions, employee_jobs, histories, people, monitoring, workforce, daily, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and getattr(fn, "__module__", "") == module.__name__
                    and not name.startswith(("_", "read_"))):
                code = getattr(fn, "__code__", None)
                required = code.co_argcount - len(fn.__defaults__ or ()) if code is not None else -1
                if required == 2 and code.co_varnames[:2] == ("spark", "tables"):
                    found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job}; see 'list'", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0
