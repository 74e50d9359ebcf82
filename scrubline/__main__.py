"""Command line: list the jobs, or run one over a folder of input tables.

    python -m scrubline list
    python -m scrubline run purchase_report /data/tables --show 20
    python -m scrubline run clean_purchases /data/tables --output /data/out/cleaned

``--output`` writes the job's result as Parquet to a folder that must not
exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scrubline.plans import (
    active_customers,
    api_outages,
    customer_erasure,
    customer_links,
    customer_moves,
    customers,
    daily_refresh,
    exchanges,
    page_depth,
    pages,
    purchase_checks,
    purchase_files,
    purchase_histories,
    purchase_tables,
    purchase_totals,
    purchases,
    weather,
)

_MODULES = (
    active_customers,
    api_outages,
    customer_erasure,
    customer_links,
    customer_moves,
    customers,
    daily_refresh,
    exchanges,
    page_depth,
    pages,
    purchase_checks,
    purchase_files,
    purchase_histories,
    purchase_tables,
    purchase_totals,
    purchases,
    weather,
)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the plan modules: documented public functions whose parameters start with (spark, folder)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or not inspect.getdoc(fn):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m scrubline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding <table>.parquet inputs")
    run.add_argument("--show", type=int, default=20, help="rows to print when no output folder is given")
    run.add_argument("--output", help="new folder to write the result to, as Parquet")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            print(f"{name:34s} {inspect.getdoc(fn).splitlines()[0]}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"scrubline {args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
