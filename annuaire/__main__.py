"""Command line: list the jobs, or run one and store its result.

    python -m annuaire list
    python -m annuaire run <job> <tables_dir> <out_dir> [--master local[*]]

``run`` writes the job's result as Parquet in a new run folder under
``out_dir`` (see :mod:`annuaire.sources.outputs`) and prints that folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import analysis, cleaning, deliveries, extraction, geocoding, matching, organisations, registries, streams
from .session import build_session
from .sources.outputs import mark_done, new_run

# Helpers of the job modules that are building blocks rather than jobs.
_NOT_JOBS = {"actors", "cleaned_actors", "communes", "extracted_cells", "identified_rows", "geocoded_counts",
             "siren_site_rows", "cleaned_registry_check", "coded_rows", "store_deliveries", "registry_flags",
             "registry_hits", "store_lookup_tables"}


def available_jobs() -> dict:
    """Job name -> function ``(spark, tables_dir) -> DataFrame``."""
    found = {}
    for module in (cleaning, geocoding, registries, organisations, deliveries, matching, extraction, analysis, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in _NOT_JOBS:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m annuaire")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and store its result")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("out_dir")
    run.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:40s} {summary}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m annuaire list'", file=sys.stderr)
        return 2
    spark = build_session(master=args.master)
    result = jobs[args.job](spark, args.tables_dir)
    folder = new_run(args.out_dir)
    result.write.parquet(folder)
    mark_done(spark, folder)
    print(folder)
    return 0


if __name__ == "__main__":
    sys.exit(main())
