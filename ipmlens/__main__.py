"""Run one ipmlens job from the command line.

    python -m ipmlens list
    python -m ipmlens run poverty_by_zone /data/tables --show 20
    python -m ipmlens run indicator_profile /data/tables --out /data/reports/indicator_profile

``run`` builds (or reuses) a Spark session, runs the job over the folder of
``<table>.parquet`` files and either shows the first rows or writes the
result as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ipmlens.jobs import (
    batch, by_load, charts, dated_reports, insights, model_checks, models, ops, places, refresh, scoring, web,
)

_MODULES = (batch, web, charts, ops, models, model_checks, insights, places, by_load, refresh, dated_reports, scoring)


def available_jobs() -> dict:
    """Job name -> function of (spark, tables folder), from the job modules."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            needed = [p.name for p in signature.parameters.values() if p.default is p.empty]
            if needed == ["spark", "base_dir"] and signature.return_annotation == "DataFrame":
                jobs[name] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ipmlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m ipmlens list'", file=sys.stderr)
        return 2
    from ipmlens.session import build_session

    spark = build_session(args.master, app_name=f"ipmlens-{args.job}")
    df = jobs[args.job](spark, args.tables)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
