"""Run one job from the command line.

    python -m cabflow JOB FOLDER [--show N] [--master URL]

JOB is a job name from ``cabflow.plans`` (``python -m cabflow --list`` prints them) and FOLDER
holds one ``<table>.parquet`` per input table. The result is shown, up to N rows.
"""

from __future__ import annotations

import argparse
import inspect

from cabflow.plans import fhv_jobs, load_checks, month_reload, planning, raw_views, table_jobs, trip_reports, trip_tables
from cabflow.session import build_session

_MODULES = [trip_tables, trip_reports, load_checks, raw_views, fhv_jobs, table_jobs, month_reload, planning]


def jobs() -> dict:
    """Every public job of the plan modules: functions whose first two parameters are the
    session and the input folder."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "folder"] and \
                    "DataFrame" in str(sig.return_annotation):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cabflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list or not args.job:
        for name in sorted(known):
            print(f"{name:32s} {(known[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in known or not args.folder:
        parser.error(f"give a job from --list and an input folder (got {args.job!r})")
    spark = build_session(args.master, f"cabflow {args.job}")
    known[args.job](spark, args.folder).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
