"""Command line: run one job over a folder of Parquet tables.

    python -m cadence list
    python -m cadence top_songs_report /data/tables --show 20
    python -m cadence machine_learning_curated_zone /data/tables --out /data/out/pairs

Jobs are the functions of ``cadence.jobs`` that take ``(spark, data_dir)``.  Results are
shown, or written as Parquet to ``--out``; an existing ``--out`` folder is an error unless
``--overwrite`` asks to replace it.
"""

from __future__ import annotations

import argparse
import inspect

from cadence.jobs import analytics, hourly, lake, lookups, warehouse
from cadence.session import build_session

MODULES = (warehouse, hourly, lake, lookups, analytics)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cadence", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder of <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing --out folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            print(name)
        return
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see 'list'")
    spark = build_session("cadence-" + args.job, master=args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
