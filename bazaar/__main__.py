"""Run one job from the command line.

    python -m bazaar list
    python -m bazaar sales_by_category /data/feeds --show 20
    spark-submit --py-files bazaar.zip bazaar/__main__.py fact_order_items /data/feeds --output /data/out/fact

A job reads the raw feeds in the given folder. Its result is shown, or
written as Parquet to ``--output``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from bazaar.jobs import audits, builds, insights, reports, storage

MODULES = (builds, reports, audits, insights, storage)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "base"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bazaar", description="Run a retail data job on Spark.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("feeds", nargs="?", help="folder holding the raw feed tables")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name, fn in sorted(jobs.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.feeds:
        parser.error(f"unknown job {args.job!r} or missing feeds folder; try 'list'")
    from bazaar.session import build_session

    spark = build_session(f"bazaar-{args.job}")
    result = jobs[args.job](spark, args.feeds)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
