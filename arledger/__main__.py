"""Command line: run a job over a folder of tables, or a feed job over a stage.

    python -m arledger list
    python -m arledger run rating_master --tables /data/tables --out /data/out/rating
    python -m arledger ingest AR_DATA --stage /data/stage --warehouse /data/warehouse
    python -m arledger load --stage /data/stage --warehouse /data/warehouse

``run`` writes the job's result as Parquet to ``--out`` (replacing it).  The
session comes from ``spark-submit``/the environment; with ``--local`` a local
session with the package defaults is started instead.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from arledger.plans import analytics, audit, ingest, invoices, rating
from arledger.sources.tables import replace

JOB_MODULES = (rating, audit, invoices, analytics)


def table_jobs() -> dict:
    """Every public job taking (spark, root) in the plans modules, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "root"]:
                jobs[name] = fn
    jobs["manifest_compact"] = ingest.manifest_compact
    return jobs


def _session(local: bool):
    if local:
        from arledger.session import local_session
        return local_session()
    from pyspark.sql import SparkSession
    return SparkSession.builder.appName("arledger").getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="arledger")
    parser.add_argument("--local", action="store_true", help="start a local session")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the table jobs")
    run = sub.add_parser("run", help="run a table job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    feed = sub.add_parser("ingest", help="run one weekly feed job")
    feed.add_argument("feed", choices=[f.key for f in ingest.FEEDS])
    feed.add_argument("--stage", required=True)
    feed.add_argument("--warehouse", required=True)
    feed.add_argument("--layout", choices=ingest.LAYOUTS, default="lines")
    load = sub.add_parser("load", help="one incremental load of all feeds")
    load.add_argument("--stage", required=True)
    load.add_argument("--warehouse", required=True)
    load.add_argument("--layout", choices=ingest.LAYOUTS, default="lines")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(table_jobs())))
        return 0
    spark = _session(args.local)
    if args.command == "run":
        jobs = table_jobs()
        if args.job not in jobs:
            parser.error(f"unknown job {args.job!r}; see 'list'")
        replace(jobs[args.job](spark, args.tables), args.out)
    elif args.command == "ingest":
        wh = ingest.Warehouse(spark, args.warehouse)
        rows = ingest.ingest_feed(spark, args.stage, ingest.feed_by_key(args.feed), wh,
                                  layout=args.layout)
        print(f"{args.feed}: {rows} rows loaded")
    else:
        counts = ingest.load_all_feeds(spark, args.stage, ingest.Warehouse(spark, args.warehouse),
                                       layout=args.layout)
        for key, rows in counts.items():
            print(f"{key}: {rows} rows loaded")
    return 0


if __name__ == "__main__":
    sys.exit(main())
