"""Command line: run a report over a folder of tables, or a job over catalog tables.

    python -m patronage list
    python -m patronage run top_professions_after_dedup /data/tables --show 10
    python -m patronage run daily_record_counts /data/tables --out /data/reports/daily
    python -m patronage load /data/landing customers --dates 2025-03-27 2025-03-28 --home /data/customers
    python -m patronage deduplicate customers
    python -m patronage replay /data/landing customers 2025-03-22 2025-03-31 --home /data/customers
    python -m patronage publish customers 2025-03-31 --home /data/snapshots
    python -m patronage expire 2026-03-31 landing_objects landing_lines --days 365
    python -m patronage forget customers 2025-09-30 --days 365

Jobs need a session whose catalog lasts, such as one with a metastore.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from patronage.plans import (
    customer_models,
    customer_reports,
    daily_cycle,
    jobs,
    landing_checks,
    landing_writes,
    snapshot_history,
    stream_reports,
)
from patronage.session import build_session
from patronage.sources import landing

PLAN_MODULES = [customer_reports, customer_models, landing_checks, landing_writes, snapshot_history, stream_reports]


def available_plans() -> dict:
    """Plan functions of the form ``f(spark, root, ...)`` found in the plan modules."""
    plans = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                plans[name] = fn
    return plans


def run_job(args: argparse.Namespace) -> None:
    """Run one job over catalog tables and print what it did."""
    spark = build_session(args.master)
    if args.command == "load":
        objects, lines = landing.scan_landing_zone(spark, args.landing, dates=args.dates)
        print(jobs.load_and_validate(spark, objects, lines, args.dates, args.table, args.home))
    elif args.command == "replay":
        days = (dt.date.fromisoformat(args.last) - dt.date.fromisoformat(args.first)).days + 1
        dates = [str(dt.date.fromisoformat(args.first) + dt.timedelta(days=i)) for i in range(days)]
        objects, lines = landing.scan_landing_zone(spark, args.landing, dates=dates)
        runs = daily_cycle.replay_daily_runs(spark, objects, lines, args.first, args.last, args.table, args.home)
        runs.orderBy("snapshot_date").show(days, truncate=False)
    elif args.command == "forget":
        print("earlier versions to delete:", *jobs.forget_inactive_customers(spark, args.table, args.date, args.days), sep="\n")
    elif args.command == "deduplicate":
        jobs.remove_duplicates(spark, args.table)
    elif args.command == "publish":
        jobs.publish_snapshot(spark, args.table, args.date, args.home, jdbc_url=args.jdbc_url)
    else:
        print("dropped:", *jobs.expire_landing_partitions(spark, args.tables, args.date, args.days))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m patronage", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable plans")
    run = sub.add_parser("run", help="run one plan")
    run.add_argument("plan")
    run.add_argument("root", help="folder holding the tables as <name>.parquet")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    load = sub.add_parser("load", help="append landed CSV batches to a table and deduplicate it if an email repeats")
    load.add_argument("landing", help="folder holding one folder of batch files per date")
    load.add_argument("table")
    load.add_argument("--dates", nargs="+", required=True)
    load.add_argument("--home", help="folder for the table if it does not exist")
    deduplicate = sub.add_parser("deduplicate", help="keep the newest row per email")
    deduplicate.add_argument("table")
    publish = sub.add_parser("publish", help="store the day's summary and top professions")
    publish.add_argument("table")
    publish.add_argument("date")
    publish.add_argument("--home", required=True, help="folder for the snapshot tables if they do not exist")
    publish.add_argument("--jdbc-url", help="also publish to this relational database")
    replay = sub.add_parser("replay", help="load, deduplicate and publish each date of a range; go on after a stop")
    replay.add_argument("landing", help="folder holding one folder of batch files per date")
    replay.add_argument("table")
    replay.add_argument("first")
    replay.add_argument("last")
    replay.add_argument("--home", required=True, help="folder for tables that do not exist")
    forget = sub.add_parser("forget", help="erase personal data of customers not seen for long")
    forget.add_argument("table")
    forget.add_argument("date")
    forget.add_argument("--days", type=int, default=365)
    expire = sub.add_parser("expire", help="drop old landing dates from tables partitioned by ds")
    expire.add_argument("date")
    expire.add_argument("tables", nargs="+")
    expire.add_argument("--days", type=int, default=365)
    for command in (run, load, deduplicate, replay, publish, forget, expire):
        command.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)
    if args.command not in ("list", "run"):
        run_job(args)
        return 0

    plans = available_plans()
    if args.command == "list":
        for name in sorted(plans):
            doc = (inspect.getdoc(plans[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.plan not in plans:
        print(f"unknown plan {args.plan!r}; see `python -m patronage list`", file=sys.stderr)
        return 2
    spark = build_session(args.master)
    result = plans[args.plan](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
