"""Command line for the daily pipeline and the named reports.

Run with spark-submit (or ``python -m manchete``) on a session configured
for the cluster; see ``--help`` of each command.

    python -m manchete daily --lake ROOT --store STORE --date 2024-07-12 --with-checks
    python -m manchete backfill --lake ROOT --store STORE --first 2024-01-02 --last 2024-07-12
    python -m manchete incremental --lake ROOT --store STORE
    python -m manchete gate --lake ROOT --store STORE
    python -m manchete digest --lake ROOT --store STORE --since 2024-07-12
    python -m manchete report transform_news --lake ROOT --out PATH
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from manchete.plans import catalog, jobs
from manchete.sinks import lake
from manchete.sources import tables


def _reports() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == catalog.__name__
    }


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="manchete")
    sub = parser.add_subparsers(dest="command", required=True)

    daily = sub.add_parser("daily", help="land, combine and process one day")
    daily.add_argument("--date", required=True)
    daily.add_argument("--allow-missing", action="store_true")
    daily.add_argument("--with-checks", action="store_true")

    process = sub.add_parser("process", help="reprocess one day")
    process.add_argument("--date", required=True)

    backfill = sub.add_parser("backfill", help="reprocess a range of days")
    backfill.add_argument("--first", required=True)
    backfill.add_argument("--last", required=True)

    check = sub.add_parser("check", help="check one processed day against the rule suite")
    check.add_argument("--date", required=True)

    incremental = sub.add_parser("incremental", help="reprocess the days touched since the last checkpoint")
    incremental.add_argument("--until", help="new checkpoint (default: the latest landing)")

    gate = sub.add_parser("gate", help="check every processed day and fail if any fails")

    digest = sub.add_parser("digest", help="write the new headlines of processed days")
    digest.add_argument("--since", help="first day to write (default: every day)")

    for p in (daily, process, backfill, check, incremental, gate, digest):
        p.add_argument("--lake", required=True, help="root holding <table>.parquet")
        p.add_argument("--store", required=True, help="root of the written stores")

    report = sub.add_parser("report", help="write one named report as Parquet")
    report.add_argument("name", choices=sorted(_reports()))
    report.add_argument("--lake", required=True)
    report.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"manchete-{args.command}").getOrCreate()
    if args.command == "report":
        _reports()[args.name](spark, args.lake).write.mode("overwrite").parquet(args.out)
        return
    raw, log, watch = (
        tables.raw_hits(spark, args.lake), tables.fetch_log(spark, args.lake), tables.watchlist(spark, args.lake)
    )
    if args.command == "daily":
        jobs.daily_run(
            tables.search_responses(spark, args.lake), raw, log, watch, args.date, args.store,
            allow_missing=args.allow_missing, with_checks=args.with_checks,
        )
    elif args.command == "process":
        jobs.process_job(raw, log, watch, args.date, args.store)
    elif args.command == "backfill":
        jobs.backfill_days(raw, log, watch, args.first, args.last, args.store)
    elif args.command == "check":
        jobs.quality_job(lake.read_processed(spark, args.store), args.date, args.store)
    elif args.command == "incremental":
        since = jobs.last_checkpoint(spark, args.store)
        until = args.until or raw.agg(F.max("landed_at")).first()[0]
        jobs.incremental_process(raw, log, watch, since, until, args.store)
    elif args.command == "gate":
        jobs.quality_gate_job(lake.read_processed(spark, args.store), args.store)
    elif args.command == "digest":
        jobs.digest_job(lake.read_processed(spark, args.store), args.store, args.since)


if __name__ == "__main__":
    main()
