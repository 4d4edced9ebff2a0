"""Command line: run the weekly job or one analysis over a folder of tables.

    python -m supplylens weekly  TABLES_DIR OUTPUT_DIR [--report-date 2026-04-23] [--on-time-target 90] ...
    python -m supplylens weekly  DATABASE OUTPUT_DIR --catalog
    python -m supplylens run NAME TABLES_DIR OUTPUT_DIR [--format parquet|csv|json]
    python -m supplylens list

``run`` writes the result of the analysis ``NAME`` (any public job in
``supplylens.plans.jobs``) to OUTPUT_DIR, replacing what was there. Pass
Spark settings the usual way (spark-submit --conf ...); on a cluster set
``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime
import inspect
import sys

from supplylens.plans import jobs
from supplylens.settings import Settings
from supplylens.sources.tables import tables_from_catalog


def available_jobs() -> dict[str, object]:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="supplylens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    weekly = sub.add_parser("weekly", help="the whole weekly run")
    weekly.add_argument("tables_dir")
    weekly.add_argument("output_dir")
    weekly.add_argument("--catalog", action="store_true", help="TABLES_DIR is a database of the session catalog")
    for field in dataclasses.fields(Settings):
        kind = datetime.date.fromisoformat if field.name == "report_date" else type(field.default)
        weekly.add_argument(f"--{field.name.replace('_', '-')}", type=kind, default=field.default)
    run = sub.add_parser("run", help="one analysis")
    run.add_argument("name")
    run.add_argument("tables_dir")
    run.add_argument("output_dir")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    sub.add_parser("list", help="list the analyses")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(available_jobs())))
        return 0

    from supplylens.session import build_session

    spark = build_session()
    if args.command == "weekly":
        from supplylens.plans.weekly import run_weekly_report

        settings = Settings(**{f.name: getattr(args, f.name) for f in dataclasses.fields(Settings)})
        tables = tables_from_catalog(spark, args.tables_dir) if args.catalog else args.tables_dir
        for row in run_weekly_report(spark, tables, args.output_dir, settings).collect():
            print(row.asDict())
        return 0
    job = available_jobs().get(args.name)
    if job is None:
        parser.error(f"unknown analysis {args.name}; see 'list'")
    writer = job(spark, args.tables_dir).write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
