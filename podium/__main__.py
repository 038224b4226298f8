"""Command line: run a report program, the ingest, or any named query.

    python -m podium report-dataframe --tables /data/medals --out /shared/out/report
    python -m podium report-sql --tables /data/medals --out /shared/out/report-sql
    python -m podium report-precleaned --tables /data/medals --out /shared/out/report-pre
    python -m podium ingest --tables /data/medals --out /shared/out/ingest
    python -m podium report-dataframe --text /landing/medals --out /shared/out/report
    python -m podium query medals_per_country_year --tables /data/medals --out /shared/out/kpi2

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and the shared checkpoint folder are set the usual way
(``spark-submit`` options or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from podium import queries
from podium.plans import reports
from podium.sources import read_table, scan_lines

REPORTS = {
    "report-dataframe": (reports.medal_report_dataframe, "medal_lines"),
    "report-sql": (reports.medal_report_sql, "medal_lines"),
    "report-precleaned": (reports.medal_report_precleaned, "precleaned_lines"),
}


def named_queries() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="podium", description=__doc__.split("\n")[0])
    parser.add_argument("command", choices=[*REPORTS, "ingest", "query"])
    parser.add_argument("name", nargs="?", help="query name for the query command")
    given = parser.add_mutually_exclusive_group(required=True)
    given.add_argument("--tables", help="folder holding the <table>.parquet tables")
    given.add_argument("--text", help="for reports and ingest: text files to read the lines from")
    parser.add_argument("--out", required=True, help="output folder (shared storage on a cluster)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"podium {args.command}").getOrCreate()
    if args.command == "query" and not args.tables:
        parser.error("query needs --tables")
    lines = lambda table: scan_lines(spark, args.text, with_file=True) if args.text else read_table(spark, args.tables, table)
    if args.command in REPORTS:
        job, table = REPORTS[args.command]
        _, outputs = job(spark, lines(table), args.out)
        for name, path in sorted(outputs.items()):
            print(f"{name}\t{path}")
    elif args.command == "ingest":
        for name, path in sorted(reports.ingest_medal_lines(spark, lines("medal_lines"), args.out).items()):
            print(f"{name}\t{path}")
    else:
        available = named_queries()
        if args.name not in available:
            parser.error(f"query must be one of: {', '.join(sorted(available))}")
        available[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)
        print(f"{args.name}\t{args.out}")


if __name__ == "__main__":
    main()
