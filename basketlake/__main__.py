"""Command line: run a refresh or any job against a landing location.

    python -m basketlake full-refresh --feeds <landing> --target <tables>
    python -m basketlake refresh-reporting --feeds <landing> --target <tables>
    python -m basketlake stage-csv --feeds <landing> --target <staging>
    python -m basketlake load-csv --staged <staging> --target <tables>
    python -m basketlake quarantine-refresh --feeds <landing> --target <tables>
    python -m basketlake update --feeds <landing> --target <tables>
    python -m basketlake restore --target <tables> --version <number>
    python -m basketlake write-table <base table> --feeds <landing> --target <tables>
    python -m basketlake sales-from-urls --urls <text file> --raw <documents> --output <folder>
    python -m basketlake run <job> --feeds <landing> --output <folder>
"""

from __future__ import annotations

import argparse
import sys

from basketlake.schemas import BASE_TABLES
from basketlake.session import build_session


def _jobs() -> dict:
    from basketlake.plans import analytics, audits, catalogue, checks, fetches, reports, tables
    from basketlake.streaming import jobs as streaming
    found = {}
    for module in (tables, reports, audits, fetches, checks, analytics, catalogue, streaming):
        for name in dir(module):
            if name.endswith("_job"):
                found[name[:-len("_job")]] = getattr(module, name)
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="basketlake")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("full-refresh", "refresh-reporting", "stage-csv", "quarantine-refresh", "update", "write-table"):
        p = sub.add_parser(name)
        if name == "write-table":
            p.add_argument("table", choices=BASE_TABLES)
        p.add_argument("--feeds", required=True)
        p.add_argument("--target", required=True)
    p = sub.add_parser("restore")
    p.add_argument("--target", required=True)
    p.add_argument("--version", required=True, type=int)
    p = sub.add_parser("sales-from-urls")
    for name in ("--urls", "--raw", "--output"):
        p.add_argument(name, required=True)
    p = sub.add_parser("load-csv")
    p.add_argument("--staged", required=True)
    p.add_argument("--target", required=True)
    p = sub.add_parser("run")
    p.add_argument("job", choices=sorted(_jobs()))
    p.add_argument("--feeds", required=True)
    p.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    from basketlake.plans import daily, incremental, quarantine, refresh
    from basketlake.sources.raw import FetchFailed
    from basketlake.sources.tables import TableStore
    spark = build_session()
    try:
        if args.command == "full-refresh":
            report = refresh.full_refresh(spark, args.feeds, args.target)
        elif args.command == "refresh-reporting":
            report = refresh.refresh_reporting_tables(spark, args.feeds, args.target)
        elif args.command == "stage-csv":
            report = refresh.stage_clean_csv(spark, args.feeds, args.target)
        elif args.command == "load-csv":
            report = refresh.load_staged_csv(spark, args.staged, args.target)
        elif args.command == "quarantine-refresh":
            report = quarantine.refresh_with_quarantine(spark, args.feeds, args.target)
        elif args.command == "update":
            report = incremental.incremental_refresh(spark, args.feeds, args.target)
        elif args.command == "write-table":
            report = refresh.write_base_table(spark, args.feeds, args.table, args.target)
        elif args.command == "restore":
            print(f"restored as version {TableStore(spark, args.target).restore(args.version)}")
            return 0
        elif args.command == "sales-from-urls":
            urls = spark.read.text(args.urls).withColumnRenamed("value", "url")
            daily.sales_lines_from_urls(urls, args.raw).write.mode("overwrite").parquet(args.output)
            return 0
        else:
            _jobs()[args.job](spark, args.feeds).write.mode("overwrite").parquet(args.output)
            return 0
        report.show(truncate=False)
        return 0
    except (refresh.RefreshRefused, FetchFailed) as refused:
        refused.report.show(truncate=False)
        print(f"refused: {refused}", file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main())
