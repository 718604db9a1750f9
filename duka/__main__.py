"""Command line: run the batch ETL or print a report.

    python -m duka etl (--landing DIR | --tables DIR) --table sales [--location PATH] [--buckets N] [--quarantine PATH] [--reports PATH] [--counts PATH]
    python -m duka report NAME --tables DIR [--rows N]

``--landing`` is the folder or bucket that holds the landed CSV files under raw/.
``--tables`` is a folder with raw_files.parquet and raw_transactions.parquet (and
loaded_transactions.parquet for reports over the stored table).
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from duka.operators.durable import remove_frozen
from duka.plans import audits, customers, distribution, jobs, reports, trends
from duka.sources.tables import raw_files, raw_lines
from duka.sources.warehouse import create_sales_table

REPORT_MODULES = [reports, trends, customers, distribution, audits]


def _reports() -> dict:
    found = {}
    for module in REPORT_MODULES:
        for name in dir(module):
            if name.endswith("_from_dir") and not name.startswith("_"):
                found[name[: -len("_from_dir")]] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="duka", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    etl = sub.add_parser("etl", help="list, clean and load the landed sales, then report")
    source = etl.add_mutually_exclusive_group(required=True)
    source.add_argument("--landing")
    source.add_argument("--tables")
    etl.add_argument("--table", default="sales")
    etl.add_argument("--location")
    etl.add_argument("--buckets", type=int, help="hash the table into this many buckets by transaction_id")
    etl.add_argument("--quarantine")
    etl.add_argument("--reports")
    etl.add_argument("--counts", help="write the number of lines per file here")
    rep = sub.add_parser("report", help="print one report")
    rep.add_argument("name", choices=sorted(_reports()))
    rep.add_argument("--tables", required=True)
    rep.add_argument("--rows", type=int, default=50)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s %(message)s")
    spark = SparkSession.builder.appName("duka").getOrCreate()
    if args.command == "etl":
        if args.location or args.buckets:
            create_sales_table(spark, args.table, args.location, args.buckets)
        paths = {"quarantine_path": args.quarantine, "reports_path": args.reports, "counts_path": args.counts}
        if args.landing:
            run = jobs.run_sales_etl_from_csv(spark, args.landing, args.table, **paths)
        else:
            run = jobs.run_sales_etl(raw_files(spark, args.tables), raw_lines(spark, args.tables), args.table, **paths)
        run.reports.show(100, truncate=False)
    else:
        _reports()[args.name](spark, args.tables).show(args.rows, truncate=False)
    remove_frozen(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
