"""Command line: run one query or one batch job over a folder of tables.

    python -m tidemark query NAME --tables ROOT [--show N | --csv PATH | --parquet PATH]
    python -m tidemark job NAME --tables ROOT --out FOLDER
"""

from __future__ import annotations

import argparse
import importlib
import logging
import sys

from tidemark.sources import sinks

QUERY_MODULES = [
    "tidemark.plans.orders", "tidemark.plans.catalogue", "tidemark.plans.order_docs",
    "tidemark.plans.requests", "tidemark.plans.server_logs", "tidemark.plans.access",
    "tidemark.plans.shop_sales", "tidemark.plans.workforce", "tidemark.plans.hr_api",
    "tidemark.plans.order_loads", "tidemark.plans.catalogue_ranges", "tidemark.plans.service_levels",
    "tidemark.plans.customers", "tidemark.plans.campaigns", "tidemark.plans.inventory", "tidemark.plans.shifts",
    "tidemark.streaming.orders", "tidemark.streaming.ledger",
]

# Batch jobs that write their outputs under --out: name -> (module, function).
JOBS = {
    "orders": ("tidemark.plans.orders", "run_order_job"),
    "cdc": ("tidemark.plans.catalogue", "run_cdc_job"),
    "order_docs": ("tidemark.plans.order_docs", "run_order_docs_job"),
    "logs": ("tidemark.plans.server_logs", "run_log_job"),
    "access": ("tidemark.plans.access", "run_access_job"),
    "sales": ("tidemark.plans.shop_sales", "run_sales_job"),
    "workforce": ("tidemark.plans.workforce", "run_workforce_job"),
    "hr": ("tidemark.plans.hr_api", "run_hr_job"),
}


def find_query(name: str):
    for module in QUERY_MODULES:
        job = getattr(importlib.import_module(module), name, None)
        if callable(job):
            return job
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run one query")
    q.add_argument("name")
    q.add_argument("--tables", required=True, help="folder holding the input tables")
    q.add_argument("--show", type=int, default=None, help="print the first N rows")
    q.add_argument("--csv", default=None, help="write the result as CSV to this folder")
    q.add_argument("--parquet", default=None, help="write the result as Parquet to this folder")
    j = sub.add_parser("job", help="run one batch job")
    j.add_argument("name", choices=sorted(JOBS))
    j.add_argument("--tables", required=True)
    j.add_argument("--out", required=True)
    parser.add_argument("--master", default=None, help="Spark master for a local session")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    from pyspark.sql import SparkSession

    if args.master:
        from tidemark.session import local_session
        spark = local_session(cores=args.master)
    else:
        spark = SparkSession.builder.getOrCreate()

    if args.command == "query":
        df = find_query(args.name)(spark, args.tables)
        if args.csv:
            sinks.write_csv(df, args.csv, single_file=False)
        if args.parquet:
            sinks.replace_table(df, args.parquet)
        if args.show is not None or not (args.csv or args.parquet):
            df.show(args.show or 20, truncate=False)
    else:
        module, function = JOBS[args.name]
        result = getattr(importlib.import_module(module), function)(spark, args.tables, args.out)
        if result is not None:
            print(result)
    return 0


if __name__ == "__main__":
    sys.exit(main())
