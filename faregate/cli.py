"""Command-line entry points for the loads, for use with spark-submit or python -m faregate.cli.

    python -m faregate.cli full-refresh --file <path.csv.gz> --table yellow_taxi_trips
    python -m faregate.cli lookup --file <zones.csv> --table zones
    python -m faregate.cli load-month --landing <folder> --service yellow --year 2019 --month 1 --table yellow_tripdata
    python -m faregate.cli backfill --landing <folder> --service green --start 2019-01-01T00:00 --end 2020-01-01T00:00 --table green_tripdata
    python -m faregate.cli validate --landing <folder>
"""

import argparse
import datetime
import json

from pyspark.sql import SparkSession

from faregate.plans import loads, validation
from faregate.schemas import service


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="faregate")
    sub = p.add_subparsers(dest="command", required=True)

    fr = sub.add_parser("full-refresh", help="replace a table with one trip file read by header names")
    fr.add_argument("--file", required=True)
    fr.add_argument("--table", required=True)
    fr.add_argument("--location")

    lk = sub.add_parser("lookup", help="replace the zone lookup table with a CSV")
    lk.add_argument("--file", required=True)
    lk.add_argument("--table", default="zones")
    lk.add_argument("--location")

    for name, helptext in [("load-month", "merge one monthly file"), ("backfill", "load every scheduled month of a range")]:
        sp = sub.add_parser(name, help=helptext)
        sp.add_argument("--landing", required=True)
        sp.add_argument("--service", required=True, choices=["yellow", "green"])
        sp.add_argument("--table", required=True)
        sp.add_argument("--staging-table")
        if name == "load-month":
            sp.add_argument("--year", type=int, required=True)
            sp.add_argument("--month", type=int, required=True)
            sp.add_argument("--audit-table")
        else:
            sp.add_argument("--start", required=True, type=datetime.datetime.fromisoformat)
            sp.add_argument("--end", required=True, type=datetime.datetime.fromisoformat)

    va = sub.add_parser("validate", help="check landed files against their declared layout")
    va.add_argument("--landing", required=True)
    return p


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"faregate-{args.command}").getOrCreate()
    if args.command == "full-refresh":
        out = {"rows_written": loads.ingest_full_refresh(spark, args.file, args.table, args.location)}
    elif args.command == "lookup":
        out = {"rows_written": loads.ingest_lookup(spark, args.file, args.table, args.location)}
    elif args.command == "load-month":
        out = loads.load_month(
            spark, args.landing, service(args.service), args.year, args.month, args.table, args.staging_table, args.audit_table
        )
    elif args.command == "backfill":
        staging = args.staging_table or f"{args.table}_staging"
        out = loads.backfill_months(spark, args.landing, service(args.service), args.start, args.end, args.table, staging)
    else:
        report = validation.validate_landing(spark, args.landing)
        out = {"files": report.count(), "invalid": report.where("NOT valid").count()}
        report.show(truncate=False)
    print(json.dumps(out, default=str))


if __name__ == "__main__":
    main()
