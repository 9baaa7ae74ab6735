"""Command line: run the monthly job or print one report for a month.

    python -m metered monthly --input DIR --root ROOT [--year Y --month M] [--database DB]
    python -m metered report NAME --input DIR [--rows N]

``--input`` is a month's input folder (trip_records, late_trip_records and
zone_lookup); ``--root`` is the warehouse root the monthly job writes to.
Run it with ``spark-submit`` to use a cluster's session settings.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from metered.plans import monthly, profile_jobs, report_jobs
from metered.plans.inputs import MONTH, YEAR, MonthSource

# Reports that the command line can print, by name.
REPORTS = {
    "trips_by_hour": report_jobs.trips_by_hour,
    "top_pickup_zones": report_jobs.top_pickup_zones,
    "borough_summary": report_jobs.borough_summary,
    "zone_analysis": report_jobs.zone_analysis,
    "headline_metrics": report_jobs.headline_metrics,
    "cleaning_funnel": report_jobs.cleaning_funnel,
    "rule_violation_counts": report_jobs.rule_violation_counts,
    "pickup_month_profile": report_jobs.pickup_month_profile,
    "trips_by_weekday_hour": report_jobs.trips_by_weekday_hour,
    "resent_trip_rows": report_jobs.resent_trip_rows,
    "profile_numeric": profile_jobs.profile_numeric,
    "profile_nulls": profile_jobs.profile_nulls,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="metered", description=__doc__.split("\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)
    month = commands.add_parser("monthly", help="land, clean, register, export and train one month")
    month.add_argument("--input", required=True)
    month.add_argument("--root", required=True)
    month.add_argument("--year", type=int, default=YEAR)
    month.add_argument("--month", type=int, default=MONTH)
    month.add_argument("--database", default="taxi_warehouse")
    report = commands.add_parser("report", help="print one report of a month")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--input", required=True)
    report.add_argument("--rows", type=int, default=50)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName("metered").getOrCreate()
    if args.command == "report":
        REPORTS[args.name](spark, args.input).show(args.rows, truncate=False)
        return 0
    source = MonthSource(spark, args.input)
    deliveries = [(name, spark.read.parquet(path))
                  for name, path in zip(source.trip_files, source.trip_paths())]
    result = monthly.monthly_run(spark, deliveries, source.zones(), args.root, args.year, args.month,
                                 args.database, source.bounds)
    for step, name, value in result.summary_rows():
        print(f"{step:9s} {name:28s} {value:,.6g}")
    print(f"clean month: {result.clean.path}")
    print(f"table: {result.table}")
    for name, path in result.exports.items():
        print(f"export {name}: {path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
