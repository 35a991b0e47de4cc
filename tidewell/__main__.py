"""Command line: import delivered files, or run a job over a folder of raw input tables.

    python -m tidewell import /data/deliveries /data/raw
    python -m tidewell refresh /data/raw
    python -m tidewell report occupancy_by_rating /data/raw --country Belpolenne --room-type entire_home
    python -m tidewell report tourism_rollup --published
    python -m tidewell job late_monthly_arrivals /data/raw --show 20

The session comes from `SparkSession.builder`, so `spark-submit` settings
(master, memory, `spark.checkpoint.dir`) apply.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tidewell import jobs
from tidewell.plans import reports
from tidewell.plans.deliveries import import_deliveries
from tidewell.plans.publish import read_warehouse
from tidewell.session import configure

REPORT_FILTERS = {
    "occupancy_by_country": ("country",),
    "occupancy_vs_arrivals": ("country",),
    "occupancy_by_type": ("country", "listing_type"),
    "occupancy_by_rating": ("country", "room_type"),
    "tourism_rollup": ("country",),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidewell")
    sub = parser.add_subparsers(dest="command", required=True)
    files = sub.add_parser("import", help="write the raw input tables from delivered workbooks and CSV files")
    files.add_argument("files_dir")
    files.add_argument("raw_dir")
    refresh = sub.add_parser("refresh", help="stage, publish the warehouse and count the reports")
    refresh.add_argument("raw_dir")
    report = sub.add_parser("report", help="one dashboard report with optional slices")
    report.add_argument("name", choices=sorted(REPORT_FILTERS))
    report.add_argument("raw_dir", nargs="?", help="build the warehouse from these tables first")
    report.add_argument("--published", nargs="?", const="", metavar="VERSION",
                        help="read a warehouse that `refresh` has published: the newest, or the version named")
    report.add_argument("--country")
    report.add_argument("--listing-type")
    report.add_argument("--room-type")
    job = sub.add_parser("job", help="any job of tidewell.jobs by name")
    job.add_argument("name")
    job.add_argument("raw_dir")
    for p in (files, refresh, report, job):
        p.add_argument("--show", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)
    if args.command == "report" and (args.raw_dir is None) == (args.published is None):
        parser.error("give either raw_dir or --published")

    spark = configure(SparkSession.builder.appName("tidewell").getOrCreate())
    if args.command == "import":
        df = import_deliveries(spark, args.files_dir, args.raw_dir)
    elif args.command == "refresh":
        df = jobs.refresh_end_to_end(spark, args.raw_dir)
    elif args.command == "report":
        slices = {k: getattr(args, k) for k in REPORT_FILTERS[args.name] if getattr(args, k) is not None}
        tables = (jobs.warehouse(spark, args.raw_dir) if args.published is None
                  else read_warehouse(jobs.warehouse_store(spark), args.published or None))
        df = getattr(reports, args.name)(tables, **slices)
    else:
        fn = getattr(jobs, args.name, None)
        if fn is None or args.name.startswith("_"):
            parser.error(f"unknown job {args.name}")
        df = fn(spark, args.raw_dir)
    df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
