"""Command line: ``spark-submit -m farelake <command> ...`` or ``python -m farelake <command> ...``.

Commands:

``land``     land every pending source of a manifest into the raw zone
``publish``  publish the raw zone as a new version of the curated table
``compact``  merge small files of the published table, month by month
``run``      both, in that order
``report``   write one report as Parquet, over the published table or a tables folder
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators import profile, quality, reports
from farelake.plans.landing import land_and_publish, land_files
from farelake.plans.profiles import AMOUNT_BIN_WIDTH, ANALYSED
from farelake.plans.publish import rebuild_trips
from farelake.plans.tables import curated_trips
from farelake.sources.versions import compact_months

# Reports over curated trips: the published table, or the drops of a tables folder curated on the fly.
REPORTS = {
    "monthly_avg_amount": reports.monthly_avg_amount,
    "hourly_avg_passengers": reports.hourly_avg_passengers,
    "hourly_avg_passengers_in_period": reports.hourly_avg_passengers_in_period,
    "daily_avg_passengers": reports.daily_avg_passengers,
    "daily_hourly_avg_passengers": lambda trips: reports.daily_avg_passengers(trips, by_hour=True),
    "out_of_period_counts": reports.out_of_period_counts,
    "passenger_count_distribution": lambda trips: reports.value_distribution(trips, "passenger_count"),
    "describe_columns": lambda trips: profile.describe_columns(trips, ANALYSED, exact=True),
    "describe_columns_approx": lambda trips: profile.describe_columns(trips, ANALYSED, exact=False),
    "histogram": lambda trips: profile.histogram(trips, "total_amount", AMOUNT_BIN_WIDTH),
    "correlation_matrix": lambda trips: profile.correlation_matrix(trips, ANALYSED),
    "vendor_monthly_summary": quality.vendor_monthly_summary,
    "trip_duration_profile": quality.trip_duration_profile,
    "duplicate_trip_rows": quality.duplicate_rows,
    "reversal_share_by_month": quality.reversal_share_by_month,
}


def _print_all(summary: DataFrame) -> None:
    """Print a summary with every row: one per status or month."""
    summary = summary.cache()
    summary.show(summary.count(), truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farelake", description=__doc__.split("\n\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)

    def landing_args(p):
        p.add_argument("--manifest", required=True, help="Parquet table with a url column")
        p.add_argument("--raw", required=True, help="raw zone folder")
        p.add_argument("--ledger", required=True, help="landing ledger folder")
        p.add_argument("--base-url", default=None, help="base for relative manifest entries")
        p.add_argument("--recheck", action="store_true", help="also land sources again that changed since they landed")

    def publish_args(p):
        p.add_argument("--raw", required=True, help="raw zone folder")
        p.add_argument("--curated", required=True, help="curated dataset folder")
        p.add_argument("--table", required=True, help="catalog table name")

    landing_args(commands.add_parser("land", help="land pending sources"))
    publish_args(commands.add_parser("publish", help="publish a new version of the curated table"))
    commands.add_parser("compact", help="merge small files month by month").add_argument("--table", required=True, help="catalog table name")
    run = commands.add_parser("run", help="land, then publish")
    landing_args(run)
    run.add_argument("--curated", required=True, help="curated dataset folder")
    run.add_argument("--table", required=True, help="catalog table name")
    report = commands.add_parser("report", help="write one report as Parquet")
    report.add_argument("name", choices=sorted(REPORTS))
    source = report.add_mutually_exclusive_group(required=True)
    source.add_argument("--table", help="published trip table in the catalog")
    source.add_argument("--tables", help="folder of trip tables, curated on the fly")
    report.add_argument("--out", required=True, help="output folder (replaced)")
    return parser


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"farelake-{args.command}").getOrCreate()
    base = {"base_url": args.base_url} if getattr(args, "base_url", None) else {}
    if args.command == "land":
        statuses = land_files(spark, spark.read.parquet(args.manifest), args.raw, args.ledger, recheck=args.recheck, **base)
        _print_all(statuses.groupBy("status").agg(F.count("*").alias("sources"), F.sum("bytes").alias("bytes")).orderBy("status"))
    elif args.command == "publish":
        table = rebuild_trips(spark, args.raw, args.curated, args.table)
        _print_all(table.groupBy("year", "month").count().orderBy("year", "month"))
    elif args.command == "compact":
        print(compact_months(spark, args.table) or "nothing to merge")
    elif args.command == "run":
        manifest = spark.read.parquet(args.manifest)
        table = land_and_publish(spark, manifest, args.raw, args.ledger, args.curated, args.table, recheck=args.recheck, **base)
        _print_all(table.groupBy("year", "month").count().orderBy("year", "month"))
    else:
        trips = spark.table(args.table) if args.table else curated_trips(spark, args.tables)
        REPORTS[args.name](trips).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
