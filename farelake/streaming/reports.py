"""Trip reports kept up to date while trips stream in.

The stream carries file paths, so files of every layout are conformed as in
the batch jobs.  Each micro-batch leaves its own small table of totals per
pickup month and hour, and the reports are sums over these tables.  A batch
replayed after a failure replaces its own totals, so each file counts once
across stops and restarts.  Nothing is dropped as late: a stray 2008 pickup
still lands in its own month.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.timestamps import hour_of_day
from farelake.operators.curate import curate_trips, in_period
from farelake.sources.raw_files import read_unified
from farelake.streaming.runner import path_stream, run, start

_TOTALS_SCHEMA = (
    "year int, month int, pickup_hour int, trips bigint, "
    "amount double, amounts bigint, passengers double, passenger_counts bigint"
)


def trip_totals(trips: DataFrame) -> DataFrame:
    """What the reports need of curated trips: totals per pickup month and hour of day."""
    return trips.groupBy("year", "month", hour_of_day(F.col("pickup_datetime")).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("amount"),
        F.count("total_amount").alias("amounts"),
        F.sum("passenger_count").alias("passengers"),
        F.count("passenger_count").alias("passenger_counts"),
    )


def _mean(total: str, count: str) -> Column:
    return F.try_divide(F.sum(total), F.sum(count))


def monthly_avg_amount(totals: DataFrame, year: int = 2023, first_month: int = 1, last_month: int = 5) -> DataFrame:
    inside = totals.where(in_period(year, first_month, last_month))
    return inside.groupBy("year", "month").agg(_mean("amount", "amounts").alias("avg_total_amount"))


def hourly_avg_passengers(totals: DataFrame) -> DataFrame:
    return totals.groupBy("pickup_hour").agg(_mean("passengers", "passenger_counts").alias("avg_passenger_count"))


def out_of_period_counts(totals: DataFrame, year: int = 2023, first_month: int = 1, last_month: int = 5) -> DataFrame:
    inside = F.coalesce(in_period(year, first_month, last_month), F.lit(False))
    return totals.where(~inside).groupBy("year", "month").agg(F.sum("trips").alias("n"))


REPORTS = {
    "monthly_avg_amount": monthly_avg_amount,
    "hourly_avg_passengers": hourly_avg_passengers,
    "out_of_period_counts": out_of_period_counts,
}


def total_batch(totals_path: str):
    """A batch handler that keeps the totals of a micro-batch's files in a folder of its own."""

    def write(files: DataFrame, batch_id: int) -> None:
        paths = [row["path"] for row in files.collect()]
        if paths:
            totals = trip_totals(curate_trips(read_unified(files.sparkSession, paths)))
            # A single file appears at once, so readers never see half a batch.
            totals.repartition(1).write.mode("overwrite").parquet(f"{totals_path}/batch={batch_id}")

    return write


def keep_totals(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    totals_path: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    drops: Sequence[str] = (),
) -> None:
    """Add every file of ``folder`` not yet counted to the totals, then return (or keep going with ``trigger``).

    ``drops`` names the entries of the folder to follow, each a file or a folder of files; by default all
    files directly in it.
    """
    files = path_stream(spark, folder, file_glob, max_files_per_trigger, drops)
    run(start(files, checkpoint, total_batch(totals_path), "append", trigger))


def read_report(spark: SparkSession, report: str, totals_path: str) -> DataFrame:
    """One report as of the last finished micro-batch; readable while the stream runs."""
    return REPORTS[report](spark.read.schema(_TOTALS_SCHEMA).parquet(totals_path))


def read_all_reports(spark: SparkSession, totals_path: str) -> DataFrame:
    """All reports as one table (report, year, month, pickup_hour, value); keys a report lacks are NULL."""
    absent = F.lit(None).cast("int")
    frames = []
    for name in REPORTS:
        report = read_report(spark, name, totals_path)
        keys = [F.col(k) if k in report.columns else absent.alias(k) for k in ("year", "month", "pickup_hour")]
        frames.append(report.select(F.lit(name).alias("report"), *keys, F.col(report.columns[-1]).cast("double").alias("value")))
    return frames[0].union(frames[1]).union(frames[2])


def run_report(
    spark: SparkSession,
    report: str,
    folder: str,
    checkpoint: str,
    totals_path: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    drops: Sequence[str] = (),
) -> DataFrame:
    """Count the files that arrived since the last run and return one report."""
    keep_totals(spark, folder, checkpoint, totals_path, file_glob, max_files_per_trigger, trigger, drops)
    return read_report(spark, report, totals_path)
