"""Data-quality reports over the current and legacy drops."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import quality
from farelake.plans.tables import CURATED_TRIPS_SQL, curated_trips


def vendor_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean amount, mean passengers and reversals per vendor and month of January to May 2023."""
    return quality.vendor_monthly_summary(curated_trips(spark, tables_dir), 2023, 1, 5)


def trip_duration_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup month: trips with both times, and those ending before, at or a day after the start."""
    return quality.trip_duration_profile(curated_trips(spark, tables_dir))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup month: rows recorded more than once and their extra copies."""
    return quality.duplicate_rows(curated_trips(spark, tables_dir))


# The same reports in DuckDB SQL, for the tests.
VENDOR_MONTHLY_SUMMARY_SQL = f"""{CURATED_TRIPS_SQL}
SELECT year, month, VendorID, count(*) AS trips, avg(total_amount) AS avg_total_amount,
       avg(passenger_count) AS avg_passenger_count, count(*) FILTER (WHERE total_amount < 0) AS reversals
FROM trips WHERE year = 2023 AND month BETWEEN 1 AND 5 GROUP BY year, month, VendorID"""

TRIP_DURATION_PROFILE_SQL = f"""{CURATED_TRIPS_SQL}
SELECT year, month, count(*) AS trips,
       count(*) FILTER (WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL) AS timed,
       count(*) FILTER (WHERE date_diff('second', pickup_datetime, dropoff_datetime) < 0) AS negative,
       count(*) FILTER (WHERE date_diff('second', pickup_datetime, dropoff_datetime) = 0) AS zero,
       count(*) FILTER (WHERE date_diff('second', pickup_datetime, dropoff_datetime) > 86400) AS over_a_day
FROM trips GROUP BY year, month"""

DUPLICATE_ROWS_SQL = f"""{CURATED_TRIPS_SQL},
copies AS (SELECT year, month, count(*) AS copies FROM trips
           GROUP BY VendorID, passenger_count, total_amount, pickup_datetime, dropoff_datetime, year, month)
SELECT year, month, count(*) AS repeated_rows, sum(copies - 1) AS extra_copies
FROM copies WHERE copies > 1 GROUP BY year, month"""


def reversal_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup month: reversal rows, their share of trips with an amount, and the amount reversed."""
    return quality.reversal_share_by_month(curated_trips(spark, tables_dir))


REVERSAL_SHARE_BY_MONTH_SQL = f"""{CURATED_TRIPS_SQL}
SELECT year, month, count(*) AS trips,
       count(*) FILTER (WHERE total_amount < 0) AS reversals,
       CAST(count(*) FILTER (WHERE total_amount < 0) AS DOUBLE) / NULLIF(count(total_amount), 0) AS share,
       sum(total_amount) FILTER (WHERE total_amount < 0) AS reversed_amount
FROM trips GROUP BY year, month"""
