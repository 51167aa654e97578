"""Trip reports over the current and legacy drops, computed from the files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.timestamps import hour_of_day as hour_of
from farelake.operators import curate, reports
from farelake.plans.tables import (
    CURATED_TRIPS_SQL,
    CURRENT_DROP,
    UNIFIED_TRIPS_SQL,
    curated_trips,
    raw_trips,
    read_table,
)


def monthly_avg_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean amount per trip for each pickup month of January to May 2023."""
    return reports.monthly_avg_amount(curated_trips(spark, tables_dir), 2023, 1, 5)


def hourly_avg_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean passenger count per pickup hour over all trips, stray dates included."""
    return reports.hourly_avg_passengers(curated_trips(spark, tables_dir))


def hourly_avg_passengers_in_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean passenger count per pickup hour within January to May 2023."""
    return reports.hourly_avg_passengers_in_period(curated_trips(spark, tables_dir), 2023, 1, 5)


def daily_avg_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean passenger count per calendar day of pickup."""
    return reports.daily_avg_passengers(curated_trips(spark, tables_dir))


def daily_hourly_avg_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean passenger count and trip count per calendar day and hour of pickup."""
    return reports.daily_avg_passengers(curated_trips(spark, tables_dir), by_hour=True)


def out_of_period_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup year and month outside January to May 2023."""
    return reports.out_of_period_counts(curated_trips(spark, tables_dir), 2023, 1, 5)


def passenger_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per recorded passenger count, NULL included, with each count's share."""
    return reports.value_distribution(curated_trips(spark, tables_dir), "passenger_count")


def curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated trips of both drops, not yet written."""
    return curated_trips(spark, tables_dir)


def period_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated trips of January to May 2023."""
    return curate.filter_period(curated_trips(spark, tables_dir), 2023, 1, 5)


def sorted_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All curated trips in one global order by pickup year and month, NULLs first."""
    return reports.sort_by_keys(curated_trips(spark, tables_dir), "year", "month")


def unified_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten rows of the unified raw trips, for inspection."""
    return reports.preview(raw_trips(spark, tables_dir), 10)


def unified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both drops as one table of the five raw columns."""
    return raw_trips(spark, tables_dir)


def pickup_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current-drop trip's pickup time with its wall-clock hour."""
    trips = read_table(spark, tables_dir, CURRENT_DROP)
    return trips.select("tpep_pickup_datetime", hour_of(F.col("tpep_pickup_datetime")).alias("pickup_hour"))


# The same reports in DuckDB SQL, over views named after the tables; the tests compare the two.
_PERIOD = "year = 2023 AND month BETWEEN 1 AND 5"

MONTHLY_AVG_AMOUNT_SQL = f"""{CURATED_TRIPS_SQL}
SELECT year, month, avg(total_amount) AS avg_total_amount
FROM trips WHERE {_PERIOD} GROUP BY year, month ORDER BY year, month"""

HOURLY_AVG_PASSENGERS_SQL = f"""{CURATED_TRIPS_SQL}
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, avg(passenger_count) AS avg_passenger_count
FROM trips GROUP BY 1 ORDER BY 1 NULLS FIRST"""

HOURLY_AVG_PASSENGERS_IN_PERIOD_SQL = f"""{CURATED_TRIPS_SQL}
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, avg(passenger_count) AS avg_passenger_count
FROM trips WHERE {_PERIOD} GROUP BY 1 ORDER BY 1"""

DAILY_AVG_PASSENGERS_SQL = f"""{CURATED_TRIPS_SQL}
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, avg(passenger_count) AS avg_passenger_count
FROM trips GROUP BY 1 ORDER BY 1 NULLS FIRST"""

DAILY_HOURLY_AVG_PASSENGERS_SQL = f"""{CURATED_TRIPS_SQL}
SELECT CAST(pickup_datetime AS DATE) AS pickup_date,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       avg(passenger_count) AS avg_passenger_count,
       count(*) AS trips
FROM trips GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""

OUT_OF_PERIOD_COUNTS_SQL = f"""{CURATED_TRIPS_SQL}
SELECT year, month, count(*) AS n
FROM trips WHERE NOT coalesce({_PERIOD}, false) GROUP BY year, month ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""

PASSENGER_COUNT_DISTRIBUTION_SQL = f"""{CURATED_TRIPS_SQL}
SELECT passenger_count, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM trips GROUP BY passenger_count ORDER BY 1 NULLS FIRST"""

CURATED_SQL = f"""{CURATED_TRIPS_SQL}
SELECT * FROM trips"""

PERIOD_TRIPS_SQL = f"""{CURATED_TRIPS_SQL}
SELECT * FROM trips WHERE {_PERIOD}"""

SORTED_TRIPS_SQL = f"""{CURATED_TRIPS_SQL}
SELECT * FROM trips ORDER BY year NULLS FIRST, month NULLS FIRST"""

UNIFIED_SQL = f"""{UNIFIED_TRIPS_SQL}
SELECT * FROM unified"""

PICKUP_HOURS_SQL = """
SELECT tpep_pickup_datetime, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour FROM taxi_trips"""
