"""Where the job's inputs live in a tables folder, and the shared first steps."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.curate import curate_trips
from farelake.sources.raw_files import read_unified

CURRENT_DROP = "taxi_trips"
LEGACY_DROP = "taxi_trips_legacy"
REISSUE_DROP = "taxi_trips_reissue"
MANIFEST = "trip_manifest"
LEDGER = "landing_ledger"

# The drops the reports cover: the current layout and the older, drifted one.
REPORTED_DROPS = (CURRENT_DROP, LEGACY_DROP)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def drop_paths(tables_dir: str, drops=REPORTED_DROPS) -> list[str]:
    """The raw files of the given drops, read together as one raw zone."""
    return [table_path(tables_dir, d) for d in drops]


def raw_trips(spark: SparkSession, tables_dir: str, drops=REPORTED_DROPS) -> DataFrame:
    """The drops unified into the five raw columns in one schema."""
    return read_unified(spark, drop_paths(tables_dir, drops))


def curated_trips(spark: SparkSession, tables_dir: str, drops=REPORTED_DROPS) -> DataFrame:
    """The drops unified and curated, without writing anything."""
    return curate_trips(raw_trips(spark, tables_dir, drops))


# DuckDB SQL of the unified and curated trips, over views named
# after the tables.  The report constants below build on it; tests run them
# and compare with the Spark jobs.
_EXACT_TIME = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"


def parsed_time_sql(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({column}, {_EXACT_TIME}) "
        f"THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S') END"
    )


UNIFIED_TRIPS_SQL = f"""
WITH unified AS (
    SELECT TRY_CAST(VendorID AS INTEGER) AS VendorID,
           CAST(passenger_count AS DOUBLE) AS passenger_count,
           CAST(total_amount AS DOUBLE) AS total_amount,
           CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
           CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime
    FROM taxi_trips
    UNION ALL
    SELECT TRY_CAST(VendorID AS INTEGER),
           CAST(passenger_count AS DOUBLE),
           CAST(total_amount AS DOUBLE),
           {parsed_time_sql('tpep_pickup_datetime')},
           {parsed_time_sql('tpep_dropoff_datetime')}
    FROM taxi_trips_legacy
)"""

CURATED_TRIPS_SQL = (
    UNIFIED_TRIPS_SQL
    + """,
trips AS (
    SELECT VendorID, passenger_count, total_amount,
           tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime,
           CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
           CAST(month(tpep_pickup_datetime) AS INTEGER) AS month
    FROM unified
)"""
)

ZONED_TRIPS_SQL = f"""
WITH zoned AS (
    SELECT VendorID, CAST(passenger_count AS DOUBLE) AS passenger_count, total_amount, PULocationID, DOLocationID,
           tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime
    FROM taxi_trips
    UNION ALL
    SELECT TRY_CAST(VendorID AS INTEGER), CAST(passenger_count AS DOUBLE), total_amount, PULocationID, DOLocationID,
           {parsed_time_sql('tpep_pickup_datetime')}, {parsed_time_sql('tpep_dropoff_datetime')}
    FROM taxi_trips_legacy
)"""
