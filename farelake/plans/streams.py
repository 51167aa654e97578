"""Streaming jobs over a tables folder: the drops are read as files arriving there.

Each run gets a fresh checkpoint and output folder under the shared root;
a service would keep the same folders across restarts instead.
"""

from pyspark.sql import DataFrame, SparkSession

from farelake.plans.tables import CURATED_TRIPS_SQL, CURRENT_DROP, LEDGER, LEGACY_DROP
from farelake.plans.workspace import fresh_folder, fresh_table_name
from farelake.schema import CURATED_SCHEMA
from farelake.streaming import curation, landing
from farelake.streaming import reports as live

# Bounds the paths that one micro-batch holds, without a micro-batch for every file of a large drop.
FILES_PER_BATCH = 100


def _entries(*tables: str) -> list[str]:
    return [f"{name}.parquet" for name in tables]


def _report(spark: SparkSession, tables_dir: str, report: str) -> DataFrame:
    folder = fresh_folder(spark, f"stream-{report}")
    return live.run_report(
        spark,
        report,
        tables_dir,
        f"{folder}/checkpoint",
        f"{folder}/totals",
        max_files_per_trigger=FILES_PER_BATCH,
        drops=_entries(CURRENT_DROP),
    )


def stream_monthly_avg_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean amount for January to May 2023, kept up to date file by file."""
    return _report(spark, tables_dir, "monthly_avg_amount")


def stream_hourly_avg_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean passenger count per pickup hour, kept up to date file by file."""
    return _report(spark, tables_dir, "hourly_avg_passengers")


def stream_out_of_period_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips outside January to May 2023 per pickup month, kept up to date file by file."""
    return _report(spark, tables_dir, "out_of_period_counts")


def _curate_across_stop(spark: SparkSession, tables_dir: str, folder: str, table: str | None = None) -> None:
    """Curate both drops; the first run ends after the older one, the second carries on from its checkpoint."""
    for drops in (_entries(LEGACY_DROP), _entries(LEGACY_DROP, CURRENT_DROP)):
        curation.stream_curate_trips(
            spark,
            tables_dir,
            f"{folder}/curated",
            f"{folder}/checkpoint",
            max_files_per_trigger=FILES_PER_BATCH,
            table=table,
            drops=drops,
        )


def stream_curate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both drops curated as a stream across a stop, appended to a partitioned table."""
    folder = fresh_folder(spark, "stream-curate")
    _curate_across_stop(spark, tables_dir, folder)
    return curation.read_stream_curated(spark, f"{folder}/curated")


def stream_publish_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both drops published as a table while they arrive, across a stop; read back by name."""
    folder, table = fresh_folder(spark, "stream-publish"), fresh_table_name("live_trips")
    _curate_across_stop(spark, tables_dir, folder, table)
    return spark.table(table).select(*CURATED_SCHEMA.fieldNames())


def stream_trip_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly, hourly and out-of-period reports over both drops, kept across a stop."""
    folder = fresh_folder(spark, "stream-reports")
    for drops in (_entries(LEGACY_DROP), _entries(LEGACY_DROP, CURRENT_DROP)):
        live.keep_totals(
            spark,
            tables_dir,
            f"{folder}/checkpoint",
            f"{folder}/totals",
            max_files_per_trigger=FILES_PER_BATCH,
            drops=drops,
        )
    return live.read_all_reports(spark, f"{folder}/totals")


def stream_landing_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current landing state per URL, kept as ledger rows stream in."""
    folder = fresh_folder(spark, "stream-ledger")
    return landing.stream_landing_status(
        spark, tables_dir, f"{folder}/checkpoint", f"{folder}/result", ledgers=_entries(LEDGER)
    )


# DuckDB SQL that each stream's final result must equal.
_CURRENT = """
WITH trips AS (
    SELECT *, CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
           CAST(month(tpep_pickup_datetime) AS INTEGER) AS month
    FROM taxi_trips
)"""

STREAM_MONTHLY_AVG_AMOUNT_SQL = f"""{_CURRENT}
SELECT year, month, avg(total_amount) AS avg_total_amount
FROM trips WHERE year = 2023 AND month BETWEEN 1 AND 5 GROUP BY year, month ORDER BY year, month"""

STREAM_HOURLY_AVG_PASSENGERS_SQL = f"""{_CURRENT}
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, avg(passenger_count) AS avg_passenger_count
FROM trips GROUP BY 1 ORDER BY 1 NULLS FIRST"""

STREAM_OUT_OF_PERIOD_COUNTS_SQL = f"""{_CURRENT}
SELECT year, month, count(*) AS n FROM trips
WHERE NOT coalesce(year = 2023 AND month BETWEEN 1 AND 5, false)
GROUP BY year, month ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""

STREAM_LANDING_STATUS_SQL = """
WITH attempts AS (SELECT DISTINCT * FROM landing_ledger),
last AS (SELECT url, max(attempted_at) AS t FROM attempts GROUP BY url)
SELECT a.url, count(*) AS attempts, max(a.attempted_at) AS last_attempted_at,
       CASE WHEN bool_or(a.attempted_at = last.t AND a.status = 'landed') THEN 'landed'
            ELSE max(CASE WHEN a.attempted_at = last.t THEN a.status END) END AS last_status,
       bool_or(a.status = 'landed') AS ever_landed
FROM attempts a JOIN last USING (url)
GROUP BY a.url"""

STREAM_TRIP_REPORTS_SQL = f"""{CURATED_TRIPS_SQL},
placed AS (SELECT *, coalesce(year = 2023 AND month BETWEEN 1 AND 5, false) AS inside FROM trips)
SELECT 'monthly_avg_amount' AS report, year, month, CAST(NULL AS INTEGER) AS pickup_hour, avg(total_amount) AS value
FROM placed WHERE inside GROUP BY year, month
UNION ALL
SELECT 'hourly_avg_passengers', NULL, NULL, CAST(hour(pickup_datetime) AS INTEGER) AS h, avg(passenger_count)
FROM placed GROUP BY h
UNION ALL
SELECT 'out_of_period_counts', year, month, NULL, CAST(count(*) AS DOUBLE)
FROM placed WHERE NOT inside GROUP BY year, month"""
