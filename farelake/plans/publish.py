"""Publish the curated trip table and ask questions of it through the catalog.

``publish_curated_trips`` is the job: read the raw drops with drifting
schemas as one typed table, curate it, write it partitioned by pickup year
and month (replacing earlier content), declare the external table if it is
absent and register every partition folder.  Running it twice over the same
input gives the same table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.curate import curate_trips
from farelake.operators.quality import compare_copies
from farelake.operators.reports import monthly_avg_amount as monthly_report
from farelake.plans.tables import (
    CURATED_TRIPS_SQL,
    REISSUE_DROP,
    ZONED_TRIPS_SQL,
    curated_trips,
    drop_paths,
    parsed_time_sql,
)
from farelake.plans.workspace import fresh_folder, fresh_table_name
from farelake.schema import PARTITION_KEYS, ZONED_RAW_SCHEMA, ZONES
from farelake.sources import catalog, versions
from farelake.sources.catalog import TableNameTaken
from farelake.sources.curated import EmptyInput, scan_curated, write_partitioned
from farelake.sources.raw_files import path_part, read_unified


class NothingToPublish(RuntimeError):
    """The raw zone holds no trip files; publishing would erase the table."""


def publish_trips(
    spark: SparkSession,
    raw_location: str | Sequence[str],
    curated_path: str,
    table: str,
) -> DataFrame:
    """Rebuild the curated table from every raw file and register it; returns it by name."""
    if spark.catalog.tableExists(table):
        owned = catalog.table_location(spark, table)
        if path_part(owned) != path_part(curated_path):
            raise TableNameTaken(f"{table} is the table of {owned}, not of {curated_path}")
    curated = curate_trips(read_unified(spark, raw_location))
    try:
        write_partitioned(curated, curated_path, PARTITION_KEYS, require_rows=True)
    except EmptyInput as empty:
        raise NothingToPublish(f"no trip rows under {raw_location!r}") from empty
    return catalog.register_external_table(spark, table, curated_path, curated.schema, PARTITION_KEYS)


def rebuild_trips(spark: SparkSession, raw_location: str | Sequence[str], root: str, table: str) -> DataFrame:
    """Publish every raw file as a new version of ``table`` below ``root``; returns it by name.

    Readers keep the version before until the new one is complete.
    """
    try:
        versions.rebuild(curate_trips(read_unified(spark, raw_location)), table, root)
    except EmptyInput as empty:
        raise NothingToPublish(f"no trip rows under {raw_location!r}") from empty
    return spark.table(table)


def _published(spark: SparkSession, tables_dir: str, label: str) -> tuple[str, str]:
    """Publish the reported drops into a fresh folder; returns (table name, folder)."""
    folder = fresh_folder(spark, label)
    table = fresh_table_name("trips")
    publish_trips(spark, drop_paths(tables_dir), f"{folder}/curated", table)
    return table, f"{folder}/curated"


def publish_curated_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current and legacy drops published as one table, read back by name."""
    table, _ = _published(spark, tables_dir, "publish")
    return spark.table(table)


def catalog_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per year and month partition, counted through the catalog table."""
    table, _ = _published(spark, tables_dir, "partition-counts")
    return spark.table(table).groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"))


def curated_table_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published table's declared columns, as the catalog reports them."""
    table, _ = _published(spark, tables_dir, "table-schema")
    return catalog.table_columns(spark, table)


def scanned_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published dataset read by path, bypassing the catalog."""
    _, path = _published(spark, tables_dir, "scan")
    return scan_curated(spark, path)


def registered_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated files written first, then declared as a table and read by name."""
    folder = fresh_folder(spark, "register")
    curated = curated_trips(spark, tables_dir)
    write_partitioned(curated, f"{folder}/curated")
    table = fresh_table_name("trips")
    return catalog.register_external_table(spark, table, f"{folder}/curated", curated.schema)


def monthly_avg_amount_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report asked in SQL of the registered table; reads five partitions only."""
    table, _ = _published(spark, tables_dir, "monthly-sql")
    return spark.sql(
        f"""
        SELECT year, month, avg(total_amount) AS avg_total_amount
        FROM {table}
        WHERE year = 2023 AND month BETWEEN 1 AND 5
        GROUP BY year, month
        ORDER BY year, month
        """
    )


def monthly_avg_amount_by_path(spark: SparkSession, path: str) -> DataFrame:
    """The same report computed from the published files by path."""
    return monthly_report(scan_curated(spark, path))


def reissued_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The republished drop, curated."""
    return curate_trips(read_unified(spark, drop_paths(tables_dir, (REISSUE_DROP,))))


def replace_month_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish both drops, then replace exactly the months the reissue covers."""
    table, _ = _published(spark, tables_dir, "replace-months")
    catalog.replace_partitions(spark, table, reissued_months(spark, tables_dir))
    return spark.table(table)


def reissue_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions the reissue would replace, with their row counts now and after."""
    new = reissued_months(spark, tables_dir).groupBy("year", "month").agg(F.count(F.lit(1)).alias("new_rows"))
    current = curated_trips(spark, tables_dir).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("current_rows")
    )
    n, c = new.alias("n"), current.alias("c")
    on = F.col("n.year").eqNullSafe(F.col("c.year")) & F.col("n.month").eqNullSafe(F.col("c.month"))
    return n.join(c, on, "left").select(
        F.col("n.year").alias("year"),
        F.col("n.month").alias("month"),
        "new_rows",
        F.coalesce(F.col("current_rows"), F.lit(0)).alias("current_rows"),
    )


# The layout under which one zone's trips of a week lie in few files.
BY_ZONE = ("PULocationID", "pickup_datetime")

# The text columns that keep what does not fit the type of a trip column.
RESCUED = {
    "VendorID": "rescued_vendor_id",
    "tpep_pickup_datetime": "rescued_pickup",
    "tpep_dropoff_datetime": "rescued_dropoff",
}


def publish_rescued_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both drops published with the raw text of every vendor and time that did not fit its column."""
    raw = read_unified(spark, drop_paths(tables_dir), rescued=RESCUED)
    table = fresh_table_name("trips")
    versions.rebuild(curate_trips(raw, keep=tuple(RESCUED.values())), table, fresh_folder(spark, "rescued"))
    return spark.table(table)


def publish_trips_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both drops published with their zones, each month's files laid out by pickup zone, then by time."""
    raw = read_unified(spark, drop_paths(tables_dir), ZONED_RAW_SCHEMA)
    table = fresh_table_name("trips")
    versions.rebuild(curate_trips(raw, keep=ZONES), table, fresh_folder(spark, "zones"), cluster_by=BY_ZONE)
    return spark.table(table)


def published_table_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changes in the published trips when the reissue replaces the months it covers."""
    table = fresh_table_name("trips")
    rebuild_trips(spark, drop_paths(tables_dir), fresh_folder(spark, "changes"), table)
    before = versions.current_version(spark, table)
    return versions.changed_rows(spark, before, versions.replace_months(reissued_months(spark, tables_dir), table))


def audit_published(spark: SparkSession, raw_location: str | Sequence[str], table: str) -> DataFrame:
    """Lost, stale and doubled rows of a published table, per pickup month, against the raw files."""
    return compare_copies(curate_trips(read_unified(spark, raw_location)), spark.table(table))


# The same results in DuckDB SQL, for the tests.
_REISSUE_SQL = """
reissue AS (
    SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
           CAST(month(tpep_pickup_datetime) AS INTEGER) AS month, *
    FROM taxi_trips_reissue
)"""

PUBLISHED_TRIPS_SQL = f"""{CURATED_TRIPS_SQL}
SELECT * FROM trips"""

CATALOG_PARTITION_COUNTS_SQL = f"""{CURATED_TRIPS_SQL}
SELECT year, month, count(*) AS n FROM trips GROUP BY year, month"""

CURATED_TABLE_SCHEMA_SQL = """
SELECT * FROM (VALUES
    (1, 'VendorID', 'int', false),
    (2, 'passenger_count', 'double', false),
    (3, 'total_amount', 'double', false),
    (4, 'pickup_datetime', 'timestamp_ntz', false),
    (5, 'dropoff_datetime', 'timestamp_ntz', false),
    (6, 'year', 'int', true),
    (7, 'month', 'int', true)
) t(position, column_name, data_type, is_partition)"""

MONTHLY_AVG_AMOUNT_SQL = f"""{CURATED_TRIPS_SQL}
SELECT year, month, avg(total_amount) AS avg_total_amount
FROM trips WHERE year = 2023 AND month BETWEEN 1 AND 5 GROUP BY year, month ORDER BY year, month"""

REPLACE_MONTH_PARTITIONS_SQL = f"""{CURATED_TRIPS_SQL},{_REISSUE_SQL}
SELECT VendorID, passenger_count, total_amount, pickup_datetime, dropoff_datetime, year, month
FROM trips t
WHERE NOT EXISTS (SELECT 1 FROM reissue r
                  WHERE r.year IS NOT DISTINCT FROM t.year AND r.month IS NOT DISTINCT FROM t.month)
UNION ALL
SELECT VendorID, CAST(passenger_count AS DOUBLE), CAST(total_amount AS DOUBLE),
       tpep_pickup_datetime, tpep_dropoff_datetime, year, month
FROM reissue"""

def _rescued_sql(column: str, kept: str) -> str:
    return f"CASE WHEN {kept} IS NULL THEN CAST({column} AS VARCHAR) END"


_PARSED_PICKUP, _PARSED_DROPOFF = (parsed_time_sql(f"tpep_{end}_datetime") for end in ("pickup", "dropoff"))
PUBLISH_RESCUED_VALUES_SQL = f"""
SELECT VendorID, passenger_count, total_amount, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       NULL AS rescued_vendor_id, NULL AS rescued_pickup, NULL AS rescued_dropoff
FROM taxi_trips
UNION ALL
SELECT TRY_CAST(VendorID AS INTEGER), CAST(passenger_count AS DOUBLE), total_amount, {_PARSED_PICKUP}, {_PARSED_DROPOFF},
       CAST(year({_PARSED_PICKUP}) AS INTEGER), CAST(month({_PARSED_PICKUP}) AS INTEGER),
       {_rescued_sql("VendorID", "TRY_CAST(VendorID AS INTEGER)")},
       {_rescued_sql("tpep_pickup_datetime", _PARSED_PICKUP)}, {_rescued_sql("tpep_dropoff_datetime", _PARSED_DROPOFF)}
FROM taxi_trips_legacy"""

PUBLISH_TRIPS_BY_ZONE_SQL = f"""{ZONED_TRIPS_SQL}
SELECT VendorID, passenger_count, total_amount, pickup_datetime, dropoff_datetime,
       CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month, PULocationID, DOLocationID
FROM zoned"""

PUBLISHED_TABLE_CHANGES_SQL = f"""{CURATED_TRIPS_SQL},{_REISSUE_SQL},
sides AS (
    SELECT VendorID, passenger_count, total_amount, pickup_datetime, dropoff_datetime, year, month, -1 AS n FROM trips t
    WHERE EXISTS (SELECT 1 FROM reissue r WHERE r.year IS NOT DISTINCT FROM t.year AND r.month IS NOT DISTINCT FROM t.month)
    UNION ALL
    SELECT VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime, year, month, 1 FROM reissue)
SELECT VendorID, passenger_count, total_amount, pickup_datetime, dropoff_datetime, year, month,
       CASE WHEN sum(n) > 0 THEN 'added' ELSE 'removed' END AS change, abs(sum(n)) AS copies
FROM sides GROUP BY 1, 2, 3, 4, 5, 6, 7 HAVING sum(n) <> 0"""

REISSUE_PARTITION_COUNTS_SQL = f"""{CURATED_TRIPS_SQL},{_REISSUE_SQL},
new_rows AS (SELECT year, month, count(*) AS new_rows FROM reissue GROUP BY year, month),
current_rows AS (SELECT year, month, count(*) AS current_rows FROM trips GROUP BY year, month)
SELECT n.year, n.month, n.new_rows, coalesce(c.current_rows, 0) AS current_rows
FROM new_rows n LEFT JOIN current_rows c
  ON n.year IS NOT DISTINCT FROM c.year AND n.month IS NOT DISTINCT FROM c.month"""
