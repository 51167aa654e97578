"""Questions about the source manifest and the landing ledger."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import ledger as ops
from farelake.plans.tables import LEDGER, MANIFEST, read_table
from farelake.plans.workspace import fresh_folder
from farelake.sources.landing import attempts_of_run, record_attempts


def resolved_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed source as an absolute URL with the file name of its copy."""
    return ops.resolve_manifest(read_table(spark, tables_dir, MANIFEST))


def file_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names that more than one distinct source would be copied to."""
    return ops.file_name_collisions(resolved_manifest(spark, tables_dir))


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest URLs that still need landing."""
    return ops.pending_files(read_table(spark, tables_dir, MANIFEST), read_table(spark, tables_dir, LEDGER))


def ledger_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current landing state of every URL in the ledger."""
    return ops.ledger_latest_status(read_table(spark, tables_dir, LEDGER))


def manifest_landing_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed, failed or new, for every listed source."""
    return ops.manifest_landing_state(
        read_table(spark, tables_dir, MANIFEST), read_table(spark, tables_dir, LEDGER)
    )


# The same questions in DuckDB SQL, for the tests.
PENDING_FILES_SQL = """
SELECT DISTINCT url FROM trip_manifest m
WHERE NOT EXISTS (SELECT 1 FROM landing_ledger l WHERE l.url = m.url AND l.status = 'landed')"""

LEDGER_LATEST_STATUS_SQL = """
WITH attempts AS (SELECT DISTINCT * FROM landing_ledger),
last AS (SELECT url, max(attempted_at) AS t FROM attempts GROUP BY url)
SELECT a.url,
       count(*) AS attempts,
       max(a.attempted_at) AS last_attempted_at,
       CASE WHEN bool_or(a.attempted_at = last.t AND a.status = 'landed') THEN 'landed'
            ELSE max(CASE WHEN a.attempted_at = last.t THEN a.status END) END AS last_status,
       bool_or(a.status = 'landed') AS ever_landed,
       arg_max(a.bytes, (a.attempted_at, a.bytes)) FILTER (WHERE a.status = 'landed') AS landed_bytes
FROM attempts a JOIN last USING (url)
GROUP BY a.url"""

MANIFEST_LANDING_STATE_SQL = """
WITH listed AS (SELECT url, count(*) AS listed FROM trip_manifest GROUP BY url),
tried AS (SELECT url, count(*) AS attempts, bool_or(status = 'landed') AS ever_landed
          FROM (SELECT DISTINCT * FROM landing_ledger) GROUP BY url)
SELECT l.url,
       CASE WHEN t.ever_landed THEN 'landed' WHEN t.attempts IS NOT NULL THEN 'failed' ELSE 'new' END AS state,
       coalesce(t.attempts, 0) AS attempts,
       l.listed
FROM listed l LEFT JOIN tried t USING (url)"""


def recorded_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The given attempt history recorded as one run of a fresh ledger, read back by run."""
    ledger_path = f"{fresh_folder(spark, 'ledger')}/ledger"
    run_id = record_attempts(read_table(spark, tables_dir, LEDGER), ledger_path)
    return attempts_of_run(spark, ledger_path, run_id)


RECORDED_LEDGER_SQL = """
SELECT url, file_name, status, bytes, error, attempted_at FROM landing_ledger"""


def landing_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, outcomes and bytes landed per day of the ledger."""
    return ops.landing_daily_summary(read_table(spark, tables_dir, LEDGER))


LANDING_DAILY_SUMMARY_SQL = """
SELECT CAST(attempted_at AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'landed') AS landed,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       sum(bytes) FILTER (WHERE status = 'landed') AS bytes_landed,
       count(DISTINCT url) AS urls
FROM (SELECT DISTINCT * FROM landing_ledger) GROUP BY 1"""
