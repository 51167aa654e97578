"""Landing state and landing work driven by streams of ledger rows and manifest entries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.ledger import DEFAULT_BASE_URL
from farelake.plans.landing import land_files
from farelake.schema import FAILED, LANDED, LEDGER_SCHEMA
from farelake.sources.landing import read_ledger
from farelake.streaming.runner import file_stream, overwrite_result, run, start


def landing_status(attempts: DataFrame) -> DataFrame:
    """Per URL: distinct attempts, last attempt time and outcome, ever landed.

    Exact copies are dropped first, which keeps one state entry per distinct
    attempt; the ledger holds one row per copy attempt, so this state grows
    with the number of files, not with trip rows.  The latest outcome is a
    maximum over (time, landed first), so an older attempt arriving late
    never changes it.
    """
    is_landed = F.col("status") == LANDED
    return (
        attempts.dropDuplicates()
        .groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max("attempted_at").alias("last_attempted_at"),
            F.max(F.struct("attempted_at", is_landed.alias("won"), "status"))["status"].alias("last_status"),
            F.max(is_landed).alias("ever_landed"),
        )
    )


def stream_landing_status(
    spark: SparkSession,
    ledger_dir: str,
    checkpoint: str,
    output_path: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    ledgers: Sequence[str] = (),
) -> DataFrame:
    """Keep the per-URL landing state current as ledger files arrive; returns it.

    ``ledgers`` names the entries of the folder to follow, each a file or a folder of files; by default all
    files directly in it.
    """
    attempts = file_stream(spark, ledger_dir, LEDGER_SCHEMA, file_glob, max_files_per_trigger, tables=ledgers)
    run(start(landing_status(attempts), checkpoint, overwrite_result(output_path), "complete", trigger))
    return spark.read.parquet(output_path)


def stream_land_manifest(
    spark: SparkSession,
    manifest_dir: str,
    raw_dir: str,
    ledger_path: str,
    checkpoint: str,
    base_url: str = DEFAULT_BASE_URL,
    retry_after: int | None = 3600,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Land sources as manifest files are appended, and retry earlier failures.

    Every start first retries all URLs whose attempts so far failed, whether or
    not the manifest grew.  While the stream runs, a batch also retries those
    last tried ``retry_after`` seconds ago or earlier, so a dead URL does not
    gain a ledger row with every batch.  ``None`` turns retries off.
    ``land_files`` skips URLs already landed, so a replayed batch lands nothing
    twice.  Returns the latest state per URL from the ledger.
    """

    def failed_urls(seconds: int) -> DataFrame:
        now = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
        state = landing_status(read_ledger(spark, ledger_path).select(*LEDGER_SCHEMA.fieldNames()))
        due = F.col("last_attempted_at") <= now - F.make_dt_interval(secs=F.lit(seconds))
        return state.where(~F.col("ever_landed") & due).select("url")

    def land_batch(entries: DataFrame, batch_id: int) -> None:
        manifest = entries.select("url")
        if retry_after is not None:
            manifest = manifest.unionByName(failed_urls(retry_after))
        land_files(spark, manifest, raw_dir, ledger_path, base_url)

    if retry_after is not None:
        failed = failed_urls(0)
        if not failed.isEmpty():
            land_files(spark, failed, raw_dir, ledger_path, base_url)
    entries = file_stream(spark, manifest_dir, "url string", None, max_files_per_trigger)
    run(start(entries, checkpoint, land_batch, "append", trigger))
    state = landing_status(read_ledger(spark, ledger_path).select(*LEDGER_SCHEMA.fieldNames()))
    return state.withColumn("state", F.when(F.col("ever_landed"), F.lit(LANDED)).otherwise(F.lit(FAILED)))
