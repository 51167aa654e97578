"""Curate raw trip files incrementally as they arrive in the raw zone.

The stream carries file paths only (the ``binaryFile`` source with just
``path`` selected does not read contents).  Each micro-batch reads its new
files with ``read_unified``, so drifting layouts are conformed rather than
rejected, and appends the curated rows under ``year=/month=`` folders with
a third level, ``ingest_batch=``, named after the micro-batch.  Writing a
batch replaces exactly its own folders, so a batch replayed after a
failure rewrites the same rows instead of adding them again: each file is
curated exactly once across stops and restarts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.operators.curate import curate_trips
from farelake.schema import CURATED_SCHEMA, PARTITION_KEYS
from farelake.sources.catalog import register_external_table
from farelake.sources.raw_files import read_unified
from farelake.streaming.runner import path_stream, run, start

BATCH_COLUMN = "ingest_batch"


def curate_batch(curated_path: str, table: str | None = None):
    """A batch handler that curates the given files; with ``table`` their rows show up there at once."""

    def write(files: DataFrame, batch_id: int) -> None:
        paths = [row["path"] for row in files.collect()]
        if not paths:
            return
        spark = files.sparkSession
        curated = curate_trips(read_unified(spark, paths)).withColumn(BATCH_COLUMN, F.lit(batch_id))
        (
            curated.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PARTITION_KEYS, BATCH_COLUMN)
            .parquet(curated_path)
        )
        if table:
            register_stream_curated(spark, table, curated_path)

    return write


def stream_curate_trips(
    spark: SparkSession,
    raw_dir: str,
    curated_path: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    table: str | None = None,
    drops: Sequence[str] = (),
) -> None:
    """Curate every raw file not yet processed, then return (or keep going with ``trigger``).

    ``drops`` names the entries of the raw zone to follow, each a file or a folder of files; by default
    all files directly in it.

    With ``table`` the trips are published under that name, which is declared
    if absent and gets the new rows after every micro-batch.
    """
    files = path_stream(spark, raw_dir, file_glob, max_files_per_trigger, drops)
    run(start(files, checkpoint, curate_batch(curated_path, table), "append", trigger))


def read_stream_curated(spark: SparkSession, curated_path: str) -> DataFrame:
    """The incrementally curated trips, in the curated schema."""
    return spark.read.parquet(curated_path).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in CURATED_SCHEMA.fields]
    )


def register_stream_curated(spark: SparkSession, name: str, curated_path: str) -> DataFrame:
    """Declare the incrementally curated trips as a table, or show it the batches that came since.

    Its partitions have the batch as a third level below year and month.
    """
    batch = T.StructField(BATCH_COLUMN, T.IntegerType())
    schema = T.StructType([*CURATED_SCHEMA.fields, batch])
    return register_external_table(spark, name, curated_path, schema, (*PARTITION_KEYS, BATCH_COLUMN))
