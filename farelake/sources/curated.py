"""The curated trip dataset on a shared file system: write it, replace parts, read it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farelake.schema import CURATED_SCHEMA, PARTITION_KEYS

# About 100 MB of trips.
CLUSTERED_FILE_ROWS = 4_000_000


def write_overwrite(df: DataFrame, path: str) -> None:
    """Replace everything under ``path`` with unpartitioned Parquet.

    An empty input leaves an empty dataset, with the schema in its footer.
    """
    df.write.mode("overwrite").parquet(path)


class EmptyInput(ValueError):
    """A write that must not replace existing data was given no rows."""


def write_partitioned(
    df: DataFrame,
    path: str,
    keys: Sequence[str] = PARTITION_KEYS,
    dynamic: bool = False,
    require_rows: bool = False,
    cluster_by: Sequence[str] = (),
    rows_per_file: int = CLUSTERED_FILE_ROWS,
) -> None:
    """Write Parquet under ``path`` in one folder per key value, nested in key order.

    By default everything under ``path`` is replaced.  With ``dynamic`` only
    the partitions that receive rows are replaced and all other folders are
    left untouched.  NULL keys go to the ``__HIVE_DEFAULT_PARTITION__``
    folder and read back as NULL.  Rows are rebalanced on the keys, so adaptive
    execution gives a large partition several well-sized files and a small one
    a single file, from one scan of the input.  With ``require_rows`` an empty
    input raises ``EmptyInput`` before anything is replaced.

    With ``cluster_by`` the rows of a partition are instead dealt to its files in the
    order of these columns.  Each file then covers a narrow range of them, which its
    footer states, so a query for a few values skips most files.  No file holds more
    than ``rows_per_file`` rows, so a frequent value gets several, parted by the next column.
    """
    if require_rows and df.isEmpty():
        raise EmptyInput("no rows to write")
    if cluster_by:
        order = (*keys, *cluster_by)
        writer = df.repartitionByRange(*order).sortWithinPartitions(*order).write.option("maxRecordsPerFile", rows_per_file)
    else:
        writer = df.hint("rebalance", *keys).write
    writer = writer.mode("overwrite").partitionBy(*keys)
    writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    writer.parquet(path)


def scan_curated(spark: SparkSession, path: str, schema=CURATED_SCHEMA) -> DataFrame:
    """Read the curated dataset by path, taking ``year`` and ``month`` from folder names.

    The schema is given, not inferred, so the key columns are INT and a
    filter on them prunes folders before any file is opened.
    """
    return spark.read.schema(schema).parquet(path)
