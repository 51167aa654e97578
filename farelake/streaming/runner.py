"""Start a streaming query with its checkpoint and let it run.

Progress and state live in the checkpoint folder, so a query stopped at
any point and started again with the same folder carries on where it
committed.  The default trigger processes everything available and stops;
a service passes ``{"processingTime": "1 minute"}`` and keeps it running.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelake.sources.raw_files import literal_path

AVAILABLE_NOW = {"availableNow": True}


def file_stream(
    spark: SparkSession,
    folder: str,
    schema,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    tables: Sequence[str] = (),
) -> DataFrame:
    """Files arriving in ``folder`` (optionally only names matching ``file_glob``) as a stream.

    With ``tables`` only these entries of the folder are followed.  Each may be a single
    file or a folder that gets files, as Spark writes a table.
    """
    # However long ago a file was last changed, it counts when it arrives.
    reader = spark.readStream.format(fmt).schema(schema).option("maxFileAge", "36500d")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = literal_path(folder)
    if tables:
        path = f"{path.rstrip('/')}/{{{','.join(map(literal_path, tables))}}}"
    return reader.load(path)


def path_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    tables: Sequence[str] = (),
) -> DataFrame:
    """Paths of the files arriving in ``folder``, or in its ``tables``, as a stream; contents are not read."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return file_stream(spark, folder, schema, file_glob, max_files_per_trigger, "binaryFile", tables).select("path")


def start(
    frame: DataFrame,
    checkpoint: str,
    each_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    writer = frame.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.foreachBatch(each_batch).trigger(**(trigger or AVAILABLE_NOW)).start()


def run(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for a query to finish; re-raise its failure."""
    if timeout_seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_seconds):
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} still running after {timeout_seconds}s")
    if query.exception() is not None:
        raise query.exception()


def overwrite_result(path: str) -> Callable[[DataFrame, int], None]:
    """A batch handler for complete-mode aggregates: the whole result replaces ``path``.

    Replaying a batch after a failure writes the same result again.
    """

    def write(result: DataFrame, batch_id: int) -> None:
        result.write.mode("overwrite").parquet(path)

    return write
