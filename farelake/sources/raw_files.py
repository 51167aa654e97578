"""Read a raw zone of Parquet files whose schemas drift, as one typed table.

A Parquet reader needs one schema per scan, and merging int with bigint or
text with timestamps fails.  So the files are grouped by the names and
types of the five required columns in their own footers, each group is
scanned once with its own schema, conformed to the target types, and the
groups are combined with a by-name union.  A raw zone of thousands of
monthly files has only a handful of layouts, so the plan has a handful of
scans, not one per file.

Footers are read with pyarrow by a Spark job on the executors; Spark itself
reads one file of each new layout to fix its Spark types.  Only file metadata
ever reaches the driver.
"""

import os
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.operators.conform import convert, union_by_name
from farelake.schema import RAW_SCHEMA


class MissingColumnError(ValueError):
    """A raw file lacks one of the required columns."""


@dataclass(frozen=True)
class SchemaGroup:
    """Files whose required columns have the same spelling and Spark types."""

    fields: tuple[tuple[str, str | None, T.DataType | None], ...]  # (required, file's name, type)
    paths: tuple[str, ...]

    def read_schema(self) -> T.StructType:
        return T.StructType([T.StructField(actual, dtype) for _, actual, dtype in self.fields])


def path_part(path: str) -> str:
    """The path of a location without scheme and authority, without a trailing slash."""
    match = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?(.*)$", path)
    part = match.group(2) if match else os.path.abspath(path)
    return part.rstrip("/") or "/"


def literal_path(path: str) -> str:
    """``path`` with the signs escaped that Spark's readers would take for a pattern."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def load_paths(spark: SparkSession, reader: DataFrameReader, paths: Iterable[str]) -> DataFrame:
    """What ``reader`` reads at the given paths, none of which is a pattern.

    Spark looks up paths given one by one in a task each, up to 10,000 tasks.  Starting these takes far longer
    than their work, so here each task looks up many paths.
    """
    before = spark.conf.get(_LISTING_TASKS, None)
    spark.conf.set(_LISTING_TASKS, spark.sparkContext.defaultParallelism * 4)
    try:
        return reader.load([literal_path(path) for path in paths])
    finally:
        if before is None:
            spark.conf.unset(_LISTING_TASKS)
        else:
            spark.conf.set(_LISTING_TASKS, before)


def _listed(frame: DataFrame) -> list[str]:
    # inputFiles() gives URIs; Spark and Hadoop take paths, where "%" and blanks are literal.
    return sorted(unquote(uri) for uri in frame.inputFiles())


def list_parquet_files(spark: SparkSession, location: str | Sequence[str]) -> list[str]:
    """Paths of the ``*.parquet`` files directly in a folder, or of the given files.

    Other files, such as notes or markers, are ignored, as are hidden files
    (names starting with ``.`` or ``_``), which is where unfinished copies
    live, and files in subfolders.  The folder is listed once, as one root.
    A folder without Parquet files gives an empty list; a folder that does
    not exist raises.
    """
    if isinstance(location, str):
        listing = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true")
            .load(literal_path(location))
        )
        root = path_part(location)
        return [p for p in _listed(listing) if path_part(p.rsplit("/", 1)[0]) == root]
    paths = list(location)
    if not paths:
        return []
    return _listed(load_paths(spark, spark.read.format("binaryFile"), paths))


def _match(names: Iterable[str], required: str) -> str | None:
    found = [n for n in names if n.lower() == required.lower()]
    if len(found) > 1:
        raise ValueError(f"column {required!r} is ambiguous: {found}")
    return found[0] if found else None


def _footer_fields_on_driver(spark: SparkSession, path: str, required: Sequence[str]):
    """Spark's own reading of one file's footer: (required, file's name, Spark type) per column."""
    schema = spark.read.parquet(literal_path(path)).schema
    types = {f.name: f.dataType for f in schema.fields}
    out = []
    for name in required:
        actual = _match(types, name)
        out.append((name, actual, types[actual] if actual else None))
    return out


def _signature_reader(required: Sequence[str]):
    """A function of a path giving the footer signature of the required columns, or None.

    The signature is the file's spelling, Parquet physical type and logical
    type of each required column, read with pyarrow from the footer alone.
    It is self-contained (standard library and pyarrow only), so executors
    can run it without this package.
    """
    required = list(required)

    def signature(path: str):
        import json

        import pyarrow.parquet as pq
        from pyarrow import fs as pafs

        try:
            if path.startswith("file:"):
                filesystem, inner = pafs.LocalFileSystem(), "/" + path[len("file:") :].lstrip("/")
            elif "://" in path:
                filesystem, inner = pafs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
            else:
                filesystem, inner = pafs.LocalFileSystem(), path
            with filesystem.open_input_file(inner) as handle:
                footer = pq.read_metadata(handle).schema
        except Exception:
            return None
        top = {}
        for i in range(len(footer)):
            column = footer.column(i)
            if "." in column.path:
                top.setdefault(column.path.split(".", 1)[0], ("nested", None))
            else:
                top[column.path] = (column.physical_type, str(column.logical_type))
        fields = []
        for name in required:
            found = [n for n in top if n.lower() == name.lower()]
            if len(found) > 1:
                return None
            actual = found[0] if found else None
            physical, logical = top[actual] if actual else (None, None)
            fields.append([name, actual, physical, logical])
        return json.dumps(fields)

    return signature


# Spark types of each footer layout seen, for the settings that decide how Spark reads Parquet.
_LAYOUT_TYPES: dict[tuple, tuple] = {}
_READ_SETTINGS = (
    "spark.sql.parquet.inferTimestampNTZ.enabled",
    "spark.sql.parquet.binaryAsString",
    "spark.sql.parquet.int96AsTimestamp",
    "spark.sql.legacy.parquet.nanosAsLong",
    "spark.sql.caseSensitive",
)


def _spark_fields(spark: SparkSession, signature: str | None, path: str, required: Sequence[str]):
    """Spark's types for a layout, asking Spark to read a file of it only the first time."""
    if signature is None:
        return tuple(_footer_fields_on_driver(spark, path, required))
    key = (tuple(spark.conf.get(k, None) for k in _READ_SETTINGS), signature)
    if key not in _LAYOUT_TYPES:
        _LAYOUT_TYPES[key] = tuple(_footer_fields_on_driver(spark, path, required))
    return _LAYOUT_TYPES[key]


# Footer signatures by file, size, time of change and required columns; the oldest go first.
_KNOWN_SIGNATURES: dict[tuple, str | None] = {}
_MOST_KNOWN = 100_000


def _signatures(spark: SparkSession, paths: Sequence[str], required: Sequence[str]) -> list[tuple[str | None, str]]:
    """(signature, path) of each file.  Only footers of files that are new or changed since the last call are read."""
    folders = {path.rsplit("/", 1)[0] for path in paths}
    if len(folders) < len(paths) // 32:
        # Listing a few folders is far quicker than asking for thousands of files one by one.
        listing = load_paths(spark, spark.read.format("binaryFile").option("recursiveFileLookup", "true"), folders)
    else:
        listing = load_paths(spark, spark.read.format("binaryFile"), paths)
    stamps = listing.select("path", "length", F.unix_micros("modificationTime").alias("changed")).collect()
    keys = {path_part(row.path): (row.path, row.length, row.changed, *required) for row in stamps}
    unknown = [path for path in paths if keys.get(path_part(path)) not in _KNOWN_SIGNATURES]
    fresh = {row.path: row.signature for row in _footer_signatures(spark, unknown, required).collect()} if unknown else {}
    found = [(fresh[path] if path in fresh else _KNOWN_SIGNATURES[keys[path_part(path)]], path) for path in paths]
    _KNOWN_SIGNATURES.update({keys[path_part(path)]: signature for path, signature in fresh.items() if path_part(path) in keys})
    while len(_KNOWN_SIGNATURES) > _MOST_KNOWN:
        _KNOWN_SIGNATURES.pop(next(iter(_KNOWN_SIGNATURES)))
    return found


def _footer_signatures(spark: SparkSession, paths: Sequence[str], required: Sequence[str]):
    """One row per file with its footer signature, read by executors."""
    signature = _signature_reader(required)

    def read_footers(batches):
        import pandas as pd

        for pdf in batches:
            yield pd.DataFrame({"path": pdf["path"], "signature": [signature(p) for p in pdf["path"]]})

    listing = spark.createDataFrame([(p,) for p in paths], "path string")
    n_tasks = max(1, min(len(paths) // 64 + 1, spark.sparkContext.defaultParallelism * 4))
    return listing.repartition(n_tasks).mapInPandas(read_footers, "path string, signature string")


def _layouts(
    spark: SparkSession, paths: Sequence[str], required: Sequence[str]
) -> list[SchemaGroup]:
    """Group ``paths`` by the spelling and Spark type of each required column.

    A group may hold files that lack a required column; its entry then has
    no file name and no type for that column.
    """
    if not paths:
        return []
    # Files pyarrow cannot open have no signature and are read by Spark one by one.
    groups: dict[tuple, list[str]] = {}
    for sig, path in sorted(_signatures(spark, paths, required), key=lambda sp: sp[1]):
        groups.setdefault(_spark_fields(spark, sig, path, required), []).append(path)
    return sorted((SchemaGroup(k, tuple(v)) for k, v in groups.items()), key=lambda g: g.paths[0])


def schema_groups(
    spark: SparkSession,
    paths: Sequence[str],
    required: Sequence[str] = tuple(RAW_SCHEMA.fieldNames()),
) -> list[SchemaGroup]:
    """Group ``paths`` by layout; raise ``MissingColumnError`` naming a file that lacks a column."""
    groups = _layouts(spark, paths, required)
    for group in groups:
        missing = [name for name, actual, _ in group.fields if actual is None]
        if missing:
            raise MissingColumnError(f"{group.paths[0]}: missing column(s) {', '.join(missing)}")
    return groups


def scan_parquet_files(
    spark: SparkSession,
    location: str | Sequence[str],
    required: Sequence[str] = tuple(RAW_SCHEMA.fieldNames()),
) -> list[DataFrame]:
    """One DataFrame per layout, each reading only the required columns in its files' own types."""
    groups = schema_groups(spark, list_parquet_files(spark, location), required)
    return [load_paths(spark, spark.read.schema(g.read_schema()).format("parquet"), g.paths) for g in groups]


def read_unified(
    spark: SparkSession,
    location: str | Sequence[str],
    schema: T.StructType = RAW_SCHEMA,
    rescued: dict[str, str] | None = None,
) -> DataFrame:
    """All rows of all raw files as one table in ``schema``, duplicates kept.

    Columns are found by name ignoring case and file column order; other
    columns are dropped.  Values that do not fit the target type become
    NULL (a BIGINT vendor beyond 32 bits, a malformed time).  A location
    without Parquet files gives an empty table with this schema.

    ``rescued`` names a further text column for some columns.  It holds the raw
    value wherever conversion turned one into NULL, exactly as the file has it.
    """
    rescued = rescued or {}
    paths = list_parquet_files(spark, location)
    groups = schema_groups(spark, paths, schema.fieldNames())
    if not groups:
        return spark.createDataFrame([], T.StructType([*schema.fields, *(T.StructField(name, T.StringType()) for name in rescued.values())]))
    targets = {f.name: f.dataType for f in schema.fields}
    frames = []
    for group in groups:
        scan = load_paths(spark, spark.read.schema(group.read_schema()).format("parquet"), group.paths)
        columns = []
        for name, actual, dtype in group.fields:
            raw = F.col(f"`{actual}`")
            converted = convert(raw, dtype, targets[name])
            columns.append(converted.alias(name))
            if name in rescued:
                columns.append(F.when(converted.isNull(), raw.cast(T.StringType())).alias(rescued[name]))
        frames.append(scan.select(*columns))
    return union_by_name(frames)


def raw_schema_report(
    spark: SparkSession,
    location: str | Sequence[str],
    schema: T.StructType = RAW_SCHEMA,
) -> DataFrame:
    """Per file and required column: the type found, the target type and presence.

    ``source`` is the file name without ``.parquet``.  Unlike ``read_unified``
    this does not fail on a missing column; it reports it.  The per-file
    rows are built by Spark from the file list and a small table of
    layouts, so a raw zone of any size is reported without a driver loop
    over its files.
    """
    groups = _layouts(spark, list_parquet_files(spark, location), schema.fieldNames())
    layout_rows = [
        (i, pos, name, dtype.simpleString() if dtype else None, target.dataType.simpleString(), actual is not None)
        for i, group in enumerate(groups)
        for pos, ((name, actual, dtype), target) in enumerate(zip(group.fields, schema.fields))
    ]
    layout = spark.createDataFrame(
        layout_rows,
        "layout int, pos int, column_name string, source_type string, target_type string, present boolean",
    )
    files = spark.createDataFrame(
        [(i, path) for i, group in enumerate(groups) for path in group.paths], "layout int, path string"
    )
    source = F.regexp_replace(F.substring_index(F.rtrim(F.col("path")), "/", -1), r"\.parquet$", "")
    # The layout table has (layouts x required columns) rows: small by construction.
    return (
        files.join(F.broadcast(layout), "layout")
        .select(source.alias("source"), "column_name", "source_type", "target_type", "present")
    )
