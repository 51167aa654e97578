"""Declare the curated dataset as an external SQL table and keep its partitions in sync."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farelake.schema import PARTITION_KEYS
from farelake.sources.curated import write_partitioned


class TableNameTaken(ValueError):
    """The table name already stands for another dataset."""


def quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def quote_name(name: str) -> str:
    return ".".join(quote(part) for part in name.split("."))


def sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_ddl(name: str, path: str, schema: T.StructType, keys: Sequence[str] = PARTITION_KEYS) -> str:
    """``CREATE TABLE IF NOT EXISTS`` text for an external Parquet table over ``path``.

    Columns are declared in the order of ``schema`` with the partition keys
    moved last, so the declaration matches what Spark reads from the files.
    """
    by_name = {f.name: f for f in schema.fields}
    missing = [k for k in keys if k not in by_name]
    if missing:
        raise ValueError(f"partition keys not in schema: {missing}")
    ordered = [f for f in schema.fields if f.name not in keys] + [by_name[k] for k in keys]
    columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in ordered)
    partitioned = ", ".join(quote(k) for k in keys)
    return (
        f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({columns}) USING parquet "
        f"PARTITIONED BY ({partitioned}) LOCATION {sql_literal(path)}"
    )


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    keys: Sequence[str] = PARTITION_KEYS,
) -> DataFrame:
    """Declare the table if no table of that name exists, then register its partitions.

    The table is external (it has a location), so dropping it keeps the
    files.  Returns the table read by name.
    """
    spark.sql(table_ddl(name, path, schema, keys))
    recover_partitions(spark, name)
    return spark.table(name)


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Register partition folders that are new and forget those that are gone."""
    spark.sql(f"MSCK REPAIR TABLE {quote_name(name)} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def table_columns(spark: SparkSession, name: str) -> DataFrame:
    """``(position, column_name, data_type, is_partition)`` as the catalog declares them."""
    rows = [
        (i + 1, c.name, c.dataType, bool(c.isPartition))
        for i, c in enumerate(spark.catalog.listColumns(name))
    ]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, is_partition boolean")


def table_location(spark: SparkSession, name: str) -> str:
    """The folder an external table reads, as the catalog records it."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").where("col_name = 'Location'").collect()
    if not rows:
        raise ValueError(f"table {name!r} has no location")
    return rows[0]["data_type"]


def replace_partitions(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Overwrite, in table ``name``, exactly the partitions that ``rows`` fall in.

    Rows are matched to the table's columns by name.  The write replaces
    only the partition folders that receive rows (dynamic overwrite, set on
    this write alone) and leaves every other folder untouched; the catalog
    then registers new partitions.
    """
    columns = spark.catalog.listColumns(name)
    keys = [c.name for c in columns if c.isPartition]
    ordered = rows.select(*[c.name for c in columns])
    write_partitioned(ordered, table_location(spark, name), keys, dynamic=True)
    recover_partitions(spark, name)
