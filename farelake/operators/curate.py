"""The curated trip table: three measures, two wall-clock times, pickup year and month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.operators.conform import conform_types
from farelake.schema import RAW_SCHEMA


def add_year_month(df: DataFrame, column: str = "pickup_datetime") -> DataFrame:
    """Append calendar ``year`` and ``month`` (1 to 12) of ``column``; NULL stays NULL."""
    return df.withColumns(
        {
            "year": F.year(column).cast(T.IntegerType()),
            "month": F.month(column).cast(T.IntegerType()),
        }
    )


def curate_trips(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Curate unified raw trips, dropping no rows.

    ``VendorID``, ``passenger_count`` and ``total_amount`` pass through (cast
    to INT, DOUBLE, DOUBLE if the frame is not conformed yet); both times are
    converted to TIMESTAMP_NTZ and renamed; ``year`` and ``month`` come from
    the pickup, never from the dropoff or the file.  Columns named in ``keep``
    follow unchanged.
    """
    kept = [raw.schema[name] for name in keep]
    conformed = conform_types(raw, T.StructType([*RAW_SCHEMA.fields, *kept]))
    curated = conformed.select(
        "VendorID",
        "passenger_count",
        "total_amount",
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        *keep,
    )
    dated = add_year_month(curated, "pickup_datetime")
    return dated.select(*[name for name in dated.columns if name not in keep], *keep)


def in_period(year: int, first_month: int, last_month: int):
    """Predicate on bare ``year`` and ``month`` columns, so it prunes partitions."""
    return (F.col("year") == F.lit(year)) & F.col("month").between(first_month, last_month)


def filter_period(df: DataFrame, year: int = 2023, first_month: int = 1, last_month: int = 5) -> DataFrame:
    """Keep rows of ``year`` with ``first_month <= month <= last_month``; NULLs fail."""
    return df.where(in_period(year, first_month, last_month))


def picked_up_between(first: date, last: date):
    """Predicate for pickups from ``first`` to ``last``, both days included, that prunes partitions as well."""
    months = F.col("year") * 12 + F.col("month")
    day = F.col("pickup_datetime").cast("date")
    return months.between(first.year * 12 + first.month, last.year * 12 + last.month) & day.between(F.lit(first), F.lit(last))
