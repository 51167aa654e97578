"""Grouped trip reports.

Every report is one partial-then-final hash aggregate: each task folds its
rows into a few groups before the shuffle, so a hot month or hour costs the
same as any other.  Nothing is cleaned first: refunds, zero passengers and
duplicate rows all count, as they do in the figures the reports reproduce.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.functions.timestamps import hour_of_day
from farelake.operators.curate import filter_period, in_period


def sort_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Global ascending sort on ``keys``, NULLs first.

    A row id is added as a last sort key, so that the range partitioner can
    cut a key holding a large share of rows across several tasks instead of
    sending it whole to one.
    """
    if not keys:
        raise ValueError("sort_by_keys needs at least one key")
    tie = "__row_order"
    ordered = df.withColumn(tie, F.monotonically_increasing_id()).orderBy(
        *[F.col(k).asc_nulls_first() for k in keys], F.col(tie)
    )
    return ordered.drop(tie)


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] = ()) -> DataFrame:
    """At most ``n`` rows; with ``order_by`` the same rows every time."""
    if order_by:
        df = df.orderBy(*[F.col(k).asc_nulls_first() for k in order_by])
    return df.limit(n)


def monthly_avg_amount(
    curated: DataFrame, year: int = 2023, first_month: int = 1, last_month: int = 5
) -> DataFrame:
    """Mean ``total_amount`` per trip for each pickup month of the period.

    Returns ``(year, month, avg_total_amount)`` ordered by year and month.
    A month whose amounts are all NULL gives NULL; a month without trips is absent.
    """
    return (
        filter_period(curated, year, first_month, last_month)
        .groupBy("year", "month")
        .agg(F.avg("total_amount").alias("avg_total_amount"))
        .orderBy("year", "month")
    )


def hourly_avg_passengers(curated: DataFrame) -> DataFrame:
    """Mean ``passenger_count`` per pickup hour over all rows, with no period filter.

    NULL pickups form their own NULL-hour group.  Ordered by hour, NULL first.
    """
    return (
        curated.groupBy(hour_of_day(F.col("pickup_datetime")).alias("pickup_hour"))
        .agg(F.avg("passenger_count").alias("avg_passenger_count"))
        .orderBy(F.col("pickup_hour").asc_nulls_first())
    )


def hourly_avg_passengers_in_period(
    curated: DataFrame, year: int = 2023, first_month: int = 1, last_month: int = 5
) -> DataFrame:
    """``hourly_avg_passengers`` restricted to the monthly report's period, unordered."""
    return (
        curated.where(in_period(year, first_month, last_month))
        .groupBy(hour_of_day(F.col("pickup_datetime")).alias("pickup_hour"))
        .agg(F.avg("passenger_count").alias("avg_passenger_count"))
    )


def daily_avg_passengers(curated: DataFrame, by_hour: bool = False) -> DataFrame:
    """Mean ``passenger_count`` per calendar day of pickup, optionally per hour too.

    Returns ``(pickup_date, avg_passenger_count)`` ordered by day, NULL
    first, or with ``by_hour`` ``(pickup_date, pickup_hour,
    avg_passenger_count, trips)`` unordered.
    """
    keys = [F.to_date("pickup_datetime").alias("pickup_date")]
    aggs = [F.avg("passenger_count").alias("avg_passenger_count")]
    if by_hour:
        keys.append(hour_of_day(F.col("pickup_datetime")).alias("pickup_hour"))
        aggs.append(F.count(F.lit(1)).alias("trips"))
        return curated.groupBy(*keys).agg(*aggs)
    return curated.groupBy(*keys).agg(*aggs).orderBy(F.col("pickup_date").asc_nulls_first())


def out_of_period_counts(
    curated: DataFrame, year: int = 2023, first_month: int = 1, last_month: int = 5
) -> DataFrame:
    """Trips per pickup ``(year, month)`` outside the period, NULL pickups included; unordered."""
    inside = F.coalesce(in_period(year, first_month, last_month), F.lit(False))
    return curated.where(~inside).groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"))


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Trips per distinct value of ``column`` (NULL is a value here) and its share.

    The total comes from a window over the already aggregated rows, one per
    distinct value, so no raw row is moved to a single task.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(column, "n", (F.col("n").cast(T.DoubleType()) / total).alias("share"))
