"""Data-quality cuts of the curated trips: reversals, odd durations and exact copies.

The drops are known to hold reversal rows (every money column negative),
dropoffs before or long after pickups, and rows recorded twice.  These
reports size each kind per pickup month, with the same partial-then-final
aggregates as the trip reports, so a hot month costs one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.curate import in_period

ONE_DAY_SECONDS = 24 * 60 * 60


def vendor_monthly_summary(
    curated: DataFrame, year: int = 2023, first_month: int = 1, last_month: int = 5
) -> DataFrame:
    """Per pickup month of the period and vendor: trips, mean amount, mean passengers, reversals.

    A NULL vendor is its own group.  ``reversals`` counts trips with a
    negative ``total_amount``.
    """
    return (
        curated.where(in_period(year, first_month, last_month))
        .groupBy("year", "month", "VendorID")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("total_amount").alias("avg_total_amount"),
            F.avg("passenger_count").alias("avg_passenger_count"),
            F.count_if(F.col("total_amount") < 0).alias("reversals"),
        )
    )


def trip_duration_profile(curated: DataFrame) -> DataFrame:
    """Per pickup ``(year, month)``: trips, and how many have both times, end before, at or a day after the start."""
    both = F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull()
    # Wall-clock difference of two zone-free times: no daylight-saving shift.
    duration = F.timestamp_diff("SECOND", F.col("pickup_datetime"), F.col("dropoff_datetime"))
    return curated.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(both).alias("timed"),
        F.count_if(duration < 0).alias("negative"),
        F.count_if(duration == 0).alias("zero"),
        F.count_if(duration > ONE_DAY_SECONDS).alias("over_a_day"),
    )


def duplicate_rows(curated: DataFrame) -> DataFrame:
    """Per pickup ``(year, month)``: rows that exactly repeat an earlier row, and how many distinct rows repeat.

    Copies collapse per task before the shuffle, so a row copied a great
    many times costs one row per task, not one per copy.
    """
    copies = curated.groupBy(*curated.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        copies.where(F.col("copies") > 1)
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("repeated_rows"),
            F.sum(F.col("copies") - 1).alias("extra_copies"),
        )
    )


def reversal_share_by_month(curated: DataFrame) -> DataFrame:
    """Per pickup ``(year, month)``, NULL included: trips, reversals (negative amount), their share and total.

    ``share`` is over trips with a recorded amount; NULL when a month has none.
    """
    negative = F.col("total_amount") < 0
    return curated.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(negative).alias("reversals"),
        F.try_divide(F.count_if(negative), F.count("total_amount")).alias("share"),
        F.sum(F.when(negative, F.col("total_amount"))).alias("reversed_amount"),
    )


def compare_copies(raw: DataFrame, published: DataFrame) -> DataFrame:
    """Per pickup month: rows on each side, and copies that one side has beyond the other.

    Rows are equal if all their columns are, NULLs included.  ``missing_rows``
    are copies the published side lacks, ``surplus_rows`` those it has too many.
    """
    columns = raw.columns
    sides = raw.withColumn("side", F.lit(1)).unionByName(published.select(*columns).withColumn("side", F.lit(0)))
    copies = sides.groupBy(*columns).agg(F.count_if(F.col("side") == 1).alias("r"), F.count_if(F.col("side") == 0).alias("p"))
    return copies.groupBy("year", "month").agg(
        F.sum("r").alias("raw_rows"),
        F.sum("p").alias("published_rows"),
        F.sum(F.greatest(F.col("r") - F.col("p"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("p") - F.col("r"), F.lit(0))).alias("surplus_rows"),
    )
