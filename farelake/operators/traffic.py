"""Where and when the fleet is busy: zones, days and trips under way.

Every report folds its trips per task before the shuffle, so a zone or hour
that holds a large share of all trips costs one row per task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SECOND = 1_000_000
_DAY = 86_400 * _SECOND


def _clock_micros(time: Column) -> Column:
    """Microseconds since 1970 on the meter's own clock, whatever the session time zone."""
    minutes = (F.unix_date(time.cast("date")).cast("bigint") * 24 + F.hour(time)) * 60 + F.minute(time)
    return minutes * 60 * _SECOND + (F.extract(F.lit("SECOND"), time) * _SECOND).cast("bigint")


def pickup_zone_daily(trips: DataFrame) -> DataFrame:
    """Trips and mean amount per pickup zone and calendar day; unknown days form a NULL day."""
    return trips.groupBy("PULocationID", F.col("tpep_pickup_datetime").cast("date").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("avg_total_amount")
    )


def daily_amount_trend(trips: DataFrame, first_day: str = "2023-01-01", last_day: str = "2023-05-31") -> DataFrame:
    """Amount collected on each day of a period, and its mean over that day and the six before.

    Days without trips count as 0.  Days before the period are not looked at,
    so the first six means cover fewer days.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    day = F.col("pickup_datetime").cast("date")
    collected = trips.where(day.between(first, last)).groupBy(day.alias("pickup_date")).agg(F.sum("total_amount").alias("collected"))
    days = trips.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("pickup_date"))
    # One row per day of the period, so a single ordered window is small.
    week = Window.orderBy("pickup_date").rowsBetween(-6, Window.currentRow)
    return (
        days.join(collected, "pickup_date", "left")
        .select("pickup_date", F.coalesce("collected", F.lit(0.0)).alias("amount"))
        .withColumn("moving_mean", F.avg("amount").over(week))
    )


def _hour_start(time: Column) -> Column:
    # date_trunc would go through the session time zone.
    zero = F.lit(0)
    return F.make_timestamp_ntz(F.year(time), F.month(time), F.day(time), F.hour(time), zero, zero)


def trips_in_progress(trips: DataFrame) -> DataFrame:
    """Trips under way at the start of each clock hour in which a trip starts or ends.

    Only trips that end after they start count.  A trip that starts exactly on
    the hour is under way then; one that ends exactly on the hour is not.
    """
    timed = trips.where("dropoff_datetime > pickup_datetime")
    change = lambda column, step: F.struct(F.col(column).alias("time"), F.lit(step).alias("step"))
    changes = timed.select(
        F.inline(F.array(change("pickup_datetime", 1), change("dropoff_datetime", -1)))
    ).withColumn("hour_start", _hour_start(F.col("time")))
    hours = changes.groupBy("hour_start").agg(
        F.sum("step").alias("net"),
        F.sum(F.when(F.col("time") == F.col("hour_start"), F.col("step")).otherwise(0)).alias("on_the_hour"),
        F.count_if(F.col("step") == 1).alias("started"),
    )
    # One row per clock hour: the calendar bounds this window, not the number of trips.
    earlier = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    under_way = F.coalesce(F.sum("net").over(earlier), F.lit(0)) + F.col("on_the_hour")
    return hours.select("hour_start", under_way.alias("in_progress"), "started")


def top_destinations(trips: DataFrame, listed: int = 5) -> DataFrame:
    """The ``listed`` most frequent dropoff zones per pickup zone, ties to the smaller zone."""
    pairs = trips.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("trips"))
    zone = Window.partitionBy("PULocationID")
    ranked = pairs.select(
        "PULocationID",
        F.row_number().over(zone.orderBy(F.desc("trips"), "DOLocationID")).alias("rank"),
        "DOLocationID",
        "trips",
        (F.col("trips") / F.sum("trips").over(zone)).alias("share"),
    )
    return ranked.where(F.col("rank") <= listed)


def wait_for_next_pickup(trips: DataFrame, first_day: str = "2023-01-01", last_day: str = "2023-05-31") -> DataFrame:
    """Per zone, how long after the dropoffs of a period the next trip starts there.

    A dropoff waits for the earliest pickup in its zone at or after it, on any date.
    ``unanswered`` dropoffs have none; ``median_wait`` is the exact median of the others,
    in seconds.  Trips without a known zone or time take no part at that end.

    A zone's trips are folded by moment and then looked at day by day, so a busy zone
    is spread over tasks and a task holds one day of it.
    """
    first = F.lit(first_day).cast("timestamp_ntz")
    end = F.date_add(F.lit(last_day).cast("date"), 1).cast("timestamp_ntz")
    event = lambda zone, time, dropoff: F.struct(
        F.col(zone).alias("zone"), F.col(time).alias("at"), F.lit(dropoff).alias("dropoff")
    )
    events = trips.select(
        F.inline(F.array(event("DOLocationID", "tpep_dropoff_datetime", True), event("PULocationID", "tpep_pickup_datetime", False)))
    )
    moments = (
        events.where(F.col("zone").isNotNull() & (F.col("at") >= first) & (~F.col("dropoff") | (F.col("at") < end)))
        .groupBy("zone", _clock_micros(F.col("at")).alias("time"))
        .agg(F.count_if("dropoff").alias("dropoffs"), F.max(~F.col("dropoff")).alias("picked_up"))
        .withColumn("day", F.floor(F.col("time") / _DAY))
        .withColumn("pickup", F.when(F.col("picked_up"), F.col("time")))
    )
    from_latest = Window.partitionBy("zone", "day").orderBy(F.desc("time"))
    same_day = moments.withColumn("next_pickup", F.min("pickup").over(from_latest)).where("dropoffs > 0")
    # One row per zone and day.
    later_days = Window.partitionBy("zone").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("zone", "day").agg(F.min("pickup").alias("first_pickup"))
    days = days.select("zone", "day", F.min("first_pickup").over(later_days).alias("later_pickup"))
    waits = (
        same_day.join(days, ["zone", "day"])
        .groupBy("zone", (F.coalesce("next_pickup", "later_pickup") - F.col("time")).alias("wait"))
        .agg(F.sum("dropoffs").alias("n"))
    )
    answered = F.when(F.col("wait").isNotNull(), F.col("n"))
    shortest_first = Window.partitionBy("zone").orderBy(F.asc_nulls_last("wait"))
    ranked = waits.select(
        "zone",
        "wait",
        "n",
        (2 * F.sum("n").over(shortest_first)).alias("twice_so_far"),
        F.sum(answered).over(Window.partitionBy("zone")).alias("answered"),
    )
    lower = F.min(F.when(F.col("twice_so_far") >= F.col("answered"), F.col("wait")))
    upper = F.min(F.when(F.col("twice_so_far") > F.col("answered"), F.col("wait")))
    return ranked.groupBy(F.col("zone").alias("DOLocationID")).agg(
        F.sum("n").alias("dropoffs"),
        F.coalesce(F.sum(F.when(F.col("wait").isNull(), F.col("n"))), F.lit(0)).alias("unanswered"),
        ((lower + upper) / (2 * _SECOND)).alias("median_wait"),
    )
