"""Forecasts of how many trips start in each zone and hour of a coming week.

A zone's count for an hour of the week is expected to be a mean of two things: what the
same hour brought in the weeks before, and what the zone's total would bring if it
followed the city's weekly rhythm.  How fast old weeks fade and how much the rhythm counts
are learned by forecasting the last known week from those before it.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.sources.checkpoints import materialize

WEEK_HOURS = 168
HISTORY_WEEKS = 12
# What a week counts compared with the one after it, and the weeks that the city's rhythm counts for.
FADINGS = (1.0, 0.8, 0.5)
RHYTHM_WEEKS = (0.0, 1.0, 2.0, 4.0, 8.0, 16.0, 64.0)
_DEFAULT = (1.0, 4.0)


def _hours_after(time: Column, start: Column) -> Column:
    """Whole clock hours from ``start``, the first instant of a day, to ``time``."""
    return F.datediff(time.cast("date"), start.cast("date")) * 24 + F.hour(time)


def _expected(pickups: DataFrame, totals: list[int], week: int, choices: list[tuple[float, float]]) -> DataFrame:
    """``pickups`` with one forecast of the week ``week`` weeks ago for each (fading, rhythm weeks), as ``expected``."""
    known = range(week + 1, max((w for w, total in enumerate(totals) if w > week and total), default=week) + 1)
    if not known:
        return pickups.withColumn("expected", F.array(*[F.lit(0.0)] * len(choices)))
    zone, hour = Window.partitionBy("zone"), Window.partitionBy("hour")
    sums = {}
    for fading in {fading for fading, _ in choices}:
        own = sum((F.col("weekly")[w] * fading ** (w - week - 1) for w in known), F.lit(0.0))
        sums[fading] = (own, F.sum(own).over(zone), F.sum(own).over(hour))
    forecasts = []
    for fading, rhythm in choices:
        own, of_zone, of_hour = sums[fading]
        weeks = sum(fading ** (w - week - 1) for w in known)
        city = sum(totals[w] * fading ** (w - week - 1) for w in known)
        forecasts.append((own + rhythm * of_zone / weeks * of_hour / city) / (weeks + rhythm))
    return pickups.withColumn("expected", F.array(*forecasts))


def forecast_zone_demand(trips: DataFrame, first_day: str = "2023-05-25", history_weeks: int = HISTORY_WEEKS) -> DataFrame:
    """Expected and actual pickups per zone and clock hour of the week that starts on ``first_day``.

    Every zone of ``trips`` gets all 168 hours.  ``expected`` rests only on pickups of the
    ``history_weeks`` before that day and is 0 where there are none.  Trips are folded into
    one row per zone and hour of the week before anything else happens.
    """
    start = F.lit(first_day).cast("timestamp_ntz")
    after = _hours_after(F.col("tpep_pickup_datetime"), start)
    ago = -F.floor(after / WEEK_HOURS)
    placed = trips.where("PULocationID is not null").select(
        F.col("PULocationID").alias("zone"),
        # Trips outside the weeks looked at still name their zone.
        F.when(ago.between(0, history_weeks), F.pmod(after, F.lit(WEEK_HOURS))).alias("hour"),
        ago.alias("ago"),
    )
    weekly = F.array(*(F.count_if(F.col("ago") == w) for w in range(history_weeks + 1)))
    counted = materialize(placed.groupBy("zone", "hour").agg(weekly.alias("weekly")))
    hours = F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))).alias("hour")
    none = F.array_repeat(F.lit(0).cast("bigint"), history_weeks + 1)
    pickups = (
        counted.select("zone").distinct().select("zone", hours)
        .join(counted, ["zone", "hour"], "left")
        .select("zone", "hour", F.coalesce("weekly", none).alias("weekly"))
    )
    known = counted.where("hour is not null").agg(*(F.sum(F.col("weekly")[w]) for w in range(history_weeks + 1))).first()
    totals = [total or 0 for total in known]
    chosen = _DEFAULT
    if totals[1] and any(totals[2:]):
        choices = list(product(FADINGS, RHYTHM_WEEKS))
        error = lambda i: F.sum((F.col("expected")[i] - F.col("weekly")[1]) ** 2)
        errors = _expected(pickups, totals, 1, choices).agg(*map(error, range(len(choices)))).first()
        chosen = min(zip(errors, choices))[1]
    return _expected(pickups, totals, 0, [chosen]).select(
        F.col("zone").alias("PULocationID"),
        (start + F.make_dt_interval(hours=F.col("hour"))).alias("hour_start"),
        F.col("weekly")[0].alias("pickups"),
        F.col("expected")[0].alias("expected"),
    )
