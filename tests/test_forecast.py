"""Zone forecasts: complete, better than repeating last week, and blind to what comes later."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from farelake.operators.forecast import forecast_zone_demand
from farelake.plans import traffic as jobs
from tests.conftest import assert_same_rows, duck

ACTUAL_SQL = """
WITH hours AS (SELECT unnest(generate_series(TIMESTAMP '2023-05-25', TIMESTAMP '2023-05-31 23:00', INTERVAL 1 HOUR)) AS h),
zones AS (SELECT DISTINCT PULocationID AS z FROM taxi_trips),
counts AS (SELECT PULocationID AS z, date_trunc('hour', tpep_pickup_datetime) AS h, count(*) AS n FROM taxi_trips GROUP BY 1, 2)
SELECT z, h, coalesce(c.n, 0), coalesce(w.n, 0)
FROM zones CROSS JOIN hours LEFT JOIN counts c USING (z, h) LEFT JOIN counts w ON w.z = zones.z AND w.h = hours.h - INTERVAL 7 DAY"""


def test_forecast_beats_the_week_before(spark, sf001, odd_tables):
    for tables in (sf001, odd_tables):
        actual = duck(tables, ACTUAL_SQL)
        got = jobs.forecast_zone_demand(spark, tables).collect()
        assert_same_rows([tuple(row)[:3] for row in got], [row[:3] for row in actual])
        assert all(0 <= row.expected < float("inf") for row in got)
        assert sum((row.expected - row.pickups) ** 2 for row in got) < sum((before - n) ** 2 for _, _, n, before in actual)


def test_regular_weeks_are_forecast_exactly_and_later_trips_do_not_count(spark):
    # Made-up trips: zone 1 has two pickups every Thursday at 7, zone 2 one every day at 23.
    start = datetime(2023, 5, 25)
    rows = [(1, start + timedelta(weeks=-w, hours=7, minutes=m)) for w in range(6) for m in (0, 59)]
    rows += [(2, start + timedelta(days=-d, hours=23)) for d in range(-6, 36)] + [(3, None), (4, datetime(2002, 1, 1)), (None, start)]
    trips = spark.createDataFrame(rows, "PULocationID int, tpep_pickup_datetime timestamp_ntz")
    got = {(r.PULocationID, r.hour_start): r for r in forecast_zone_demand(trips).collect()}
    assert len(got) == 4 * 168
    assert all(abs(r.expected - r.pickups) < 1e-9 for r in got.values())
    earlier = trips.where(F.col("tpep_pickup_datetime") < F.lit(start))
    again = {(r.PULocationID, r.hour_start): r for r in forecast_zone_demand(earlier).collect()}
    assert all(r.expected == got[key].expected and r.pickups == 0 for key, r in again.items())
    assert all(r.expected == 0 for r in forecast_zone_demand(trips.where("PULocationID > 2")).collect())
    assert forecast_zone_demand(trips.limit(0)).collect() == []
