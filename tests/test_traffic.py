"""Zone, day and fleet reports agree with DuckDB and with hand-built rows."""

from datetime import datetime

import pytest

from farelake.operators import traffic
from farelake.plans import traffic as jobs
from tests.conftest import assert_same_rows, duck

CASES = [
    (jobs.pickup_zone_daily, jobs.PICKUP_ZONE_DAILY_SQL),
    (jobs.top_destinations, jobs.TOP_DESTINATIONS_SQL),
    (jobs.daily_amount_trend, jobs.DAILY_AMOUNT_TREND_SQL),
    (jobs.trips_in_progress, jobs.TRIPS_IN_PROGRESS_SQL),
    (jobs.wait_for_next_pickup, jobs.WAIT_FOR_NEXT_PICKUP_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd_tables"])
def test_traffic_report_matches_duckdb_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables).collect(), duck(tables, sql))


def test_trips_on_the_hour_and_without_length(spark):
    at = lambda hour, minute=0: datetime(2023, 3, 26, hour, minute)
    # Made-up trips around a clock change: one from hour to hour, one across two hours,
    # one without length, one backwards and one without an end.
    rows = [(at(1), at(2)), (at(1, 30), at(3, 10)), (at(5), at(5)), (at(7), at(6)), (at(8), None)]
    trips = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        got = traffic.trips_in_progress(trips).orderBy("hour_start").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in got] == [(at(1), 1, 2), (at(2), 1, 0), (at(3), 1, 0)]


def test_waits_reach_over_midnight_and_can_stay_open(spark):
    at = lambda day, hour, micros=0: datetime(2023, 5, day, hour, 0, 0, micros)
    # Made-up trips as (pickup zone, pickup, dropoff zone, dropoff).
    rows = [
        (1, at(3, 9), 2, at(3, 10)),
        (2, at(3, 10), 1, at(30, 23)),  # starts at the moment of the dropoff above
        (1, datetime(2023, 6, 2, 1), 2, at(3, 11)),  # answers the dropoff of 30 May
        (3, at(4, 8), 2, at(3, 9, 500_000)),
        (None, at(5, 8), 3, at(5, 8)),
        (2, None, None, at(5, 9)),
        (2, at(1, 1), 2, datetime(2023, 6, 1)),  # its dropoff lies after the period
    ]
    schema = "PULocationID int, tpep_pickup_datetime timestamp_ntz, DOLocationID int, tpep_dropoff_datetime timestamp_ntz"
    got = traffic.wait_for_next_pickup(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 0, 50 * 3600.0), (2, 3, 1, (0 + 3599.5) / 2), (3, 1, 1, None)]
    assert traffic.wait_for_next_pickup(spark.createDataFrame([], schema)).collect() == []
