"""Data-quality reports agree with DuckDB and with hand-built rows."""

from datetime import datetime

import pytest

from farelake.operators import quality
from farelake.plans import quality as jobs
from tests.conftest import assert_same_rows, duck

CASES = [
    (jobs.vendor_monthly_summary, jobs.VENDOR_MONTHLY_SUMMARY_SQL),
    (jobs.trip_duration_profile, jobs.TRIP_DURATION_PROFILE_SQL),
    (jobs.duplicate_rows, jobs.DUPLICATE_ROWS_SQL),
    (jobs.reversal_share_by_month, jobs.REVERSAL_SHARE_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_tables"])
def test_quality_report_matches_duckdb_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables).collect(), duck(tables, sql))


def test_durations_and_copies_on_made_up_rows(spark):
    t = datetime(2023, 3, 12, 1, 30)
    # Made-up trips: a copy made three times, a reversal, a dropoff before pickup,
    # one across the daylight-saving change and one over a day.
    rows = [
        (1, 1.0, 10.0, t, datetime(2023, 3, 12, 3, 30), 2023, 3),
        (1, 1.0, 10.0, t, datetime(2023, 3, 12, 3, 30), 2023, 3),
        (1, 1.0, 10.0, t, datetime(2023, 3, 12, 3, 30), 2023, 3),
        (2, 2.0, -5.0, t, datetime(2023, 3, 12, 1, 0), 2023, 3),
        (2, None, 7.0, t, t, 2023, 3),
        (None, 3.0, 9.0, t, datetime(2023, 3, 14, 1, 30), 2023, 3),
        (1, 1.0, 4.0, t, None, 2023, 3),
    ]
    df = spark.createDataFrame(
        rows,
        "VendorID int, passenger_count double, total_amount double, pickup_datetime timestamp_ntz, "
        "dropoff_datetime timestamp_ntz, year int, month int",
    )
    profile = quality.trip_duration_profile(df).first()
    assert (profile.trips, profile.timed, profile.negative, profile.zero, profile.over_a_day) == (7, 6, 1, 1, 1)
    copies = quality.duplicate_rows(df).first()
    assert (copies.repeated_rows, copies.extra_copies) == (1, 2)
    vendors = {r.VendorID: r for r in quality.vendor_monthly_summary(df).collect()}
    assert vendors[2].reversals == 1 and vendors[None].trips == 1 and vendors[1].trips == 4


def test_copies_are_compared_with_nulls_and_repeats(spark):
    # Made-up rows: one lost copy, one stale row and one month that only the table has.
    raw = spark.createDataFrame([(1, 2023, 1), (1, 2023, 1), (None, None, None)], "VendorID int, year int, month int")
    published = spark.createDataFrame([(2023, 1, 1), (2023, 1, 2), (2023, 2, 3), (None, None, None)], "year int, month int, VendorID int")
    got = {tuple(r) for r in quality.compare_copies(raw, published).collect()}
    assert got == {(2023, 1, 2, 2, 1, 1), (2023, 2, 0, 1, 0, 1), (None, None, 1, 1, 0, 0)}
