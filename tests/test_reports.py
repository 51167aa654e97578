"""Reports over the drops agree with DuckDB SQL on the same files."""

import pytest

from farelake.plans import reports
from tests.conftest import assert_same_rows, duck

CASES = [
    (reports.monthly_avg_amount, reports.MONTHLY_AVG_AMOUNT_SQL, True),
    (reports.hourly_avg_passengers, reports.HOURLY_AVG_PASSENGERS_SQL, True),
    (reports.hourly_avg_passengers_in_period, reports.HOURLY_AVG_PASSENGERS_IN_PERIOD_SQL, False),
    (reports.daily_avg_passengers, reports.DAILY_AVG_PASSENGERS_SQL, True),
    (reports.daily_hourly_avg_passengers, reports.DAILY_HOURLY_AVG_PASSENGERS_SQL, False),
    (reports.out_of_period_counts, reports.OUT_OF_PERIOD_COUNTS_SQL, False),
    (reports.passenger_count_distribution, reports.PASSENGER_COUNT_DISTRIBUTION_SQL, False),
    (reports.curated, reports.CURATED_SQL, False),
    (reports.period_trips, reports.PERIOD_TRIPS_SQL, False),
    (reports.unified, reports.UNIFIED_SQL, False),
    (reports.pickup_hours, reports.PICKUP_HOURS_SQL, False),
]


@pytest.mark.parametrize("job, sql, ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_tables"])
def test_report_matches_duckdb_sql(spark, request, folder, job, sql, ordered):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables).collect(), duck(tables, sql), ordered=ordered)


def test_sorted_trips_keys_never_decrease(spark, sf001):
    rows = reports.sorted_trips(spark, sf001).select("year", "month").collect()
    keys = [(-1 if r.year is None else r.year, -1 if r.month is None else r.month) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == len(duck(sf001, reports.CURATED_SQL))


def test_preview_is_ten_unified_rows(spark, sf001):
    rows = reports.unified_preview(spark, sf001).collect()
    assert len(rows) == 10
    pool = {}
    for r in duck(sf001, reports.UNIFIED_SQL):
        pool[r] = pool.get(r, 0) + 1
    for r in rows:
        key = tuple(r)
        assert pool.get(key, 0) > 0
        pool[key] -= 1
