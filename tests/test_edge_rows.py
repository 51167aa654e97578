"""Hand-built edge rows: results must not depend on the session zone or ANSI mode."""

from contextlib import contextmanager
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.functions import parse_timestamp, safe_to_long
from farelake.operators import curate, reports
from farelake.operators.conform import conform_types
from farelake.plans import reports as report_jobs

# Made-up trips covering the edges of the period, zones and malformed times.
EDGE_ROWS = [
    (1, 1.0, 10.0, "2023-01-01 00:00:00", "2023-01-01 00:10:00"),
    (2, 3.0, 20.0, "2023-01-31 23:59:59", "2023-02-01 00:10:00"),
    (1, None, -6.0, "2023-01-15 00:30:00", "2023-01-15 00:20:00"),
    (2, 0.0, None, "2023-02-01 00:00:00", "2023-02-01 00:05:00"),
    (1, 2.0, 40.0, "2023-03-12 02:30:00", "2023-03-12 03:10:00"),
    (1, 2.0, 40.0, "2023-03-12 02:30:00", "2023-03-12 03:10:00"),
    (2, 5.0, 50.0, "2023-05-31 23:59:59", "2023-06-01 00:10:00"),
    (2, 4.0, 99.0, "2023-06-01 00:00:00", "2023-06-01 00:10:00"),
    (None, 1.0, 99.0, "2022-01-31 23:00:00", "2022-01-31 23:10:00"),
    (1, 6.0, 99.0, "2023-02-30 00:00:00", None),
]
SESSIONS = [("UTC", "true"), ("America/New_York", "true"), ("America/New_York", "false"), ("Asia/Kolkata", "false")]


@contextmanager
def session(spark, zone, ansi):
    old = spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.session.timeZone", old[0])
        spark.conf.set("spark.sql.ansi.enabled", old[1])


def _raw(spark):
    schema = "VendorID bigint, passenger_count double, total_amount double, tpep_pickup_datetime string, tpep_dropoff_datetime string"
    return spark.createDataFrame(EDGE_ROWS, schema)


@pytest.mark.parametrize("zone, ansi", SESSIONS)
def test_curate_and_reports_on_edge_rows(spark, zone, ansi):
    with session(spark, zone, ansi):
        curated = curate.curate_trips(_raw(spark))
        rows = curated.collect()
        assert len(rows) == 10
        assert rows[-1].pickup_datetime is None and rows[-1].year is None and rows[-1].month is None
        assert rows[4].pickup_datetime == datetime(2023, 3, 12, 2, 30)
        monthly = [tuple(r) for r in reports.monthly_avg_amount(curated).collect()]
        assert monthly == [(2023, 1, 8.0), (2023, 2, None), (2023, 3, 40.0), (2023, 5, 50.0)]
        hourly = {r.pickup_hour: r.avg_passenger_count for r in reports.hourly_avg_passengers(curated).collect()}
        assert hourly[None] == 6.0 and abs(hourly[0] - 5 / 3) < 1e-12 and hourly[2] == 2.0 and hourly[23] == 3.0
        daily = {r.pickup_date: r.avg_passenger_count for r in reports.daily_avg_passengers(curated).collect()}
        assert daily[date(2023, 3, 12)] == 2.0 and daily[date(2023, 1, 31)] == 3.0 and daily[None] == 6.0
        assert date(2023, 1, 15) in daily and daily[date(2023, 1, 15)] is None


@pytest.mark.parametrize("zone, ansi", SESSIONS)
def test_ntz_timestamps_stay_wall_clock(spark, sf0001, zone, ansi):
    with session(spark, zone, ansi):
        rows = report_jobs.pickup_hours(spark, sf0001).where("tpep_pickup_datetime IS NOT NULL").limit(50).collect()
        assert all(r.pickup_hour == r.tpep_pickup_datetime.hour for r in rows)


@pytest.mark.parametrize("zone, ansi", SESSIONS)
def test_scalar_edges(spark, zone, ansi):
    with session(spark, zone, ansi):
        text = spark.createDataFrame(
            [(v,) for v in [" 12 ", "+7", "1.5", "1e3", "1_000", "", "abc", "9" * 20, "Y", "N", None]], "s string"
        )
        got = [r[0] for r in text.select(safe_to_long(F.col("s"), T.StringType())).collect()]
        assert got == [12, 7, None, None, None, None, None, None, None, None, None]
        nums = spark.createDataFrame([(2.9,), (-2.9,), (float("nan"),), (float("inf"),), (1e30,)], "d double")
        assert [r[0] for r in nums.select(safe_to_long(F.col("d"), T.DoubleType())).collect()] == [2, -2, None, None, None]
        times = spark.createDataFrame(
            [(v,) for v in ["nope", "2023-01-02", "2023-01-02T03:04:05", "2023-01-02 03:04:05.678", "2023-01-01 24:00:00",
                            "2023-13-01 00:00:00", "2023-01-01 00:00:00\n", "２０２３-01-16 10:00:00", "2024-02-29 23:59:59"]],
            "s string",
        )
        parsed = [r[0] for r in times.select(parse_timestamp(F.col("s"))).collect()]
        assert parsed == [None] * 8 + [datetime(2024, 2, 29, 23, 59, 59)]
        wide = spark.createDataFrame([(4294967297,), (-2147483648,), (2147483648,)], "v bigint")
        assert [r[0] for r in conform_types(wide.withColumnsRenamed({"v": "VendorID"}).select(
            "VendorID", F.lit(1.0).alias("passenger_count"), F.lit(1.0).alias("total_amount"),
            F.lit(None).cast("timestamp_ntz").alias("tpep_pickup_datetime"), F.lit(None).cast("timestamp_ntz").alias("tpep_dropoff_datetime"),
        )).collect()] == [None, -2147483648, None]
        fraction = spark.createDataFrame([(datetime(2023, 1, 2, 3, 4, 5, 678000),)], "t timestamp_ntz")
        assert fraction.select(curate.add_year_month(fraction, "t")["t"]).first()[0] == datetime(2023, 1, 2, 3, 4, 5, 678000)


def _plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_reports_read_only_needed_columns_and_stay_in_the_jvm(spark, sf0001, capsys):
    plan = _plan(report_jobs.monthly_avg_amount(spark, sf0001), capsys)
    assert "ReadSchema: struct<total_amount:double,tpep_pickup_datetime:timestamp_ntz>" in plan
    assert "ReadSchema: struct<total_amount:double,tpep_pickup_datetime:string>" in plan
    for job in (report_jobs.monthly_avg_amount, report_jobs.hourly_avg_passengers, report_jobs.daily_avg_passengers):
        plan = _plan(job(spark, sf0001), capsys)
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan
    plan = _plan(report_jobs.hourly_avg_passengers(spark, sf0001), capsys)
    assert "partial_avg" in plan
