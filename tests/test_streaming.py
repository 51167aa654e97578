"""Streaming jobs: restarts keep exactly-once results equal to the batch versions."""

import os
import shutil
from farelake.operators.curate import curate_trips
from farelake.plans import reports, streams
from farelake.sources.raw_files import read_unified
from farelake.streaming import curation, landing
from farelake.streaming import reports as live
from tests.conftest import assert_same_rows, duck


def _split(spark, source, folder, parts):
    """Write ``source`` as ``parts`` files in a staging folder; returns their paths."""
    stage = f"{folder}-stage"
    spark.read.parquet(source).repartition(parts).write.parquet(stage)
    return sorted(f"{stage}/{n}" for n in os.listdir(stage) if n.endswith(".parquet"))


def _arrive(paths, folder):
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        shutil.copy(p, f"{folder}/{os.path.basename(p)}")


def test_stream_reports_survive_restart(spark, sf001, scratch):
    parts = _split(spark, f"{sf001}/taxi_trips.parquet", f"{scratch}/trips", 3)
    results = {}
    for report in live.REPORTS:
        incoming = f"{scratch}/{report}/incoming"
        _arrive(parts[:2], incoming)
        ck, out = f"{scratch}/{report}/ck", f"{scratch}/{report}/out"
        live.run_report(spark, report, incoming, ck, out, max_files_per_trigger=1)
        _arrive(parts[2:], incoming)
        results[report] = live.run_report(spark, report, incoming, ck, out, max_files_per_trigger=1).collect()
    sql = {
        "monthly_avg_amount": "SELECT year(tpep_pickup_datetime)::INT, month(tpep_pickup_datetime)::INT, avg(total_amount) FROM taxi_trips WHERE year(tpep_pickup_datetime) = 2023 AND month(tpep_pickup_datetime) BETWEEN 1 AND 5 GROUP BY 1, 2",
        "hourly_avg_passengers": "SELECT hour(tpep_pickup_datetime)::INT, avg(passenger_count) FROM taxi_trips GROUP BY 1",
        "out_of_period_counts": "SELECT year(tpep_pickup_datetime)::INT y, month(tpep_pickup_datetime)::INT m, count(*) FROM taxi_trips WHERE NOT coalesce(y = 2023 AND m BETWEEN 1 AND 5, false) GROUP BY 1, 2",
    }
    for report, rows in results.items():
        assert_same_rows(rows, duck(sf001, sql[report]))


def test_registered_stream_reports_match_batch(spark, sf001):
    assert_same_rows(
        streams.stream_hourly_avg_passengers(spark, sf001).collect(),
        duck(sf001, "SELECT hour(tpep_pickup_datetime)::INT, avg(passenger_count) FROM taxi_trips GROUP BY 1"),
    )


def test_live_reports_read_both_layouts_across_restart(spark, sf0001, scratch):
    raw, ck, totals = f"{scratch}/raw", f"{scratch}/ck", f"{scratch}/totals"
    _arrive([f"{sf0001}/taxi_trips_legacy.parquet"], raw)
    live.keep_totals(spark, raw, ck, totals)
    _arrive([f"{sf0001}/taxi_trips.parquet"], raw)
    live.keep_totals(spark, raw, ck, totals)
    live.keep_totals(spark, raw, ck, totals)
    assert_same_rows(live.read_all_reports(spark, totals).collect(), duck(sf0001, streams.STREAM_TRIP_REPORTS_SQL))


def test_streams_follow_tables_that_are_folders(spark, sf0001, scratch):
    for name in ("taxi_trips", "taxi_trips_legacy", "landing_ledger"):
        _arrive(_split(spark, f"{sf0001}/{name}.parquet", f"{scratch}/{name}", 2), f"{scratch}/tables/{name}.parquet")
    # Last changed long before the older drop, which is read first.
    for part in os.listdir(f"{scratch}/tables/taxi_trips.parquet"):
        os.utime(f"{scratch}/tables/taxi_trips.parquet/{part}", (0, 0))
    expected = {
        streams.stream_curate_trips: reports.CURATED_SQL,
        streams.stream_publish_trips: reports.CURATED_SQL,
        streams.stream_trip_reports: streams.STREAM_TRIP_REPORTS_SQL,
        streams.stream_hourly_avg_passengers: streams.STREAM_HOURLY_AVG_PASSENGERS_SQL,
        streams.stream_monthly_avg_amount: streams.STREAM_MONTHLY_AVG_AMOUNT_SQL,
        streams.stream_out_of_period_counts: streams.STREAM_OUT_OF_PERIOD_COUNTS_SQL,
        streams.stream_landing_status: streams.STREAM_LANDING_STATUS_SQL,
    }
    for query, sql in expected.items():
        assert_same_rows(query(spark, f"{scratch}/tables").collect(), duck(sf0001, sql))


def test_live_table_shows_every_trip_once_after_restart(spark, sf0001):
    assert_same_rows(streams.stream_publish_trips(spark, sf0001).collect(), duck(sf0001, reports.CURATED_SQL))


def test_stream_curation_exactly_once_across_restart(spark, sf001, scratch):
    raw, curated, ck = f"{scratch}/raw", f"{scratch}/curated", f"{scratch}/ck"
    _arrive([f"{sf001}/taxi_trips_legacy.parquet"], raw)
    curation.stream_curate_trips(spark, raw, curated, ck, max_files_per_trigger=1)
    first = curation.read_stream_curated(spark, curated).count()
    _arrive([f"{sf001}/taxi_trips.parquet"], raw)
    with open(f"{raw}/readme.txt", "w") as notes:
        notes.write("ignored")
    curation.stream_curate_trips(spark, raw, curated, ck, max_files_per_trigger=1)
    curation.stream_curate_trips(spark, raw, curated, ck, max_files_per_trigger=1)
    got = curation.read_stream_curated(spark, curated).collect()
    assert first == spark.read.parquet(f"{sf001}/taxi_trips_legacy.parquet").count()
    assert_same_rows(got, duck(sf001, reports.CURATED_SQL))


def test_replayed_curation_batch_writes_rows_once(spark, sf001, scratch):
    curated = f"{scratch}/curated"
    listing = spark.createDataFrame([(f"file:{sf001}/taxi_trips_legacy.parquet",)], "path string")
    write = curation.curate_batch(curated)
    write(listing, 4)
    write(listing, 4)
    expected = curate_trips(read_unified(spark, [f"{sf001}/taxi_trips_legacy.parquet"])).count()
    assert curation.read_stream_curated(spark, curated).count() == expected


def test_late_source_lands_at_the_next_start_without_new_manifest_rows(spark, sf0001, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    folders = [f"{scratch}/{name}" for name in ("manifest", "raw", "ledger", "ck")]
    urls = [f"file://{src}/late.parquet", f"file://{src}/dead.parquet"]
    spark.createDataFrame([(u,) for u in urls], "url string").coalesce(1).write.parquet(folders[0])
    assert {r.state for r in landing.stream_land_manifest(spark, *folders).collect()} == {"failed"}
    shutil.copy(f"{sf0001}/taxi_trips.parquet", f"{src}/late.parquet")
    state = {r.url: (r.state, r.attempts) for r in landing.stream_land_manifest(spark, *folders).collect()}
    assert state == {urls[0]: ("landed", 2), urls[1]: ("failed", 2)}
