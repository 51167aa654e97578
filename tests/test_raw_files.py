"""The raw-zone reader over drifting layouts, with footers read on the driver or by executors."""

import os
import shutil
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelake.schema import RAW_SCHEMA
from farelake.sources import raw_files
from farelake.sources.raw_files import read_unified, schema_groups
from tests.conftest import assert_same_rows


def _drifted_folder(root):
    """Five monthly files in four layouts, plus a note that must be ignored (made up for the test)."""
    os.makedirs(root)
    t = [datetime(2023, 1, 5, 8), datetime(2023, 2, 6, 9, 30)]
    pq.write_table(
        pa.table({"VendorID": pa.array([1, 4294967297], pa.int64()), "passenger_count": [1.0, None], "total_amount": [9.5, -3.0],
                  "tpep_pickup_datetime": pa.array(t, pa.timestamp("us")), "tpep_dropoff_datetime": pa.array(t, pa.timestamp("us")), "trip_id": [1, 2]}),
        f"{root}/trips_2023-01.parquet",
    )
    for month in ("02", "03"):
        pq.write_table(
            pa.table({"VendorID": pa.array([2], pa.int32()), "passenger_count": pa.array([3], pa.int64()), "total_amount": [12.0],
                      "tpep_pickup_datetime": ["2023-02-01 02:30:00"], "tpep_dropoff_datetime": ["2023-02-30 00:00:00"]}),
            f"{root}/trips_2023-{month}.parquet",
        )
    pq.write_table(
        pa.table({"tpep_dropoff_datetime": pa.array(t[:1], pa.timestamp("us")), "tpep_pickup_datetime": pa.array(t[:1], pa.timestamp("us")),
                  "total_amount": [7.0], "passenger_count": [0.0], "VendorID": pa.array([1], pa.int32())}),
        f"{root}/trips_2023-04.parquet",
    )
    pq.write_table(
        pa.table({"vendorid": pa.array([6], pa.int32()), "passenger_count": [2.0], "total_amount": [None], "tpep_pickup_datetime": pa.array(t[1:], pa.timestamp("us")),
                  "tpep_dropoff_datetime": pa.array(t[1:], pa.timestamp("us")), "extra": [1.0]}),
        f"{root}/trips_2023-05.parquet",
    )
    with open(f"{root}/notes.txt", "w") as notes:
        notes.write("not a trip file")
    return [
        (1, 1.0, 9.5, t[0], t[0]),
        (None, None, -3.0, t[1], t[1]),
        (2, 3.0, 12.0, datetime(2023, 2, 1, 2, 30), None),
        (2, 3.0, 12.0, datetime(2023, 2, 1, 2, 30), None),
        (1, 0.0, 7.0, t[0], t[0]),
        (6, 2.0, None, t[1], t[1]),
    ]


def test_drifted_files_read_as_one_table(spark, scratch):
    expected = _drifted_folder(f"{scratch}/raw")
    paths = raw_files.list_parquet_files(spark, f"{scratch}/raw")
    groups = schema_groups(spark, paths)
    assert len(paths) == 5 and len(groups) == 4
    assert sorted(len(g.paths) for g in groups) == [1, 1, 1, 2]
    df = read_unified(spark, f"{scratch}/raw")
    assert df.schema == RAW_SCHEMA
    assert_same_rows(df.collect(), expected)


def test_schema_report(spark, sf001):
    paths = [f"{sf001}/{t}.parquet" for t in ("taxi_trips", "taxi_trips_legacy", "taxi_trips_reissue")]
    rows = raw_files.raw_schema_report(spark, paths).collect()
    got = {(r.source, r.column_name): (r.source_type, r.present) for r in rows}
    assert got[("taxi_trips_legacy", "VendorID")] == ("bigint", True)
    assert got[("taxi_trips_legacy", "tpep_pickup_datetime")] == ("string", True)
    assert got[("taxi_trips", "tpep_pickup_datetime")] == ("timestamp_ntz", True)
    assert len(rows) == 15


def test_empty_folder_gives_typed_empty_table(spark, scratch):
    os.makedirs(f"{scratch}/empty")
    df = read_unified(spark, f"{scratch}/empty")
    assert df.schema == RAW_SCHEMA and df.count() == 0


def test_absent_folder_raises(spark, scratch):
    with pytest.raises(Exception):
        read_unified(spark, f"{scratch}/absent")


def test_file_order_does_not_matter(spark, sf001):
    a = read_unified(spark, [f"{sf001}/taxi_trips.parquet", f"{sf001}/taxi_trips_legacy.parquet"]).collect()
    b = read_unified(spark, [f"{sf001}/taxi_trips_legacy.parquet", f"{sf001}/taxi_trips.parquet"]).collect()
    assert_same_rows(a, b)


def test_files_pyarrow_cannot_open_are_read_by_spark(spark, scratch, monkeypatch):
    expected = _drifted_folder(f"{scratch}/raw")
    monkeypatch.setattr(raw_files, "_signature_reader", lambda required: (lambda path: None))
    for limit in (32, 0):
        groups = schema_groups(spark, raw_files.list_parquet_files(spark, f"{scratch}/raw"))
        assert len(groups) == 4
        assert_same_rows(read_unified(spark, f"{scratch}/raw").collect(), expected)


def test_odd_file_names_and_subfolders(spark, sf0001, scratch):
    import shutil

    root = f"{scratch}/raw"
    os.makedirs(f"{root}/archive")
    # Made-up file names: a blank, a literal percent sequence and a non-ASCII letter.
    for name in ("a b.parquet", "a%20b.parquet", "é.parquet"):
        shutil.copy(f"{sf0001}/taxi_trips.parquet", f"{root}/{name}")
    shutil.copy(f"{sf0001}/taxi_trips.parquet", f"{root}/archive/old.parquet")
    shutil.copy(f"{sf0001}/taxi_trips.parquet", f"{root}/.partial.parquet")
    paths = raw_files.list_parquet_files(spark, root)
    assert sorted(p.rsplit("/", 1)[-1] for p in paths) == ["a b.parquet", "a%20b.parquet", "é.parquet"]
    one = spark.read.parquet(f"{sf0001}/taxi_trips.parquet").count()
    assert read_unified(spark, root).count() == 3 * one
    assert read_unified(spark, paths).count() == 3 * one
    report = raw_files.raw_schema_report(spark, root).select("source").distinct().collect()
    assert sorted(r.source for r in report) == ["a b", "a%20b", "é"]


def test_folder_names_with_pattern_signs(spark, sf0001, scratch):
    import shutil

    from farelake.streaming.curation import read_stream_curated, stream_curate_trips

    root = f"{scratch}/drop[1]"
    os.makedirs(root)
    shutil.copy(f"{sf0001}/taxi_trips.parquet", f"{root}/a.parquet")
    one = spark.read.parquet(f"{sf0001}/taxi_trips.parquet").count()
    assert read_unified(spark, root).count() == one
    stream_curate_trips(spark, root, f"{scratch}/curated", f"{scratch}/checkpoint")
    assert read_stream_curated(spark, f"{scratch}/curated").count() == one


def test_footers_are_read_again_only_after_a_change(spark, sf0001, scratch, monkeypatch):
    _drifted_folder(f"{scratch}/raw")
    before = read_unified(spark, f"{scratch}/raw").count()
    asked = []
    read = raw_files._footer_signatures
    monkeypatch.setattr(raw_files, "_footer_signatures", lambda s, paths, required: asked.extend(paths) or read(s, paths, required))
    assert read_unified(spark, f"{scratch}/raw").count() == before and not asked
    changed = raw_files.path_part(raw_files.list_parquet_files(spark, f"{scratch}/raw")[0])
    legacy = f"{sf0001}/taxi_trips_legacy.parquet"
    with open(legacy, "rb") as source, open(changed, "wb") as target:
        target.write(source.read())
    assert read_unified(spark, f"{scratch}/raw").count() >= spark.read.parquet(legacy).count()
    assert [raw_files.path_part(path) for path in asked] == [changed]


def test_a_folder_of_many_files_is_not_listed_file_by_file(spark, sf0001, scratch):
    for number in range(70):
        shutil.copy(f"{sf0001}/taxi_trips_legacy.parquet", f"{scratch}/{number}.parquet")
    paths = raw_files.list_parquet_files(spark, scratch)
    spark.sparkContext.setJobGroup(scratch, "read layouts")
    try:
        layouts = raw_files.schema_groups(spark, paths)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [len(layout.paths) for layout in layouts] == [70]
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(scratch) for stage in tracker.getJobInfo(job).stageIds]
    tasks = [info.numTasks for stage in stages if (info := tracker.getStageInfo(stage))]
    assert tasks and max(tasks) < 70


def test_many_files_are_looked_up_by_few_tasks(spark, scratch):
    _drifted_folder(f"{scratch}/raw")
    for copy in range(40):
        shutil.copy(f"{scratch}/raw/trips_2023-04.parquet", f"{scratch}/raw/copy-{copy}.parquet")
    context, settings = spark.sparkContext, spark.conf.getAll
    context.setJobGroup("look-up", "read many files")
    try:
        trips = read_unified(spark, f"{scratch}/raw")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert spark.conf.getAll == settings
    status = context.statusTracker()
    stages = [stage for job in status.getJobIdsForGroup("look-up") for stage in status.getJobInfo(job).stageIds]
    assert 1 < max(status.getStageInfo(stage).numTasks for stage in stages) <= 4 * context.defaultParallelism
    assert trips.count() == 46
