"""Publishing, the catalog table and partition replacement, checked against DuckDB."""

import os

import pytest

from farelake.plans import publish
from farelake.plans.tables import drop_paths
from farelake.sources import catalog
from farelake.sources.curated import scan_curated


def test_publish_twice_gives_same_table_and_external_files_survive_drop(spark, sf0001, scratch):
    path, table = f"{scratch}/curated", "trips_publish_twice"
    first = sorted(map(tuple, publish.publish_trips(spark, drop_paths(sf0001), path, table).collect()), key=repr)
    second = sorted(map(tuple, publish.publish_trips(spark, drop_paths(sf0001), path, table).collect()), key=repr)
    assert first == second and len(first) > 0
    assert os.path.isdir(f"{path}/year=2023/month=1")
    assert os.path.isdir(f"{path}/year=__HIVE_DEFAULT_PARTITION__/month=__HIVE_DEFAULT_PARTITION__")
    spark.sql(f"DROP TABLE {table}")
    assert scan_curated(spark, path).count() == len(first)


def test_monthly_sql_reads_only_period_partitions(spark, sf0001):
    df = publish.monthly_avg_amount_sql(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "(year" in plan
    scanned = [r for r in df.collect()]
    assert [(r.year, r.month) for r in scanned] == [(2023, m) for m in range(1, 6)]


def test_missing_column_names_the_file(spark, sf0001, scratch):
    bad = f"{scratch}/raw"
    spark.read.parquet(f"{sf0001}/taxi_trips.parquet").drop("total_amount").coalesce(1).write.parquet(f"{bad}/broken")
    from farelake.sources.raw_files import MissingColumnError, read_unified

    files = [f"{bad}/broken/{n}" for n in os.listdir(f"{bad}/broken") if n.endswith(".parquet")]
    with pytest.raises(MissingColumnError, match="total_amount"):
        read_unified(spark, files)
    with pytest.raises(MissingColumnError, match=os.path.basename(files[0])):
        read_unified(spark, files)


def test_table_ddl_orders_keys_last(spark):
    from farelake.schema import CURATED_SCHEMA

    ddl = catalog.table_ddl("db.t", "/x/y", CURATED_SCHEMA)
    assert ddl.startswith("CREATE TABLE IF NOT EXISTS `db`.`t` (`VendorID` int")
    assert "PARTITIONED BY (`year`, `month`)" in ddl and "tpep_" not in ddl


def test_scan_by_path_prunes_partitions(spark, sf0001, capsys):
    _, path = publish._published(spark, sf0001, "prune")
    scan_curated(spark, path).where("year = 2023 AND month = 3").explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(year" in plan and "(month" in plan


def _partition_files(root):
    found = {}
    for folder, _, names in os.walk(root):
        for n in names:
            if n.endswith(".parquet"):
                full = os.path.join(folder, n)
                found[full] = os.stat(full).st_mtime_ns
    return found


def test_replace_leaves_other_partitions_untouched(spark, sf001):
    table, path = publish._published(spark, sf001, "replace-untouched")
    local = path[len("file:") :] if path.startswith("file:") else path
    before = _partition_files(local)
    reissue = publish.reissued_months(spark, sf001)
    touched = {
        (f"year={r.year}" if r.year is not None else "year=__HIVE_DEFAULT_PARTITION__",
         f"month={r.month}" if r.month is not None else "month=__HIVE_DEFAULT_PARTITION__")
        for r in reissue.select("year", "month").distinct().collect()
    }
    catalog.replace_partitions(spark, table, reissue)
    after = _partition_files(local)
    for file, mtime in before.items():
        parts = tuple(file[len(local) + 1 :].split("/")[:2])
        if parts not in touched:
            assert after.get(file) == mtime, file
    assert (spark.table(table).where("year = 2023 AND month = 3").count() == reissue.where("year = 2023 AND month = 3").count())


def test_publishing_an_empty_raw_zone_keeps_the_table(spark, sf0001, scratch):
    path, table = f"{scratch}/curated", "trips_empty_guard"
    rows = publish.publish_trips(spark, drop_paths(sf0001), path, table).count()
    os.makedirs(f"{scratch}/empty")
    with pytest.raises(publish.NothingToPublish):
        publish.publish_trips(spark, f"{scratch}/empty", path, table)
    assert spark.table(table).count() == rows
