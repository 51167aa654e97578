"""Partitioned and unpartitioned writers: layout, replacement and file counts."""

import os

import pytest

from farelake.operators.curate import curate_trips
from farelake.plans.tables import drop_paths
from farelake.sources.curated import EmptyInput, scan_curated, write_overwrite, write_partitioned
from farelake.sources.raw_files import read_unified
from tests.conftest import assert_same_rows


def _curated(spark, tables):
    return curate_trips(read_unified(spark, drop_paths(tables)))


def _files(folder):
    return [n for n in os.listdir(folder) if n.endswith(".parquet")]


def test_partitioned_write_reads_back_equal(spark, sf001, scratch):
    curated = _curated(spark, sf001).repartition(6)
    write_partitioned(curated, f"{scratch}/out")
    assert_same_rows(scan_curated(spark, f"{scratch}/out").collect(), curated.collect())
    assert len(_files(f"{scratch}/out/year=2023/month=3")) == 1
    assert os.path.isdir(f"{scratch}/out/year=__HIVE_DEFAULT_PARTITION__/month=__HIVE_DEFAULT_PARTITION__")


def test_required_rows_are_checked_before_anything_is_replaced(spark, sf001, scratch):
    curated = _curated(spark, sf001)
    write_partitioned(curated, f"{scratch}/out")
    with pytest.raises(EmptyInput):
        write_partitioned(curated.where("false"), f"{scratch}/out", require_rows=True)
    assert scan_curated(spark, f"{scratch}/out").count() == curated.count()


def test_overwrite_replaces_content_and_keeps_schema_when_empty(spark, sf001, scratch):
    folder = f"{scratch}/out"
    spark.read.parquet(f"{sf001}/landing_ledger.parquet").write.parquet(folder)
    curated = _curated(spark, sf001)
    write_overwrite(curated.limit(0), folder)
    back = spark.read.parquet(folder)
    assert back.count() == 0 and back.schema == curated.schema
    write_overwrite(curated, folder)
    assert not [n for n in os.listdir(folder) if n.startswith("year=")]
    assert_same_rows(spark.read.parquet(folder).collect(), curated.collect())
