"""Inputs that are rare but legal: odd file names, URLs and numbers."""

import os
import shutil

import pytest
from farelake.operators.profile import correlation_matrix, exact_quantiles
from farelake.plans.publish import TableNameTaken, publish_trips
from farelake.sources.raw_files import read_unified

INF, NAN = float("inf"), float("nan")


def test_file_names_are_not_patterns(spark, sf0001, scratch):
    source = f"{sf0001}/taxi_trips_reissue.parquet"
    rows = spark.read.parquet(source).count()
    for name in ("a*.parquet", "ab.parquet", "a[1].parquet", "a{b}.parquet"):
        shutil.copyfile(source, os.path.join(scratch, name))
    assert read_unified(spark, scratch).count() == 4 * rows


def test_profiles_of_nan_and_infinity(spark):
    table = spark.createDataFrame([(1.0, NAN, INF), (2.0, 1.0, INF), (3.0, 5.0, INF), (4.0, 2.0, INF)], "a double, b double, c double")
    assert all(r["corr"] is None for r in correlation_matrix(table, ["a", "b", "c"]).collect())
    assert {r.value for r in exact_quantiles(table, ["c"]).collect()} == {INF}


def test_a_table_name_of_another_dataset_is_refused(spark, sf0001, scratch):
    raw = [f"{sf0001}/taxi_trips_reissue.parquet"]
    publish_trips(spark, raw, f"{scratch}/one", "taken_trips")
    with pytest.raises(TableNameTaken):
        publish_trips(spark, raw, f"{scratch}/two", "taken_trips")
    assert publish_trips(spark, raw, f"{scratch}/one", "taken_trips").count() > 0
    spark.sql("DROP TABLE taken_trips")
