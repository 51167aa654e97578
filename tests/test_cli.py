"""The command line runs the job end to end on a small raw zone."""

import os
import shutil

import pyarrow.parquet as pq

from farelake.__main__ import main


def test_publish_then_report_over_the_table(spark, sf0001, scratch):
    raw = f"{scratch}/raw"
    os.makedirs(raw)
    for name in ("taxi_trips", "taxi_trips_legacy"):
        shutil.copy(f"{sf0001}/{name}.parquet", raw)
    main(["publish", "--raw", raw, "--curated", f"{scratch}/curated", "--table", "trips_cli_test"])
    main(["report", "monthly_avg_amount", "--table", "trips_cli_test", "--out", f"{scratch}/by_table"])
    main(["report", "monthly_avg_amount", "--tables", sf0001, "--out", f"{scratch}/by_folder"])
    by_table = sorted(pq.read_table(f"{scratch}/by_table").to_pylist(), key=lambda r: r["month"])
    by_folder = sorted(pq.read_table(f"{scratch}/by_folder").to_pylist(), key=lambda r: r["month"])
    assert [r["month"] for r in by_table] == [1, 2, 3, 4, 5]
    for a, b in zip(by_table, by_folder):
        assert abs(a["avg_total_amount"] - b["avg_total_amount"]) < 1e-9
