"""Versioned publishing: readers see whole versions, and writes share what they do not change."""

from collections import Counter
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from farelake.plans import publish
from farelake.plans.tables import curated_trips
from tests.conftest import assert_same_rows, duck


def _rows(df):
    return Counter(map(tuple, df.collect()))


def _files(spark, table):
    """Files of each month that readers of ``table`` see."""
    found = Counter()
    for uri in spark.table(table).inputFiles():
        found["/".join(uri.split("/")[-3:-1])] += 1
    return found


@pytest.fixture()
def trips(spark, sf0001):
    return curated_trips(spark, sf0001)


def test_changes_lead_from_one_version_to_the_next(spark, sf001, odd_tables):
    for tables in (sf001, odd_tables):
        assert_same_rows(publish.published_table_changes(spark, tables).collect(), duck(tables, publish.PUBLISHED_TABLE_CHANGES_SQL))


def _files_in_range(spark, table, zone, first, last):
    """Files of ``table`` whose footers do not rule out a pickup in ``zone`` between two times, and all its files."""
    possible, paths = 0, [unquote(urlparse(uri).path) for uri in spark.table(table).inputFiles()]
    for path in paths:
        groups = pq.ParquetFile(path).metadata
        names = groups.schema.names
        range_of = lambda g, name: groups.row_group(g).column(names.index(name)).statistics
        possible += any(
            range_of(g, "PULocationID").min <= zone <= range_of(g, "PULocationID").max
            and range_of(g, "pickup_datetime").has_min_max
            and range_of(g, "pickup_datetime").min <= last
            and range_of(g, "pickup_datetime").max >= first
            for g in range(groups.num_row_groups)
        )
    return possible, len(paths)
