"""Profiles agree with DuckDB, and exact quartiles with a brute-force sort."""

import math
import random

import pytest
from pyspark.sql import functions as F

from farelake.operators import profile
from farelake.plans import profiles
from tests.conftest import assert_same_rows, duck

CASES = [
    (profiles.describe_columns, profiles.DESCRIBE_COLUMNS_SQL),
    (profiles.amount_histogram, profiles.AMOUNT_HISTOGRAM_SQL),
    (profiles.passenger_amount_correlation, profiles.PASSENGER_AMOUNT_CORRELATION_SQL),
    (profiles.measure_correlations, profiles.MEASURE_CORRELATIONS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_tables"])
def test_profile_matches_duckdb_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables).collect(), duck(tables, sql))


def _brute_quantile(values, p):
    xs = sorted(values)
    pos = p * (len(xs) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return xs[lo] + (pos - lo) * (xs[hi] - xs[lo])


def test_exact_quantiles_match_sorting(spark):
    rng = random.Random(7)
    # Made-up values: many ties, a hot value holding a third of rows, NULLs and negatives.
    values = [rng.choice([1.0, 2.0, 2.0, -3.5, None]) for _ in range(300)]
    values += [7.25] * 200 + [rng.uniform(-50, 50) for _ in range(100)]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    got = {r.p: r.value for r in profile.exact_quantiles(df, ["x"], [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]).collect()}
    present = [v for v in values if v is not None]
    for p, value in got.items():
        assert math.isclose(value, _brute_quantile(present, p), rel_tol=1e-12, abs_tol=1e-12)


def test_describe_edge_cases(spark):
    df = spark.createDataFrame([(None, 5.0), (None, None)], "a double, b double")
    rows = {r.column_name: r for r in profile.describe_columns(df, ["a", "b"]).collect()}
    assert rows["a"].n == 0 and rows["a"].n_null == 2
    assert all(rows["a"][k] is None for k in ("mean", "stddev", "min", "p25", "p50", "p75", "max"))
    assert rows["b"].n == 1 and rows["b"].stddev is None and rows["b"].p50 == 5.0


def test_approx_quartiles_within_rank_error(spark, sf001):
    trips = profiles.describe_columns_approx(spark, sf001).collect()
    curated = profiles.curated_trips(spark, sf001)
    for row in trips:
        values = sorted(
            r[0] for r in curated.select(F.col(row.column_name).cast("double")).collect() if r[0] is not None
        )
        n = len(values)
        assert row.n == n
        for p, label in zip(profile.QUARTILES, ("p25", "p50", "p75")):
            v = row[label]
            assert v in values
            first = values.index(v)
            last = n - 1 - values[::-1].index(v)
            target = p * n
            assert first - 0.001 * n <= target <= last + 1 + 0.001 * n


def test_correlation_null_for_constant_or_short(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (1.0, 3.0, None), (1.0, 4.0, None)], "c double, y double, s double")
    rows = {(r.column_a, r.column_b): r.corr for r in profile.correlation_matrix(df, ["c", "y", "s"]).collect()}
    assert rows[("c", "y")] is None
    assert rows[("y", "s")] is None
    assert rows[("c", "s")] is None


def test_histogram_half_open_bins(spark):
    df = spark.createDataFrame([(-0.01,), (0.0,), (24.99,), (25.0,), (None,)], "total_amount double")
    rows = [tuple(r) for r in profile.histogram(df, "total_amount", 25).collect()]
    assert rows == [(-1, -25.0, 0.0, 1), (0, 0.0, 25.0, 2), (1, 25.0, 50.0, 1)]


def test_correlation_matrix_agrees_with_one_aggregate_form(spark):
    rng = random.Random(11)
    # Made-up measures: a constant 0.1 column whose mean does not round-trip exactly, NULLs, a linear pair.
    rows = []
    for _ in range(400):
        x = rng.uniform(-5, 5)
        rows.append((0.1, x, None if rng.random() < 0.1 else 3 * x + rng.gauss(0, 1), rng.choice([None, 1.0, 2.0])))
    df = spark.createDataFrame(rows, "k double, x double, y double, z double").repartition(7)
    got = {(r.column_a, r.column_b): r.corr for r in profile.correlation_matrix(df, ["k", "x", "y", "z"]).collect()}
    one = df.agg(*[profile.pearson(F.col(a), F.col(b)).alias(f"{a}{b}") for a, b in got]).first()
    for (a, b), value in got.items():
        if a == "k":
            assert value is None
        else:
            assert math.isclose(value, one[f"{a}{b}"], rel_tol=1e-9)


def test_quartile_next_to_an_infinite_value(spark):
    df = spark.createDataFrame([(-math.inf,), (1.0,), (2.0,), (3.0,)], "x double")
    row = profile.describe_columns(df, ["x"]).first()
    assert (row.p25, row.p50, row.p75) == (-math.inf, 1.5, 2.25)


def _ranks(values):
    return [sum(v < x for v in values) + (sum(v == x for v in values) + 1) / 2 for x in values]


def test_rank_correlation_against_plain_ranks(spark):
    rng = random.Random(4)
    # Made-up measures with ties, NULLs, both zeros, a huge outlier and a constant.
    rows = [(rng.choice([None, 0.0, -0.0, 1.0, 2.0]), rng.choice([1e300, 3.0, rng.random()]), rng.choice([None, rng.random()]), 7.0) for _ in range(80)]
    df = spark.createDataFrame(rows, "a double, b double, c double, k double").repartition(5)
    for row in profile.rank_correlation_matrix(df, ["a", "b", "c", "k"]).collect():
        i, j = "abck".index(row.column_a), "abck".index(row.column_b)
        pairs = [(r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None]
        x, y = (_ranks([p[side] for p in pairs]) for side in (0, 1))
        mean = (len(pairs) + 1) / 2
        sxy = sum((a - mean) * (b - mean) for a, b in zip(x, y))
        spread = math.sqrt(sum((a - mean) ** 2 for a in x) * sum((b - mean) ** 2 for b in y))
        assert row.corr is None if not spread else math.isclose(row.corr, sxy / spread, abs_tol=1e-9)
    short = spark.createDataFrame([(1.0, None), (None, 2.0), (3.0, 4.0)], "a double, b double")
    assert [r.corr for r in profile.rank_correlation_matrix(short, ["a", "b"]).collect()] == [None]


def test_spans_follow_from_stored_profiles(spark, sf001):
    from farelake.plans.profiles import ANALYSED, stored_trip_profiles
    from farelake.plans.tables import curated_trips

    got = {(r.column_name, r.first_month, r.last_month): r for r in stored_trip_profiles(spark, sf001).collect()}
    assert len(got) == 30
    trips = curated_trips(spark, sf001).where("year = 2023").select("month", *ANALYSED).collect()
    for (name, first, last), row in got.items():
        span = [r[name] for r in trips if r.month is not None and first <= r.month <= last]
        values = sorted(v for v in span if v is not None)
        n = len(values)
        assert (row.n, row.n_null, row["min"], row["max"]) == (n, len(span) - n, values[0], values[-1])
        assert math.isclose(row["mean"], math.fsum(values) / n, rel_tol=1e-9)
        for p, label in zip(profile.QUARTILES, ("p25", "p50", "p75")):
            low, high = values.index(row[label]) + 1, n - values[::-1].index(row[label])
            assert low - 0.01 * n - 1 <= p * n <= high + 0.01 * n + 1


def test_spans_without_trips(spark):
    empty = spark.createDataFrame([(2023, 2, None)], "year int, month int, x double")
    rows = profile.profile_spans(profile.monthly_profiles(empty, ["x"]), ["x"], 2023, 1, 2).collect()
    assert sorted(map(tuple, rows)) == [("x", a, b, 0, int(b == 2), *[None] * 6) for a, b in ((1, 1), (1, 2), (2, 2))]
