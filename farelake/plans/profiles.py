"""Profiles of the trip measures, as the exploratory analysis uses them."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import profile
from farelake.plans.tables import CURATED_TRIPS_SQL, CURRENT_DROP, curated_trips, read_table
from farelake.plans.workspace import fresh_folder

# The measures the reports analyse.
ANALYSED = ("passenger_count", "total_amount")

# Numeric measures of the current drop shown in the correlation heat map.
HEAT_MAP_MEASURES = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)

AMOUNT_BIN_WIDTH = 25.0


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, mean, spread, extremes and exact quartiles of the analysed measures."""
    return profile.describe_columns(curated_trips(spark, tables_dir), ANALYSED, exact=True)


def describe_columns_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same statistics with sketch quartiles, in a single aggregate."""
    return profile.describe_columns(curated_trips(spark, tables_dir), ANALYSED, exact=False)


def amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per 25-dollar bin of the amount charged."""
    return profile.histogram(curated_trips(spark, tables_dir), "total_amount", AMOUNT_BIN_WIDTH)


def passenger_amount_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of passenger count and amount charged over both drops."""
    return profile.correlation_matrix(curated_trips(spark, tables_dir), ANALYSED)


def measure_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric measures of the current drop."""
    return profile.correlation_matrix(read_table(spark, tables_dir, CURRENT_DROP), HEAT_MAP_MEASURES)


def measure_rank_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank correlation of every pair of numeric measures of the current drop; absurd distances do not distort it."""
    return profile.rank_correlation_matrix(read_table(spark, tables_dir, CURRENT_DROP), HEAT_MAP_MEASURES)


def stored_trip_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a profile of each month, then answer every span of January to May 2023 from the stored profiles."""
    path = f"{fresh_folder(spark, 'profiles')}/months"
    profile.monthly_profiles(curated_trips(spark, tables_dir), ANALYSED).write.parquet(path)
    return profile.profile_spans(spark.read.parquet(path), ANALYSED, 2023, 1, 5)


# The same profiles in DuckDB SQL, for the tests.
def _rank_correlation_sql(i: int, a: str, b: str) -> str:
    ranked = [f"rank() OVER (ORDER BY {x}) + (count(*) OVER (PARTITION BY {x}) - 1) / 2.0 AS r{k}" for k, x in enumerate((a, b))]
    return f"""SELECT {i} AS pair, '{a}' AS column_a, '{b}' AS column_b,
       CASE WHEN count(DISTINCT r0) > 1 AND count(DISTINCT r1) > 1 THEN corr(r0, r1) END AS corr
FROM (SELECT {", ".join(ranked)} FROM taxi_trips WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"""


_PAIRS = [(a, b) for i, a in enumerate(HEAT_MAP_MEASURES) for b in HEAT_MAP_MEASURES[i + 1 :]]
MEASURE_RANK_CORRELATIONS_SQL = (
    "SELECT column_a, column_b, corr FROM ("
    + "\nUNION ALL\n".join(_rank_correlation_sql(i, a, b) for i, (a, b) in enumerate(_PAIRS))
    + ") ORDER BY pair"
)


def _describe_sql(column: str) -> str:
    return f"""SELECT '{column}' AS column_name, count(x) AS n, count(*) - count(x) AS n_null,
       avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max
FROM (SELECT CAST({column} AS DOUBLE) AS x FROM trips)"""


DESCRIBE_COLUMNS_SQL = (
    CURATED_TRIPS_SQL
    + "\n"
    + "\nUNION ALL\n".join(_describe_sql(c) for c in ANALYSED)
)


def _pearson_sql(a: str, b: str) -> str:
    return (
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
        f"regr_sxy({b}, {a}) / NULLIF(sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})), 0) AS corr"
    )


AMOUNT_HISTOGRAM_SQL = f"""{CURATED_TRIPS_SQL}
SELECT CAST(floor(total_amount / 25.0) AS BIGINT) AS bin,
       floor(total_amount / 25.0) * 25.0 AS lower,
       floor(total_amount / 25.0) * 25.0 + 25.0 AS upper,
       count(*) AS n
FROM trips WHERE total_amount IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1"""

PASSENGER_AMOUNT_CORRELATION_SQL = (
    CURATED_TRIPS_SQL + "\n" + _pearson_sql("passenger_count", "total_amount") + " FROM trips"
)

MEASURE_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    _pearson_sql(a, b) + " FROM taxi_trips"
    for i, a in enumerate(HEAT_MAP_MEASURES)
    for b in HEAT_MAP_MEASURES[i + 1 :]
)
