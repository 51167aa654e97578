"""Zone, day and fleet reports over the current and legacy drops."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import forecast, traffic
from farelake.plans.tables import CURATED_TRIPS_SQL, CURRENT_DROP, ZONED_TRIPS_SQL, curated_trips, drop_paths
from farelake.schema import ZONE_SCHEMA, ZONED_RAW_SCHEMA
from farelake.sources.raw_files import read_unified


def _zoned_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both drops with their zones, which the curated table does not carry."""
    return read_unified(spark, drop_paths(tables_dir), ZONE_SCHEMA)


def pickup_zone_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean amount per pickup zone and calendar day."""
    return traffic.pickup_zone_daily(_zoned_trips(spark, tables_dir))


def top_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five zones that most trips from each pickup zone go to, with their share."""
    return traffic.top_destinations(_zoned_trips(spark, tables_dir), 5)


def daily_amount_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount per day from January to May 2023 with its seven-day moving mean."""
    return traffic.daily_amount_trend(curated_trips(spark, tables_dir), "2023-01-01", "2023-05-31")


def trips_in_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips under way at each full hour, and trips started within it."""
    return traffic.trips_in_progress(curated_trips(spark, tables_dir))


def wait_for_next_pickup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median time from a dropoff of January to May 2023 to the next pickup in its zone."""
    trips = read_unified(spark, drop_paths(tables_dir), ZONED_RAW_SCHEMA)
    return traffic.wait_for_next_pickup(trips, "2023-01-01", "2023-05-31")


def forecast_zone_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected and actual pickups per zone and hour of the week from 25 May 2023, over the current drop."""
    return forecast.forecast_zone_demand(read_unified(spark, drop_paths(tables_dir, (CURRENT_DROP,)), ZONE_SCHEMA), "2023-05-25")


# The same reports in DuckDB SQL, for the tests.
PICKUP_ZONE_DAILY_SQL = f"""{ZONED_TRIPS_SQL}
SELECT PULocationID, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips, avg(total_amount) AS avg_total_amount
FROM zoned GROUP BY 1, 2"""

TOP_DESTINATIONS_SQL = f"""{ZONED_TRIPS_SQL},
pairs AS (SELECT PULocationID, DOLocationID, count(*) AS trips FROM zoned GROUP BY 1, 2)
SELECT PULocationID,
       CAST(row_number() OVER (PARTITION BY PULocationID ORDER BY trips DESC, DOLocationID) AS INTEGER) AS rank,
       DOLocationID, trips, trips / sum(trips) OVER (PARTITION BY PULocationID) AS share
FROM pairs QUALIFY rank <= 5"""

DAILY_AMOUNT_TREND_SQL = f"""{CURATED_TRIPS_SQL},
days AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-05-31', INTERVAL 1 DAY)) AS DATE) AS pickup_date),
amounts AS (
    SELECT pickup_date, coalesce(sum(total_amount), 0) AS amount
    FROM days LEFT JOIN trips ON CAST(pickup_datetime AS DATE) = pickup_date GROUP BY pickup_date)
SELECT pickup_date, amount, avg(amount) OVER (ORDER BY pickup_date ROWS 6 PRECEDING) AS moving_mean FROM amounts"""

TRIPS_IN_PROGRESS_SQL = f"""{CURATED_TRIPS_SQL},
timed AS (SELECT pickup_datetime AS p, dropoff_datetime AS d FROM trips WHERE dropoff_datetime > pickup_datetime),
hours AS (SELECT date_trunc('hour', p) AS hour_start FROM timed UNION SELECT date_trunc('hour', d) FROM timed),
starts AS (SELECT date_trunc('hour', p) AS hour_start, count(*) AS started FROM timed GROUP BY 1),
under_way AS (SELECT hour_start, count(*) AS in_progress FROM hours JOIN timed ON p <= hour_start AND d > hour_start GROUP BY 1)
SELECT hour_start, coalesce(in_progress, 0) AS in_progress, coalesce(started, 0) AS started
FROM hours LEFT JOIN starts USING (hour_start) LEFT JOIN under_way USING (hour_start)"""

WAIT_FOR_NEXT_PICKUP_SQL = f"""{ZONED_TRIPS_SQL},
dropoffs AS (
    SELECT DOLocationID, dropoff_datetime AS d FROM zoned
    WHERE dropoff_datetime >= TIMESTAMP '2023-01-01' AND dropoff_datetime < TIMESTAMP '2023-06-01'),
pickups AS (SELECT PULocationID, pickup_datetime AS p FROM zoned WHERE pickup_datetime IS NOT NULL)
SELECT DOLocationID, count(*) AS dropoffs, count(*) - count(p) AS unanswered, median(epoch_us(p) - epoch_us(d)) / 1e6 AS median_wait
FROM dropoffs ASOF LEFT JOIN pickups ON DOLocationID = PULocationID AND d <= p GROUP BY 1"""
