"""Schemas shared by the whole job."""

from pyspark.sql import types as T

# The five raw columns the reports use, in the order the unified table keeps.
TRIP_COLUMNS = (
    "VendorID",
    "passenger_count",
    "total_amount",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    ]
)

# What the zone reports read of the raw files.
ZONE_SCHEMA = T.StructType(
    [
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    ]
)

# The zones of a trip, and the raw columns together with them.
ZONES = ("PULocationID", "DOLocationID")
ZONED_RAW_SCHEMA = T.StructType([*RAW_SCHEMA.fields, *(T.StructField(zone, T.IntegerType()) for zone in ZONES)])

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)

PARTITION_KEYS = ("year", "month")

# One row per attempt to copy one source file into the raw zone.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("attempted_at", T.TimestampNTZType()),
    ]
)

LANDED = "landed"
FAILED = "failed"
