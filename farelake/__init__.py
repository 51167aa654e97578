"""farelake: a PySpark batch and streaming job for monthly taxi-trip drops.

It lands source files in a raw zone without repeating finished work, reads
Parquet files whose schemas drift as one typed table, publishes that table
partitioned by pickup year and month, registers it for SQL, and computes the
trip reports and profiles on top of it.  Every step is a function from
DataFrame (or paths) to DataFrame, so callers choose when to act.
"""

from farelake.schema import CURATED_SCHEMA, LEDGER_SCHEMA, RAW_SCHEMA, TRIP_COLUMNS

__all__ = ["CURATED_SCHEMA", "LEDGER_SCHEMA", "RAW_SCHEMA", "TRIP_COLUMNS"]
