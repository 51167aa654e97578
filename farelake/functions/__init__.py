"""Column functions: each takes and returns a Column and stays inside the JVM."""

from farelake.functions.numbers import safe_to_long, to_double, to_int32
from farelake.functions.timestamps import (
    EXACT_TIMESTAMP_PATTERN,
    hour_of_day,
    parse_timestamp,
    to_timestamp_ntz,
)

__all__ = [
    "EXACT_TIMESTAMP_PATTERN",
    "hour_of_day",
    "to_double",
    "to_int32",
    "to_timestamp_ntz",
]
