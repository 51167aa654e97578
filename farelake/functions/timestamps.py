"""Timestamp conversion that never depends on the session time zone.

Trip times are wall-clock readings of the meter.  They are kept as
TIMESTAMP_NTZ so that the hour, day and month of a pickup are the ones the
meter recorded, whatever zone or daylight-saving rules the session uses.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The only accepted text form: yyyy-MM-dd HH:mm:ss in ASCII digits, nothing around it.
EXACT_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text into TIMESTAMP_NTZ, or NULL.

    The shape check rejects blanks, a ``T`` separator, fractions, a date
    alone and non-ASCII digits; the length check rejects a trailing line
    break that ``$`` would accept.  The cast then rejects impossible dates
    and times (``2023-02-30``, hour 24, month 13).  ``try_cast`` gives NULL
    instead of raising, with ANSI mode on or off.
    """
    shaped = (F.length(text) == 19) & text.rlike(EXACT_TIMESTAMP_PATTERN)
    return F.when(shaped, text.try_cast(T.TimestampNTZType()))


def to_timestamp_ntz(column: Column, source_type: T.DataType) -> Column:
    """Convert a column of the given type to TIMESTAMP_NTZ.

    NTZ values pass unchanged (fractions kept); text is parsed strictly;
    zoned timestamps and dates are read in the session zone, the one case
    where the zone matters; anything else becomes NULL.
    """
    if isinstance(source_type, T.TimestampNTZType):
        return column
    if isinstance(source_type, T.StringType):
        return parse_timestamp(column)
    if isinstance(source_type, (T.TimestampType, T.DateType)):
        return column.cast(T.TimestampNTZType())
    return F.lit(None).cast(T.TimestampNTZType())


def hour_of_day(column: Column) -> Column:
    """Hour 0 to 23 of a wall-clock timestamp, NULL for NULL."""
    return F.hour(column).cast(T.IntegerType())
