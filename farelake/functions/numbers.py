"""Forgiving numeric conversions: a value that does not fit becomes NULL."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Optional white space, one optional sign, ASCII digits, optional white space.
_WHOLE_NUMBER_TEXT = r"^\s*[+-]?[0-9]+\s*$"

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def to_int32(column: Column) -> Column:
    """Cast to INT, giving NULL outside -2147483648..2147483647 instead of wrapping."""
    return column.try_cast(T.IntegerType())


def to_double(column: Column) -> Column:
    """Cast to DOUBLE, NULL for text that is not a number."""
    return column.try_cast(T.DoubleType())


def safe_to_long(column: Column, source_type: T.DataType | None = None) -> Column:
    """Convert to BIGINT: truncate numbers toward zero, NULL for anything else.

    Numbers: 2.9 gives 2 and -2.9 gives -2; NaN, infinities and values
    outside the BIGINT range give NULL.  Text: only an optional sign and
    ASCII digits, with optional surrounding white space, convert; ``1.5``,
    ``1e3``, ``1_000`` and the empty string give NULL.  Booleans give 0 or 1.
    """
    if source_type is None or isinstance(source_type, T.StringType):
        text = column.cast(T.StringType())
        return F.when(text.rlike(_WHOLE_NUMBER_TEXT), text.try_cast(T.LongType()))
    if isinstance(source_type, _NUMERIC) or isinstance(source_type, T.BooleanType):
        return column.try_cast(T.LongType())
    return F.lit(None).cast(T.LongType())
