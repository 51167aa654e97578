"""Bring raw trip frames to one typed schema before they are combined.

Files drift: ``VendorID`` is INT in some drops and BIGINT in others, counts
are DOUBLE or BIGINT, and times are timestamps or text.  Each frame is cast
to the target schema on its own, so the union that follows never has to
widen or guess types.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.functions.numbers import to_double, to_int32
from farelake.functions.timestamps import to_timestamp_ntz
from farelake.schema import RAW_SCHEMA


def find_column(df: DataFrame, name: str) -> str:
    """The frame's own spelling of ``name``, matched ignoring case."""
    matches = [c for c in df.columns if c.lower() == name.lower()]
    if not matches:
        raise KeyError(name)
    if len(matches) > 1:
        raise ValueError(f"column {name!r} is ambiguous: {matches}")
    return matches[0]


def convert(column: Column, source: T.DataType, target: T.DataType) -> Column:
    """Cast one column to ``target``; values that do not fit become NULL."""
    if source == target:
        return column
    if isinstance(target, T.TimestampNTZType):
        return to_timestamp_ntz(column, source)
    if isinstance(target, T.IntegerType):
        return to_int32(column)
    if isinstance(target, T.DoubleType):
        return to_double(column)
    return column.try_cast(target)


def conform_types(df: DataFrame, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Select the fields of ``schema`` by name (ignoring case) and cast each.

    Extra columns are dropped; a missing one raises ``KeyError`` naming it.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for field in schema.fields:
        actual = find_column(df, field.name)
        out.append(convert(F.col(f"`{actual}`"), types[actual], field.dataType).alias(field.name))
    return df.select(*out)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep ``names`` in this order, matched ignoring case; a missing one raises."""
    return df.select(*[F.col(f"`{find_column(df, n)}`").alias(n) for n in names])


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL by column name; duplicates stay."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b), frames)
