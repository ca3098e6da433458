"""Join helpers that broadcast only inputs of a proven size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Largest data, in bytes, that a lookup may hold to be shipped to every executor.
DEFAULT_BROADCAST_BYTES = 64 << 20


def _data_bytes(field: T.StructField) -> Column:
    """About how many bytes a value takes in a row; null takes its slot only."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.lit(8) + F.coalesce(F.octet_length(c), F.lit(0))
    if isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType, (T.NumericType, T.DatetimeType)):
        return F.lit(16) + 8 * F.coalesce(F.size(c), F.lit(0))
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.lit(16) + 2 * F.coalesce(F.octet_length(F.to_json(F.struct(c))), F.lit(0))
    return F.lit(8)


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row of ``df`` takes."""
    return reduce(lambda a, b: a + b, [_data_bytes(f) for f in df.schema.fields], F.lit(8)).cast("long")


def data_bytes(df: DataFrame) -> int:
    """About how many bytes the rows of ``df`` hold, summed where they are."""
    return df.select(F.sum(row_bytes(df))).first()[0] or 0


def bounded_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its rows hold at most ``max_bytes``.

    Beyond the bound the plain DataFrame is returned and the optimizer picks a
    shuffle join.  The sum runs the plan of ``df`` once, in all its tasks, so pass
    a stored table or a cheap plan.
    """
    return F.broadcast(df) if data_bytes(df) <= max_bytes else df
