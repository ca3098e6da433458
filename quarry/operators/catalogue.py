"""Model catalogue listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_n(df: DataFrame, order_by, n: int = 10, defaults: dict | None = None) -> DataFrame:
    """The first ``n`` rows in a stated order, numbered from 1, nulls filled.

    The ordered limit runs as a top-n per partition plus one merge, so only
    ``n`` rows ever meet in a single task.
    """
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    top = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    out = top.withColumn("position", F.row_number().over(w).cast("int"))
    if defaults:
        out = out.fillna(defaults)
    return out
