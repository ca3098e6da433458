"""Turning array columns into rows without evaluating the array twice.

For an inner generator (``explode``, ``posexplode``, ``inline``) the optimizer
adds a ``size(array) > 0`` filter below the generator and pushes it through
the projection that computes the array.  When that array is an expensive
expression (a regex scan, a JSON parse, a tokenizer) the filter copies the
whole expression, so every row pays for it twice, and expressions inside a
higher-order function may be re-run once per element.  The outer generators
infer no filter; the padding row they emit for an empty or null array is
dropped right after by its null position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_POS = "__row_pos"


def explode_rows(df: DataFrame, keep, arr: Column, alias: str, pos: str | None = None) -> DataFrame:
    """``keep`` columns plus one row per element of ``arr`` (named ``alias``).

    ``pos`` names an optional 0-based position column.  Rows whose array is
    null or empty give nothing, as with ``explode``.
    """
    p = pos or _POS
    out = df.select(*keep, F.posexplode_outer(arr).alias(p, alias)).where(F.col(p).isNotNull())
    return out if pos else out.drop(p)


def inline_rows(df: DataFrame, keep: list[str], arr: Column) -> DataFrame:
    """Columns named in ``keep`` plus the fields of each struct of ``arr``."""
    return explode_rows(df, keep, arr, "__row_struct").select(*keep, "__row_struct.*")


def explode_map_rows(df: DataFrame, keep: list[str], m: Column, key: str, value: str) -> DataFrame:
    """Columns named in ``keep`` plus one (key, value) row per entry of map ``m``."""
    return explode_rows(df, keep, F.map_entries(m), "__row_entry").select(
        *keep, F.col("__row_entry.key").alias(key), F.col("__row_entry.value").alias(value)
    )
