"""Exact sales analytics over typed sale lines.

Money stays in decimals end to end; nothing is rounded beyond the inputs.
Duplicated deliveries are removed on the narrow projection each query needs
(copies share ``order_id`` and are identical), so the dedupe shuffle carries
only the columns in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def distinct_lines(sales: DataFrame, cols) -> DataFrame:
    """One row per sale line over the columns a query needs."""
    cols = list(dict.fromkeys(["order_id", *cols]))
    return sales.select(*cols).dropDuplicates()


def _line_revenue():
    return F.col("quantity") * F.col("unit_price")


def revenue_by(sales: DataFrame, keys=("channel",)) -> DataFrame:
    """Lines and revenue (quantity x unit price) per key; null keys group."""
    keys = list(keys)
    lines = distinct_lines(sales, [*keys, "quantity", "unit_price"])
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum(_line_revenue()), F.lit(0)).cast(MONEY).alias("revenue"),
    )


def revenue_rollup(sales: DataFrame, keys=("city", "category")) -> DataFrame:
    """Units and revenue per key combination with subtotals down the key list.

    ``level`` counts the rolled-up keys: 0 for detail rows, len(keys) for the
    grand total.
    """
    keys = list(keys)
    lines = distinct_lines(sales, [*keys, "quantity", "unit_price"]).where(
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    )
    gid = F.grouping_id(*keys)
    level = sum((F.grouping(k) for k in keys), F.lit(0))
    return lines.rollup(*keys).agg(
        level.cast("int").alias("level"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(_line_revenue()).cast(MONEY).alias("revenue"),
        gid.alias("_gid"),
    ).drop("_gid")


def top_sellers(sales: DataFrame, k: int = 1, period: str = "month") -> DataFrame:
    """Sellers with the highest revenue per calendar period; ties kept.

    Standard competition ranking; a period may return more than ``k`` rows.
    """
    lines = distinct_lines(sales, ["sale_date", "seller", "quantity", "unit_price"]).where(
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    )
    per = (
        lines.groupBy(F.trunc("sale_date", period).alias(period), "seller")
        .agg(F.sum(_line_revenue()).cast(MONEY).alias("revenue"))
    )
    w = Window.partitionBy(period).orderBy(F.col("revenue").desc())
    return per.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def numeric_summary(df: DataFrame, col: str, keys=(), digits: int = 2) -> DataFrame:
    """Count, mean and both standard deviations of ``col`` per key.

    Nulls are ignored; values are rounded half away from zero.  The sample
    deviation is null for a single value.
    """
    x = F.col(col)
    return df.where(x.isNotNull()).groupBy(*keys).agg(
        F.count(x).alias("n"),
        F.round(F.avg(x), digits).alias("mean"),
        F.round(F.stddev_samp(x), digits).alias("std_sample"),
        F.round(F.stddev_pop(x), digits).alias("std_population"),
    )


def quantity_summary(sales: DataFrame, keys=("category",)) -> DataFrame:
    lines = distinct_lines(sales, [*keys, "quantity"])
    return numeric_summary(lines, "quantity", keys)
