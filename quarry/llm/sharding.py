"""Splitting a table into shards of a limited size by extendible hashing.

A directory maps the leading bits of each row's hash to a shard.  It starts with as
many bits as the total size asks for; only shards over the limit are split, on their
next bit, until all fit.  Sizes are summed per hash prefix before any shuffle, and only
the rows of shards that are still too large are looked at again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.context import ensure_checkpoint_dir, read_table
from quarry.functions.joins import bounded_broadcast, row_bytes

#: Bytes in a shard.
LIMIT = 4 << 20
#: Further bits that one look at the rows can split shards by.
STEP = 6
_BITS = 60


def _leading(bits: Column, value: Column | None = None, of: Column | None = None) -> Column:
    """The first ``bits`` bits of ``value``, which has ``of`` bits; of a row's hash by default."""
    value, of = F.col("_hash") if value is None else value, F.lit(_BITS) if of is None else of
    return F.call_function("shiftright", value, (of - bits).cast("int"))


def _directory(rows: DataFrame, limit: int) -> tuple[int, DataFrame]:
    """The starting depth, and the shards as ``depth``, ``prefix`` and ``bytes``."""
    total = rows.agg(F.sum("_size")).first()[0] or 0
    base = depth = min(_BITS - STEP, max(0, math.ceil(math.log2(max(1, total / limit)))))
    done = None
    while True:
        deepest = min(_BITS, depth + STEP)
        cells = rows.groupBy(_leading(F.lit(deepest)).alias("cell")).agg(F.sum("_size").alias("bytes"), F.count("*").alias("n"))
        levels = cells.select("*", F.explode(F.sequence(F.lit(depth), F.lit(deepest))).alias("depth"))
        prefix = _leading(F.col("depth"), F.col("cell"), F.lit(deepest)).alias("prefix")
        sums = levels.groupBy("depth", prefix).agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n")).checkpoint()
        large = (F.col("bytes") > limit) & (F.col("n") > 1) & (F.col("depth") < _BITS)
        split = sums.where(large).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        # A shard exists where its parent was too large.
        reached = sums.where(F.col("depth") > depth).withColumn("parent", F.shiftright("prefix", 1)).join(split, ["depth", "parent"], "left_semi")
        reached = reached.select(sums.columns).union(sums.where(F.col("depth") == depth))
        found = reached.where(~large).select("depth", "prefix", "bytes")
        done = found if done is None else done.union(found)
        over = sums.where(large & (F.col("depth") == deepest)).select("prefix")
        if over.isEmpty():
            return base, done
        rows = rows.join(over, _leading(F.lit(deepest)) == F.col("prefix"), "left_semi")
        depth = deepest


def assign_shards(df: DataFrame, limit: int = LIMIT) -> DataFrame:
    """``df`` with ``shard_id`` (its hash prefix in binary) and ``shard_bytes`` added.

    Every shard holds at most ``limit`` bytes, counted over all columns, unless it is one
    row, or rows equal in every plain column, which no hash can part.  Nulls hash like
    any value.  An empty table gives an empty table.  Columns of ``df`` that have the new
    names are replaced.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.drop("shard_id", "shard_bytes")
    plain = [F.col(f"`{f.name}`") for f in df.schema.fields if isinstance(f.dataType, T.AtomicType)]
    hashed = F.shiftrightunsigned(F.xxhash64(F.lit("shard"), *plain), 64 - _BITS)
    base, shards = _directory(df.select(hashed.alias("_hash"), row_bytes(df).alias("_size")), limit)
    entry = F.struct("depth", "prefix", "bytes")
    directory = shards.groupBy(_leading(F.lit(base), F.col("prefix"), F.col("depth")).alias("_cell")).agg(F.collect_list(entry).alias("_shards"))
    own = F.filter("_shards", lambda s: _leading(s["depth"]) == s["prefix"])[0]
    bits = F.when(F.col("_own.depth") == 0, F.lit("")).otherwise(F.lpad(F.bin("_own.prefix"), F.col("_own.depth"), F.lit("0")))
    return (
        df.withColumn("_hash", hashed).withColumn("_cell", _leading(F.lit(base)))
        .join(bounded_broadcast(directory), "_cell")
        .withColumn("_own", own)
        .select(*[F.col(f"`{c}`") for c in df.columns], bits.alias("shard_id"), F.col("_own.bytes").alias("shard_bytes"))
    )


def write_shards(df: DataFrame, path: str, limit: int = LIMIT) -> None:
    """Write ``df`` as Parquet to the new folder ``path``, one folder per shard."""
    assign_shards(df, limit).drop("shard_bytes").repartition("shard_id").write.partitionBy("shard_id").parquet(path)


def document_shards(spark, base_dir: str) -> DataFrame:
    """The shard of each document of the ``documents`` table."""
    return assign_shards(read_table(spark, base_dir, "documents")).select("doc_id", "shard_id", "shard_bytes")
