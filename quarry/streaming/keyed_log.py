"""A keyed table kept as an append-only log of micro-batch partitions.

Each micro-batch writes its rows under ``epoch=<batch id>``, replacing that
partition only (so a replayed batch is idempotent).  The current value of a
key is its row from the highest epoch; compaction is a rewrite of that view.
An optional ``bucket`` column (hash of the grouping key) partitions the log
so that a batch reading back the history of a few keys prunes to their
buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.joins import bounded_broadcast

N_BUCKETS = 64


def bucket_of(col, n: int = N_BUCKETS):
    return F.pmod(F.xxhash64(col), F.lit(n)).cast("int")


def dealt(df: DataFrame, key: str) -> DataFrame:
    """``df`` dealt by ``key`` over all cores.

    A micro-batch is small in bytes, so adaptive execution would otherwise run slow work on
    it, such as parsing, in a task or two.
    """
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, key)


def write_epoch(df: DataFrame, path: str, epoch: int, bucketed: bool = False) -> None:
    parts = ["bucket", "epoch"] if bucketed else ["epoch"]
    if bucketed:  # few files a bucket; otherwise each task would write one to every bucket
        df = df.hint("rebalance", "bucket")
    (df.withColumn("epoch", F.lit(epoch).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_log(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    if not exists(spark, path):
        return None
    r = spark.read
    if schema:
        r = r.schema(schema)
    return r.parquet(path)


def latest(log: DataFrame, keys) -> DataFrame:
    """The row with the highest epoch per key."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    return log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def unseen(fresh: DataFrame, log: DataFrame | None, keys, before_epoch: int) -> DataFrame:
    """Rows of ``fresh`` (one per key) whose keys no epoch before ``before_epoch`` stored.

    The stored log grows with the stream while a micro-batch stays small, so
    the log is only scanned: it is semi-joined with the batch's keys (broadcast
    when their number is within bound) to find the few keys already stored,
    and the batch is then anti-joined with that small set.
    """
    keys = list(keys)
    if log is None:
        return fresh
    if "bucket" in fresh.columns:  # only the batch's buckets are read
        keys.insert(0, "bucket")
    batch_keys = bounded_broadcast(fresh.select(*keys))
    stored = log.where(F.col("epoch") < before_epoch).select(*keys).join(batch_keys, keys, "left_semi")
    return fresh.join(stored.distinct(), keys, "left_anti")
