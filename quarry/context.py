"""Table access and shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``; every executor must see it, so a
    machine-local folder is never invented here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one job run."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return f"{shared_dir(spark)}/quarry-{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write to the configured shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition by ``key`` when the input has fewer partitions than cores.

    CPU-heavy row work (regex scans, JSON parsing, tokenizing) over a table
    stored as a single row group would otherwise run in one task.  Large
    inputs already arrive in many splits and are returned untouched, as are
    streams.  Meant for a freshly read table: counting the partitions of a
    plan that already shuffles would run that shuffle.
    """
    if df.isStreaming:
        return df
    par = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < par:
        return df.repartition(par, key)
    return df


def read_spread(spark: SparkSession, base_dir: str, name: str, key: str) -> DataFrame:
    """:func:`read_table` followed by :func:`spread` on ``key``."""
    return spread(read_table(spark, base_dir, name), key)
