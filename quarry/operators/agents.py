"""Agent version catalogue: resolution per request and batch merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.joins import bounded_broadcast

VERSION_COLS = ["name", "version", "created_at", "model", "instructions", "tools"]


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per agent name: the row with the highest version number."""
    return versions.groupBy("name").agg(
        F.max_by(F.struct("version", "model", "instructions", "tools"), "version").alias("v")
    ).select("name", "v.version", "v.model", "v.instructions", "v.tools")


def resolve_latest(requests: DataFrame, versions: DataFrame, name_col: str = "agent_name") -> DataFrame:
    """Attach the latest version's model, instructions and tools by agent name.

    The catalogue side has one row per agent; it is broadcast when small, so
    a hot agent in the requests causes no skewed shuffle.
    """
    latest = bounded_broadcast(latest_versions(versions).withColumnRenamed("name", "_name"))
    return requests.join(latest, requests[name_col] == latest["_name"], "left").drop("_name")


def validity_ranges(versions: DataFrame) -> DataFrame:
    """Each version with the time range [valid_from, valid_to) it is in force.

    On equal ``created_at`` the higher version wins, so the lower one gets an
    empty range.
    """
    w = Window.partitionBy("name").orderBy("created_at", "version")
    return versions.select(
        "name", "version", "model", "instructions", "tools",
        F.col("created_at").alias("valid_from"),
        F.lead("created_at").over(w).alias("valid_to"),
    )


def resolve_as_of(requests: DataFrame, versions: DataFrame, at_col: str = "created_at",
                  name_col: str = "agent_name") -> DataFrame:
    """Attach the version in force at ``at_col``: latest ``created_at`` not after it.

    An equi-join on the name with a range condition; the catalogue is small
    and broadcast, so each request meets only its own agent's versions.
    """
    ranges = bounded_broadcast(validity_ranges(versions).withColumnRenamed("name", "_name"))
    at = requests[at_col]
    cond = (
        (requests[name_col] == ranges["_name"])
        & (ranges["valid_from"] <= at)
        & (ranges["valid_to"].isNull() | (at < ranges["valid_to"]))
    )
    return requests.join(ranges, cond, "left").drop("_name", "valid_from", "valid_to")


def compare_versions(runs: DataFrame) -> DataFrame:
    """Per agent and version: runs, failures and leaks, and the change since the version before.

    ``runs`` has agent_name, version, model, created_at and the booleans ``completed``,
    ``no_answer`` and ``leaking``.  ``previous_version`` is the next lower one with runs.
    """
    def n_of(name):
        return F.count(F.when(F.col(name), 1)).alias(name)

    per = runs.groupBy("agent_name", "version").agg(
        F.first("model").alias("model"), F.count(F.lit(1)).alias("responses"),
        n_of("completed"), n_of("no_answer"), n_of("leaking"),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
    )
    w = Window.partitionBy("agent_name").orderBy("version")
    share = F.col("completed") / F.col("responses")
    return per.withColumn("previous_version", F.lag("version").over(w)).withColumn(
        "completed_change", F.round(share - F.lag(share).over(w), 6))


def merge_versions(spark: SparkSession, batch: DataFrame, table_path: str) -> DataFrame:
    """Upsert a batch into the catalogue at ``table_path``, keyed by (name, version).

    Each merge writes a complete new generation folder (``gen=N``); readers
    take the newest finished one, so a failed merge leaves the previous
    generation intact and merging the same batch again changes nothing.
    ``is_latest`` is recomputed per name after every merge.
    """
    current = read_catalogue(spark, table_path)
    gen = 0 if current is None else _generation(spark, table_path) + 1
    incoming = batch.select(*VERSION_COLS).dropDuplicates(["name", "version"]).withColumn("_new", F.lit(1))
    if current is None:
        merged = incoming
    else:
        kept = current.select(*VERSION_COLS).join(incoming.select("name", "version"), ["name", "version"],
                                                  "left_anti")
        merged = kept.withColumn("_new", F.lit(0)).unionByName(incoming)
    w = Window.partitionBy("name")
    out = merged.drop("_new").withColumn("is_latest", F.col("version") == F.max("version").over(w))
    out.write.mode("overwrite").parquet(f"{table_path}/gen={gen:06d}")
    return read_catalogue(spark, table_path)


def _generations(spark: SparkSession, table_path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    gens = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("gen=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            gens.append(int(name[4:]))
    return sorted(gens)


def _generation(spark: SparkSession, table_path: str) -> int:
    gens = _generations(spark, table_path)
    return gens[-1] if gens else -1


def read_catalogue(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The newest complete generation of the catalogue, or None if there is none."""
    gen = _generation(spark, table_path)
    if gen < 0:
        return None
    return spark.read.parquet(f"{table_path}/gen={gen:06d}")
