"""Rebuilding response threads from predecessor links.

Roots and depths come from pointer doubling: every round each unfinished
response jumps to its current ancestor's ancestor, so a chain of length L
needs about log2(L) rounds of one equi-join each, whatever the depth.  Each
round is checkpointed to the shared folder to keep the plan short; responses
already finished stay in the table of their round.  A round that finishes
nobody leaves only responses that lead into a cycle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.context import ensure_checkpoint_dir


def link_threads(responses: DataFrame, max_rounds: int = 64) -> DataFrame:
    """response_id, root_id, depth, status (ok, orphan or cycle)."""
    spark = responses.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = responses.select("response_id", "previous_response_id").dropDuplicates(["response_id"])
    ids = nodes.select(F.col("response_id").alias("_pid"), F.lit(True).alias("_present"))
    # Thread roots have no predecessor to look up; joined, they would all meet under one null key.
    linked = nodes.where("previous_response_id is not null").join(ids, F.col("previous_response_id") == F.col("_pid"), "left")
    roots = nodes.where("previous_response_id is null").select("*", F.lit(None).cast("string").alias("_pid"), F.lit(None).cast("boolean").alias("_present"))
    linked = linked.unionByName(roots)
    prev = F.col("previous_response_id")
    terminal = prev.isNull() | F.col("_present").isNull()
    state = linked.select(
        "response_id",
        F.when(terminal, F.col("response_id")).otherwise(prev).alias("anc"),
        F.when(terminal, 0).otherwise(1).cast("long").alias("dist"),
        terminal.alias("done"),
        F.when(prev.isNull(), "ok").when(terminal, "orphan").alias("root_status"),
    ).checkpoint()

    finished, todo = [state.where("done")], state.where("not done")
    pending = todo.count()
    for _ in range(max_rounds):
        if pending == 0:
            break
        look = reduce(DataFrame.union, finished, todo).select(
            F.col("response_id").alias("_a"), F.col("anc").alias("_anc2"), F.col("dist").alias("_d2"),
            F.col("done").alias("_done2"), F.col("root_status").alias("_rs2"),
        )
        stepped = todo.join(look, todo["anc"] == look["_a"]).select(
            "response_id",
            F.col("_anc2").alias("anc"),
            (F.col("dist") + F.col("_d2")).alias("dist"),
            F.col("_done2").alias("done"),
            F.col("_rs2").alias("root_status"),
        ).checkpoint()
        finished.append(stepped.where("done"))
        todo = stepped.where("not done")
        still = todo.count()
        if still == pending:
            break
        pending = still

    state = reduce(DataFrame.union, finished, todo)
    return state.select(
        "response_id",
        F.when(F.col("done"), F.col("anc")).alias("root_id"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("root_status")).otherwise("cycle").alias("status"),
    )


def thread_summary(links: DataFrame, responses: DataFrame) -> DataFrame:
    """Size, depth, time span, agent and orphan flag per thread root."""
    meta = responses.select("response_id", "created_at", "agent_name").dropDuplicates(["response_id"])
    members = links.where(F.col("status") != "cycle").join(meta, "response_id")
    agg = members.groupBy("root_id").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.max("depth").cast("int").alias("max_depth"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.max(F.when(F.col("depth") == 0, F.col("status") == "orphan")).alias("orphan"),
        F.max_by(F.col("agent_name"), F.col("depth") == 0).alias("_agent"),
    )
    return agg.select(
        "root_id", F.col("_agent").alias("agent_name"), "orphan", "n_responses", "max_depth",
        "first_at", "last_at",
    )


def thread_transcripts(links: DataFrame, answers: DataFrame, responses: DataFrame) -> DataFrame:
    """Ordered {depth, response_id, answer} list per thread root."""
    meta = responses.select("response_id", "created_at").dropDuplicates(["response_id"])
    members = links.where(F.col("status") != "cycle").join(meta, "response_id").join(
        answers.select("response_id", "answer"), "response_id", "left"
    )
    turns = F.sort_array(
        F.collect_list(F.struct("depth", "created_at", "response_id", "answer"))
    )
    return members.groupBy("root_id").agg(turns.alias("_t")).select(
        "root_id",
        F.transform("_t", lambda x: F.struct(x["depth"].alias("depth"), x["response_id"].alias("response_id"),
                                             x["answer"].alias("answer"))).alias("turns"),
        F.size("_t").cast("int").alias("n_turns"),
    )
