"""Chat turns to per-turn histories and chat-completion requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.joins import bounded_broadcast
from quarry.functions.rows import explode_rows

MESSAGE = "struct<role:string,content:string>"
# Turn numbers per block when last-N histories are split.
BLOCK_TURNS = 4096


def distinct_turns(turns: DataFrame) -> DataFrame:
    """One row per (conv_id, turn): a resent copy is dropped, earliest arrival kept.

    Grouping on the pair combines copies before the shuffle, so a crowded
    conversation is spread over partitions like any other key.
    """
    order = "received_at" if "received_at" in turns.columns else "turn"
    return (
        turns.groupBy("conv_id", "turn")
        .agg(F.min_by(F.struct("role", "text"), order).alias("t"))
        .select("conv_id", "turn", "t.role", "t.text")
    )


def conversation_history(turns: DataFrame, max_turns: int | None = None, dedupe: bool = True,
                         block_turns: int = BLOCK_TURNS) -> DataFrame:
    """For each user turn, its conversation's messages up to and including it.

    With ``max_turns`` only the last ``max_turns`` messages are kept, which
    keeps the output linear in the conversation length, and the work is split
    by blocks of ``block_turns`` turn numbers (see :func:`_last_n_history`), so
    one very long conversation does not land in a single task.  The full
    history is one window per conversation: each row's output already holds
    every earlier message.
    """
    msg = F.struct(F.col("role").alias("role"), F.col("text").alias("content"))
    if max_turns is not None:
        return _last_n_history(turns, max_turns, block_turns, msg, dedupe)
    t = distinct_turns(turns.repartition("conv_id")) if dedupe else turns
    w = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        t.withColumn("messages", F.collect_list(msg).over(w))
        .where(F.col("role") == "user")
        .select("conv_id", "turn", "messages", F.size("messages").cast("int").alias("n_messages"))
    )


def _last_n_history(turns: DataFrame, n: int, block_turns: int, msg, dedupe: bool) -> DataFrame:
    """Last-``n`` histories computed per (conversation, turn block).

    A block is ``floor(turn / block_turns)``.  Each block also receives a copy
    of every row of the earlier blocks that can fall inside a window of its
    rows: an earlier block is needed while fewer than ``n - 1`` distinct turns
    lie between it and the block.  Every stored block holds a turn, so at
    most ``n - 1`` earlier blocks are ever needed; they are found from
    per-block turn counts, a pre-aggregated table of one row per block.
    Rows are then shuffled once, on (conv_id, destination block): resent
    copies are dropped and the window runs in that same partitioning, and the
    rows sent as context are dropped after it.
    """
    order = "received_at" if "received_at" in turns.columns else "turn"
    cols = list(dict.fromkeys(["conv_id", "turn", "role", "text", order]))
    t = turns.select(*cols).withColumn(
        "_blk", F.floor(F.col("turn") / F.lit(block_turns)))
    counts = t.groupBy("conv_id", "_blk").agg(F.count_distinct("turn").alias("_c"))
    by_blk = Window.partitionBy("conv_id").orderBy("_blk")
    counts = counts.withColumn("_upto", F.sum("_c").over(by_blk.rowsBetween(Window.unboundedPreceding, 0)))
    # Turns before each of the next n - 1 stored blocks.
    ahead = F.collect_list(F.struct(F.col("_blk").alias("b"), (F.col("_upto") - F.col("_c")).alias("before"))).over(
        by_blk.rowsBetween(1, max(n - 1, 1)))
    targets = counts.select(
        "conv_id", "_blk",
        F.filter(ahead, lambda x: x["before"] - F.col("_upto") < F.lit(n - 1)).alias("_later"),
    )
    sent = t.join(bounded_broadcast(targets), ["conv_id", "_blk"])
    own = F.array(F.struct(F.col("_blk").alias("b"), F.lit(False).alias("ctx")))
    later = F.transform("_later", lambda x: F.struct(x["b"].alias("b"), F.lit(True).alias("ctx")))
    rows = explode_rows(sent.withColumn("_to", F.concat(own, later)), cols, F.col("_to"), "_d").select(
        *cols,
        F.col("_d.b").alias("_dest"), F.col("_d.ctx").alias("_ctx"),
    ).repartition("conv_id", "_dest")
    if dedupe:
        rows = rows.groupBy("conv_id", "_dest", "turn").agg(
            F.min_by(F.struct("role", "text", "_ctx"), order).alias("_t")
        ).select("conv_id", "_dest", "turn", "_t.role", "_t.text", "_t._ctx")
    w = Window.partitionBy("conv_id", "_dest").orderBy("turn").rowsBetween(-(n - 1), Window.currentRow)
    return (
        rows.withColumn("messages", F.collect_list(msg).over(w))
        .where(~F.col("_ctx") & (F.col("role") == "user"))
        .select("conv_id", "turn", "messages", F.size("messages").cast("int").alias("n_messages"))
    )
