"""Cutting long conversations into blocks of whole messages, each fit for one model call.

A block's start depends on all blocks before it, yet a conversation may be far too long
for one task.  So its turns are cut into runs.  All that a run needs to know of the turns
before it is how full the block is that reaches into it.  Each run first tells, for every
such fill, how full it leaves its last block and how many blocks it opens; these short
tables are followed from run to run; then every run numbers its own turns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turn numbers per run.
RUN_TURNS = 4096


def _next_starts(ends: np.ndarray, limit: int) -> np.ndarray:
    """For a block that starts at each turn, the turn that starts the one after it.

    ``ends`` holds the summed lengths up to and including each turn.
    """
    before = np.concatenate([[0], ends[:-1]])
    return np.maximum(np.searchsorted(ends, before + limit, side="right"), np.arange(len(ends)) + 1)


def _outcomes(limit: int):
    """Per run: what follows from each turn at which its first new block may start."""

    def one(key: tuple, run: pd.DataFrame) -> pd.DataFrame:
        ends = run.sort_values("turn")["n_chars"].to_numpy().cumsum()
        following, n = _next_starts(ends, limit), len(ends)
        fill, opened = np.zeros(n + 1, "int64"), np.zeros(n + 1, "int64")
        for i in range(n - 1, -1, -1):
            j = following[i]
            opened[i] = opened[j] + 1
            fill[i] = fill[j] if j < n else ends[-1] - (ends[i - 1] if i else 0)
        # A block from before holds at most ``limit`` characters of this run.
        starts = min(n, int(np.searchsorted(ends, limit, side="right")) + 1)
        return pd.DataFrame({
            "conv_id": [key[0]], "run": [key[1]], "total": [ends[-1]],
            "ends": [ends[:starts]], "fill": [fill[:starts]], "opened": [opened[:starts]],
        })

    return one


def _follow(limit: int):
    """From run to run of sorted conversations: the fill and block number that each begins with."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, fill, block = None, 0, 0
        for batch in batches:
            found = []
            for r in batch.itertuples(index=False):
                if r.conv_id != conv:
                    conv, fill, block = r.conv_id, limit, 0  # as after a full block: the first turn opens one
                found.append((conv, r.run, fill, block))
                if fill + r.total <= limit:
                    fill += r.total
                else:
                    i = int(np.searchsorted(r.ends, limit - fill, side="right"))
                    fill, block = int(r.fill[i]), block + int(r.opened[i])
            yield pd.DataFrame(found, columns=["conv_id", "run", "fill", "block"])

    return rows


def _number(limit: int):
    """Per run: the block number of each turn."""

    def one(run: pd.DataFrame) -> pd.DataFrame:
        run = run.sort_values("turn")
        ends = run["n_chars"].to_numpy().cumsum()
        following, opens = _next_starts(ends, limit), np.zeros(len(ends), "int64")
        i = int(np.searchsorted(ends, limit - run["fill"].iloc[0], side="right"))
        while i < len(ends):
            opens[i] = 1
            i = following[i]
        return pd.DataFrame({"conv_id": run["conv_id"], "turn": run["turn"], "block_no": run["block"].iloc[0] + opens.cumsum()})

    return one


def message_blocks(turns: DataFrame, max_chars: int, run_turns: int = RUN_TURNS) -> DataFrame:
    """conv_id, block_no, first_turn, last_turn, n_turns, messages of each block.

    Turns join the current block in order while it holds at most ``max_chars`` characters;
    a longer turn is a block of its own.  Repeated turns count once; turns without text are
    left out.  ``messages`` lists (turn, role, text) in order.
    """
    said = turns.where(F.length("text") > 0).groupBy("conv_id", "turn").agg(F.min(F.struct("role", "text")).alias("m"))
    run = F.floor(F.col("turn") / run_turns).alias("run")
    lengths = said.select("conv_id", run, "turn", F.length("m.text").cast("long").alias("n_chars"))
    outcomes = lengths.groupBy("conv_id", "run").applyInPandas(
        _outcomes(max_chars), "conv_id long, run long, total long, ends array<long>, fill array<long>, opened array<long>")
    begins = outcomes.repartition("conv_id").sortWithinPartitions("conv_id", "run").mapInPandas(
        _follow(max_chars), "conv_id long, run long, fill long, block long")
    numbered = lengths.join(begins, ["conv_id", "run"]).groupBy("conv_id", "run").applyInPandas(
        _number(max_chars), "conv_id long, turn long, block_no int")
    return (
        said.join(numbered, ["conv_id", "turn"]).groupBy("conv_id", "block_no")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "m.role", "m.text"))).alias("messages"))
        .select("conv_id", "block_no", F.col("messages")[0]["turn"].alias("first_turn"),
                F.element_at("messages", -1)["turn"].alias("last_turn"), F.size("messages").alias("n_turns"), "messages")
    )


def summary_requests(blocks: DataFrame, model: str, instruction: str) -> DataFrame:
    """The blocks with a chat-completion ``body`` that asks for a summary of their messages."""
    said = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit(": "), m["text"])), "\n")
    messages = F.array(*[
        F.struct(F.lit(role).alias("role"), content.alias("content")) for role, content in (("system", F.lit(instruction)), ("user", said))
    ])
    return blocks.withColumn("body", F.to_json(F.struct(F.lit(model).alias("model"), messages.alias("messages")))).drop("messages")
