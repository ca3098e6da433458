"""Chats without personal data: numbered placeholders in its place, and the way back.

A value keeps its placeholder throughout a conversation, so a model can still tell people
and numbers apart, and its answers can be turned back with the key table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.context import ensure_checkpoint_dir
from quarry.functions import pii
from quarry.functions.joins import bounded_broadcast
from quarry.operators.conversations import BLOCK_TURNS

PLACEHOLDER = r"\[(?:" + "|".join(pii.MARKERS) + r")_[1-9][0-9]*\]"
_PIECES = "array<struct<pos:int,piece:string>>"


def _cut(turns: DataFrame, pattern: str) -> DataFrame:
    """Texts cut at what ``pattern`` finds, scanned once and stored."""
    ensure_checkpoint_dir(turns.sparkSession)
    gaps, found = F.split("text", pattern, -1), F.regexp_extract_all("text", F.lit(pattern), 0)
    named = turns.where("conv_id is not null and turn is not null")
    return named.select("conv_id", "turn", "role", gaps.alias("gaps"), found.alias("found")).checkpoint()


def _pieces(cut: DataFrame) -> DataFrame:
    return cut.select("conv_id", "turn", F.posexplode("found").alias("pos", "piece"))


def _filled(cut: DataFrame, lookup: DataFrame) -> DataFrame:
    """``cut`` with ``text`` put together again.

    ``lookup`` says what to ``put`` for a ``piece`` of a conversation; others stay.
    """
    put = F.struct("pos", F.coalesce("put", "piece").alias("piece"))
    pieces = (
        _pieces(cut).join(bounded_broadcast(lookup), ["conv_id", "piece"], "left")
        .groupBy("conv_id", "turn").agg(F.sort_array(F.collect_list(put)).alias("pieces"))
    )
    pieces_or_none = F.coalesce("pieces", F.array().cast(_PIECES))
    text = F.zip_with("gaps", pieces_or_none, lambda g, p: F.concat(g, F.coalesce(p["piece"], F.lit(""))))
    return cut.join(pieces, ["conv_id", "turn"], "left").withColumn("text", F.array_join(text, ""))


def _placeholders(cut: DataFrame) -> DataFrame:
    """``conv_id``, ``placeholder`` and ``value``, numbered by first appearance.

    Values are numbered within blocks of turns, then moved by the counts of the blocks
    before, so that one long conversation is not numbered in one task.
    """
    values = _pieces(cut).groupBy("conv_id", F.col("piece").alias("value")).agg(F.min(F.struct("turn", "pos")).alias("first"))
    values = values.select(
        "*", pii.category_of(F.col("value"), full=True).alias("type"), F.floor(F.col("first.turn") / BLOCK_TURNS).alias("block")
    ).checkpoint()
    earlier = Window.partitionBy("conv_id", "type").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = values.groupBy("conv_id", "type", "block").count().select(
        "conv_id", "type", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("conv_id", "type", "block").orderBy("first"))
    numbered = values.withColumn("n", within).join(blocks, ["conv_id", "type", "block"])
    return numbered.select("conv_id", F.format_string("[%s_%d]", "type", F.col("before") + F.col("n")).alias("placeholder"), "value")


def pseudonymize_chats(turns: DataFrame, key_path: str) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``safe_text`` and ``n_spans`` for each turn.

    ``turns`` has one row per turn.  Each span of personal data, names and addresses
    included, becomes a placeholder such as ``[NOME_1]``.  The values are written to the
    new folder ``key_path``, which must be kept apart from the safe texts.  A null text
    stays null; turns without a conversation or a number are left out.
    """
    cut = _cut(turns, pii.pattern(full=True))
    _placeholders(cut).write.parquet(key_path)
    keys = turns.sparkSession.read.parquet(key_path)
    filled = _filled(cut, keys.select("conv_id", F.col("value").alias("piece"), F.col("placeholder").alias("put")))
    n = F.coalesce(F.array_size("found"), F.lit(0)).cast("int")
    return filled.select("conv_id", "turn", "role", F.col("text").alias("safe_text"), n.alias("n_spans"))


def restore_chats(turns: DataFrame, keys: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with the values of ``keys`` put back.

    The texts may be safe texts or a model's answers to them.  Placeholders that the
    conversation never had stay as they are.
    """
    lookup = keys.select("conv_id", F.col("placeholder").alias("piece"), F.col("value").alias("put"))
    return _filled(_cut(turns, PLACEHOLDER), lookup).select("conv_id", "turn", "role", "text")
