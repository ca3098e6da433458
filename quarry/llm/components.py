"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.context import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node with a link.

    ``links`` has integer columns ``a`` and ``b``.  Alternating star contraction:
    each step points the neighbours of a node at the smallest of them, until every
    node points at its component's smallest.  Steps grow with the logarithm of the
    longest path, and each writes its links to the shared checkpoint folder.  A link
    with a null or equal ends is ignored; no links give an empty result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    down = _downward(links.select("a", "b")).checkpoint()
    before = None
    while (state := _fingerprint(down)) != before:
        before = state
        down = _small_star(_large_star(down)).checkpoint()
    return down.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _fingerprint(links: DataFrame) -> tuple:
    h = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF))), F.bit_xor(h)).first())


def _large_star(down: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the smallest node around it."""
    up = down.select(F.col("b").alias("a"), F.col("a").alias("b"))
    least = down.union(up).groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _downward(up.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(down: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    return _downward(down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
        least.select("a", F.col("m").alias("b"))
    ))
