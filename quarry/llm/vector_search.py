"""Exact nearest vectors by scanning a vector-approximation file.

Vectors are rounded down to small integers.  Beside them stands a coarse copy with one
byte per component, from which an upper bound of any inner product follows.  A query
scans the coarse copies only, then reads exact vectors from the highest bound down until
its k-th best score is certain.  Queries meet the table in blocks of fixed size; each
block yields its best few, from which the overall best are taken.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.context import ensure_checkpoint_dir, read_table

#: Fineness of the integers that components become.
SCALE = 256
#: Integer steps in one cell of the coarse copy.
CELL = 16
#: Vectors in a block of candidates, and of queries.
BLOCK, QUERIES = 8192, 1024


def _matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["v"]).to_numpy().reshape(len(table), -1)


def _products(x: np.ndarray, query: np.ndarray) -> list[int]:
    """Exact inner products of integers held as doubles, of any size."""
    if max(np.abs(x).max(), 1) * max(np.abs(query).max(), 1) * len(query) < 2.0**52:
        return (x @ query).astype(np.int64).tolist()
    whole = [int(c) for c in query]
    return [sum(int(a) * b for a, b in zip(row, whole, strict=True)) for row in x]


def _bounds(cells: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """No inner product of a query with a vector in a cell is larger.

    A component lies between its cell's lower end and ``CELL - 1`` above it; only where the
    query's component is positive does the upper part add.
    """
    return (queries @ cells.T) * CELL + (np.maximum(queries, 0).sum(axis=1) * (CELL - 1))[:, None]


def _best(k: int):
    """The ``k`` best candidates of each query within one pair of blocks."""

    def run(table: pa.Table) -> pa.Table:
        queries = table.filter(table["is_query"])
        rows = table.filter(pc.invert(table["is_query"]))
        out: list[tuple[int, int, int]] = []
        if len(queries) and len(rows):
            x, ids = _matrix(rows), rows["vec_id"].to_numpy()
            cells = np.floor(x / CELL)
            for start in range(0, len(queries), 64):
                part = queries.slice(start, 64)
                q = _matrix(part)
                for own, query, bound in zip(part["vec_id"].to_pylist(), q, _bounds(cells, q), strict=True):
                    order, best, at = np.argsort(-bound), [], 0
                    while at < len(order) and (len(best) < k or bound[order[at]] >= -best[-1][0]):
                        near = order[at : at + 32]
                        scores = _products(x[near], query)
                        best = sorted(best + [(-s, int(v)) for s, v in zip(scores, ids[near], strict=True) if v != own])[:k]
                        at += len(near)
                    out += [(own, v, -s) for s, v in best]
        columns = zip(*out, strict=True) if out else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return run


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with all of ``vectors`` but its own id.

    Both tables have ``vec_id`` and ``embedding``.  A component x counts as the integer
    floor(256 * x), so scores are exact.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.  Vectors that are null,
    empty or hold a null or non-finite component take no part, nor do null ids; vectors
    of different lengths are never compared.  Rows that repeat an id rank as rows of
    their own.
    """
    ensure_checkpoint_dir(vectors.sparkSession)

    def whole(df: DataFrame) -> DataFrame:
        v = F.col("embedding").cast("array<double>")
        bad = F.exists(v, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
        scaled = F.transform(v, lambda c: F.floor(c * SCALE).cast("double"))
        return df.where("vec_id is not null").where((F.size(v) > 0) & ~bad).select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("v"))

    queries, vectors = whole(queries), whole(vectors)
    q_blocks, blocks = (max(1, math.ceil(df.count() / n)) for df, n in ((queries, QUERIES), (vectors, BLOCK)))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Each row once in each pair of blocks that holds its own."""
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    met = dealt(queries, "qb", q_blocks, "b", blocks).withColumn("is_query", F.lit(True)).unionByName(
        dealt(vectors, "b", blocks, "qb", q_blocks).withColumn("is_query", F.lit(False))
    )
    found = met.groupBy("qb", "b", F.size("v").alias("dims")).applyInArrow(_best(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, base_dir: str) -> DataFrame:
    """The five nearest of all ``embeddings`` for every fiftieth of them."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors)
