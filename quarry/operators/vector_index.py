"""A stored vector index: lists of short codes by cell, and exact vectors for the last step.

Vectors are scaled to length 1, so their product is the cosine.  A cell holds the vectors
next to one centre.  What is left of a vector there is cut into parts of ``PART`` numbers,
and each part is replaced by the number of the most similar of ``CODES`` patterns.  A
question reads only the cells next to it, adds up its products with the patterns there, one
lookup a part, and compares each cell's best candidates exactly.

Centres and patterns are learned once, from a bounded sample, when the index is built.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.joins import bounded_broadcast
from quarry.operators.vectors import CANDIDATES_PER_TASK, highest, matrix

PART, CODES = 4, 16
#: Vectors that centres and patterns are learned from, at most.
SAMPLE = 20_000
#: Questions that a task compares with the vectors of one cell, on average.
QUESTIONS_PER_TASK = 20_000
#: Holds the vectors of another length than most; they are compared exactly.
OTHER = -1


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centres.T - (centres**2).sum(1) / 2, axis=1)


def _centres(points: np.ndarray, n: int, rng: np.random.Generator, steps: int = 12) -> np.ndarray:
    """Centres of ``n`` groups of points (k-means from random points; fewer where points repeat)."""
    distinct = np.unique(points, axis=0)
    centres = distinct[rng.permutation(len(distinct))[:n]]
    for _ in range(steps):
        own = _nearest(points, centres)
        sums = np.stack([np.bincount(own, points[:, d], len(centres)) for d in range(points.shape[1])], axis=1)
        count = np.bincount(own, minlength=len(centres))[:, None]
        centres = np.where(count > 0, sums / np.maximum(count, 1), centres)
    return centres


def _parts(vectors: np.ndarray) -> np.ndarray:
    """Vectors cut into parts, the last one filled up with zeros."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % PART)))
    return padded.reshape(len(vectors), -1, PART)


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _unit_vectors(items: DataFrame, id_col: str) -> DataFrame:
    """id and vector of length 1; vectors with null or non-finite numbers, or of length 0, are left out."""
    v = F.col("embedding").cast("array<double>")
    rows = items.select(F.col(id_col).alias("id"), v.alias("v")).where(F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    rows = rows.select("id", "v", length.alias("length")).where("length > 0 and length < double('infinity')")
    # As an array's only value the length is worked out once, not for each number.
    scaled = F.transform(F.array("length"), lambda n: F.transform("v", lambda x: x / n))
    return rows.select("id", F.get(scaled, F.lit(0)).alias("v"))


def build(items: DataFrame, path: str, id_col: str = "vec_id", n_cells: int | None = None, sample: int = SAMPLE, seed: int = 7) -> None:
    """Index the vectors in column ``embedding`` at ``path``, replacing what an earlier build wrote.

    ``n_cells`` is about the square root of the number of vectors by default.  At most
    ``sample`` vectors teach the centres and patterns; all are indexed.
    """
    spark, rng = items.sparkSession, np.random.default_rng(seed)
    vectors = _unit_vectors(items, id_col)
    sizes = vectors.groupBy(F.size("v").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    dim, count = sizes or (0, 0)
    taught = vectors.where(F.size("v") == dim).select("v", F.xxhash64("id", F.lit(seed)).alias("h"))
    if count > 2 * sample:  # no more than about twice the sample is sorted
        taught = taught.where(F.col("h") < int(2**64 * 2 * sample / count) - 2**63)
    taught = taught.orderBy("h").limit(sample)
    centres, patterns = np.empty((0, 0)), []
    if count:
        points = np.array([r.v for r in taught.collect()])  # ``sample`` rows
        centres = _centres(points, n_cells or max(1, round(math.sqrt(count))), rng)
        left = _parts(points - centres[_nearest(points, centres)])
        patterns = [_centres(left[:, j], CODES, rng) for j in range(left.shape[1])]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column(1), dim)
            cell = _nearest(v, centres)
            rest = _parts(v - centres[cell])
            codes = np.stack([_nearest(rest[:, j], p) for j, p in enumerate(patterns)], axis=1).astype(np.int8)
            lists = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, codes.shape[1], np.int32), pa.array(codes.ravel()))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(cell, pa.int32()), lists], ["id", "v", "cell", "codes"])

    schema = f"id {vectors.schema['id'].dataType.simpleString()}, v array<double>, cell int, codes array<tinyint>"
    coded = vectors.where(F.size("v") == dim).mapInArrow(encode, schema)
    other = vectors.where(F.size("v") != dim).select("id", "v", F.lit(OTHER).alias("cell"), F.array().cast("array<tinyint>").alias("codes"))
    both = coded.unionByName(other).hint("rebalance", "cell")
    both.write.mode("overwrite").partitionBy("cell").parquet(f"{path}/vectors")
    model = [(i, c.tolist(), None, count) for i, c in enumerate(centres)] + [(j, None, p.tolist(), count) for j, p in enumerate(patterns)]
    spark.createDataFrame(model, "n int, centre array<double>, patterns array<array<double>>, vectors long").coalesce(1).write.mode("overwrite").parquet(f"{path}/model")


def search(spark: SparkSession, path: str, queries: DataFrame, k: int = 10, probes: int | None = None, candidates: int | None = None,
           id_col: str = "query_id") -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score``: the nearest vectors found, by exact cosine.

    Each question reads its ``probes`` nearest cells and compares the best ``candidates``
    of each exactly.  By default it reads an eighth of the cells, or as many as hold 40 vectors
    for each hit, and compares that many.  Equal
    scores are ordered by ``id``.  Questions without a usable vector have no hits.
    """
    model = spark.read.parquet(f"{path}/model").orderBy("n").collect()  # a row for each cell and part
    asked = _unit_vectors(queries, id_col)
    kind = asked.schema["id"].dataType.simpleString()
    if not model:
        return spark.createDataFrame([], f"query_id {kind}, rank int, id {kind}, score double")
    centres = np.array([r.centre for r in model if r.centre is not None])
    patterns = [np.array(r.patterns) for r in model if r.patterns is not None]
    dim, candidates = centres.shape[1], candidates or 40 * k
    probes = probes or math.ceil(len(centres) * max(1 / 8, 40 * k / model[0].vectors))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.argsort(-(_matrix(batch.column(1), dim) @ centres.T), axis=1, kind="stable")[:, :probes]
            for i in range(0, len(near), 100):
                cells = near[i : i + 100]
                rows = pa.array(np.repeat(np.arange(i, i + len(cells)), cells.shape[1]))
                yield pa.record_batch([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(cells.ravel(), pa.int32())], ["query_id", "q", "cell"])

    def compare(held: pa.Table, asked: pa.Table) -> pa.Table:
        """The best of a cell's vectors for each question that reads the cell."""
        rows, hits, scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
        if len(held) and len(asked):
            held = held.sort_by("id")
            v, q = matrix(held["v"], len(held)), matrix(asked["q"], len(asked))
            codes = matrix(held["codes"], len(held)) + np.arange(len(patterns)) * CODES
            parts = _parts(q)
            products = np.concatenate([np.pad(parts[:, j] @ p.T, ((0, 0), (0, CODES - len(p)))) for j, p in enumerate(patterns)], axis=1)
            for i, product in enumerate(products):
                # The product with the centre is the same for the whole cell.
                near = highest(product[codes].sum(axis=1), candidates)
                score = np.cumsum(q[i] * v[near], axis=1)[:, -1]
                best = np.lexsort((near, -score))[:k]
                rows.append(np.full(len(best), i))
                hits.append(near[best])
                scores.append(score[best])
        found = [asked["query_id"].take(pa.array(np.concatenate(rows))), held["id"].take(pa.array(np.concatenate(hits)))]
        return pa.table([*found, pa.array(np.concatenate(scores))], ["query_id", "id", "score"])

    def each(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), n - 1))

    stored = spark.read.parquet(f"{path}/vectors")
    # A crowded cell is cut into pieces, a large set of questions into blocks.
    pieces = stored.groupBy("cell").agg(F.ceil(F.count("*") / CANDIDATES_PER_TASK).cast("int").alias("pieces"))
    pieces, n_blocks = F.broadcast(pieces), F.lit(1 + asked.count() // QUESTIONS_PER_TASK)  # a row for each cell
    probed = asked.where(F.size("v") == dim).mapInArrow(prepare, f"query_id {kind}, q array<double>, cell int")
    probed = probed.join(pieces, "cell").select("query_id", "q", "cell", F.pmod(F.xxhash64("query_id"), n_blocks).cast("int").alias("block"), each(F.col("pieces")).alias("piece"))
    held = stored.where(F.col("cell") != OTHER).join(pieces, "cell").select(
        "id", "v", "codes", "cell", each(n_blocks).alias("block"), F.pmod(F.xxhash64("id"), "pieces").cast("int").alias("piece"))
    keys, id_type = ["cell", "block", "piece"], stored.schema["id"].dataType.simpleString()
    found = held.groupBy(*keys).cogroup(probed.groupBy(*keys)).applyInArrow(compare, f"query_id {kind}, id {id_type}, score double")
    others = stored.where(F.col("cell") == OTHER).join(bounded_broadcast(asked.where(F.size("v") != dim).select(F.col("id").alias("query_id"), F.col("v").alias("q"))), F.size("v") == F.size("q"))
    score = F.aggregate(F.zip_with("q", "v", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    scored = found.unionByName(others.select("query_id", "id", score.alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
