"""A stored keyword index that follows its documents and reads only what can rank.

The index is a folder of segments, one for each batch of changes.  A segment holds the
batch's chunks, their postings, and what the batch changed in the statistics: terms of new
texts count up, terms of the texts that they replace or delete count down.  Unchanged
documents are never touched.  A segment counts from the moment its last table stands, so a
batch that was cut off is simply applied again.

Postings of a term lie in blocks, each holding the chunks of one group of documents.  What a
term can add to a score at most is known from its statistics.  A search takes two steps:

1. It scores chunks by each query's rarest terms alone.  The k-th best of them is a score that
   every hit must reach.
2. Terms that together cannot reach that score find no hits on their own.  So only groups of
   documents that hold one of the other terms are read and scored.

The ranks are those of a search that reads every posting.  Both steps score shards of documents
for all queries at once, so no row is made for a query and a chunk that is not among its best.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.context import new_work_dir
from quarry.functions.joins import bounded_broadcast
from quarry.functions.rows import explode_rows
from quarry.operators.search import B, BLOCK_TERMS, K1, best_by_shard, chunk_documents, chunk_terms, query_terms
from quarry.streaming.keyed_log import exists

#: Chunks whose postings share a block, on average.
BLOCK_CHUNKS = 64
#: How far rounded scores may be off.
_SLACK = 2e-6
#: Terms that are passed to the file reader as a filter, at most.
_PUSHED = 1000
_BLOCK = ["segment", "block"]


# ---- segments -----------------------------------------------------------

def _segments(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the segments in use: those since the last merge whose totals stand."""
    if not exists(spark, f"{path}/totals"):
        return []
    rows = spark.read.parquet(f"{path}/totals").select("segment", "merged").collect()  # one row per segment
    first = max((r.segment for r in rows if r.merged), default=0)
    return sorted(r.segment for r in rows if r.segment >= first)


def _read(spark: SparkSession, path: str, name: str, segments: list[int]) -> DataFrame:
    """A table of the given segments, with the number of each."""
    return reduce(DataFrame.unionByName, [spark.read.parquet(f"{path}/{name}/segment={s}").withColumn("segment", F.lit(s)) for s in segments])


def _versions(spark: SparkSession, path: str, segments: list[int]) -> DataFrame:
    """The newest version of every document: doc_id, version, deleted, segment."""
    newest = F.max_by(F.struct("version", "deleted", "segment"), "version").alias("v")
    return _read(spark, path, "documents", segments).groupBy("doc_id").agg(newest).select("doc_id", "v.*")


def _whole_texts(docs: DataFrame) -> DataFrame:
    return docs.where("text is not null").select("doc_id", F.lit(0).alias("chunk_no"), "text")


def _term_counts(chunks: DataFrame) -> DataFrame:
    """term, doc_id, chunk_no, tf and dl of each distinct term of a chunk."""
    terms = explode_rows(chunk_terms(chunks), ["doc_id", "chunk_no", "dl"], F.col("terms"), "term")
    return terms.groupBy("doc_id", "chunk_no", "term").agg(F.count("*").cast("int").alias("tf"), F.first("dl").alias("dl"))


def apply_changes(spark: SparkSession, path: str, changes: DataFrame, size: int | None = None, overlap: int = 0) -> None:
    """Bring the index at ``path`` in step with a batch of changes; creates it if missing.

    ``changes`` has ``doc_id``, ``text``, ``version`` (a number) and ``deleted``.  The highest
    version of a document counts, in whatever order versions arrive; one that the index has
    already passed, or holds, changes nothing.  Texts are indexed whole, or in windows of
    ``size`` words that share ``overlap``.  A null text leaves the document without chunks.
    """
    used = _segments(spark, path)
    segment = used[-1] + 1 if used else 0
    newest = changes.groupBy("doc_id").agg(F.max_by(F.struct("version", "deleted", "text"), "version").alias("c")).select("doc_id", "c.*")
    if used:
        held = _versions(spark, path, used).select("doc_id", F.col("version").alias("held"), F.when(~F.col("deleted"), F.col("segment")).alias("old_segment"))
        newest = newest.join(held, "doc_id", "left").where("held is null or version > held").drop("held")
    else:
        newest = newest.withColumn("old_segment", F.lit(None).cast("int"))
    new = _write(newest, path, "changes", segment)
    texts = new.where("not deleted").select("doc_id", "text")
    chunks = _whole_texts(texts) if size is None else chunk_documents(texts, size, overlap).select("doc_id", "chunk_no", "text")
    replaced = _write(new.where("old_segment is not null").select("doc_id", "old_segment"), path, "replaced", segment) if used else None
    _write_segment(path, segment, used, new.select("doc_id", "version", "deleted"), chunks, replaced)


def merge_segments(spark: SparkSession, path: str) -> None:
    """Write all documents that can be found to one new segment, which replaces the others.

    Searches give the same hits before and after.  The older segments' files stay where they
    are, for searches that still read them.
    """
    used = _segments(spark, path)
    documents = _versions(spark, path, used).select("doc_id", "version", "deleted")
    _write_segment(path, used[-1] + 1, used, documents, indexed_chunks(spark, path), None)


def _write(df: DataFrame, path: str, name: str, segment: int) -> DataFrame:
    df.write.mode("overwrite").parquet(f"{path}/{name}/segment={segment}")
    return df.sparkSession.read.parquet(f"{path}/{name}/segment={segment}")


def _write_segment(path: str, segment: int, used: list[int], documents: DataFrame, chunks: DataFrame, replaced: DataFrame | None) -> None:
    """Write a segment's tables, the totals last; without ``replaced`` it stands alone."""
    spark = documents.sparkSession
    _write(documents, path, "documents", segment)
    chunks = _write(chunks, path, "chunks", segment)
    postings = _write(_term_counts(chunks), path, "postings", segment)
    n_blocks = max(1, math.ceil(chunks.count() / BLOCK_CHUNKS))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int").alias("block")
    blocks = postings.groupBy("term", block).agg(
        F.collect_list(F.struct("doc_id", "chunk_no", "tf", "dl")).alias("postings"), F.max("tf").alias("max_tf"), F.min("dl").alias("min_dl"))
    blocks = _write(blocks.repartitionByRange("term").sortWithinPartitions("term"), path, "blocks", segment)

    def size_of(chunks: DataFrame, postings: DataFrame, sign: int) -> DataFrame:
        lengths = postings.groupBy(*[c for c in ("segment", "doc_id", "chunk_no") if c in postings.columns]).agg(F.first("dl").alias("dl"))
        zero = F.lit(0).cast("long")
        return chunks.select(F.lit(sign).cast("long").alias("n_chunks"), zero.alias("n_terms")).unionByName(
            lengths.select(zero.alias("n_chunks"), (sign * F.col("dl")).cast("long").alias("n_terms")))

    terms = blocks.groupBy("term").agg(F.sum(F.size("postings")).alias("df"), F.max("max_tf").alias("max_tf"), F.min("min_dl").alias("min_dl"))
    totals = size_of(chunks, postings, 1)
    if replaced is not None:
        lost = bounded_broadcast(replaced.withColumnRenamed("old_segment", "segment"))
        old_chunks, old = (_read(spark, path, name, used).join(lost, ["segment", "doc_id"], "left_semi") for name in ("chunks", "postings"))
        terms = terms.unionByName(old.groupBy("term").agg((-F.count("*")).alias("df")), allowMissingColumns=True)
        totals = totals.unionByName(size_of(old_chunks, old, -1))
    _write(terms, path, "terms", segment)
    # The segment counts from here on.
    zero = F.lit(0).cast("long")
    sums = totals.agg(*(F.coalesce(F.sum(c), zero).alias(c) for c in totals.columns))
    _write(sums.withColumn("merged", F.lit(replaced is None)), path, "totals", segment)


def indexed_chunks(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, chunk_no and text of every chunk that can be found."""
    used = _segments(spark, path)
    chunks, gone = _read(spark, path, "chunks", used), _replaced(spark, path, used)
    return (chunks.join(gone, ["segment", "doc_id"], "left_anti") if gone else chunks).drop("segment")


def _replaced(spark: SparkSession, path: str, used: list[int]) -> DataFrame | None:
    """segment and doc_id of texts that a later segment replaced or deleted."""
    if len(used) > 1:
        return bounded_broadcast(_read(spark, path, "replaced", used[1:]).select(F.col("old_segment").alias("segment"), "doc_id"))
    return None


# ---- search -------------------------------------------------------------

class Ranking(NamedTuple):
    """The hits of a search, and how many of its terms' postings it read."""

    hits: DataFrame  # query_id, rank, doc_id, chunk_no, score
    read: int | None  # where measured
    postings: int


def _part(tf: Column, dl: Column, mean: float) -> Column:
    """What a term adds to a chunk's score, but for its rarity."""
    return tf * (K1 + 1) / (tf + K1 * (1 - B + B * dl / F.lit(mean)))


def _postings(blocks: DataFrame, gone: DataFrame | None, mean: float) -> DataFrame:
    """What each term of the given blocks adds to its chunks' scores, but for its rarity."""
    rows = explode_rows(blocks, ["segment", "term"], F.col("postings"), "p").select(
        "segment", "term", "p.doc_id", "p.chunk_no", _part(F.col("p.tf"), F.col("p.dl"), mean).alias("part"))
    return (rows if gone is None else rows.join(gone, ["segment", "doc_id"], "left_anti")).drop("segment")


def rank_chunks(spark: SparkSession, path: str, queries: DataFrame, k: int = 10, id_col: str = "item_id", measure: bool = False) -> Ranking:
    """The ``k`` best chunks for each query by BM25 (k1 = 1.2, b = 0.75), from the stored index.

    Scores are rounded to six decimals; equal ones are ordered by ``doc_id``, then
    ``chunk_no``.  Queries without text, or without a term that any chunk holds, have no hits.
    With ``measure``, the postings read are counted, which reads them once more.
    """
    used, folder = _segments(spark, path), new_work_dir(spark, "search")
    totals = _read(spark, path, "totals", used).agg(F.sum("n_chunks"), F.sum("n_terms")).first()
    n, mean = totals[0], totals[1] / totals[0] if totals[1] else 1.0
    gone = _replaced(spark, path, used)
    read = []

    def stage(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def counted(blocks: DataFrame) -> DataFrame:
        if measure:
            read.append(blocks.agg(F.sum(F.size("postings"))).first()[0] or 0)
        return blocks

    asked = query_terms(queries, id_col)
    df = F.sum("df")
    known = _read(spark, path, "terms", used).join(bounded_broadcast(asked.select("term").distinct()), "term", "left_semi").groupBy("term").agg(
        df.alias("df"), F.max("max_tf").alias("max_tf"), F.min("min_dl").alias("min_dl")).where("df > 0")
    idf = F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weights = asked.join(known, "term").withColumn("idf", idf).withColumn("most", F.col("idf") * _part(F.col("max_tf"), F.col("min_dl"), mean))
    by_most = Window.partitionBy("query_id").orderBy("most", "term")
    rarest = Window.partitionBy("query_id").orderBy("df", "term").rowsBetween(Window.unboundedPreceding, -1)
    weights = stage(weights.select(
        "query_id", "term", "idf", "df", F.sum("most").over(by_most).alias("up_to"), (F.coalesce(F.sum("df").over(rarest), F.lit(0)) < k).alias("rare")), "weights")
    n_blocks = 1 + weights.count() // BLOCK_TERMS

    def of_terms(terms: DataFrame) -> DataFrame:
        """The blocks of some terms; few terms are looked up in the files' statistics."""
        terms = terms.select("term").distinct()
        few = [r.term for r in terms.limit(_PUSHED + 1).collect()]
        blocks = _read(spark, path, "blocks", used)
        return blocks.where(F.col("term").isin(few)) if len(few) <= _PUSHED else blocks.join(bounded_broadcast(terms), "term", "left_semi")

    def best(blocks: DataFrame, terms: DataFrame) -> DataFrame:
        """The ``k`` best chunks for each query by the given terms, in the given blocks."""
        scores = best_by_shard(_postings(counted(blocks), gone, mean), terms.select("query_id", "term", "idf"), n, n_blocks, k, ["doc_id", "chunk_no"])
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id", "chunk_no")
        return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    rare = weights.where("rare")
    least = best(of_terms(rare), rare).groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).otherwise(0.0).alias("least"))
    leading = stage(weights.join(least, "query_id", "left").where(F.col("up_to") >= F.coalesce("least", F.lit(0.0)) - _SLACK).select("term").distinct(), "leading")
    groups = stage(of_terms(leading).select(*_BLOCK).distinct(), "groups")
    hits = best(of_terms(weights).join(bounded_broadcast(groups), _BLOCK, "left_semi"), weights)
    hits = stage(hits.select("query_id", F.col("rank").cast("int").alias("rank"), "doc_id", "chunk_no", "score"), "hits")
    return Ranking(hits, sum(read) if measure else None, weights.agg(F.sum("df")).first()[0] or 0)
