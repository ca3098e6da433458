"""Finding benchmark passages in documents by winnowing.

A window is ``WINDOW`` consecutive words of a benchmark item, or all of an item that
has fewer.  Texts are fingerprinted by the smallest hash of ``GRAM`` words in each
window, so equal windows always share their fingerprint while a document keeps only
about one hash in five.  Document and benchmark fingerprints are joined; where they
meet, the hit is extended to whole windows, which are joined by the hash of all their
words.  Every occurrence of every window is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.context import ensure_checkpoint_dir, read_table
from quarry.functions.joins import bounded_broadcast
from quarry.llm.wordhash import ALPHANUMERIC, Words, hash_words, runs

WINDOW = 13
GRAM = 5


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and fingerprint of each run of ``size`` words, and each text's offsets."""
    whole, off = runs(words, size)
    k = min(GRAM, size)
    grams, gram_off = runs(words, k)
    least = np.full(len(whole), np.iinfo(np.uint64).max, np.uint64)
    at = np.arange(len(whole)) + np.repeat(gram_off[:-1] - off[:-1], np.diff(off))
    for j in range(size - k + 1 if len(whole) else 0):
        np.minimum(least, grams[at + j], out=least)
    return whole, least, off


def _fingerprints(sizes: list[int]):
    """Per text: its number of words and its distinct fingerprints for each window size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hash_words(batch.column(1), ALPHANUMERIC):
                n = len(words.offsets) - 1
                prints, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
                for size in sizes:
                    _, least, off = _windows(words, size)
                    if len(least):
                        owner = np.repeat(np.arange(n), np.diff(off))
                        new = np.append(True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]))
                        prints.append(least[new])
                        owners.append(owner[new])
                prints, owners = np.concatenate(prints), np.concatenate(owners)
                order = np.argsort(owners, kind="stable")
                off = np.searchsorted(owners[order], np.arange(n + 1)).astype(np.int32)
                yield pa.record_batch({
                    "id": batch.column(0).slice(words.first, n),
                    "n_words": pa.array(np.diff(words.offsets), pa.int64()),
                    "prints": pa.ListArray.from_arrays(off, pa.array(prints[order].view(np.int64))),
                })

    return run


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of every item, with its size, hash and fingerprint."""
    for batch in batches:
        for words in hash_words(batch.column(1), ALPHANUMERIC):
            counts = np.minimum(np.diff(words.offsets), WINDOW)
            for size in np.unique(counts[counts > 0]):
                whole, least, off = _windows(words, int(size))
                owner = np.repeat(np.arange(len(counts)), np.diff(off))
                own = counts[owner] == size
                yield pa.record_batch({
                    "item": batch.column(0).take(pa.array(owner[own] + words.first)),
                    "size": pa.array(np.full(own.sum(), size), pa.int32()),
                    "window": pa.array(whole[own].view(np.int64)),
                    "print": pa.array(least[own].view(np.int64)),
                })


def _extend(sizes: list[int]):
    """The windows of a text around its hit fingerprints: position, size and hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = batch.column(2)
            for words in hash_words(batch.column(1), ALPHANUMERIC):
                for size in sizes:
                    whole, least, off = _windows(words, size)
                    for i, (a, b) in enumerate(zip(off[:-1], off[1:], strict=True)):
                        hit = hits[words.first + i].values.to_numpy().view(np.uint64)
                        at = np.flatnonzero(np.isin(least[a:b], hit))
                        yield pa.record_batch({
                            "id": pa.repeat(batch.column(0)[words.first + i], len(at)),
                            "start": pa.array(at, pa.int64()),
                            "size": pa.array(np.full(len(at), size), pa.int32()),
                            "window": pa.array(whole[a:b][at].view(np.int64)),
                        })

    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document stands in benchmark items.

    Words are runs of ASCII letters and digits and non-ASCII characters, with A-Z as
    a-z.  Returns per document ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``items`` (sorted ids, as strings, of the items with
    windows in it) and ``contaminated``: at least one word in twenty is hit.  Null and
    empty texts have no words and no hits; items without words or id match nothing.
    ``doc_id`` is taken to be unique; rows that repeat one count their hits together,
    and a null id has none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), F.col("text").cast("string").alias("text")).where("id is not null")
    windows = items.mapInArrow(_item_windows, "item string, size int, window long, print long").distinct().checkpoint()
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())  # at most WINDOW values
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))

    schema = "id long, n_words long, prints array<long>"
    prints = bounded_broadcast(windows.select("print").distinct())
    found = (
        texts.where("id is not null").mapInArrow(_fingerprints(sizes), schema)
        .select("id", F.explode("prints").alias("print"))
        .join(prints, "print", "left_semi")
        .groupBy("id").agg(F.collect_set("print").alias("prints"))
    ).checkpoint()
    near = texts.join(bounded_broadcast(found), "id").select("id", "text", "prints").mapInArrow(
        _extend(sizes), "id long, start long, size int, window long"
    )
    wanted = bounded_broadcast(windows.groupBy("size", "window").agg(F.sort_array(F.collect_set("item")).alias("items")))
    hits = near.join(wanted, ["size", "window"]).checkpoint()

    before = Window.partitionBy("id").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    covered = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))))
    spans = hits.select("id", "start", "size").distinct().select("id", covered.alias("new")).groupBy("id").agg(F.sum("new").alias("n_hit"))
    named = hits.select("id", "items").distinct().groupBy("id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        texts.mapInArrow(_fingerprints([]), schema).select("id", "n_words")
        .join(spans.join(named, "id"), "id", "left")
        .select(
            F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
        )
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that :func:`benchmark_hits` finds contaminated."""
    bad = benchmark_hits(docs, benchmark).where("contaminated").select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)


def document_contamination(spark, base_dir: str) -> DataFrame:
    """Benchmark overlap of the ``documents`` table, with the items' ids as one digest."""
    hits = benchmark_hits(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
