"""Packing documents into training sequences of a fixed length, best fit first.

Documents are cut into pieces of at most one sequence.  Within a group of a few
thousand random pieces, pieces go longest first into the fullest sequence that has
room and no conflict.  Each open sequence carries bitmaps of the sources and duplicate
clusters it holds: two copies of a text never share a sequence, and a source takes at
most about twice its even share of places in one.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.context import ensure_checkpoint_dir, read_table
from quarry.llm.wordhash import SPACED, hash_words

#: Words in a sequence.
CAPACITY = 2048
#: Pieces that are packed together.
GROUP = 4096
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _cut(capacity: int):
    """Pieces of each text with their place in it, in bytes, and number of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, pieces, starts, ends, counts = [], [], [], [], []
            for words in hash_words(batch.column(1), SPACED):
                for i, n in enumerate(np.diff(words.offsets).tolist(), words.first):
                    text = batch.column(1)[i]
                    size = len(text.as_buffer()) if text.is_valid else 0
                    cuts = [0, size]
                    if n > capacity:
                        cuts[1:1] = [m.start() for m in _WORD.finditer(text.as_buffer())][capacity::capacity]
                    for j, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        rows.append(i)
                        pieces.append(j)
                        starts.append(a)
                        ends.append(b)
                        counts.append(min(capacity, n - j * capacity))
            taken = pa.array(rows, pa.int64())
            yield pa.record_batch({
                "row": batch.column(0).take(taken), "piece": pa.array(pieces, pa.int32()), "start": pa.array(starts, pa.int64()),
                "end": pa.array(ends, pa.int64()), "words": pa.array(counts, pa.int32()),
                "source": batch.column(2).take(taken), "cluster": batch.column(3).take(taken),
            })

    return run


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """The sequence that each piece goes to, given longest first."""
    fewest = max(1, math.ceil(sum(sizes) / capacity))
    places = {s: math.ceil(2 * n / fewest) for s, n in Counter(sources).items()}
    first_bit, bits = {}, 0
    for s, n in places.items():
        first_bit[s] = bits
        bits += n
    cluster_bit = {c: i for i, c in enumerate(dict.fromkeys(clusters))}
    held_sources: list[int] = []
    held_clusters: list[int] = []
    room: list[tuple[int, int]] = []  # (room left, sequence), in order
    chosen = []
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        own = ((1 << places[source]) - 1) << first_bit[source]
        copy = 1 << cluster_bit[cluster]
        at = bisect_left(room, (size, -1))
        while at < len(room) and (held_clusters[room[at][1]] & copy or held_sources[room[at][1]] & own == own):
            at += 1
        if at < len(room):
            left, k = room.pop(at)
        else:
            left, k = capacity, len(held_sources)
            held_sources.append(0)
            held_clusters.append(0)
        free = own & ~held_sources[k]
        held_sources[k] |= free & -free
        held_clusters[k] |= copy
        if left > size:
            insort(room, (left - size, k))
        chosen.append(k)
    return chosen


def _pack(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("words", "descending"), ("row", "ascending"), ("piece", "ascending")])
        bins = best_fit(*(table[c].to_pylist() for c in ("words", "source", "cluster")), capacity)
        place: dict[int, int] = defaultdict(int)
        slots = []
        for k in bins:
            slots.append(place[k])
            place[k] += 1
        out = table.select(["group", "row", "piece", "start", "end", "words"])
        return out.append_column("bin", pa.array(bins, pa.int32())).append_column("slot", pa.array(slots, pa.int32()))

    return run


def pack_documents(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Training sequences of at most ``capacity`` words, holding every text whole.

    Returns ``sequence_id`` (a string), ``n_words``, ``doc_ids`` (in order), ``pieces``
    (which part of its document each is, from 0) and ``texts``.  Words end at ASCII
    white space; joining a document's pieces in order gives back its text.  Documents
    with no words, or a null text, are left out.  A null source is a source of its own.
    Repeated rows are copies of each other and are all packed; a null id is kept as null.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col("text").cast("string")
    source = F.col("source").cast("string") if "source" in docs.columns else F.lit(None).cast("string")
    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), source.alias("source")).where("text is not null")
    row = F.xxhash64("doc_id", "text")
    cut = whole.select(row.alias("row"), "text", "source", F.xxhash64("text").alias("cluster")).mapInArrow(
        _cut(capacity), "row long, piece int, start long, end long, words int, source string, cluster long"
    ).where("words > 0").checkpoint()
    groups = max(1, math.ceil(cut.count() / GROUP))
    group = F.floor(F.rand(1) * groups).cast("int")  # over stored rows, so a repeated task draws the same
    placed = cut.withColumn("group", group).groupBy("group").applyInArrow(
        _pack(capacity), "group int, row long, piece int, start long, end long, words int, bin int, slot int"
    )
    parts = placed.groupBy("row").agg(F.collect_list(F.struct("group", "bin", "slot", "piece", "words", "start", "end")).alias("parts"))
    first, size = F.col("p.start").cast("int") + 1, (F.col("p.end") - F.col("p.start")).cast("int")
    piece = F.when((first == 1) & (size == F.octet_length("text")), F.col("text")).otherwise(
        F.decode(F.substring(F.encode("text", "UTF-8"), first, size), "UTF-8")
    )
    cuts = (
        whole.select(row.alias("row"), "doc_id", "text").join(parts, "row")
        .select("doc_id", "text", F.explode("parts").alias("p"))
        .select("p.group", "p.bin", F.struct("p.slot", "doc_id", "p.piece", "p.words", piece.alias("text")).alias("part"))
    )
    # Rows alike in id and text each bring the places of all of them.
    held = F.array_sort(F.array_distinct(F.collect_list("part")))
    return (
        cuts.groupBy("group", "bin").agg(held.alias("parts"))
        .select(
            F.concat_ws("-", "group", "bin").alias("sequence_id"),
            F.aggregate("parts.words", F.lit(0), lambda a, x: a + x).alias("n_words"),
            F.col("parts.doc_id").alias("doc_ids"), F.col("parts.piece").alias("pieces"), F.col("parts.text").alias("texts"),
        )
    )


def document_sequences(spark, base_dir: str) -> DataFrame:
    """The ``documents`` table as training sequences."""
    return pack_documents(read_table(spark, base_dir, "documents"))
