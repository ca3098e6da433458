"""Near-duplicate documents by b-bit MinHash.

Each text becomes the set of its word shingles.  Texts with equal sets are folded
first, so a passage copied a million times costs one row from there on.  Of every
other set, ``HASHES`` minima are taken: runs of ``ROWS`` minima are the bands that
bring candidates together, and the lowest ``BITS`` bits of all minima, packed into a
few bytes, estimate a candidate pair's similarity by counting equal bits, corrected
for bits that agree by chance.  Pairs that could reach the threshold are confirmed on
the full shingle sets of both texts.

Inside a band's bucket not all pairs are formed.  Every member is first compared with
the bucket's hub, the member that shares most buckets with others.  Only where this
leaves a hub's neighbours in different groups are their full sets compared in blocks,
which yield the few links that join groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.context import ensure_checkpoint_dir, read_table
from quarry.functions.joins import bounded_broadcast
from quarry.llm.components import connected_components
from quarry.llm.wordhash import SPACED, Words, hash_words, mix, runs

ROWS = 4
BANDS = 20
HASHES = 128
BITS = 2
#: Standard errors that an estimate may fall short of the threshold.
SLACK = 4.5
#: Texts of one hub that are compared with each other at once.
BLOCK = 512

_SEEDS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def _distinct(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes, sorted, and each text's offsets in them."""
    h, off = runs(words, k, short=True)
    sets = [np.unique(h[a:b]) for a, b in zip(off[:-1], off[1:], strict=True)]
    return np.concatenate([np.empty(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


def _pack(minima: np.ndarray) -> np.ndarray:
    """The lowest bits of each row's minima as rows of 64-bit integers."""
    low = (minima[:, :, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(low.reshape(len(minima), -1).astype(np.uint8), axis=1).view(np.int64)


def _sketch(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hash_words(batch.column(1), SPACED):
                h, off = _distinct(words, k)
                n = np.diff(off)
                full = np.flatnonzero(n)
                minima = np.empty((len(full), HASHES), np.uint64)
                digest = np.zeros((2, len(n)), np.uint64)
                if len(full):
                    for j, seed in enumerate(_SEEDS):
                        minima[:, j] = np.minimum.reduceat((h ^ seed) * seed, off[full])
                    for j in range(2):
                        digest[j, full] = np.add.reduceat(mix(h + _SEEDS[j]), off[full])
                bands = np.zeros((len(full), BANDS), np.uint64)
                for j in range(ROWS):
                    bands = mix(bands + minima[:, j : BANDS * ROWS : ROWS])
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
                counts = np.zeros(len(n) + 1, np.int32)
                counts[full + 1] = 1
                row = np.cumsum(counts, dtype=np.int32)
                bits = _pack(minima) if len(full) else np.empty((0, HASHES * BITS // 64), np.int64)
                yield pa.record_batch({
                    "id": batch.column(0).slice(words.first, len(n)),
                    "n": pa.array(n, pa.int64()),
                    "d1": pa.array(digest[0].view(np.int64)),
                    "d2": pa.array(digest[1].view(np.int64)),
                    "bands": pa.ListArray.from_arrays(row * BANDS, pa.array(bands.ravel().view(np.int64))),
                    "bits": pa.ListArray.from_arrays(row * bits.shape[1], pa.array(bits.ravel())),
                })

    return run


def _confirm(k: int, percent: int):
    """Keep pairs whose full shingle sets reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [
                [h[a:b] for words in hash_words(batch.column(c), SPACED) for h, off in [_distinct(words, k)] for a, b in zip(off[:-1], off[1:], strict=True)]
                for c in (2, 3)
            ]
            keep = []
            for x, y in zip(*sides, strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.record_batch([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _alike(x: str, y: str, percent: int) -> Column:
    """Whether two packed signatures may belong to sets of the wanted similarity.

    Where all bits of a minimum agree, the minima are taken as equal; minima that
    differ agree so by chance once in ``2 ** BITS``.
    """
    chance = 1 / 2**BITS
    wanted = percent / 100
    agree = chance + (1 - chance) * wanted
    least = HASHES * agree - SLACK * (HASHES * agree * (1 - agree)) ** 0.5
    # A minimum differs if either of its bits does: fold the upper bit onto the lower one.
    low = 0x5555555555555555
    differing = [
        F.bit_count((d := F.col(x)[i].bitwiseXOR(F.col(y)[i])).bitwiseOR(F.shiftrightunsigned(d, 1)).bitwiseAND(F.lit(low)))
        for i in range(HASHES * BITS // 64)
    ]
    return reduce(lambda a, b: a + b, differing) <= F.lit(HASHES - least)


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable over links) and ``kept`` (true for that
    smallest id).  A-Z count as a-z and words end at ASCII white space; a text of fewer
    words is one shingle.  A null text, or one without words, has no shingles and no
    links.  A null id takes no part: its ``component_id`` is null and it is kept.
    Repeated rows give repeated rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketches = texts.mapInArrow(
        _sketch(shingle_words), "id long, n long, d1 long, d2 long, bands array<long>, bits array<long>"
    ).checkpoint()
    known = sketches.where("id is not null and n > 0")
    digests = known.groupBy("d1", "d2", "n").agg(F.min("id").alias("first"))
    copies = known.select("id", "d1", "d2", "n").join(digests, ["d1", "d2", "n"]).where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))

    distinct = known.join(digests, ["d1", "d2", "n"], "left_semi").join(
        digests.select(F.col("first").alias("id"), "d1", "d2", "n"), ["id", "d1", "d2", "n"]
    ).dropDuplicates(["id", "d1", "d2", "n"])
    members = distinct.select("id", F.explode("bands").alias("band"))
    crowded = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = members.join(crowded, "band").checkpoint()
    rank = shared.groupBy("id").agg(F.sum("size").alias("rank"))
    hubs = shared.join(rank, "id").groupBy("band").agg(F.max(F.struct("rank", -F.col("id"))).alias("top"))
    starred = shared.join(hubs.select("band", (-F.col("top.col2")).alias("hub")), "band")
    first = _linked(starred.select(F.col("id").alias("a"), F.col("hub").alias("b")), known, texts, shingle_words, percent).checkpoint()

    groups = connected_components(first)
    near = starred.select("hub", "id").distinct().join(groups, F.col("id") == F.col("node"), "left")
    near = near.select("hub", "id", F.coalesce("component", "id").alias("part")).checkpoint()
    sizes = near.groupBy("hub").agg(F.count("*").alias("size"), F.min("part").alias("lo"), F.max("part").alias("hi")).where("lo < hi")
    second = _rest(near.join(sizes.select("hub", "size"), "hub"), texts, shingle_words, percent).checkpoint()

    found = connected_components(copies.union(first).union(second))
    result = sketches.select("id", "n").join(found, F.col("id") == F.col("node"), "left")
    component = F.coalesce("component", "id")
    return result.select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def _linked(pairs: DataFrame, signatures: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that the signatures let pass and the full sets confirm."""
    pairs = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    pairs = (
        pairs.join(signatures.select(F.col("id").alias("a"), F.col("bits").alias("x")), "a")
        .join(signatures.select(F.col("id").alias("b"), F.col("bits").alias("y")), "b")
        .where(_alike("x", "y", percent))
        .select("a", "b")
        .checkpoint()
    )
    involved = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = texts.join(bounded_broadcast(involved), "id", "left_semi")
    return (
        pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("s")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("t")), "b")
        .select("a", "b", "s", "t")
        .mapInArrow(_confirm(k, percent), "a long, b long")
    )


def _forest(k: int, percent: int):
    """Links that join different parts within two blocks of a hub's neighbours.

    Sizes of all intersections come from products of the 0/1 matrix of texts and
    shingles; of the pairs that reach the threshold, only those that join parts remain.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, parts = table["id"].to_pylist(), table["part"].to_pylist()
        sets = [h[a:b] for c in table["text"].chunks for words in hash_words(c, SPACED) for h, off in [_distinct(words, k)] for a, b in zip(off[:-1], off[1:], strict=True)]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        found, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = np.cumsum(counts > 1) - 1
        keep = counts[at] > 1
        owner, column = owner[keep], shared[at[keep]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        both = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, [start, start + 4096])
            part = np.zeros((len(sets), 4096), np.float32)
            part[owner[a:b], column[a:b] - start] = 1
            both += part @ part.T
        linked = 100 * both >= percent * (sizes[:, None] + sizes - both)
        root = {p: p for p in parts}

        def top(p: int) -> int:
            while root[p] != p:
                root[p] = p = root[root[p]]
            return p

        links = []
        for i, j in zip(*np.nonzero(np.triu(linked, 1)), strict=True):
            x, y = top(parts[i]), top(parts[j])
            if x != y:
                root[x] = y
                links.append((ids[i], ids[j]))
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _rest(near: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """Links between the parts (``part``) that remain among each hub's ``size`` neighbours.

    Neighbours are dealt into blocks of about ``BLOCK``; every two blocks meet in a task.
    """
    involved = near.select("id").distinct()
    texts = texts.join(bounded_broadcast(involved), "id", "left_semi").dropDuplicates(["id"])
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    met = near.select("hub", "id", "part", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    return (
        met.select("hub", "id", "part", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
        .join(texts, "id").groupBy("hub", "x", "y").applyInArrow(_forest(k, percent), "a long, b long")
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near or exact copies: that with the smallest ``doc_id``.

    Rows alike in id and text, nulls included, count once.  A row without an id yields to
    its copies that have one.  Different texts that share an id stay or go together.
    """
    key, nth = (next(n for n in (name + "_" * i for i in count()) if n not in map(str.lower, docs.columns)) for name in ("key", "nth"))
    by_text = F.lit(1 << 62) + F.xxhash64(F.col("text").cast("string")).bitwiseAND(F.lit((1 << 62) - 1))
    keyed = docs.withColumn(key, F.coalesce(F.col("doc_id").cast("long"), by_text))
    groups = near_duplicates(keyed, shingle_words, percent, id_column=key).groupBy(F.col("doc_id").alias(key))
    marked = groups.agg(F.bool_and("kept").alias("stays"), F.count("*").alias("rows")).where("not stays or rows > 1").checkpoint()
    once = keyed.join(marked, key, "left_anti")
    again = keyed.join(marked.where("stays"), key, "left_semi")
    first = again.withColumn(nth, F.row_number().over(Window.partitionBy(key, "text").orderBy(key))).where(F.col(nth) == 1)
    return once.select(docs.columns).union(first.select(docs.columns))


def document_groups(spark, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: three-word shingles, 85 percent."""
    return near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=3, percent=85)
