"""How well each document is predicted by the n-grams of all other documents.

The score is stupid backoff: a word's count after the words before it, over the count
of those words; if the run was never seen, 0.4 times the score with one word fewer.
A document's own counts are taken out first, so it cannot vouch for itself.

Documents are dealt into groups of a few megabytes.  Each group sends its distinct
n-grams, in sorted slices, to the partitions of the count table; those add up all groups'
counts and send each group the totals of its own slices, which it joins to the n-grams
of its documents.  A frequent n-gram so travels once per group, not once per occurrence.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.context import read_table
from quarry.llm.wordhash import SPACED, Words, hash_words, runs

#: Words in an n-gram, at most.
ORDER = 3
BACKOFF = 0.4
#: Bytes of text in a group.
GROUP = 16 << 20
#: Stands for the n-gram of no words, whose count is the number of words.
_EMPTY = np.uint64(0)
#: The 56 bits of a hash that tell n-grams apart: of 2^45 distinct ones (some 100 TB of
#: text), one in 2,000 shares its hash with another.
_KEPT = np.uint64(0xFFFFFFFFFFFFFF00)


def _grams(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    found, offsets = runs(words, k)
    return found & _KEPT, offsets


def _distinct(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the texts, sorted, with their counts."""
    held, n = [np.array([_EMPTY])], 0
    for words in hash_words(texts, SPACED):
        n += len(words.hashes)
        held += [_grams(words, k)[0] for k in range(1, order + 1)]
    found = np.concatenate(held)
    held.clear()
    found.sort()
    first = _firsts(found)
    counts = np.diff(first, append=len(found)).astype(np.uint32)
    counts[0] += n - 1
    return found[first], counts


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value of a sorted array begins."""
    new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return np.flatnonzero(new)


def _texts(table: pa.Table) -> pa.Array:
    return pa.concat_arrays(table["text"].cast(pa.large_string()).chunks)


def _slices(grams: np.ndarray, parts: int) -> np.ndarray:
    """Where each partition's share of sorted n-grams begins, and the end."""
    edges = np.array([(p << 64) // parts for p in range(1, parts)], np.uint64)
    return np.concatenate([[0], np.searchsorted(grams, edges), [len(grams)]])


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers byte by byte, all lowest bytes first: the zeros of small numbers compress away."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _unpacked(data: pa.BinaryScalar, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data.as_buffer(), np.uint8).reshape(size, -1).T).view(kind).ravel()


def _ask(order: int, parts: int):
    """A group's distinct n-grams, one row for each partition of the count table."""

    def run(table: pa.Table) -> pa.Table:
        grams, counts = _distinct(_texts(table), order)
        cut = _slices(grams, parts)
        full = np.flatnonzero(np.diff(cut))
        return pa.table({
            "part": pa.array(full, pa.int32()),
            "group": pa.array(np.full(len(full), table["group"][0].as_py()), pa.int32()),
            "grams": pa.array([_packed(np.diff(grams[cut[p] : cut[p + 1]], prepend=_EMPTY)) for p in full], pa.binary()),
            "counts": pa.array([_packed(counts[cut[p] : cut[p + 1]]) for p in full], pa.binary()),
        })

    return run


def _count(table: pa.Table) -> pa.Table:
    """Total counts of one partition's n-grams, for each group in the order it asked."""
    asked = [np.cumsum(_unpacked(b, np.uint64)) for b in table["grams"]]
    ends = np.cumsum([len(a) for a in asked])[:-1]
    grams = np.concatenate(asked)
    asked.clear()
    order = np.argsort(grams, kind="stable")  # merges the sorted slices
    first = _firsts(grams[order])
    del grams
    counts = np.concatenate([_unpacked(b, np.uint32) for b in table["counts"]])[order]
    sums = np.add.reduceat(counts, first, dtype=np.int64)
    totals = np.empty(len(order), np.int64)
    totals[order] = np.repeat(sums, np.diff(first, append=len(order)))
    return pa.table({"group": table["group"], "part": table["part"], "totals": pa.array([_packed(t) for t in np.split(totals, ends)], pa.binary())})


def _scores(words: Words, grams: np.ndarray, totals: np.ndarray, order: int) -> np.ndarray:
    """Sum of the words' scores, as base-10 logarithms, for each text."""
    n = np.diff(words.offsets)
    owner = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(owner)) - words.offsets[owner]
    context = np.maximum(totals[0] - n, 1)[owner]
    score = np.log10(BACKOFF / context)  # of a word that no other document has
    for k in range(1, order + 1):
        found, off = _grams(words, k)
        text = np.repeat(np.arange(len(n)), np.diff(off))
        by_gram = np.argsort(found, kind="stable")  # and by text within an n-gram
        found, text = found[by_gram], text[by_gram]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(new)
        own = np.diff(first, append=len(found))
        elsewhere = np.empty(len(found), np.int64)
        elsewhere[by_gram] = np.repeat(totals[np.searchsorted(grams, found[first])] - own, own)
        last = np.flatnonzero(place >= k - 1)  # the word that each run ends with
        before = context[last - 1] if k > 1 else context
        score[last] = np.where(elsewhere > 0, np.log10(np.maximum(elsewhere, 1) / before), score[last] + (k > 1) * math.log10(BACKOFF))
        context = np.ones(len(owner), np.int64)
        context[last] = np.maximum(elsewhere, 1)
    return np.bincount(owner, score, len(n))


def _score(order: int):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        texts = _texts(docs)
        grams, _ = _distinct(texts, order)
        totals = np.concatenate([_unpacked(b, np.int64) for b in answers.sort_by("part")["totals"]])
        n, sums = [], []
        for words in hash_words(texts, SPACED):
            n.append(np.diff(words.offsets))
            sums.append(_scores(words, grams, totals, order))
        return pa.table({"doc_id": docs["doc_id"], "n_words": pa.array(np.concatenate(n), pa.int64()), "log10_score": pa.array(np.concatenate(sums))})

    return run


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """``doc_id``, ``n_words``, ``log10_score`` (summed over words) and ``perplexity``.

    Words end at ASCII white space and A-Z count as a-z.  A word that no other document
    has scores as 0.4 of a single occurrence.  Null texts and texts without words have a
    score of 0 and no perplexity.  Each row is a document of its own: repeated rows count
    as other documents that hold the same text, and null ids are kept.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    groups = max(1, math.ceil((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / GROUP))
    dealt = rows.withColumn("group", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).cast("int"))
    answers = (
        dealt.groupBy("group").applyInArrow(_ask(order, groups), "part int, group int, grams binary, counts binary")
        .groupBy("part").applyInArrow(_count, "group int, part int, totals binary")
    )
    scored = dealt.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(_score(order), "doc_id long, n_words long, log10_score double")
    return scored.withColumn("perplexity", F.when(F.col("n_words") > 0, F.pow(F.lit(10.0), -F.col("log10_score") / F.col("n_words"))))


def document_perplexity(spark, base_dir: str) -> DataFrame:
    """Language-model scores of the ``documents`` table."""
    return score_documents(read_table(spark, base_dir, "documents"))
