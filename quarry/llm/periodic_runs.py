"""Stretches of text that repeat the same words over and over.

A run of period ``q`` is a stretch in which words ``q`` apart are the same, at least four
times over: a looping generator, a pasted table header, a chorus of one line.  Runs are
found without trying every period at every word:

- Periods up to four words are short enough to compare each word with the one that many
  places on.
- Longer ones are found one scale after the other.  For periods between half of ``B`` and
  ``B`` words, every block of ``B`` words gets a hash, and the least hash in each window
  marks a place (a minimizer).  Inside a run the windows repeat at each period, and so do
  their minimizers: two next equal ones lie exactly one period apart.  Few such pairs exist
  outside runs, and each is extended word by word to both sides.

Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.wordhash import SPACED, hash_words, mix

#: A run holds its period this many times, and this many words, at least.
REPEATS, SHORTEST = 4, 6
#: Periods compared word by word.
SHORT = 4
#: Words by their bytes: as ``SPACED``, with capitals apart.
CASED = SPACED.copy()
CASED[65:91] = mix(np.arange(65, 91, dtype=np.uint64)) | np.uint64(1)
_MANY = np.uint64(0x9E3779B97F4A7C15)


def _alike(x: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` and ``b`` on (``step`` 1) or back (-1) are the same."""
    n, size = 0, 64
    room = len(x) - b if step > 0 else a + 1
    while n < room:
        size = min(size, room - n)
        i, j = (a + n, b + n) if step > 0 else (a - n - size + 1, b - n - size + 1)
        differ = np.flatnonzero(x[i : i + size] != x[j : j + size])
        if len(differ):
            return n + int(differ[0] if step > 0 else size - 1 - differ[-1])
        n += size
        size *= 2
    return n


def _short_runs(x: np.ndarray) -> Iterator[tuple[int, int, int]]:
    for q in range(1, min(SHORT, len(x) - 1) + 1):
        same = np.concatenate([[False], x[q:] == x[:-q], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        start, end = edges[::2], edges[1::2] + q
        long = end - start >= max(SHORTEST, REPEATS * q)
        yield from ((int(s), int(e), q) for s, e in zip(start[long], end[long], strict=True))


def _slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``size`` neighbours; ``size`` is a power of two."""
    step = 1
    while step < size:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _seeds(x: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """(place, period) of equal neighbouring minimizers, scale by scale.

    ``ends`` are where the texts in ``x`` end, each with a value of its own there.
    """
    size = np.diff(ends, prepend=-1)
    place, hashes, half = np.arange(len(x)), x, 1
    while True:
        if half >= SHORT:
            enough = size > REPEATS * (half + 1)
            if not enough.any():
                return
            keep = np.repeat(enough, size)
            place, hashes, size = place[keep], hashes[keep], size[enough]
        # A block that goes beyond its text holds the value at the text's end.
        later = np.concatenate([hashes[half:], ~place[-half:].astype(np.uint64)])[: len(hashes)]
        hashes = mix(hashes * _MANY + later)
        half *= 2
        if half <= SHORT:
            continue
        window = half // 2
        least = _slide(hashes, window, np.minimum)
        edge = np.zeros(window - 1, np.uint64)
        marked = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), window, np.maximum) == hashes)
        order = marked[np.argsort(hashes[marked], kind="stable")]
        apart = place[order[1:]] - place[order[:-1]]
        pairs = np.flatnonzero((hashes[order[1:]] == hashes[order[:-1]]) & (apart > window) & (apart <= half))
        pairs = pairs[np.lexsort((place[order[pairs]], apart[pairs]))]
        yield from zip(place[order[pairs]].tolist(), apart[pairs].tolist(), strict=True)


def find_runs(x: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, period) of all runs in ``x``, in order of start, then period."""
    found: dict[tuple[int, int], int] = {}
    for s, e, q in _short_runs(x):
        found.setdefault((s, e), q)
    end = period = 0
    for p, q in _seeds(x, ends):
        if q == period and p < end - q:  # inside the stretch just looked at
            continue
        s, e = p - _alike(x, p - 1, p + q - 1, -1) if p else 0, p + q + _alike(x, p, p + q, 1)
        end, period = e, q
        if e - s >= REPEATS * q:
            # A multiple of the period fits the same stretch; the period itself is found too.
            found[s, e] = min(q, found.get((s, e), q))
    return sorted((s, e, q) for (s, e), q in found.items())


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hash_words(batch.column(1), CASED):
            n = np.diff(words.offsets)
            ends = np.cumsum(n + 1) - 1
            x = mix(~np.arange(len(words.hashes) + len(n), dtype=np.uint64))
            inside = np.ones(len(x), bool)
            inside[ends] = False
            x[inside] = words.hashes
            runs = np.array(find_runs(x, ends), np.int64).reshape(-1, 3)
            text = np.searchsorted(ends, runs[:, 0])
            first = (ends - n)[text]
            start, length, period = runs[:, 0] - first, runs[:, 1] - runs[:, 0], runs[:, 2]
            offsets = np.searchsorted(text, np.arange(len(n) + 1))
            kept = []
            for i, data in enumerate(batch.column(1)[words.first : words.last].cast(pa.binary())):
                parts = data.as_py().split()
                if offsets[i] < offsets[i + 1]:
                    keep = np.ones(len(parts), bool)
                    for r in range(offsets[i], offsets[i + 1]):
                        keep[start[r] + period[r] : start[r] + length[r]] = False
                    parts = compress(parts, keep.tolist())
                kept.append(b" ".join(parts))
            spans = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"])
            yield pa.record_batch({
                "doc_id": batch.column(0)[words.first : words.last],
                "runs": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
                "collapsed": pa.array(kept, pa.binary()).cast(pa.string()),
            })


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for each row of ``docs``.

    Words end at ASCII white space and are numbered from 0.  ``runs`` lists every stretch
    that holds its smallest period at least four times and six words, and that no word
    beside it extends: ``start``, ``length`` and ``period`` in words, by start, then period.
    ``collapsed`` is the text with each run cut to its first period and single spaces
    between words.  A null, empty or blank text has no runs and an empty text; repeated rows
    and null ids give rows of their own.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).mapInArrow(
        _find, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """The longest run of each document, with digests of all its runs and its collapsed text.

    ``exponent_milli`` tells how often the longest run holds its period, in thousandths.
    Of equally long runs the first counts, then the one of the smallest period; a document
    without runs has nulls.  The digests are SHA-256 in lowercase hexadecimal.
    """
    order = F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).select("*", F.array_min(order).alias("top"), F.array_join(lines, "").alias("lines"))
    length = -F.col("top.less")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("top.start").alias("start"), length.alias("length"),
        F.col("top.period").alias("period"), F.floor(1000 * length / F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
