"""Hashes of words and word runs, computed over whole Arrow batches with numpy.

A byte table says which bytes belong to words and folds A-Z to a-z; every other
byte separates words.  Bytes of 0x80 and above stand for non-ASCII characters, so
a table over single bytes is exact for word rules that treat those alike.  Work is
done in pieces of a few hundred kilobytes, so memory stays small for any text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_ONE = np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(separators: bytes) -> np.ndarray:
    """A random odd code per byte, equal for A-Z and a-z, and 0 for separators."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | _ONE
    codes[65:91] = codes[97:123]
    codes[np.frombuffer(separators, np.uint8)] = 0
    return codes


#: Words are runs of anything but ASCII white space.
SPACED = byte_codes(bytes([0x20, *range(0x09, 0x0E)]))
#: Words are runs of ASCII letters, ASCII digits and non-ASCII characters.
ALPHANUMERIC = byte_codes(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


class Words(NamedTuple):
    """Word hashes of texts ``first`` to ``last`` (exclusive) of a batch."""

    first: int
    last: int
    hashes: np.ndarray
    offsets: np.ndarray  # of each text's first word, and the end


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _hash_piece(data: np.ndarray, breaks: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start byte, hash) of each word; a word also ends at each of ``breaks``."""
    c = codes[data]
    inside = c != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[breaks] = inside[breaks]
    at = np.flatnonzero(starts)
    if not len(at):
        return at, np.empty(0, np.uint64)
    size = max(PIECE, 1 << int(len(data) - 1).bit_length())
    up, down = _powers(size)
    total = np.cumsum(c * up[: len(c)])
    before = np.where(at > 0, total[at - 1], np.uint64(0))
    after = np.append(before[1:], total[-1])
    return at, mix((after - before) * down[at])


def _cut(data: np.ndarray, start: int, codes: np.ndarray) -> int:
    """Where the piece that begins at ``start`` ends: never inside a word."""
    end = start + PIECE
    while end < len(data):
        gaps = np.flatnonzero(codes[data[end - PIECE : end]] == 0)
        if len(gaps):
            return end - PIECE + int(gaps[-1]) + 1
        end += PIECE
    return len(data)


def hash_words(texts: pa.Array, codes: np.ndarray = SPACED) -> Iterator[Words]:
    """Word hashes of a string array, a few texts at a time; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(at, at[i] + PIECE, "right")) - 1)
        j = min(j, len(texts))
        part = data[at[i] : at[j]]
        if len(part) <= PIECE:
            breaks = at[i:j] - at[i]
            where, hashes = _hash_piece(part, breaks[breaks < len(part)], codes) if len(part) else (np.empty(0, np.int64), np.empty(0, np.uint64))
            yield Words(i, j, hashes, np.append(np.searchsorted(where, breaks), len(hashes)))
        else:  # one long text
            found, start = [], 0
            while start < len(part):
                end = _cut(part, start, codes)
                found.append(_hash_piece(part[start:end], np.zeros(1, np.int64), codes)[1])
                start = end
            hashes = np.concatenate(found)
            yield Words(i, j, hashes, np.array([0, len(hashes)]))
        i = j


def runs(words: Words, k: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``k`` words, and each text's offsets in them.

    With ``short``, a text of fewer words, but not none, counts as one run.
    """
    h, off = words.hashes, words.offsets
    n = np.diff(off)
    m = np.maximum(n - k + 1, 0)
    padded = np.concatenate([h, np.zeros(k, np.uint64)])
    acc = np.zeros(len(h), np.uint64)
    for j in range(k):
        acc = acc * np.uint64(_BASE) + padded[j : j + len(h)]
    if short:
        few = np.flatnonzero((n > 0) & (n < k))
        for j in range(k) if len(few) else ():
            at = off[few] + j
            value = np.where(at < off[few + 1], padded[at], np.uint64(0))
            acc[off[few]] = value if j == 0 else acc[off[few]] * np.uint64(_BASE) + value
        m[few] = 1
    out = np.concatenate([[0], np.cumsum(m)])
    pick = np.arange(out[-1]) + np.repeat(off[:-1] - out[:-1], m)
    return mix(acc[pick]), out
