"""Exact token counts at every prefix of a text.

Cutting a text changes the tokens before the cut: a prefix need not encode to the first
tokens of the whole.  This module counts the tokens of each prefix once, so that a
question about lengths ("does it fit", "where must it be cut", "how many tokens would the
first page take") becomes a lookup in a stored array instead of another encoding.

The counts come from a recurrence over prefixes.  A sequence of tokens is what byte-pair
encoding gives if, and only if, each two neighbours are what it gives for their joined
text.  So every prefix ends in exactly one token that fits the last token of the shorter
prefix before it, and has one token more than that one.  Distinct pieces (mostly words
with the space before them) are worked out once and then looked up.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from quarry.context import read_table

#: How byte-level tokenizers cut a text into pieces that are encoded apart.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Their endings are pieces of their own only when whole.
CONTRACTIONS = {"'re", "'ve", "'ll"}
#: Tokens that a training sequence may hold.
LIMIT = 512
#: Characters split into pieces at a time.
_PART = 1 << 18
#: Distinct pieces remembered, by number and by characters.
_PIECES_HELD, _CHARS_HELD = 1 << 19, 1 << 23


class PrefixCounter:
    """Counts the tokens of every prefix of a text for one byte-level tokenizer."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        split = spec["pre_tokenizer"] or {}
        added = spec["added_tokens"]
        if (
            spec["model"]["type"] != "BPE" or spec["normalizer"] or split.get("type") != "ByteLevel"
            or not split.get("use_regex", True) or split.get("add_prefix_space")
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)
        ):
            raise ValueError("need a byte-level BPE tokenizer without normalizer, prefix space or trimmed added tokens")
        self._model = Tokenizer.from_str(definition).model
        # Bytes are written as characters of the tokenizer's own alphabet: printable bytes
        # as themselves, the others in order from U+0100 on.
        letters = pre_tokenizers.ByteLevel.alphabet()
        spare = iter(range(0x100, 0x200))
        self._alphabet = {b: chr(b) if chr(b) in letters else chr(next(spare)) for b in range(256)}
        self._special = regex.compile("|".join(regex.escape(t["content"]) for t in sorted(added, key=lambda t: -len(t["content"]))) or r"(?!)")
        # Tokens that their own text encodes to; no other stands in an encoding.
        self._names = [t for t in spec["model"]["vocab"] if [x.value for x in self._model.tokenize(t)] == [t]]
        self._endings = ahocorasick.Automaton()
        for number, name in enumerate(self._names):
            self._endings.add_word(name, (number, len(name)))
        self._endings.make_automaton()
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._starts, self._lengths, self._spaces = array("q"), array("q"), array("b")
        self._counts = array("i")
        self._pairs: dict[int, bool] = {}

    def _fits(self, before: int, token: int) -> bool:
        """Whether ``token`` can follow the token ``before``."""
        names = [self._names[before], self._names[token]]
        found = self._pairs[before << 32 | token] = [t.value for t in self._model.tokenize("".join(names))] == names
        return found

    def piece(self, text: str) -> list[int]:
        """Tokens of every prefix of a text that is encoded in one piece."""
        data = text.encode()
        last, count, pairs, done = [0], [0], self._pairs, 0
        # Tokens come in order of their ends, at each end the longest first.
        for end, (token, length) in self._endings.iter(data.decode("latin-1").translate(self._alphabet)):
            if end < done:
                continue
            start = end + 1 - length
            if start:
                pair = last[start] << 32 | token
                if not (pairs[pair] if pair in pairs else self._fits(last[start], token)):
                    continue
            last.append(token)
            count.append(count[start] + 1)
            done += 1
        if len(data) == len(text):
            counts = count[1:]
        else:  # prefixes end between characters
            counts = [count[i] for i in range(1, len(data) + 1) if i == len(data) or data[i] & 0xC0 != 0x80]
        if text in CONTRACTIONS:
            counts[1] = 2
        return counts

    def _number(self, text: str) -> int:
        found = self._numbers.get(text)
        if found is None:
            found = self._numbers[text] = len(self._numbers)
            self._starts.append(len(self._counts))
            self._lengths.append(len(text))
            self._spaces.append(text.isspace() + 2 * text[0].isspace())
            self._counts.extend(self.piece(text))
        return found

    def _part(self, text: str) -> np.ndarray:
        """Counts of a text's prefixes where none of its pieces goes on behind it."""
        if len(self._numbers) > _PIECES_HELD or len(self._counts) > _CHARS_HELD or len(self._pairs) > _PIECES_HELD:
            self._forget()
        pieces = regex.findall(PIECES, text)
        known = self._numbers
        at = np.array([known[p] if p in known else self._number(p) for p in pieces], np.int64)
        spaces = np.frombuffer(self._spaces, np.int8)[at]
        # White space before a cut is one piece, though its last character goes to the
        # next piece when more text follows.
        joined = [(k, self._number(pieces[k - 1] + pieces[k][0])) for k in np.flatnonzero((spaces[1:] >= 2) & (spaces[:-1] % 2 == 1)) + 1]
        starts, lengths, counts = (np.frombuffer(a, t) for a, t in ((self._starts, np.int64), (self._lengths, np.int64), (self._counts, np.int32)))
        size, own = lengths[at], counts[starts[at] + lengths[at] - 1]
        first = np.cumsum(size) - size
        before = np.cumsum(own, dtype=np.int32) - own
        out = counts[np.arange(len(text)) + np.repeat(starts[at] - first, size)] + np.repeat(before, size)
        for k, n in joined:
            out[first[k]] = before[k - 1] + counts[starts[n] + lengths[n] - 1]
        return out

    def _plain(self, text: str) -> np.ndarray:
        """Counts of a text's prefixes, special strings being ordinary text."""
        parts, start, total = [np.empty(0, np.int32)], 0, 0
        while start < len(text):
            cut = regex.search(r"(?<=\S)\s", text, pos=start + _PART) if len(text) - start > _PART else None
            end = cut.start() if cut else len(text)
            parts.append(self._part(text[start:end]) + np.int32(total))
            total, start = int(parts[-1][-1]), end
        return np.concatenate(parts)

    def prefixes(self, text: str) -> np.ndarray:
        """The number of tokens of ``text[:1]``, ``text[:2]`` and so on to the whole."""
        parts, start, total = [], 0, 0
        for special in self._special.finditer(text):
            counts = self._plain(text[start : special.end() - 1])
            own = special.start() - start
            end = total + (int(counts[own - 1]) if own else 0) + 1
            parts += [counts + np.int32(total), np.array([end], np.int32)]
            total, start = end, special.end()
        parts.append(self._plain(text[start:]) + np.int32(total))
        return np.concatenate(parts)


@lru_cache(1)
def _counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)


def _count(definition):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition.value)
        for batch in batches:
            held, size, first = [], 0, 0
            for i, text in enumerate(batch.column(2)):
                held.append(counter.prefixes(text.as_py()))
                size += len(held[-1])
                if size > 1 << 20 or i == batch.num_rows - 1:
                    ends = np.cumsum([0, *map(len, held)])
                    counts = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(held)))
                    yield pa.record_batch([*(c[first : i + 1] for c in batch.columns[:2]), counts], ["doc_id", "n_bytes", "prefix_tokens"])
                    held, size, first = [], 0, i + 1

    return run


def prefix_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``prefix_tokens``, the token count of every prefix, for each row.

    Element ``i`` (from 0) counts the tokens of the first ``i + 1`` characters; the last one
    counts the whole text.  ``tokenizer`` is the path of a byte-level tokenizer file, read
    where the job is started.  Strings of special tokens count as one token, as the tokenizer
    does by default; no tokens are added.  A null or empty text has an empty array.
    Repeated rows and null ids give rows of their own.  Store the result to answer later
    questions with :func:`tokens_of` and :func:`longest_prefix`.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(_count(definition), "doc_id long, n_bytes long, prefix_tokens array<int>")


def tokens_of(prefix_tokens: Column, characters: Column | None = None) -> Column:
    """Tokens of a text's first ``characters``, or of the whole text."""
    size = F.size(prefix_tokens)
    at = size if characters is None else F.least(characters, size)
    return F.coalesce(F.get(prefix_tokens, at - 1), F.lit(0)).cast("long")


def longest_prefix(prefix_tokens: Column, budget: int) -> Column:
    """Characters of the longest prefix with at most ``budget`` tokens.

    A longer prefix can have fewer tokens, so the last one that fits counts.
    """
    fits = F.transform(F.reverse(prefix_tokens), lambda n: n <= budget)
    found = F.array_position(fits, True)
    return F.when(tokens_of(prefix_tokens) <= budget, F.size(prefix_tokens)).when(found > 0, F.size(prefix_tokens) - found + 1).otherwise(0).cast("long")


def document_token_counts(spark, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and how much of it fits a training sequence.

    ``fitting_chars`` is the length of the longest beginning with at most ``LIMIT`` tokens.
    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, base_dir, "documents")
    counted = prefix_tokens(docs, tokenizer)
    n = tokens_of(F.col("prefix_tokens"))
    return counted.select(
        "doc_id", "n_bytes", n.alias("n_tokens"), (n > LIMIT).alias("over_limit"),
        longest_prefix(F.col("prefix_tokens"), LIMIT).alias("fitting_chars"),
    )
