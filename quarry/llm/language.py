"""Language identification by rank-order profiles of letter n-grams.

A profile is a ranked list of the most frequent runs of one to three letters, where
anything but letters counts as one space.  A text gets the language whose profile is
least out of place: the sum, over the text's own most frequent n-grams, of how far the
ranks lie apart, with a fixed penalty for n-grams the language's profile lacks.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.context import read_table

#: N-grams in a profile.
LENGTH = 400
UNKNOWN = "und"
#: Share of a text's letters in the scripts of a language, at least, for the text to be in it.
LEAST_KNOWN = 0.3
#: Most frequent letters of a language that tell its scripts.
SCRIPT_LETTERS = 10
_PIECE = 1 << 18
#: Codes below this one are single letters.
_PAIR = 1 << 21


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _grams(texts: pa.Array) -> Iterator[np.ndarray]:
    """The codes of all n-grams of each text; none for a text without letters."""
    texts = pc.binary_join_element_wise(pc.utf8_lower(pc.fill_null(texts, "")), "", "\n")
    ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False))
    i = 0
    while i < len(texts):
        start = ends[i - 1] if i else 0
        j = max(i + 1, int(np.searchsorted(ends, start + _PIECE)))
        code = np.frombuffer("".join(texts[i:j].to_pylist()).encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        code[~_letters()[code]] = 0
        gap = code == 0
        for a, b in zip([0, *(ends[i : j - 1] - start)], ends[i:j] - start, strict=True):
            c = code[a:b]
            keep = ~gap[a:b]
            if not keep.any():
                yield np.empty(0, np.int64)
                continue
            keep[1:] |= keep[:-1]
            c = np.append(0, c[keep])
            pairs = c[:-1] << 21 | c[1:]
            triples = c[:-2] << 42 | pairs[1:]
            yield np.concatenate([c[c > 0], pairs, triples])
        i = j


def _added(seen: list[tuple[np.ndarray, np.ndarray]], more: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams and their counts, from earlier counts and new occurrences."""
    parts = [*seen, np.unique(np.concatenate([np.empty(0, np.int64), *more]), return_counts=True)]
    grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([c for _, c in parts]), len(grams)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts per language, added up over each batch."""
    for batch in batches:
        langs = batch.column(0)
        for lang in pc.unique(langs):
            seen: list[tuple[np.ndarray, np.ndarray]] = []
            own: list[np.ndarray] = []
            for grams in _grams(batch.column(1).filter(pc.equal(langs, lang))):
                own.append(grams)
                if len(grams) > _PIECE or len(own) >= 128:
                    seen, own = [_added(seen, own)], []
            grams, counts = _added(seen, own)
            yield pa.record_batch({"lang": pa.repeat(lang, len(grams)), "gram": pa.array(grams), "n": pa.array(counts)})


def learn_profiles(examples: DataFrame, lang_column: str = "lang", text_column: str = "text") -> dict[str, list[int]]:
    """Ranked n-gram codes per language, counted over all rows with a language and a text."""
    rows = examples.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).cast("string").alias("text"))
    counts = rows.where("lang is not null and text is not null").mapInArrow(_count, "lang string, gram long, n long")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", rank).where(F.col("rank") <= LENGTH)
    profiles: dict[str, list[int]] = {}
    for r in top.orderBy("lang", "rank").collect():  # LENGTH rows per language
        profiles.setdefault(r.lang, []).append(r.gram)
    return profiles


def _judge(profiles: dict[str, list[int]]):
    """Language and score of one text's n-grams."""
    langs = sorted(profiles)
    known = np.unique(np.concatenate([np.empty(0, np.int64), *[np.array(profiles[x]) for x in langs]]))
    ranks = np.full((len(langs), len(known) + 1), -1)
    for i, lang in enumerate(langs):
        ranks[i, np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))

    def one(grams: np.ndarray) -> tuple[str, float]:
        if not len(grams) or not langs:
            return UNKNOWN, 0.0
        found, counts = np.unique(grams, return_counts=True)
        top = found[np.argsort(-counts, kind="stable")[:LENGTH]]
        at = np.minimum(np.searchsorted(known, top), len(known) - 1)
        place = np.where(known[at] == top, ranks[:, at], -1)
        apart = np.where(place < 0, LENGTH, np.abs(place - np.arange(len(top)))).sum(axis=1)
        best = int(np.argmin(apart))
        rest = np.delete(apart, best)
        second = int(rest.min()) if len(rest) else LENGTH * len(top)
        return langs[best], second / max(1, second + int(apart[best])) if second else 0.5

    return one


def _identify(profiles: dict[str, list[int]]):
    one = _judge(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [one(g) for g in _grams(batch.column(1))]
            yield pa.record_batch({
                "doc_id": batch.column(0),
                "lang_pred": pa.array([x for x, _ in found], pa.string()),
                "score": pa.array([x for _, x in found], pa.float64()),
            })

    return run


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for each row of ``docs``, from its whole text.

    The score is the runner-up's distance as a share of both distances: 0.5 for a draw,
    towards 1 for a clear case.  Draws go to the first language by name.  A text that is
    null or has no letter, or any text when no profile was learned, is ``und`` with
    score 0.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_identify(profiles), "doc_id long, lang_pred string, score double")


@lru_cache(maxsize=None)
def _script(letter: int) -> str:
    """The script of a letter, which its name begins with."""
    return unicodedata.name(chr(letter), "").partition(" ")[0]


def _told(profiles: dict[str, list[int]], text_at: int):
    """The rows whose text is written as the nearest of the profiles' languages is."""
    one = _judge(profiles)
    scripts = {lang: {_script(g) for g in [g for g in grams if g < _PAIR][:SCRIPT_LETTERS]} for lang, grams in profiles.items()}

    def told(grams: np.ndarray) -> bool:
        lang = one(grams)[0]
        letters, counts = np.unique(grams[grams < _PAIR], return_counts=True)
        known = [_script(x) in scripts.get(lang, ()) for x in letters.tolist()]
        return lang != UNKNOWN and counts @ np.array(known) >= LEAST_KNOWN * counts.sum()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_at).cast(pa.string())
            yield batch.filter(pa.array([told(g) for g in _grams(texts)], pa.bool_()))

    return run


def with_language(docs: DataFrame) -> DataFrame:
    """``docs`` without those that are in none of the languages that its rows name.

    Profiles are learned from the rows that name their language.  A text goes if it is
    null, has no letter, or has less than ``LEAST_KNOWN`` of its letters in the scripts of the
    language next to it.  A few words tell a language's scripts, so the rule is the same for
    any amount of text.  Where no row names a language, every text with a letter stays.
    """
    profiles = learn_profiles(docs)
    if not any(profiles.values()):
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    return docs.mapInArrow(_told(profiles, docs.columns.index("text")), docs.schema)


def fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark, base_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the documents."""
    docs = read_table(spark, base_dir, "documents")
    held_out = fold(3) == 1
    found = identify_languages(docs, learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
