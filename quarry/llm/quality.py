"""Text quality scores learned from good examples and unlabelled text.

Only some good documents are known for certain; the rest of the web holds good and
bad ones.  A small neural network is fitted to the non-negative unbiased risk of
positive-unlabelled learning: the unlabelled part's loss as negatives, less what the
estimated share of good documents contributes to it, and never below zero.

Texts are described by their form: how often each kind of character follows each
other kind, and how much words and lines repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.context import read_table
from quarry.functions.joins import bounded_broadcast
from quarry.llm.language import fold
from quarry.llm.wordhash import SPACED, hash_words

#: Rows fitted on, at most, of trusted and of unlabelled documents each.
SAMPLE = 12_000
#: Score from which a document counts as good.
THRESHOLD = 0.3
_SINGLE = b" \n.,!?|#$%&*-;:'\"()/=_<>@"
_KINDS = len(_SINGLE) + 6
_FEATURES = _KINDS * _KINDS + 5


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """A small number per byte: letters by case, digits, non-ASCII, each common sign, others."""
    kinds = np.zeros(256, np.int64)
    kinds[97:123], kinds[65:91], kinds[48:58], kinds[128:192], kinds[192:] = 1, 2, 3, 4, 5
    kinds[np.frombuffer(_SINGLE, np.uint8)] = np.arange(6, _KINDS)
    return kinds


def features(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text; zeros for a null or empty one."""
    texts = pc.fill_null(texts, "")
    out = np.zeros((len(texts), _FEATURES), np.float32)
    for words in hash_words(texts, SPACED):
        for i, (a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:], strict=True), words.first):
            data = np.frombuffer(texts[i].as_buffer(), np.uint8)
            if not len(data):
                continue
            kind = np.append(6, _kinds()[data])
            pairs = np.bincount(kind[:-1] * _KINDS + kind[1:], minlength=_KINDS * _KINDS)
            own = words.hashes[a:b]
            n = max(1, len(own))
            again = float((own[1:] == own[:-1]).sum()) / n
            pair = np.unique(own[1:] + own[:-1] * np.uint64(31)).size / n
            out[i, :-5] = np.sqrt(pairs / len(data))
            out[i, -5:] = np.unique(own).size / n, again, pair, min(len(data) / n, 50) / 10, np.log1p(n) / 10
    return out


class Network(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        return np.maximum((x - self.mean) / self.scale @ self.w1 + self.b1, 0) @ self.w2 + self.b2


def _chance(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 800, hidden: int = 32, seed: int = 1) -> Network:
    """Minimise the non-negative unbiased risk with sigmoid loss by Adam steps."""
    rng = np.random.default_rng(seed)
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 0.01
    trusted, unlabelled = (trusted - mean) / scale, (unlabelled - mean) / scale
    p = [rng.normal(0, (2 / _FEATURES) ** 0.5, (_FEATURES, hidden)), np.zeros(hidden), rng.normal(0, 0.2, hidden), np.zeros(1)]
    p = [x.astype(np.float32) for x in p]
    m, v = [np.zeros_like(x) for x in p], [np.zeros_like(x) for x in p]
    half = 512
    for step in range(1, steps + 1):
        x = np.concatenate([trusted[rng.integers(len(trusted), size=half)], unlabelled[rng.integers(len(unlabelled), size=half)]])
        inner = x @ p[0] + p[1]
        act = np.maximum(inner, 0)
        positive = _chance(act @ p[2] + p[3])  # also the loss of being taken for a negative
        steep = positive * (1 - positive) / half
        as_negative = positive[half:].mean() - prior * positive[:half].mean()
        slope = np.concatenate([-prior * steep[:half], steep[half:]])
        if as_negative >= 0:
            slope[:half] -= prior * steep[:half]
        else:  # overfitted: step back out of the negative risk
            slope = -slope
        back = slope[:, None] * p[2] * (inner > 0)
        for i, g in enumerate([x.T @ back + 1e-4 * p[0], back.sum(axis=0), act.T @ slope, slope.sum(keepdims=True)]):
            m[i] = 0.9 * m[i] + 0.1 * g
            v[i] = 0.999 * v[i] + 0.001 * g * g
            rate = 0.003 * (1 - step / (steps + 1))
            p[i] -= rate * (m[i] / (1 - 0.9**step)) / (np.sqrt(v[i] / (1 - 0.999**step)) + 1e-8)
    return Network(mean, scale, *p)


def _sample(ids: DataFrame, size: int) -> DataFrame:
    """About ``size`` ids, and no more, picked by a hash of the id."""
    share = size / max(1, ids.count())
    pick = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30))
    return (ids.where(pick) if share < 1 else ids).limit(size)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = features(batch.column(1))
        yield pa.record_batch({"trusted": batch.column(0), "x": pa.array([r.tobytes() for r in x], pa.binary())})


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network | None:
    """Fit on documents labelled good (``quality`` 1) and on ``docs`` as unlabelled text.

    The share of good documents is estimated from the labelled rows.  At most
    ``sample`` documents of either kind are used.  None if there are no good ones.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    prior = known.agg(F.avg("quality")).first()[0]
    if not prior:
        return None
    picked = _sample(known.where("quality = 1").select("doc_id"), sample).withColumn("trusted", F.lit(True)).union(
        _sample(docs.select("doc_id").where("doc_id is not null"), sample).withColumn("trusted", F.lit(False))
    )
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(bounded_broadcast(picked), "doc_id").select("trusted", "text")
    table = rows.mapInArrow(_describe, "trusted boolean, x binary").toArrow()
    x = np.frombuffer(b"".join(table["x"].to_pylist()), np.float32).reshape(-1, _FEATURES)
    trusted = table["trusted"].to_numpy()
    return fit(x[trusted], x[~trusted], min(float(prior), 0.99))


def _score(model: Network | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = model.margin(features(batch.column(1))) if model else np.zeros(batch.num_rows)
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array(_chance(z), pa.float64())})

    return run


def score_quality(docs: DataFrame, model: Network | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier good) of each whole text.

    Null and empty texts are scored like any text, from features of zero; without a
    model every score is 0.5.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_score(model), "doc_id long, score double")


def document_quality(spark, base_dir: str) -> DataFrame:
    """Quality of each document, learned from four fifths of the documents."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = fold(5) == 0
    model = learn_quality(docs.where(~held_out), labels.where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
