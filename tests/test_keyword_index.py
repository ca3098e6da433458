"""The stored keyword index against a direct computation, through changes and merges."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quarry.operators import keyword_index as KI

CHANGE = "doc_id long, text string, version int, deleted boolean"


@pytest.fixture(scope="module")
def prose():
    """Made-up texts over a vocabulary with common and rare words, with repeats and odd ones."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    text = lambda: " ".join(rng.choices(words, [1 / (i + 1) for i in range(300)], k=rng.randint(1, 60)))
    texts = [text() for _ in range(300)]
    return {**dict(enumerate(texts)), 300: texts[7], 301: "", 302: None, 303: "...", 304: texts[7]}


def ranked(hits):
    found = {}
    for r in sorted(hits.collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(((r.doc_id, r.chunk_no), r.score))
    return found


def same(got, want):
    assert got.keys() == want.keys()
    for q, hits in want.items():
        assert [key for key, _ in got[q]] == [key for key, _ in hits], q
        assert all(abs(a - b) < 1e-5 for (_, a), (_, b) in zip(got[q], hits, strict=True))


def test_a_batch_that_was_cut_off_is_applied_again(spark, tmp_dir):
    path = f"{tmp_dir}/index"
    first = spark.createDataFrame([(1, "one fox", 1, False), (2, "two dogs", 1, False)], CHANGE)
    KI.apply_changes(spark, path, first)
    # Tables of a second segment without its totals, as after a lost application.
    first.withColumn("text", F.lit("broken")).write.parquet(f"{path}/documents/segment=1")
    asked = spark.createDataFrame([(1, "fox")], "item_id long, text string")
    assert ranked(KI.rank_chunks(spark, path, asked).hits).keys() == {1}
    KI.apply_changes(spark, path, spark.createDataFrame([(1, "a hare", 2, False)], CHANGE))
    assert not ranked(KI.rank_chunks(spark, path, asked).hits)


def test_common_words_alone_read_fewer_postings(spark, tmp_dir, prose):
    """With a rare word the common ones are looked up only where they can matter."""
    path = f"{tmp_dir}/index"
    texts = {i: "common words here" + (" rare" * (i % 400 == 3)) for i in range(4000)}
    KI.apply_changes(spark, path, spark.createDataFrame([(i, t, 1, False) for i, t in texts.items()], CHANGE))
    found = KI.rank_chunks(spark, path, spark.createDataFrame([(1, "rare common words")], "item_id long, text string"), 10, measure=True)
    assert [r.doc_id for r in found.hits.orderBy("rank").collect()] == [i for i in texts if i % 400 == 3]
    assert found.read < found.postings / 2


def test_a_search_stores_no_row_for_each_query_and_chunk(spark, tmp_dir, monkeypatch):
    path, folder = f"{tmp_dir}/index", f"{tmp_dir}/search"
    monkeypatch.setattr(KI, "new_work_dir", lambda *_: folder)
    KI.apply_changes(spark, path, spark.createDataFrame([(i, f"both words x{i % 7}", 1, False) for i in range(1000)], CHANGE))
    asked = spark.createDataFrame([(i, f"both words x{i % 5}") for i in range(50)], "item_id long, text string")
    hits = KI.rank_chunks(spark, path, asked, 3).hits.where("query_id = 8").orderBy("rank").collect()
    assert [r.doc_id for r in hits] == [3, 10, 17]
    assert all(spark.read.parquet(str(table)).count() < 1000 for table in Path(folder).iterdir())
