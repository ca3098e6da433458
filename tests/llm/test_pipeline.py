"""The whole path from raw documents to sequences, on rows made up for the test."""

import random

import corpus_pipeline
from quarry.llm.near_duplicates import keep_one_per_group

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string"


def _prose(seed: int, words: int = 60) -> str:
    """Made-up English-like text: random words from a list of common ones."""
    common = (
        "the of and to in that was his with for had you not be her on at by which have from this him but all she "
        "they were are me one their so an said them we who would been will no when there if more out up into do any "
        "your what has man could other than our some very time upon about may its only now like little then can made "
        "should did us such great before must two these see know over much down after first good men never still river "
        "garden winter mountain journey evening question window bridge market letter village harbour summer"
    ).split()
    draw = random.Random(seed)
    return " ".join(draw.choice(common) for _ in range(words))


def test_each_stage_keeps_and_drops_what_it_should(spark, tmp_dir):
    rows = [(i, _prose(i), "en" if i % 2 else None, "web", 0, "k") for i in range(1, 41)]
    base, item = _prose(5), _prose(900, 30)
    rows += [
        (50, base + " indeed", None, "web", 0, "k"),  # near copy of 5
        (6, _prose(6), None, "web", 0, "k"),  # 6, delivered twice
        (None, _prose(7), None, "web", 0, "k"),  # copy of 7 without an id
        (51, "Быстрая лиса прыгает через ленивую собаку и бежит дальше", None, "web", 0, "k"),
        (52, "12345 67890 !!!", None, "web", 0, "k"),
        (53, None, None, None, None, None),
        (54, f"{_prose(901, 20)} {item}", None, "web", 0, "k"),  # holds a benchmark item
        (55, f"{_prose(902)} write to anna.berg@example.com", None, None, 0, None),
        (56, "word " * 30000, None, "web", 0, "k"),
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    found = corpus_pipeline.run(spark, tmp_dir).collect()
    pieces = sorted((d, p, t) for r in found for d, p, t in zip(r.doc_ids, r.pieces, r.texts, strict=True))
    assert {d for d, _, _ in pieces} == {*range(1, 41), 55, 56}
    assert [(d, p) for d, p, _ in pieces if d < 50] == [(i, 0) for i in range(1, 41)]
    assert {d: t for d, _, t in pieces if d < 50} == {i: _prose(i) for i in range(1, 41)}
    assert "".join(t for d, _, t in pieces if d == 56) == "word " * 30000
    assert not any("anna.berg@example.com" in t for _, _, t in pieces)


def test_copies_without_an_id_of_their_own_are_dropped(spark):
    rows = [(None, _prose(1)), (None, _prose(1)), (3, _prose(2)), (3, _prose(2)), (None, _prose(2)), (4, None), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, key int")
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(
        map(str, spark.createDataFrame([(None, _prose(1)), (3, _prose(2)), (4, None), (5, "")], "doc_id long, text string").collect())
    )
