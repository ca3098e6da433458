"""The stored vector index against exact search, on made-up vectors around topics."""

import numpy as np

from quarry.operators import vector_index as VI


def test_an_eighth_of_the_cells_finds_nine_of_ten_neighbours(spark, tmp_dir):
    rng = np.random.default_rng(5)
    topics = rng.normal(size=(40, 18))
    v = topics[rng.integers(0, 40, 4000)] + rng.normal(scale=0.3, size=(4000, 18))
    odd = [(5000, None), (5001, [0.0] * 18), (5002, [1.0, None] * 9), (5003, [float("nan")] * 18), (5004, [1.0, 2.0]), (5005, [2.0, 4.0])]
    items = spark.createDataFrame([*((i, x.tolist()) for i, x in enumerate(v)), *odd], "vec_id long, embedding array<double>")
    VI.build(items, tmp_dir)
    asked = items.where("vec_id % 100 = 0 or vec_id > 5000").withColumnRenamed("vec_id", "query_id")
    n_cells = spark.read.parquet(f"{tmp_dir}/model").where("centre is not null").count()
    rows = VI.search(spark, tmp_dir, asked, 10, probes=n_cells // 8).collect()

    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    found = {(r.query_id, r.id): r for r in rows}
    assert len(found) == len(rows) and {r.query_id for r in rows} == {*range(0, 4000, 100), 5000 + 4, 5000 + 5}
    close = {(q, int(i)) for q in range(0, 4000, 100) for i in np.argsort(-(unit @ unit[q]), kind="stable")[:10]}
    assert len(close & found.keys()) >= 0.9 * len(close)
    assert all(abs(r.score - unit[q] @ unit[i]) < 1e-9 for (q, i), r in found.items() if q < 4000)
    # Vectors of another length are compared with each other; equal scores go by id.
    assert [r.id for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == 5004] == [5004, 5005]


def test_few_equal_and_no_vectors(spark, tmp_dir):
    items = spark.createDataFrame([(i, [1.0, 0.0, 0.0]) for i in range(5)], "vec_id long, embedding array<float>")
    asked = items.limit(1).withColumnRenamed("vec_id", "query_id")
    VI.build(items, f"{tmp_dir}/equal")
    assert [r.id for r in VI.search(spark, f"{tmp_dir}/equal", asked, 3).orderBy("rank").collect()] == [0, 1, 2]
    VI.build(items.limit(0), f"{tmp_dir}/none")
    assert VI.search(spark, f"{tmp_dir}/none", asked, 3).count() == 0


def test_each_cell_offers_its_own_candidates(spark, tmp_dir):
    """Vectors without topics: the neighbours of a question lie in many cells."""
    v = np.random.default_rng(6).normal(size=(3000, 16))
    items = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    VI.build(items, tmp_dir)
    asked = items.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    rows = VI.search(spark, tmp_dir, asked, 10, probes=1000, candidates=20).collect()
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    close = {(q, int(i)) for q in range(0, 3000, 50) for i in np.argsort(-(unit @ unit[q]), kind="stable")[:10]}
    assert len(close & {(r.query_id, r.id) for r in rows}) >= 0.9 * len(close)
