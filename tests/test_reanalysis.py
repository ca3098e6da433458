"""Empty image analyses are sent once to the fallback analyzer."""

from pyspark.sql import functions as F

from quarry.operators import analysis as A
from quarry.operators.reanalysis import finish_analyses


def test_each_empty_result_is_sent_once(spark, tmp_dir):
    # Made-up results: c to e are empty, g had its logged retry, h fails at first.
    rows = [
        ("c", "c.jpg", "custom", 0, "{}"),
        ("e", "e.jpg", "custom", 0, '{"contents":[]}'),
        ("f", "f.jpg", "custom", 0, '{"contents":[{"markdown":"x"}]}'),
        ("g", "g.jpg", "custom", 0, None),
        ("g", "g.jpg", "prebuilt-document", 1, '{"contents":[]}'),
        ("h", None, "custom", 0, "{cut"),
    ]
    results = spark.createDataFrame(rows, "result_id string, image_path string, analyzer_id string, analyzed_at int, payload string")
    final = A.merge_fallback(results.withColumn("analyzed_at", F.timestamp_seconds("analyzed_at")))
    answers = {"c": '{"contents":[{"markdown":"found"}]}', "e": "{}"}
    sent = []

    def analyze(todo):
        ids = [r.result_id for r in todo.collect()]
        sent.append(sorted(ids))
        return spark.createDataFrame([(i, answers.get(i)) for i in ids], "result_id string, payload string")

    def run(n):
        out = finish_analyses(final, analyze, f"{tmp_dir}/answers", f"{tmp_dir}/empty-{n}")
        return {r.result_id: (r.analyzer_id, r.retried, r.has_content, r.summary) for r in out.collect()}

    first = run(1)
    assert first == {
        "c": ("prebuilt-document", True, True, "found"),
        "e": ("prebuilt-document", True, False, None),
        "f": ("custom", False, True, "x"),
        "g": ("prebuilt-document", False, False, None),
        "h": ("custom", False, False, None),
    }
    assert {r.result_id for r in spark.read.parquet(f"{tmp_dir}/empty-1").collect()} == {"e", "g", "h"}
    answers["h"] = '{"contents":[{}]}'
    assert run(2) == first | {"h": ("prebuilt-document", True, True, None)}
    assert run(3)["h"][1]
    assert sent == [["c", "e", "h"], ["h"], []]
