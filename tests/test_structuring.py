"""JSON recovery, analysis envelopes, field values and tool choice."""

import json

import pytest
from pyspark.sql import functions as F

from quarry.operators import analysis as A
from quarry.operators import tools

# text -> (tool JSON result, model JSON result); None means the row's status is not ok.
RECOVERY = [
    ('{"a":1}', {"a": 1}, {"a": 1}),
    ('here: {"a":1} done', {"a": 1}, {"a": 1}),
    ('42 is it {"a":1}', {"a": 1}, {"a": 1}),
    ('[{"a":1}]', [{"a": 1}], {"a": 1}),
    ('x [{"a":1}] y', {"a": 1}, {"a": 1}),
    ('x [{"a":1},{"b":2}]', "invalid", "invalid"),
    ("x [1,2] y", [1, 2], "invalid"),
    ("{bad} [1,2]", "invalid", "invalid"),
    ("} [1] {", [1], "invalid"),
    ('{"a":1} {"b":2}', "invalid", "invalid"),
    ("42", 42, "invalid"),
    ("null", None, "invalid"),
    ('An error occurred invoking t: {"a":1}', "tool_error", {"a": 1}),
    ('{"a": NaN}', "invalid", "invalid"),
    ('{"a":1,"a":2}', "invalid", "invalid"),
]


def test_recover_tool_json(spark):
    df = spark.createDataFrame([(str(i), t) for i, (t, _, _) in enumerate(RECOVERY)] + [("n", None)],
                               "result_id string, text string")
    got = {r.result_id: r for r in tools.recover_tool_json(df).collect()}
    assert got["n"].status == "empty"
    for i, (text, want, _) in enumerate(RECOVERY):
        r = got[str(i)]
        if want in ("invalid", "tool_error"):
            assert r.status == want and r.value is None, text
        else:
            assert r.status == "ok" and json.loads(r.value) == want, text
    assert got["11"].json_type == "null" and got["10"].json_type == "number"
    assert got["6"].json_type == "array" and got["0"].json_type == "object"


def test_recover_model_json(spark):
    rows = [(str(i), t) for i, (t, _, _) in enumerate(RECOVERY)]
    rows.append(("e", 'Segue:\n```json\n{"redacted_text": "[CPF]", "detected_entities": '
                      '[{"type": "CPF", "value": "1"}, 7]}\n```'))
    df = spark.createDataFrame(rows, "response_id string, answer string")
    got = {r.response_id: r for r in tools.recover_model_json(df).collect()}
    for i, (text, _, want) in enumerate(RECOVERY):
        assert got[str(i)].status == ("invalid" if want == "invalid" else "ok"), text
    e = got["e"]
    assert e.status == "ok" and e.redacted_text == "[CPF]"
    assert [tuple(x) for x in e.detected_entities] == [("CPF", "1"), (None, None)]


ENVELOPES = [
    ('{"summary":"s","contents":[{"summary":"c"}]}', True, 1, "s"),
    ('{"summary":" ","contents":[{"markdown":"m"}]}', True, 1, "m"),
    ('{"summary":5,"result":{"summary":"r"}}', False, 0, "r"),
    ('{"contents":[],"result":{"contents":[{"summary":"n"}]}}', True, 0, "n"),
    ('{"result":{"contents":[{"markdown":"m"}]}}', True, 1, None),
    ('{"contents":[7,{"summary":"c"}]}', True, 1, None),
    ('{"contents":"x","result":{"contents":[{}]}}', True, 1, None),
    ("{}", False, 0, None),
    ("not json", False, 0, None),
]


def test_envelopes(spark):
    df = spark.createDataFrame([(str(i), "a", p) for i, (p, *_r) in enumerate(ENVELOPES)],
                               "result_id string, analyzer_id string, payload string")
    items = {}
    for r in A.analysis_contents(df).collect():
        items[r.result_id] = items.get(r.result_id, 0) + 1
    summaries = {r.result_id: r.summary for r in A.analysis_summaries(df).collect()}
    has = {r.result_id: r.h for r in A.parsed(df).select("result_id", A.has_content().alias("h")).collect()}
    for i, (p, want_has, want_items, want_summary) in enumerate(ENVELOPES):
        assert has[str(i)] == want_has, p
        assert items.get(str(i), 0) == want_items, p
        assert summaries[str(i)] == want_summary, p


FIELDS = [
    ('{"valueNumber":2,"valueString":"a"}', "valueString", "a"),
    ('{"valueString":null,"valueNumber":2}', "valueString", None),
    ('{"value_string":"a","valueBoolean":false}', "valueBoolean", False),
    ('{"valueArray":[{"valueString":"a"}]}', "valueArray", [{"valueString": "a"}]),
    ('{"confidence":0.5}', None, {"confidence": 0.5}),
    ("7", None, 7),
]


def test_field_values(spark):
    payload = '{"contents":[{"fields":{%s}}]}' % ",".join(f'"f{i}":{f}' for i, (f, _, _) in enumerate(FIELDS))
    df = spark.createDataFrame([("r", "a", payload)], "result_id string, analyzer_id string, payload string")
    got = {r.field_name: r for r in A.analysis_fields(df).collect()}
    for i, (f, key, val) in enumerate(FIELDS):
        assert got[f"f{i}"].value_key == key, f
        assert json.loads(got[f"f{i}"].value) == val, f


def test_field_schema(spark):
    payload = json.dumps({"contents": [{"fields": {
        "descricao": {"valueString": "d"},
        "tags": {"valueArray": [{"valueString": "a"}, "b"]},
        "preco": {"valueString": "caro"},
        "quantidade": {"valueNumber": 3.0},
    }}]})
    df = spark.createDataFrame([("r", payload), ("s", "{}")], "result_id string, payload string")
    got = {r.result_id: r for r in A.apply_field_schema(df).collect()}
    r = got["r"]
    assert (r.descricao, r.tags, r.preco, r.quantidade) == ("d", ["a", "b"], None, 3)
    assert r.missing == [] and r.mistyped == ["preco"]
    assert got["s"].missing == ["descricao", "preco", "quantidade", "tags"]


def test_merge_fallback(spark):
    rows = [
        ("a", "p", "custom", "2026-01-01 00:00:00", '{"contents":[]}'),
        ("a", "p", "prebuilt-document", "2026-01-01 00:01:00", '{"contents":[]}'),
        ("b", "p", "custom", "2026-01-01 00:00:00", '{"contents":[{}]}'),
        ("b", "p", "prebuilt-document", "2026-01-01 00:01:00", '{"contents":[{}]}'),
        ("c", "p", "custom", "2026-01-01 00:00:00", "{}"),
        ("d", "p", "prebuilt-document", "2026-01-01 00:00:00", "{}"),
    ]
    df = spark.createDataFrame(rows, "result_id string, image_path string, analyzer_id string, analyzed_at string, "
                                     "payload string").withColumn("analyzed_at", F.to_timestamp("analyzed_at"))
    got = {r.result_id: r for r in A.merge_fallback(df).collect()}
    assert (got["a"].analyzer_id, got["a"].fallback_used, got["a"].needs_retry) == ("prebuilt-document", True, False)
    assert (got["b"].analyzer_id, got["b"].fallback_used) == ("custom", False)
    assert (got["c"].needs_retry, got["c"].fallback_used) == (True, False)
    assert (got["d"].needs_retry, got["d"].fallback_used) == (False, False)


def test_retry_empty_runs_the_analyzer_on_empty_results_only(spark):
    rows = [
        ("c", "img/c.jpg", "custom", "2026-01-01 00:00:00", "{}"),
        ("e", "img/e.jpg", "custom", "2026-01-01 00:00:00", '{"contents":[]}'),
        ("f", "img/f.jpg", "custom", "2026-01-01 00:00:00", '{"contents":[{"markdown":"x"}]}'),
    ]
    df = spark.createDataFrame(rows, "result_id string, image_path string, analyzer_id string, analyzed_at string, "
                                     "payload string").withColumn("analyzed_at", F.to_timestamp("analyzed_at"))
    seen = []

    def analyze(todo):
        seen.extend(r.result_id for r in todo.collect())
        # A stand-in analyzer: it finds content for c and returns nothing for e.
        return todo.where("result_id = 'c'").select("result_id", F.lit('{"result":{"contents":[{}]}}').alias("payload"))

    got = {r.result_id: r for r in A.retry_empty(A.merge_fallback(df), analyze).collect()}
    assert sorted(seen) == ["c", "e"]
    assert (got["c"].analyzer_id, got["c"].has_content, got["c"].fallback_used, got["c"].needs_retry) == (
        "prebuilt-document", True, True, False)
    assert (got["e"].analyzer_id, got["e"].fallback_used, got["e"].needs_retry) == ("custom", False, True)
    assert (got["f"].analyzer_id, got["f"].fallback_used, got["f"].needs_retry) == ("custom", False, False)


@pytest.mark.parametrize("names,choice,status", [
    (["redact_pii_from_document", "redact_pii_from_text"], "redact_pii_from_text", "preferred"),
    (["find_pii", "redact_pii_from_document"], "redact_pii_from_document", "preferred"),
    (["translate", "Personally_Identifiable", "find_pii"], "Personally_Identifiable", "matched"),
    (["translate", " PII-Scan "], " PII-Scan ", "matched"),
    (["translate"], None, "no_match"),
])
def test_select_tools(spark, names, choice, status):
    df = spark.createDataFrame([("s", i, n) for i, n in enumerate(names)], "server_id string, pos int, tool_name string")
    r = tools.select_tools(df).first()
    assert (r.tool_name, r.status) == (choice, status)


def test_tool_result_texts(spark):
    rows = [("r", 1, "b"), ("r", 0, "a"), ("r", 0, "a"), ("r", 2, ""), ("r", 3, None), ("r", 4, " "),
            ("s", 0, None)]
    df = spark.createDataFrame(rows, "result_id string, pos int, text string").withColumn(
        "server_id", F.lit("x")).withColumn("tool_name", F.lit("t"))
    got = {r.result_id: r for r in tools.tool_result_texts(df).collect()}
    assert (got["r"].text, got["r"].n_parts) == ("a\nb\n ", 3)
    assert (got["s"].text, got["s"].n_parts) == (None, 0)
