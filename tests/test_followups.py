"""Follow-up requests, privacy reviews and version comparison, with values worked out by hand."""

import datetime as dt
import json

import pytest

from quarry.operators import agents, followups, privacy

T0 = dt.datetime(2026, 1, 1)
LOG = "response_id string, previous_response_id string, agent_name string, model string, payload string"


def test_continue_runs(spark):
    log = spark.createDataFrame([
        ("both", None, "ana", "m", None), ("both", None, "ana", "m", None),
        ("plain", "plain", None, "m", None),  # names itself: still waiting
        ("done", None, "ana", "m", None), ("next", "done", "ana", "m", None),
        ("nameless", None, "ana", "m", None), ("no reply id", None, "ana", "m", None),
    ], LOG)
    outputs = spark.createDataFrame([
        ("both", 3, "c2", "{}"), ("both", 1, "c1", '{"a":1}'), ("plain", 0, "c", "1"), ("done", 0, "c", "1"),
        ("nameless", 0, "", "1"), ("nameless", 1, "c", "1"),
    ], "response_id string, pos int, call_id string, output string")
    decisions = spark.createDataFrame(
        [("both", "q", False), ("no reply id", None, None)], "response_id string, approval_request_id string, approve boolean")
    rows = {r.response_id: r for r in followups.continue_runs(log, outputs, decisions).collect()}
    assert {k: (r.n_outputs, r.blocked) for k, r in rows.items()} == {
        "both": (2, False), "plain": (1, False), "nameless": (2, True), "no reply id": (0, True)}
    assert json.loads(rows["both"].body) == {
        "previous_response_id": "both",
        "agent_reference": {"name": "ana", "type": "agent_reference"},
        "input": [
            {"type": "function_call_output", "call_id": "c1", "output": '{"a":1}'},
            {"type": "function_call_output", "call_id": "c2", "output": "{}"},
            {"type": "mcp_approval_response", "approval_request_id": "q", "approve": False},
        ],
    }
    assert json.loads(rows["plain"].body) == {
        "previous_response_id": "plain", "model": "m",
        "input": [{"type": "function_call_output", "call_id": "c", "output": "1"}]}
    assert rows["nameless"].body is None and rows["no reply id"].body is None


def test_source_requests(spark):
    searched = json.dumps({"output": [{"type": "Web_Search_Call"}, {"type": "message"}, {"type": "web_search_call"}]})
    log = spark.createDataFrame([
        ("a", "z", None, "m", searched), ("a", "z", None, "m", searched),
        ("b", None, None, "m", '{"output":[{"type":"mcp_call"}]}'), ("c", None, None, "m", None),
    ], LOG)
    (row,) = followups.source_requests(log, "Fontes?").collect()
    assert (row.response_id, row.n_searches) == ("a", 2)
    assert json.loads(row.body) == {
        "model": "m", "input": "Fontes?", "previous_response_id": "a", "tools": [{"type": "web_search"}]}


# The people, numbers and addresses below are made up for the tests.
TEXTS = [
    (1, "chat", "ana@x.com e ANA@x.com, CPF 123.456.789-09"),
    (2, "chat", "nada"),
    (3, "chat", None),
    (4, "Chat", "12345678909 ou +55 11 98765-4321"),
    (5, "mail", ""),
]


@pytest.fixture()
def texts(spark):
    return spark.createDataFrame(TEXTS, "doc_id long, source string, text string")


def test_pii_by_source(texts):
    assert sorted(map(tuple, privacy.pii_by_source(texts).collect())) == [
        ("Chat", "CPF", 1, 1, 1), ("Chat", "TELEFONE", 1, 1, 1), ("chat", "CPF", 1, 1, 2), ("chat", "EMAIL", 2, 1, 2)]
    assert privacy.pii_by_source(texts.limit(0)).collect() == []


def test_grade_entities(spark):
    spans = spark.createDataFrame([
        ("CPF", "123.456.789-09"), ("CPF", "12345678909"), ("CPF", "12345678908"), ("CPF", "11111111111"),
        ("CPF", "123.456.789-19"), ("CPF", "000.000.001-91"), ("TELEFONE", "11 98765-4321"), ("TELEFONE", "11 3765-4321"), ("RG", "12.345.678-X"),
    ], "category string, value string")
    got = {r.value: r for r in privacy.grade_entities(spans).collect()}
    assert [v for v, r in got.items() if r.valid_cpf] == ["123.456.789-09", "12345678909", "000.000.001-91"]
    assert [v for v, r in got.items() if r.valid_cpf is None] == ["11 98765-4321", "11 3765-4321", "12.345.678-X"]
    assert min(r.confidence for r in got.values() if r.valid_cpf) > max(
        r.confidence for r in got.values() if r.valid_cpf is False)
    assert (got["11 98765-4321"].subcategory, got["11 3765-4321"].subcategory) == ("CELULAR", "FIXO")


def test_case_reports(spark, texts):
    advice = spark.createDataFrame([
        ("EMAIL", 2, "cifre"), ("CPF", 2, "apague"), ("CPF", 2, "apague"), ("EMAIL", 1, "apague"), ("RG", 0, "guarde"),
    ], "category string, priority int, advice string")
    got = {r.doc_id: r for r in privacy.case_reports(texts, advice).collect()}
    assert [tuple(s) for s in got[1].summary] == [("CPF", 1), ("EMAIL", 2)]
    assert got[1].recommendations == ["apague", "cifre"]
    assert got[1].redacted_text == "[EMAIL] e [EMAIL], CPF [CPF]"
    assert (got[2].summary, got[2].redacted_text, got[2].recommendations) == ([], "nada", [])
    assert (got[3].summary, got[3].redacted_text, got[3].recommendations) == ([], None, [])
    assert all(r.recommendations == [] for r in privacy.case_reports(texts, advice.limit(0)).collect())


def test_inventory(spark):
    day = [T0 + dt.timedelta(days=i) for i in range(4)]
    schema = "category string, value string, record string, at timestamp"
    got = privacy.inventory({
        "texts": spark.createDataFrame([
            ("CPF", "123.456.789-09", "1", day[1]), ("CPF", "12345678909", "1", day[1]), ("EMAIL", "A@x.com", "2", day[2]),
            ("TELEFONE", "+55 (11) 98765-4321", "2", day[2])], schema),
        "turns": spark.createDataFrame([("CPF", "12345678909", "1", day[0]), ("EMAIL", "a@X.com", "7:1", day[3]),
                                        ("TELEFONE", "11 98765-4321", "7:1", day[3]), ("RG", "12.345.678-x", "7:1", day[3])], schema),
    })
    assert sorted(tuple(r) for r in got.collect()) == [
        ("CPF", "12345678909", 3, 1, 1, day[0], day[1]), ("EMAIL", "a@x.com", 2, 1, 1, day[2], day[3]),
        ("RG", "12345678X", 1, 0, 1, day[3], day[3]), ("TELEFONE", "11987654321", 2, 1, 1, day[2], day[3])]


def test_compare_versions(spark):
    runs = spark.createDataFrame([
        ("a", 1, "m", T0, True, False, None), ("a", 1, "m", T0, False, True, None),
        ("a", 4, "n", T0, True, False, True), ("b", 2, "m", T0, False, True, False),
    ], "agent_name string, version int, model string, created_at timestamp, completed boolean, no_answer boolean, leaking boolean")
    got = sorted(tuple(r) for r in agents.compare_versions(runs).collect())
    assert got == [
        ("a", 1, "m", 2, 1, 1, 0, T0, T0, None, None), ("a", 4, "n", 1, 1, 0, 1, T0, T0, 1, 0.5),
        ("b", 2, "m", 1, 0, 1, 0, T0, T0, None, None)]
