"""Response logs, threads, conversations, agents and function calls."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import agents, conversations, responses as R, threads, tools

T0 = dt.datetime(2026, 1, 1)


def log(spark, rows):
    return spark.createDataFrame(rows, "response_id string, previous_response_id string, payload string")


def test_response_texts(spark):
    rows = [
        ("a", None, '{"choices":[]}'),
        ("b", None, '{"choices":[{"message":{"content":null}}]}'),
        ("c", None, '{"choices":[{"message":{"content":" oi "}}]}'),
        ("d", None, '{"output_text":""}'),
        ("e", None, '{"output_text":"ola"}'),
        ("f", None, '{"output_text":"cut'),
        ("g", None, None),
        ("h", None, "[1]"),
        ("e", None, '{"output_text":"ola"}'),
    ]
    got = {r.response_id: (r.shape, r.answer) for r in R.response_texts(log(spark, rows)).collect()}
    assert got == {
        "a": ("chat", "(sem resposta)"), "b": ("chat", None), "c": ("chat", " oi "),
        "d": ("response", "(sem resposta textual)"), "e": ("response", "ola"),
        "f": ("invalid", None), "g": ("invalid", None), "h": ("invalid", None),
    }


def test_tool_items_and_calls(spark):
    payload = json.dumps({"output": [
        {"type": "message"}, {"type": "Web_Search_Call", "q": "é"}, {"type": "function_call", "name": "f"},
        {"type": "MCP_list_tools"}, {"id": 1}, {"type": "custom_tool_call", "x": None},
        {"type": "function_call", "call_id": "c", "name": "g", "arguments": "{\"nome\":\"Ana\"}"},
    ]})
    df = log(spark, [("r", None, payload)])
    items = R.tool_items(df).orderBy("item_no").collect()
    assert [(i.item_no, i.item_type) for i in items] == [(1, "Web_Search_Call"), (2, "MCP_list_tools"),
                                                         (3, "custom_tool_call")]
    assert json.loads(items[2].item_json) == {"type": "custom_tool_call", "x": None}
    calls = R.function_calls(df).orderBy("pos").collect()
    assert [(c.pos, c.call_id, c.name, c.arguments) for c in calls] == [
        (2, "", "f", "{}"), (6, "c", "g", '{"nome":"Ana"}')]


def test_decide_approvals(spark):
    rows = [
        ("a", None, '{"output":[{"type":"MCP_APPROVAL_REQUEST","id":"x","name":"search_docs","server_label":"s"},'
                    '{"type":"mcp_approval_request","id":"y","name":"other"}]}'),
        ("b", None, '{"output":[{"type":"mcp_approval_request","name":"search_docs"}]}'),
        ("c", None, '{"output":[{"type":"mcp_approval_request","id":"z","name":"rm"}]}'),
        ("d", None, '{"output":[]}'),
    ]
    got = {r.response_id: r for r in R.decide_approvals(log(spark, rows), ["search_docs"]).collect()}
    assert set(got) == {"a", "b", "c"}
    assert (got["a"].approval_request_id, got["a"].approve) == ("x", True)
    assert got["b"].approve is None and got["c"].approve is False
    open_ = {r.response_id: r.approve for r in R.decide_approvals(log(spark, rows)).collect()}
    assert open_["c"] is True and open_["b"] is None


def brute_links(edges):
    ids = dict(edges)
    out = {}
    for rid in ids:
        seen, cur, depth = set(), rid, 0
        while True:
            if cur in seen:
                out[rid] = (None, None, "cycle")
                break
            seen.add(cur)
            prev = ids[cur]
            if prev is None:
                out[rid] = (cur, depth, "ok")
                break
            if prev not in ids:
                out[rid] = (cur, depth, "orphan")
                break
            cur, depth = prev, depth + 1
    return out


def test_link_threads(spark):
    edges = [("r", None)] + [(f"c{i}", "r" if i == 0 else f"c{i-1}") for i in range(37)]
    edges += [("b1", "c3"), ("b2", "c3"), ("o1", "missing"), ("o2", "o1"),
              ("x1", "x2"), ("x2", "x1"), ("x3", "x1"), ("s", "s")]
    df = log(spark, [(a, b, "{}") for a, b in edges] + [("o2", "o1", "{}")])
    got = {r.response_id: (r.root_id, r.depth, r.status) for r in threads.link_threads(df).collect()}
    assert got == brute_links(edges)


def test_thread_summary_and_transcripts(spark):
    rows = [("r", None, T0, "ag", '{"output_text":"a"}'), ("c", "r", T0 + dt.timedelta(1), "ag2", '{"choices":[]}'),
            ("o", "gone", T0, None, "{}")]
    df = spark.createDataFrame(rows, "response_id string, previous_response_id string, created_at timestamp, "
                                     "agent_name string, payload string")
    links = threads.link_threads(df)
    s = {r.root_id: r for r in threads.thread_summary(links, df).collect()}
    assert (s["r"].n_responses, s["r"].max_depth, s["r"].agent_name, s["r"].orphan) == (2, 1, "ag", False)
    assert s["o"].orphan is True
    t = {r.root_id: r for r in threads.thread_transcripts(links, R.response_texts(df), df).collect()}
    assert [(x.depth, x.answer) for x in t["r"].turns] == [(0, "a"), (1, "(sem resposta)")]


def turns(spark):
    rows = [(1, 0, "system", "s", T0), (1, 1, "user", "u1", T0), (1, 2, "assistant", None, T0),
            (1, 3, "user", "u2", T0), (1, 3, "user", "u2", T0 + dt.timedelta(hours=1)), (1, 5, "user", "u3", T0),
            (2, 0, "user", "x", T0)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, received_at timestamp")


def test_conversation_history(spark):
    got = {(r.conv_id, r.turn): [(m.role, m.content) for m in r.messages]
           for r in conversations.conversation_history(turns(spark)).collect()}
    assert got[(1, 1)] == [("system", "s"), ("user", "u1")]
    assert got[(1, 3)] == [("system", "s"), ("user", "u1"), ("assistant", None), ("user", "u2")]
    assert len(got[(1, 5)]) == 5 and got[(2, 0)] == [("user", "x")]
    last = {(r.conv_id, r.turn): r.n_messages for r in conversations.conversation_history(turns(spark), 2).collect()}
    assert last == {(1, 1): 2, (1, 3): 2, (1, 5): 2, (2, 0): 1}


@pytest.mark.parametrize("block_turns", [1, 2, 3, 7, 4096])
def test_last_n_history_is_exact_for_any_turn_block(spark, block_turns):
    # Made-up conversations with gaps of every size, resent turns and one
    # conversation much longer than the others.
    rng = random.Random(11)
    rows = []
    for conv, length in [(1, 120), (2, 9), (3, 1)]:
        turn = 0
        for _ in range(length):
            role = rng.choice(["user", "assistant", "user", "system"])
            rows.append((conv, turn, role, f"m{conv}-{turn}", T0))
            if rng.random() < 0.1:
                rows.append((conv, turn, role, f"m{conv}-{turn}", T0 + dt.timedelta(hours=1)))
            turn += rng.choice([1, 1, 1, 2, 5, 13])
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, received_at timestamp")
    n = 4
    want = {}
    for conv in {r[0] for r in rows}:
        seq = sorted({(r[1], r[2], r[3]) for r in rows if r[0] == conv})
        for i, (turn, role, _) in enumerate(seq):
            if role == "user":
                want[(conv, turn)] = [(ro, tx) for _, ro, tx in seq[max(0, i - n + 1):i + 1]]
    got = {(r.conv_id, r.turn): [(m.role, m.content) for m in r.messages]
           for r in conversations.conversation_history(df, n, block_turns=block_turns).collect()}
    assert got == want


def test_agent_resolution(spark):
    versions = spark.createDataFrame([
        ("a", 1, T0, "m1", None, None), ("a", 3, T0 + dt.timedelta(2), "m3", "i", ["t"]),
        ("a", 2, T0 + dt.timedelta(2), "m2", None, None),
    ], "name string, version int, created_at timestamp, model string, instructions string, tools array<string>")
    reqs = spark.createDataFrame([
        ("q1", "a", T0 - dt.timedelta(1)), ("q2", "a", T0 + dt.timedelta(1)), ("q3", "a", T0 + dt.timedelta(3)),
        ("q4", None, T0), ("q5", "zz", T0),
    ], "response_id string, agent_name string, created_at timestamp")
    latest = {r.response_id: r.version for r in agents.resolve_latest(reqs, versions).collect()}
    assert latest == {"q1": 3, "q2": 3, "q3": 3, "q4": None, "q5": None}
    asof = {r.response_id: r.version for r in agents.resolve_as_of(reqs, versions).collect()}
    assert asof == {"q1": None, "q2": 1, "q3": 3, "q4": None, "q5": None}


def test_merge_versions_is_idempotent(spark, tmp_dir):
    cols = "name string, version int, created_at timestamp, model string, instructions string, tools array<string>"
    b0 = spark.createDataFrame([("a", 1, T0, "m", None, None)], cols)
    b1 = spark.createDataFrame([("a", 2, T0, "m2", "i", ["x"]), ("b", 1, T0, "m", None, None)], cols)
    path = f"{tmp_dir}/catalogue"
    agents.merge_versions(spark, b0, path)
    agents.merge_versions(spark, b1, path)
    first = sorted((r.name, r.version, r.is_latest) for r in agents.read_catalogue(spark, path).collect())
    agents.merge_versions(spark, b1, path)
    again = sorted((r.name, r.version, r.is_latest) for r in agents.read_catalogue(spark, path).collect())
    assert first == again == [("a", 1, False), ("a", 2, True), ("b", 1, True)]


def test_run_tools_and_lookup(spark):
    calls = spark.createDataFrame([
        ("r", 0, "c0", "consultar_idade", '{"nome": "Ana"}'),
        ("r", 1, "c1", "consultar_idade", '{"nome": "Zé"}'),
        ("r", 2, "c2", "consultar_idade", "[1]"),
        ("r", 3, "c3", "outra", "{}"),
    ], "response_id string, pos int, call_id string, name string, arguments string")
    ages = spark.createDataFrame([("Ana", 30, 5), ("ana", None, 1)], "name string, age int, count long")
    out = {r.pos: json.loads(r.output) for r in tools.run_tools(
        calls, {"consultar_idade": tools.age_lookup_tool(ages)}).collect()}
    assert out == {0: {"nome": "Ana", "idade": 30, "contagem": 5}, 1: {"nome": "Zé", "idade": None, "contagem": None},
                   2: {"error": "Argumentos invalidos"}, 3: {"error": "Funcao nao suportada: outra"}}
    en = {r.pos: (r.name, r.age, r.found) for r in tools.enrich_lookup(calls, ages).collect()}
    assert en == {0: ("Ana", 30, True), 1: ("Zé", None, False)}


def test_stats_functions(spark):
    calls = spark.createDataFrame([("r", 0, "", "f", "x", "ag"), ("r", 1, "c", "f", "{}", "ag")],
                                  "response_id string, pos int, call_id string, name string, arguments string, "
                                  "agent_name string")
    r = R.function_call_stats(calls).first()
    assert (r.calls, r.missing_call_id, r.bad_arguments) == (2, 1, 1)
    assert calls.where(F.col("arguments") == "x").count() == 1
