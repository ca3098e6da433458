"""The shareable log and blocks of long conversations, against direct computations."""

import datetime as dt
import json
import random

import pytest

from quarry.operators import chat_blocks, sharing


def test_share_log(spark):
    # Invented people and numbers.
    payload = {
        "id": "123.456.789-09", "output_text": 'Meu nome é Ana Lima\njoão "x" \\ ana@x.com\t12345678901', "n": 12345678901,
        "output": [{"call_id": "a@b.co", "ana@x.com": ["a@b.co", ": a@b.co", "", None, True, {"idea": "a@b.co", "x": {"id": ["a"]}}],
                    "arguments": json.dumps({"mail": "a@b.co", "user_id": "c@d.co"}), "odd": "\u0010\u0001a@b.co\u0002\u0004 \\n"}],
    }
    clean = json.loads(json.dumps(payload))
    clean["output_text"] = 'Meu nome é [NOME]\njoão "x" \\ [EMAIL]\t[CPF]'
    item = clean["output"][0]
    item["ana@x.com"] = ["[EMAIL]", ": [EMAIL]", "", None, True, {"idea": "[EMAIL]", "x": {"id": ["a"]}}]
    item["arguments"] = json.dumps({"mail": "[EMAIL]", "user_id": "[EMAIL]"})
    item["odd"] = "\u0010\u0001[EMAIL]\u0002\u0004 \\n"
    rows = [("a", None, 1, json.dumps(payload)), ("a", None, 1, json.dumps(payload)), ("b", "a", 1, '{"cut": "a@b.co'), ("c", None, 2, None), ("d", "d", 12, "{}")]
    log = spark.createDataFrame(
        [(r, p, dt.datetime(2026, 1, 1), None, u, "m", "completed", t) for r, p, u, t in rows],
        "response_id string, previous_response_id string, created_at timestamp, agent_name string, user_id long, model string, status string, payload string")
    got = {r.response_id: r for r in sharing.share_log(log, "s").collect()}
    assert len(got) == 4 and json.loads(got["a"].payload) == clean
    assert {k: r.n_redacted for k, r in got.items()} == {"a": 9, "b": 0, "c": 0, "d": 0}
    assert got["b"].payload is None and got["c"].payload is None and got["d"].payload == "{}"
    assert got["a"].user_key == got["b"].user_key and len({r.user_key for r in got.values()}) == 3
    assert got["a"].user_key != sharing.share_log(log, "t").where("response_id = 'a'").first().user_key


@pytest.mark.parametrize("run_turns", [1, 7, 4096])
def test_message_blocks_match_a_plain_loop(spark, run_turns):
    rng = random.Random(run_turns)
    texts = {}
    for conv, turns, longest in [(1, 300, 30), (2, 60, 150), (3, 40, 2), (4, 1, 500), (5, 80, 100)]:
        for turn in rng.sample(range(2 * turns), turns):
            texts[conv, turn] = rng.choice([None, "", "é" * 100, *["😀" * rng.randint(1, longest)] * 7])
    texts[4, 0] = "x" * 500
    expected, last = {}, None
    for (conv, turn), text in sorted(texts.items()):
        if text:
            if conv != last:
                last, block, size = conv, 0, 101
            if size + len(text) > 100:
                block, size = block + 1, 0
            size += len(text)
            expected.setdefault((conv, block), []).append((turn, "user", text))
    rows = [(c, t, "user", x) for (c, t), x in texts.items()]
    table = spark.createDataFrame(rows + rows[:50], "conv_id long, turn long, role string, text string")
    blocks = chat_blocks.message_blocks(table, 100, run_turns)
    got = {(r.conv_id, r.block_no): r for r in blocks.collect()}
    assert {k: [tuple(m) for m in r.messages] for k, r in got.items()} == expected
    assert all((r.first_turn, r.last_turn, r.n_turns) == (m[0][0], m[-1][0], len(m)) for k, m in expected.items() for r in [got[k]])
    request = json.loads(chat_blocks.summary_requests(blocks, "m", "Sum up").where("conv_id = 3 and block_no = 1").first().body)
    assert request == {"model": "m", "messages": [
        {"role": "system", "content": "Sum up"}, {"role": "user", "content": "\n".join(f"user: {t}" for _, _, t in expected[3, 1])}]}
