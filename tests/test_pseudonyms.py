"""Reversible placeholders in chats, and checks of a model's redactions."""

import json
import random
import re

from quarry.functions import pii
from quarry.operators import pseudonyms, redaction_checks

TURNS = "conv_id long, turn long, role string, text string"


def test_placeholders_follow_first_appearance_and_can_be_reversed(spark, tmp_dir):
    # Invented people and addresses.
    pool = [f"p{i}@mail.example" for i in range(40)] + [f"Me chamo Ana{chr(97 + i)} Lima." for i in range(20)] + ["123.456.789-09", "98765432100"]
    rng = random.Random(3)
    # Turn numbers far apart fall into several blocks.
    rows = [(c, t * 1500, "user", " e ".join(rng.choices(pool, k=rng.randrange(4)))) for c in (1, 2) for t in range(30)]
    rows += [(3, 0, "user", None), (3, 1, "assistant", ""), (3, 2, "user", "sem dados"), (None, 1, "user", "a@b.example")]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    safe = pseudonyms.pseudonymize_chats(turns, f"{tmp_dir}/keys")
    got = {(r.conv_id, r.turn): (r.safe_text, r.n_spans) for r in safe.collect()}

    numbers, expected, keys = {}, {}, set()
    for conv, turn, _, text in sorted(r for r in rows if r[0] and r[3] is not None):
        def put(m, conv=conv):
            value = m.group()
            kind = "EMAIL" if "@" in value else "CPF" if value[0].isdigit() else "NOME"
            seen = numbers.setdefault((conv, kind), {})
            keys.add((conv, mark := f"[{kind}_{seen.setdefault(value, len(seen) + 1)}]", value))
            return mark
        expected[conv, turn] = re.subn(r"p\d+@mail\.example|(?<=Me chamo )\w+ Lima|123\.456\.789-09|98765432100", put, text)
    assert got == expected | {(3, 0): (None, 0)}
    table = spark.read.parquet(f"{tmp_dir}/keys")
    assert {tuple(r) for r in table.select("conv_id", "placeholder", "value").collect()} == keys

    back = pseudonyms.restore_chats(safe.withColumnRenamed("safe_text", "text"), table)
    assert {tuple(r) for r in back.collect()} == {r for r in rows if r[0]}
    answer = spark.createDataFrame([(1, 0, "assistant", "[EMAIL_1] [EMAIL_999]")], TURNS)
    first = next(v for c, p, v in keys if (c, p) == (1, "[EMAIL_1]"))
    assert pseudonyms.restore_chats(answer, table).first().text == f"{first} [EMAIL_999]"


def test_faulty_redactions_are_told_apart_and_replaced(spark, tmp_dir):
    # Invented texts and replies.
    text, safe = "De a@b.example para c@d.example", "De [EMAIL] para [EMAIL]"
    a, c = ({"type": "EMAIL", "value": v} for v in ("a@b.example", "c@d.example"))

    def reply(redacted, *found):
        return json.dumps({"redacted_text": redacted, "detected_entities": list(found)})

    cases = [
        ("ok", reply(safe, a, c)), ("ok", "Aqui: " + reply(safe, a, c) + " fim"),
        ("invalid", None), ("invalid", "[]"), ("invalid", reply(None, a, c)), ("invalid", reply(safe, a, {"type": "EMAIL"})),
        ("invalid", reply(safe, a, {"type": "", "value": "c@d.example"})), ("invalid", '{"redacted_text": "x"}'),
        ("leaking", reply(text, a, c)), ("leaking", reply("De [EMAIL] para c@d.example", a)), ("leaking", reply(safe, a, c, {"type": "NOME", "value": "para"})),
        ("invented", reply(safe, a, c, {"type": "NOME", "value": "Zzyx"})),
        ("changed", reply(safe, c, a)), ("changed", reply(safe + "!", a, c)), ("changed", reply(safe, a)), ("changed", reply("De [CPF] para [EMAIL]", a, c)),
    ]
    texts = spark.createDataFrame([*((i, text) for i in range(len(cases) + 1)), (99, None)], "doc_id long, text string")
    replies = spark.createDataFrame([(i, r) for i, (_, r) in enumerate(cases)], "doc_id long, reply string")
    got = {r.doc_id: (r.status, r.safe_text) for r in redaction_checks.check_redactions(texts, replies, f"{tmp_dir}/rejected").collect()}
    assert got == {i: (s, safe) for i, (s, _) in enumerate(cases)} | {len(cases): ("invalid", safe)}
    rejected = {r.doc_id: (r.status, r.reply) for r in spark.read.parquet(f"{tmp_dir}/rejected").collect()}
    assert rejected == {i: c for i, c in enumerate(cases) if c[0] != "ok"} | {len(cases): ("invalid", None)}
    assert all(re.fullmatch(redaction_checks.MARKER, m) for m in pii.MARKERS.values())
