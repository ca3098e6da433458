"""Personal-data spans: golden sentences, laws and a brute-force comparison."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions import pii
from quarry.operators import cleaning, privacy
from quarry.plans import privacy as plans

# Three sample sentences, word for word as they are commonly used to try out redaction; people and numbers are invented.
SENTENCES = [
    "Meu nome e Carlos Silva. Meu CPF e 123.456.789-09, meu e-mail e carlos.silva@contoso.com "
    "e meu telefone e +55 11 91234-5678.",
    "Meu nome e Ana Souza, meu CPF e 987.654.321-00, meu e-mail e ana.souza@contoso.com "
    "e meu telefone e +55 11 99876-5432.",
    "Meu nome e Mariana Lima. Meu CPF e 321.654.987-00, meu e-mail e mariana.lima@contoso.com "
    "e meu telefone e +55 11 95555-1111.",
]


def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_sample_sentences(spark):
    rows = privacy.detect_pii(docs(spark, SENTENCES)).orderBy("doc_id", "offset").collect()
    got = [(r.doc_id, r.category, r.value, r.offset, r.length) for r in rows]
    assert got == [
        (0, "CPF", "123.456.789-09", 35, 14), (0, "EMAIL", "carlos.silva@contoso.com", 64, 24),
        (0, "TELEFONE", "+55 11 91234-5678", 106, 17),
        (1, "CPF", "987.654.321-00", 32, 14), (1, "EMAIL", "ana.souza@contoso.com", 61, 21),
        (1, "TELEFONE", "+55 11 99876-5432", 100, 17),
        (2, "CPF", "321.654.987-00", 35, 14), (2, "EMAIL", "mariana.lima@contoso.com", 64, 24),
        (2, "TELEFONE", "+55 11 95555-1111", 106, 17),
    ]


def test_redaction_of_first_sentence(spark):
    out = privacy.redact_pii(docs(spark, SENTENCES[:1])).first()
    assert out.redacted_text == "Meu nome e Carlos Silva. Meu CPF e [CPF], meu e-mail e [EMAIL] e meu telefone e [TELEFONE]."
    full = privacy.redact_pii(docs(spark, SENTENCES[:1]), full=True).first()
    assert full.redacted_text == "Meu nome e [NOME]. Meu CPF e [CPF], meu e-mail e [EMAIL] e meu telefone e [TELEFONE]."


def test_odd_rows(spark):
    texts = [None, "", "sem dados", "RG 12.345.678-X e RG 12.345.678-9", "é123.456.789-09",
             "😀 ana@x.com e ana@x.com", "1234567890123", "tel (11) 3456-7890 fim"]
    rep = {r.doc_id: r for r in privacy.privacy_report(docs(spark, texts), copy_cols=()).collect()}
    assert rep[0].status == "error" and rep[0].redacted_text is None and rep[0].n_total == 0
    assert rep[1].status == "clean" and rep[1].redacted_text == ""
    assert rep[2].status == "clean" and rep[2].redacted_text == "sem dados"
    assert rep[3].n_rg == 2
    assert rep[4].n_cpf == 1
    assert rep[5].n_email == 2
    assert rep[6].n_total == 0  # 13 digits: no CPF inside a longer digit run
    assert rep[7].n_phone == 1
    spans = privacy.detect_pii(docs(spark, texts)).where("doc_id = 5").orderBy("offset").collect()
    assert [(s.offset, s.length) for s in spans] == [(2, 9), (14, 9)]  # emoji is one code point


def test_mask_keeps_length_and_is_idempotent(spark):
    d = docs(spark, SENTENCES + ["x 111.222.333-44 y"])
    m = privacy.mask_pii(d)
    again = privacy.mask_pii(m.select("doc_id", F.col("masked_text").alias("text")))
    j = d.join(m, "doc_id").join(again.withColumnRenamed("masked_text", "m2").withColumnRenamed("n_spans", "n2"),
                                 "doc_id")
    for r in j.collect():
        assert len(r.text) == len(r.masked_text)
        assert r.m2 == r.masked_text and r.n2 == 0


def test_redaction_is_idempotent(spark):
    red = privacy.redact_pii(docs(spark, SENTENCES))
    again = privacy.redact_pii(red.select("doc_id", F.col("redacted_text").alias("text")))
    assert all(len(r.detected_entities) == 0 for r in again.collect())


# --- brute force: every substring against each category, then the overlap rule ---

PATTERNS = {
    "EMAIL": re.compile(pii.EMAIL),
    "CPF": re.compile(pii.CPF),
    "RG": re.compile(pii.RG),
    "TELEFONE": re.compile(pii.PHONE),
}


def brute_spans(text):
    cands = []
    n = len(text)
    for i in range(n):
        for j in range(i + 1, n + 1):
            if i > 0 and text[i - 1] in "0123456789":
                break
            if j < n and text[j] in "0123456789":
                continue
            sub = text[i:j]
            for cat, p in PATTERNS.items():
                if p.fullmatch(sub):
                    cands.append((i, j - i, cat, sub))
    cands.sort(key=lambda c: (c[0], -c[1]))
    kept, end = [], 0
    for c in cands:
        if c[0] >= end:
            kept.append(c)
            end = c[0] + c[1]
    return kept


ALPHABET = st.sampled_from(list("0123456789") * 4 + list(".-@ ()+xXaé_") + ["com", "br", "+55 "])
TEXTS = st.lists(ALPHABET, min_size=0, max_size=16).map("".join)


@settings(max_examples=60, deadline=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_spans_match_brute_force(spark, texts):
    got = {}
    for r in privacy.detect_pii(docs(spark, texts)).collect():
        got.setdefault(r.doc_id, []).append((r.offset, r.length, r.category, r.value))
    for i, t in enumerate(texts):
        assert sorted(got.get(i, [])) == sorted(brute_spans(t)), t


def test_agent_exposure_counts_spans_responses_and_answers(spark, tmp_dir):
    import datetime as dt

    # Made-up log rows: one repeated delivery, a null agent, an unreadable payload.
    t0 = dt.datetime(2026, 1, 1)
    rows = [
        ("r1", "a", '{"output_text":"CPF 123.456.789-09 e 111.222.333-44"}'),
        ("r1", "a", '{"output_text":"CPF 123.456.789-09 e 111.222.333-44"}'),
        ("r2", "a", '{"output_text":"nada aqui"}'),
        ("r3", "a", '{"choices":[{"message":{"content":"ana@contoso.com"}}]}'),
        ("r4", None, '{"output_text":"tel (11) 91234-5678"}'),
        ("r5", "a", "{not json"),
    ]
    df = spark.createDataFrame(
        [(rid, None, t0, t0, ag, 1, "m", "completed", p) for rid, ag, p in rows],
        "response_id string, previous_response_id string, created_at timestamp, logged_at timestamp, "
        "agent_name string, user_id long, model string, status string, payload string",
    )
    df.write.parquet(f"{tmp_dir}/responses.parquet")
    from quarry.plans import privacy as plans

    got = {(r.agent_name, r.category): (r.spans, r.responses, r.answered)
           for r in plans.agent_pii_exposure(spark, tmp_dir).collect()}
    assert got == {("a", "CPF"): (2, 1, 3), ("a", "EMAIL"): (1, 1, 3), (None, "TELEFONE"): (1, 1, 1)}


@pytest.mark.parametrize("pattern", [pii.pattern(), pii.pattern(full=True), cleaning._pattern(cleaning.CATEGORIES)])
def test_prose_without_personal_data_is_passed_over_quickly(spark, pattern):
    prose = "the quick brown foxes jumped over several sleeping dogs, then went home. " * 40_000
    matcher = {p: spark._jvm.java.util.regex.Pattern.compile(p).matcher(prose) for p in (pii.EMAIL, pattern)}

    def seconds(p):
        taken = []
        for _ in range(4):
            matcher[p].reset()
            start = time.perf_counter()
            assert not matcher[p].find()
            taken.append(time.perf_counter() - start)
        return min(taken)

    assert seconds(pattern) < 3 * seconds(pii.EMAIL)


def test_exposure_reads_the_log_once(spark, tmp_dir):
    # Made up for the test: answers, of which one leaks an invented address twice.
    rows = [("a", "x", '{"output_text": "ana@x.com and ana@x.com"}'), ("b", "x", '{"output_text": "ok"}'), ("c", None, "{}"), ("d", None, "?")]
    spark.createDataFrame(rows, "response_id string, agent_name string, payload string").write.parquet(f"{tmp_dir}/responses.parquet")
    found = plans.agent_pii_exposure(spark, tmp_dir)
    assert [tuple(r) for r in found.collect()] == [("x", "EMAIL", 2, 1, 2)]
    assert found._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
