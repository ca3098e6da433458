"""Cleaning by category, against a plain search for candidates at every place."""

import random

import pytest
import regex

from quarry.operators import cleaning

# The rules once more, written for a search at one place.
RULES = {
    "EMAIL": r"[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "CPF": r"[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}|[0-9]{11}",
    "RG": r"[0-9]{2}\.[0-9]{3}\.[0-9]{3}-[0-9Xx]",
    "TELEFONE": r"(?:\+55 )?(?:[0-9]{2} |\([0-9]{2}\) )[0-9]{4,5}-[0-9]{4}",
    "CARTAO": r"[0-9]{16}|[0-9]{4}(?:[ -][0-9]{4}){3}",
    "IP": r"(?<![0-9]\.)(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.[0-9])",
}
CUE = regex.compile(r"(?i)(?<![\p{L}0-9])(?:token|secret|password|senha|api_key)\s*[=:]\s*[\"']?$")


def direct(text, categories):
    spans, at, out = [], 0, []
    while at < len(text):
        found = []
        for c, rule in RULES.items():
            m = regex.compile(rf"(?<![0-9])(?:{rule})(?![0-9])").match(text, at) if c in categories else None
            if m and (c != "IP" or all(int(x) < 256 for x in m[0].split("."))):
                found.append((m.end(), c))
        run = regex.compile(r"[^\s\"']+").match(text, at)
        if "SEGREDO" in categories and run and CUE.search(text[:at]):
            found.append((run.end(), "SEGREDO"))
        if found:
            end, c = max(found, key=lambda f: f[0])
            spans.append((c, text[at:end]))
            out.append(f"[{c}]")
            at = end
        else:
            out.append(text[at])
            at += 1
    return "".join(out), spans


@pytest.mark.parametrize("categories", [cleaning.CATEGORIES, ("IP", "SEGREDO"), ("CARTAO", "EMAIL"), ()])
def test_spans_match_a_search_at_every_place(spark, categories):
    """Texts, credentials and numbers are made up for the test."""
    rng = random.Random(6)
    parts = ["token", "Secret", "PASSWORD", "my_senha", "xsecret", "api_key", "=", ":", " ", "  ", "'", '"', ",", "abc", "é", "a@b.co", "ana@x.token",
             "192.168.0.1", "256.1.1.1", "1.2.3.4.5", "1234567890123456", "1234 5678-9012 3456", "1234-5678-9012-3456", "(11) 91234-5678", "11 1234-5678",
             "123.456.789-09", "12345678901", "12.345.678-x", "7", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)]
    texts += ["password:" + " " * 5000 + "abc", "ana@x.token = abc", "", "token=1234 5678 9012 3456 senha=(11) 91234-5678", "secret=a@b.co,d token='a@b.co'"]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    for r in cleaning.clean_documents(docs, categories).collect():
        got = r.redacted_text, [(e.type, e.value) for e in r.detected_entities]
        assert got == ((None, []) if r.doc_id < 0 else direct(texts[r.doc_id], categories)), texts[r.doc_id]


def test_unknown_categories_are_refused(spark):
    with pytest.raises(ValueError, match="FAX"):
        cleaning.clean_documents(spark.createDataFrame([(1, "a")], "doc_id long, text string"), ["FAX"])
