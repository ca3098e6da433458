"""Token counts, periodic runs and spelling variants against direct computations."""

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import periodic_runs, spelling_variants, token_counts

ODD_TEXTS = [None, "", " ", "\n\n\nab ", "one", "x" * 5000, " " * 3000, "naïve “quotes” 日本語 😀👍🏽 ½²"]


def table(spark, texts):
    """Rows with a null id, repeated rows and extra columns."""
    rows = [(i if i else None, t, "word", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, word string, n int").repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_prefix_is_counted_as_the_tokenizer_counts_it(tokenizer):
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    library, counter = Tokenizer.from_str(definition), token_counts.PrefixCounter(definition)
    rng = random.Random(1)
    parts = ["a", "the", "ing", " ", "  ", "\n", "'s", "'re", "'r", "'", "<|endoftext|>", "<|end", "é", "2024", "!!", "\x85", "日", "😀", "Q", "-"]
    texts = ["", "we'll 'see  <|endoftext|>b  ", "aaaaaaaaaaaaaaaa", *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(150))]
    for text in texts:
        direct = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(1, len(text) + 1)]
        assert counter.prefixes(text).tolist() == direct, text


def test_long_texts_are_counted_in_parts(tokenizer, monkeypatch):
    with open(tokenizer, encoding="utf-8") as f:
        counter = token_counts.PrefixCounter(f.read())
    text = "Some words,  then\n\n more of them " * 40 + "x" * 300
    whole = counter.prefixes(text).tolist()
    monkeypatch.setattr(token_counts, "_PART", 16)
    monkeypatch.setattr(token_counts, "_PIECES_HELD", 5)
    assert counter.prefixes(text).tolist() == whole


def test_stored_counts_answer_budget_questions(spark, tokenizer):
    texts = [*ODD_TEXTS, "many short words " * 30]
    found = token_counts.prefix_tokens(table(spark, texts), tokenizer)
    c = F.col("prefix_tokens")
    rows = found.select("doc_id", "n_bytes", token_counts.tokens_of(c).alias("all"), token_counts.tokens_of(c, F.lit(4)).alias("four"),
                        token_counts.longest_prefix(c, 7).alias("fit")).collect()
    assert len(rows) == len(texts) + 1
    library = Tokenizer.from_file(tokenizer)
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    for r in rows:
        text = texts[r.doc_id or 0] or ""
        fit = max(i for i in range(len(text) + 1) if i < 300 and count(text[:i]) <= 7) if len(text) < 3000 else None
        assert (r.n_bytes, r.all, r.four) == (len(text.encode()), count(text), count(text[:4]))
        assert fit is None or r.fit == fit
    assert token_counts.prefix_tokens(table(spark, texts).limit(0), tokenizer).count() == 0


def direct_runs(w):
    found = {}
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            start = i
            while i + q < len(w) and w[i] == w[i + q]:
                i += 1
            if i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((s, q, e - s) for (s, e), q in found.items())


def test_runs_match_a_scan_of_every_period(spark):
    rng = random.Random(3)
    texts = list(ODD_TEXTS)
    for _ in range(400):
        w, letters = [], "abAcdefghijklmnopqrstuvwxyz"[: rng.choice([1, 2, 3, 27])]
        for _ in range(rng.randint(0, 4)):
            period = rng.choices(letters, k=rng.choice([1, 2, 3, 4, 5, 6, 7, 8, 9, 16, 17, 31, 33, 40]))
            size = rng.randint(2 * len(period), 6 * len(period))
            w += (period * 6)[:size]
        texts.append(rng.choice([" ", "\n", " \t "]).join(w))
    rows = periodic_runs.periodic_runs(table(spark, texts)).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        w = re.findall("[^\x20\x09-\x0d]+", texts[r.doc_id or 0] or "")
        runs = direct_runs(w)
        assert [(x.start, x.period, x.length) for x in r.runs] == runs
        dropped = {i for s, q, n in runs for i in range(s + q, s + n)}
        assert r.collapsed == " ".join(x for i, x in enumerate(w) if i not in dropped)


def test_report_names_the_longest_run(spark):
    docs = table(spark, [None, "a a a a a a then b c b c b c b c then d d d d d d", "nothing here"])
    rows = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert rows[1][1:6] == (3, 7, 8, 2, 4000)
    assert rows[2][1:6] == rows[None][1:6] == (0, None, None, None, None)
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


def test_spellings_match_all_pairs(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abeioé", k=rng.randint(6, 9))) for _ in range(25)]

    def edited(w):
        i = rng.randrange(len(w))
        return w[:i] + rng.choice(["", "x", "é", "a" + w[i]]) + w[i + rng.randint(0, 1) :]

    words += [edited(w) for w in words for _ in range(6)]
    words += [edited(w) for w in words[25:60]]
    texts = [*ODD_TEXTS, *(", ".join([w.title() if rng.random() < 0.2 else w] * rng.choice([1, 1, 3, 40, 500])) for w in words)]
    docs = table(spark, texts)
    counts = Counter()
    for r in docs.collect():
        counts.update(x[0].translate({c: c + 32 for c in range(65, 91)}) for x in re.finditer("[A-Za-zÀ-ÿ]+", r.text or ""))
    n = {w: k for w, k in counts.items() if len(w) >= 7 and k >= 2}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    around = {w: [v for v in n if near(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(around[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    got = {r.word: tuple(r)[1:] for r in spelling_variants.spelling_variants(docs).collect()}
    assert got == {w: (form[w], root(w), n[w], len(around[w]), n.get(form[w])) for w in n}
    assert any(form[w] and form[form[w]] for w in n)
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0
