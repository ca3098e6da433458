"""Corpus operators on small made-up rows, against direct computations."""

import math
import random
from collections import Counter, defaultdict

import pytest

from quarry.llm import (
    decontamination,
    language,
    language_model,
    near_duplicates,
    packing,
    quality,
    sharding,
    surrogates,
    vector_search,
)

SCHEMA = "doc_id long, text string, source string, component string"


def words(text):
    return (text or "").encode().lower().split()


@pytest.fixture(scope="module")
def texts():
    """Random prose with copies, edits, a long text, odd rows and repeated rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))

    def edited(text, share):
        return " ".join(rng.choice(vocabulary) if rng.random() < share else w for w in text.split())

    base = [prose(120) for _ in range(20)]
    found = [*base, *base[:5], *(edited(t, e) for t in base[:8] for e in (0.01, 0.03, 0.06)), base[9].upper(), prose(9000)]
    found += [None, "", " \n ", "one", "One", "two words", "...", base[3][:300] + " " + prose(60), "x" * 300_000]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "big" if i % 3 else None, "extra") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_duplicate_groups_match_all_pairs(docs, texts):
    k, percent = 3, 80
    sets = {i: {tuple(w[j : j + k]) for j in range(max(1, len(w) - k + 1))} if (w := words(t)) else set() for i, t in texts.items()}
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, k, percent).collect()}
    assert {i: r.component_id for i, r in got.items()} == root
    assert all(r.n_shingles == len(sets[i]) and r.kept == (root[i] == i) for i, r in got.items())


def test_leftover_neighbours_are_joined_by_blocks(spark):
    """``_forest`` links parts through their full sets, once per pair of parts."""
    import pyarrow as pa

    shared = " ".join(f"s{i}" for i in range(60))
    table = pa.table({"id": [1, 2, 3, 4], "part": [1, 1, 3, 4], "text": [shared, shared + " a", shared + " b", "other words here now"]})
    links = near_duplicates._forest(3, 80)(table).to_pylist()
    assert len(links) == 1 and {links[0]["a"], links[0]["b"]} <= {1, 2, 3}


def test_contamination_matches_every_window(spark, texts):
    passage, short = " ".join(texts[0].split()[10:40]), "Rare, short item!"
    bench = spark.createDataFrame([("a", passage), ("b", short), ("c", passage + " more"), ("d", None), (None, passage)], "item_id string, text string")
    rows = [(1, texts[0]), (2, "before rare SHORT item after"), (3, "rare short"), (4, None), (5, ""), (6, texts[1] + " " + passage), (7, texts[2])]
    got = {r.doc_id: r for r in decontamination.benchmark_hits(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()}
    assert [(got[i].n_words, got[i].n_hit, got[i]["items"], got[i].contaminated) for i in range(1, 8)] == [
        (120, 30, ["a", "c"], True), (5, 3, ["b"], True), (2, 0, [], False), (0, 0, [], False), (0, 0, [], False),
        (150, 30, ["a", "c"], True), (120, 0, [], False),
    ]


def test_language_of_unseen_texts(spark):
    samples = {
        "en": "the house and the garden are near the river where the children play every day with their friends",
        "de": "das haus und der garten liegen nahe am fluss wo die kinder jeden tag mit ihren freunden spielen",
        "fr": "la maison et le jardin sont près de la rivière où les enfants jouent chaque jour avec leurs amis",
    }
    train = spark.createDataFrame([(1, t, x) for x, t in samples.items()] + [(9, None, "en"), (8, "text", None)], "doc_id long, text string, lang string")
    new = [(1, "The children are near the house"), (2, "die kinder und das haus"), (3, "les enfants et la maison"), (4, None), (5, "12 ... !"), (6, "")]
    new = spark.createDataFrame(new, "doc_id long, text string")
    got = language.identify_languages(new, language.learn_profiles(train)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["en", "de", "fr", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in language.identify_languages(new, {}).collect()} == {"und"}


def test_unlabelled_texts_with_letters_stay(spark):
    rows = [(1, "The children are near the house", None), (2, "дом", None), (3, None, None), (4, "12 ... !", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in language.with_language(docs).collect()) == [1, 2]


@pytest.mark.parametrize("copies", [1, 300])
def test_texts_in_no_named_script_go_from_small_and_large_tables(spark, copies):
    rng = random.Random(4)  # made-up words, so that the large table fills a profile
    word = lambda: "".join(rng.choices("abcdefghijklmnoprstuvw", k=6))
    rows = [(10 + i, "The children are near the house " + word(), "en") for i in range(copies)]
    rows += [(1, "дом у реки", None), (2, "Quick foxes jump", None), (3, "12 ... !", None), (4, "το σπίτι", "el"), (5, "στο ποτάμι", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in language.with_language(docs).collect() if r.doc_id < 10) == [2, 4, 5]


def test_quality_separates_unseen_texts(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeilmnorst", k=rng.randint(2, 8)))
    good = lambda: ". ".join(" ".join(word() for _ in range(9)).capitalize() for _ in range(6)) + "."
    bad = lambda: " | ".join(word().upper() + "$$$" for _ in range(50))
    rows = [(i, bad() if i % 4 == 0 else good()) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int")
    model = quality.learn_quality(docs.where("doc_id < 200"), labels)
    got = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    right = sum((got[i] >= quality.THRESHOLD) == (i % 4 > 0) for i in range(200, 400))
    assert right >= 190 and len(got) == 402 and all(0 <= s <= 1 for s in got.values())
    assert quality.learn_quality(docs, labels.where("quality = 0")) is None


def test_packing_gives_back_every_text(docs, texts):
    rows = packing.pack_documents(docs, capacity=500).collect()
    parts = defaultdict(dict)
    for r in rows:
        assert r.n_words <= 500 and r.n_words == sum(len(words(t)) for t in r.texts)
        copies = Counter(t for t in r.texts)
        assert max(copies.values()) == 1
        for i, p, t in zip(r.doc_ids, r.pieces, r.texts, strict=True):
            parts[i][p] = t
    assert {i: "".join(p[k] for k in sorted(p)) for i, p in parts.items()} == {i: t for i, t in texts.items() if words(t)}


def test_best_fit_takes_the_tightest_free_sequence():
    assert packing.best_fit([7, 6, 3, 3], ["a", "b", "c", "d"], [1, 2, 3, 4], 10) == [0, 1, 0, 1]
    assert packing.best_fit([7, 6, 3], ["a", "b", "c"], [1, 2, 1], 10) == [0, 1, 1]


def test_shards_fit_and_hold_each_row_once(docs, texts):
    got = sharding.assign_shards(docs, limit=20_000).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    ids = {r.shard_id for r in got}
    assert not any(a != b and b.startswith(a) for a in ids for b in ids)
    count = Counter(r.shard_id for r in got)
    assert all(r.shard_bytes <= 20_000 or count[r.shard_id] == 1 for r in got) and len(ids) > 5
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_nearest_vectors_match_all_products(spark):
    rng = random.Random(1)
    vectors = {i: [rng.uniform(-1, 1) for _ in range(8)] for i in range(60)}
    vectors[7] = vectors[8]
    odd = [(100, None), (101, [float("nan")] * 8), (102, [None] + [1.0] * 7), (103, []), (104, [1.0, 2.0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    whole = {i: [math.floor(256 * c) for c in v] for i, v in vectors.items()}
    got = defaultdict(list)
    for r in vector_search.nearest_vectors(table.where("vec_id % 10 = 0"), table).orderBy("query_id", "rank").collect():
        got[r.query_id].append((-r.score, r.vec_id))
    assert got == {q: sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)[:5] for q in range(0, 60, 10)}


def test_backoff_scores_match_counts_of_other_texts(docs, texts):
    tokens = {i: words(t) for i, t in texts.items()}
    one, two, three = Counter(), Counter(), Counter()
    for w in tokens.values():
        one.update(w)
        two.update(zip(w, w[1:]))
        three.update(zip(w, w[1:], w[2:]))
    total = sum(one.values())
    for r in language_model.score_documents(docs).collect():
        w = tokens[r.doc_id]
        own, pairs, triples, expected = Counter(w), Counter(zip(w, w[1:])), Counter(zip(w, w[1:], w[2:])), 0.0
        for j, x in enumerate(w):
            left = one[x] - own[x]
            s = left / (total - len(w)) if left else 0.4 / (total - len(w))
            if j:
                seen = two[w[j - 1], x] - pairs[w[j - 1], x]
                s = seen / (one[w[j - 1]] - own[w[j - 1]]) if seen else 0.4 * s
            if j > 1:
                seen = three[w[j - 2], w[j - 1], x] - triples[w[j - 2], w[j - 1], x]
                s = seen / (two[w[j - 2], w[j - 1]] - pairs[w[j - 2], w[j - 1]]) if seen else 0.4 * s
            expected += math.log10(s)
        assert r.n_words == len(w) and r.log10_score == pytest.approx(expected, abs=1e-6)
        assert (r.perplexity is None) == (not w)


def test_surrogates_keep_form_identity_and_all_other_text(spark):
    # Invented people, numbers and addresses.
    rows = [
        (1, "Mrs. Anna Silva wrote to x@y.org, X@Y.org and z@y.org."),
        (2, "my name is Anna Silva, card 4111 1111 1111 1111 or 4111-1111-1111-1111, +1 (017) 555-7713"),
        (3, "from 10.0.0.1 with 0123456789abcdef0123456789abcdef in 2020 2021 2022, v1.2.3"),
        (4, None), (5, ""), (6, "a@" + "b." * 8000 + "1"),
    ]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, value string")
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "k").collect()}
    name = got[1].split(" wrote")[0].removeprefix("Mrs. ")
    a, b, c = got[1].removesuffix(".").replace(",", "").replace(" and", "").split()[-3:]
    assert name != "Anna Silva" and name.split()[0] in surrogates.GIVEN["latin", "f"] and f"name is {name}," in got[2]
    assert a == b != c and a.split("@")[1] == c.split("@")[1]
    cards = got[2].split("card ")[1].split(", ")[0].split(" or ")
    digits = [int(d) for d in cards[1].replace("-", "")]
    assert cards[0].replace(" ", "-") == cards[1] != "4111-1111-1111-1111"
    assert (sum(digits[1::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[::2])) % 10 == 0
    assert got[3].endswith(" in 2020 2021 2022, v1.2.3") and "10.0.0.1" not in got[3] and "0123456789abcdef" not in got[3]
    assert got[4] is None and got[5] == "" and got[6].endswith(".example.com")


def test_later_mentions_of_a_name_follow_its_surrogate(spark):
    # Invented people.
    rows = [
        (1, "Dr. Anna Berg came. Anna Berg spoke, then Dr. Berg left; Berg's notes and Anna stay. Bergen too."),
        (2, "Mrs. Eva Stone and Mr. Paul Stone met. Mr. Stone paid."),
        (3, "The band's name is The Larks and the crowd came. The end."),
        (4, "Anna Berg has no title here."),
    ]
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    given, family = got[1].removeprefix("Dr. ").split(" came")[0].split()
    assert (given, family) != ("Anna", "Berg")
    assert got[1] == f"Dr. {given} {family} came. {given} {family} spoke, then Dr. {family} left; {family}'s notes and {given} stay. Bergen too."
    assert got[2].split("Mr. ")[1].split()[1] == got[2].split("Mr. ")[2].split()[0]
    assert got[3].endswith(" and the crowd came. The end.") and got[4] == rows[3][1]


def test_long_secrets_are_replaced_whole(spark):
    # Invented secrets.
    found = ["sk-" + "a1B2" * 40, "0123456789abcdef" * 20, "ghp_" + "Zz09" * 500]
    docs = spark.createDataFrame([(i, f"key {s} end") for i, s in enumerate(found)], "doc_id long, text string")
    got = {r.doc_id: r.text.split() for r in surrogates.replace_personal_data(docs, "k").collect()}
    for i, s in enumerate(found):
        start, new, end = got[i]
        assert (start, end) == ("key", "end") and len(new) == len(s) and new[4:20] != s[4:20] and new[-16:] != s[-16:]


def test_surrogates_stay_distinct_where_a_form_has_few_values(spark):
    # Invented addresses and numbers that use up their forms.
    found = [*(f"{c}@x.org" for c in "abcdefghijklmnopqrstuvwxyz0123456789"), *(f"+351 {i:02} {j:02}" for i in range(0, 100, 3) for j in range(60))]
    docs = spark.createDataFrame(list(enumerate(found)), "doc_id long, text string")
    got = [r.text for r in surrogates.replace_personal_data(docs, "k").collect()]
    assert len(set(got)) == len(found) and not set(got) & set(found)
    assert sum(t.startswith("+351 ") for t in got) == len(found) - 36
