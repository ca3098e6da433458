"""Groups spellings of the same word, however large the vocabulary is.

Two words are near if one edit turns one into the other: a letter added, left out or
replaced.  Comparing all words with each other is out of the question, and so is listing
every edit over an alphabet of ninety letters.  So each letter is first hashed to one of
eight symbols.  The one-edit neighbourhood of such a reduced word is small, and two near
words have reduced words that are near or equal.  Joining the neighbourhoods with the
reduced vocabulary gives the candidates, which are then compared letter by letter.

A spelling points to the near word that is most frequent, if that one is far more frequent
than itself; following these pointers to the last one gives the group's root.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.context import new_work_dir
from quarry.functions.joins import DEFAULT_BROADCAST_BYTES, data_bytes
from quarry.functions.rows import explode_rows

#: Letters that words are made of: A-Z and those from U+00C0 to U+00FF.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
SYMBOLS = "01234567"
#: Words whose neighbourhoods one task lists.
WORDS_PER_TASK = 100_000


def vocabulary(docs: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """``word`` and ``n`` for words of enough letters and occurrences; A-Z count as a-z."""
    lower = F.translate(F.col("text").cast("string"), LETTERS[:26].upper(), LETTERS[:26])
    found = F.regexp_extract_all(lower, F.lit(f"[a-zÀ-ÿ]{{{min_letters},}}"), 0)
    return explode_rows(docs, [], found, "word").groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def reduced(word: Column) -> Column:
    """``word`` with each letter hashed to a symbol."""
    return F.translate(word, LETTERS, "".join(SYMBOLS[ord(c) % len(SYMBOLS)] for c in LETTERS))


def neighbourhood(word: Column) -> Column:
    """Reduced words within one edit of a reduced word, each pair of words from one side only.

    An added symbol is one that the longer word leaves out, and of two words with one
    replaced symbol the greater finds the smaller, so these are all.
    """
    places = F.sequence(F.lit(1), F.length(word))

    def without(i: Column, put: Column | str) -> Column:
        return F.concat(F.substr(word, F.lit(1), i - 1), put, F.substr(word, i + 1))

    smaller = F.array(*map(F.lit, SYMBOLS))
    replaced = F.transform(places, lambda i: F.transform(
        F.slice(smaller, 1, F.ascii(F.substr(word, i, F.lit(1))) - ord(SYMBOLS[0])), lambda s: without(i, s)))
    return F.concat(F.array(word), F.array_distinct(F.transform(places, lambda i: without(i, F.lit("")))), F.flatten(replaced))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` (with counts ``a_n``, ``b_n``) of words one edit apart, each pair once."""
    listed = words.select("word", "n", reduced(F.col("word")).alias("r"))
    known = listed.select(F.xxhash64("r").alias("key"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    keys = F.transform(neighbourhood(F.col("r")), lambda r: F.xxhash64(r))
    tried = explode_rows(listed, ["word", "n", "r"], keys, "key").select("key", F.col("word").alias("a"), F.col("n").alias("a_n"))
    present = known.select("key").distinct()
    if data_bytes(present) <= DEFAULT_BROADCAST_BYTES:  # drop most neighbours before they are moved
        tried = tried.join(F.broadcast(present), "key", "left_semi")
    same_length = F.length("a") == F.length("b")
    # Equal reduced words find each other from both sides.
    once = ~same_length | (F.col("a") < F.col("b")) | (F.xxhash64(reduced(F.col("a"))) != F.col("key"))
    return tried.join(known, "key").where((F.levenshtein("a", "b", 1) == 1) & once).drop("key")


def spelling_variants(docs: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each word of the texts.

    Words are runs of A-Z and the letters from U+00C0 to U+00FF, with only A-Z lower-cased;
    shorter and rarer ones are left out.  ``form`` is the near word with the most
    occurrences ``form_n`` (of equals the first in code-point order), if it has at least
    ``ratio`` times the word's own ``n``; else both are null.  ``root`` is the last word on
    the way from form to form, the word itself if it has none.  ``n_near`` counts all near
    words.  Null texts have no words; repeated rows count each time.
    """
    if min_letters < 2 or ratio < 2:
        raise ValueError("need at least two letters and a ratio of two")
    spark = docs.sparkSession
    folder = new_work_dir(spark, "spelling")
    vocabulary(docs, min_letters, min_count).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    size, top = words.agg(F.count("*"), F.max("n")).first()
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(size / WORDS_PER_TASK))
    pairs = near_words(words.repartition(tasks, "word"))

    def side(a: str, b: str) -> Column:
        return F.struct(F.col(a).alias("word"), F.col(f"{a}_n").alias("n"), F.struct((-F.col(f"{b}_n")).alias("less"), F.col(b).alias("form")).alias("near"))

    # Each word once by itself, so that words without near ones stay.
    rows = explode_rows(pairs, [], F.array(side("a", "b"), side("b", "a")), "s").select("s.*").unionByName(words, allowMissingColumns=True)
    best = rows.groupBy("word").agg(F.max("n").alias("n"), F.count("near").alias("n_near"), F.min("near").alias("near"))
    enough = -F.col("near.less") >= ratio * F.col("n")
    best.select("word", F.when(enough, F.col("near.form")).alias("form"), "n", "n_near", F.when(enough, -F.col("near.less")).alias("form_n")).write.parquet(
        f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")

    # Each form is ``ratio`` times as frequent as its word, which bounds the way to the root.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    steps, k = 1, 0
    while top and min_count * ratio**steps < top:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root")).write.parquet(f"{folder}/roots{k}")
        roots = spark.read.parquet(f"{folder}/roots{k}")
        steps, k = 2 * steps, k + 1
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
