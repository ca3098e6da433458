"""Replacing personal data with surrogates that look alike, in native Spark expressions.

Every entity gets a replacement drawn from a keyed hash of its value: the same value
always gets the same surrogate, so mentions still refer to each other.  A surrogate keeps
its entity's form: digits stay digits and separators stay, addresses stay valid, card
numbers keep a valid check digit, phone numbers keep their country code, and names keep
their gender and script.  Surrogates of different values are compared before use; where
two meet, or one is a real value of the table, a new one is drawn.  Where a form has too
few values for that, the surrogates drawn later are longer than what they replace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.context import ensure_checkpoint_dir, read_table
from quarry.functions.joins import bounded_broadcast
from quarry.functions.rows import explode_rows

#: Words before a person's name, by the gender they tell, in English, German, French, Spanish, Portuguese and Russian.
TITLES = {
    "f": ["Mrs.", "Mrs", "Ms.", "Ms", "Frau", "Madame", "Mme", "Señora", "Sra.", "Senhora", "Госпожа", "госпожа"],
    "m": ["Mr.", "Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr.", "Senhor", "Господин", "господин"],
    "": ["Dr.", "Prof.", "name is", "Name is", "nombre es", "nome é", "nom est", "Name ist", "heiße", "appelle", "llamo", "chamo", "зовут"],
}
#: Given names by script and gender, and family names by script.
GIVEN = {
    ("latin", "f"): "Ada Alice Amelia Anna Beatriz Carla Carmen Clara Diana Elena Emma Eva Fiona Greta Helena Ines Irene Julia Laura Lena Lucia Maria Marta Nina Olga Paula Rosa Sara Sofia Vera".split(),
    ("latin", "m"): "Adam Albert Andre Anton Bruno Carlos Daniel David Diego Emil Felix Hugo Ivan Jan Jonas Jorge Karl Leo Luis Marco Martin Max Oscar Otto Pablo Paul Pedro Simon Thomas Victor".split(),
    ("cyrillic", "f"): "Алина Анна Вера Дарья Елена Ирина Ксения Лидия Мария Нина Ольга Софья".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Максим Николай Олег Павел".split(),
}
#: Syllables that family names are made of, by script.
SYLLABLES = {
    "latin": "bar bel cor dal den fal far gal gor han hol kam kel lan lor mal mar mer nor pal per ral ren ros sal sel sol tal tor van ver vol".split(),
    "cyrillic": "бар бел вал вер гор дал дол зор кар кол лав лен мар мел нор пол рад рос сал сел тал тор фор хол".split(),
}
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_ANY_TITLE = "(?:" + "|".join(t.replace(".", r"\.") for v in TITLES.values() for t in v) + ")"
#: Cues that also come before names of things, so a word after them may be an ordinary one.
_LOOSE_CUE = "^(?:[Nn]ame is|nombre es|nome é|nom est|Name ist) "
#: A capitalised word that is no title, without a possessive ending.
_NAME = rf"(?!{_ANY_TITLE} )\p{{Lu}}(?:\p{{L}}|['-](?!s(?!\p{{L}}))(?=\p{{L}}))++"
#: What each kind looks like, tried in this order where one may begin.
KINDS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"(?:[0-9a-f]{32,}+|(?:sk|ghp|xoxb|xoxp)[_-][A-Za-z0-9_-]{16,}+|AKIA[0-9A-Z]{16})(?![A-Za-z0-9_-])",
    "ip": rf"{_OCTET}(?:\.{_OCTET}){{3}}(?![0-9]|\.[0-9])",
    "id": r"(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2})(?![0-9])",
    "card": r"[0-9](?:[ -]?[0-9]){12,18}(?![0-9])",
    "phone": r"(?:\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,5}\)?){2,4}|\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,5})-[0-9]{4}(?![0-9])|\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,5}\)?){2,4}(?![0-9])",
    "name": rf"{_ANY_TITLE} {_NAME}(?: {_NAME})?",
}
#: Country codes of telephone numbers: one digit, the assigned pairs, else three digits.
COUNTRY_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
#: Draws that keep a value's length; each one after them adds a character.
SAME_LENGTH_DRAWS = 5
PATTERN = r"(?<![\p{L}0-9._%+-])(?:" + "|".join(KINDS.values()) + ")"


def _kind(m: Column) -> Column:
    c = F.lit(None).cast("string")
    for kind, pattern in reversed(KINDS.items()):
        c = F.when(m.rlike(f"^(?:{pattern})$"), F.lit(kind)).otherwise(c)
    return F.coalesce(c, F.when(m.rlike(r"^\p{Lu}"), F.lit("name")).otherwise(F.lit("phone")))


def _bare(m: Column) -> Column:
    """A name without its title."""
    return F.regexp_replace(m, f"^{_ANY_TITLE} ", "")


def _untitled(text: Column, names: Column) -> Column:
    """A pattern of the titled ``names`` of a text and their parts, longer ones first."""

    def forms(m: Column) -> Column:
        def meant(w: Column) -> Column:
            ordinary = F.rlike(text, F.concat(F.lit(r"(?<!\S)"), F.lower(w), F.lit(r"(?!\S)")))
            return w.contains(" ") | ~m.rlike(_LOOSE_CUE) | ~ordinary

        return F.filter(F.concat(F.array(_bare(m)), F.split(_bare(m), " ")), meant)

    return F.array_join(F.sort_array(F.array_distinct(F.flatten(F.transform(names, forms))), asc=False), "|")


def _pattern(untitled: Column) -> Column:
    """What to look for in a text, given the pattern of its names."""
    names = F.concat(F.lit(PATTERN + r"|(?<![\p{L}0-9])(?=\p{Lu})(?:"), untitled, F.lit(r")(?![\p{L}0-9])"))
    return F.when(untitled != "", names).otherwise(F.lit(PATTERN))


def _full_name(m: Column, names: Column) -> Column:
    """The first full name among ``names`` that ends, or else begins, with the one word of ``m``."""

    def fits(n: Column) -> Column:
        return (_gender(n) == "") | (_gender(m) == "") | (_gender(n) == _gender(m))

    last = F.filter(names, lambda n: F.endswith(n, F.concat(F.lit(" "), _bare(m))) & _bare(n).contains(" ") & fits(n))
    first = F.filter(names, lambda n: F.startswith(_bare(n), F.concat(_bare(m), F.lit(" "))) & fits(n))
    return F.when(~_bare(m).contains(" "), _bare(F.coalesce(F.get(last, F.lit(0)), F.get(first, F.lit(0)))))


def _value(kind: Column, m: Column) -> Column:
    """What mentions of one entity have in common, however they are written."""
    return (
        F.when(kind == "email", F.lower(m))
        .when(kind.isin("card", "phone", "id"), F.regexp_replace(m, "[^0-9]", ""))
        .when(kind == "name", _bare(m))
        .otherwise(m)
    )


def _gender(m: Column) -> Column:
    """'f' or 'm' from a name's title or given name, else an empty string."""
    c = F.lit("")
    for g in "mf":
        known = [n for (_, x), names in GIVEN.items() if x == g for n in names]
        told = "|".join(t.replace(".", r"\.") for t in TITLES[g])
        c = F.when(m.rlike(f"^(?:{told}) ") | m.rlike(f" (?:{'|'.join(known)})(?: |$)"), F.lit(g)).otherwise(c)
    return c


def _trait(kind: Column, m: Column) -> Column:
    """What a surrogate takes over from a mention: a name's gender, a phone number's country code."""
    code = F.substring(F.regexp_extract(m, COUNTRY_CODE, 0), 2, 3)
    return F.when(kind == "name", _gender(m)).when(kind == "phone", code).otherwise("")


def _stream(key: str, kind: Column, value: Column, attempt: Column) -> Column:
    """256 hexadecimal digits drawn for a value."""
    return F.concat(*[F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(str(i)), kind, value, attempt.cast("string")), 256) for i in range(4)])


def _number(stream: Column, at: int | Column, below: int) -> Column:
    """The number below ``below`` at one of the 32 places of a stream."""
    drawn = F.substring(stream, F.lit(1) + 8 * at, F.lit(8))
    return F.pmod(F.conv(drawn, 16, 10).cast("long"), F.lit(below)).cast("int")


def _same_shape(value: Column, stream: Column, hexadecimal: bool = False) -> Column:
    """``value`` with each ASCII letter and digit replaced by another of its sort."""
    digits = F.translate(stream, "abcdef", "273849")
    letters = F.translate(stream, "0123456789abcdef", "abcdefabcdefabcd" if hexadecimal else "abdeghiklmnoprst")

    def swap(c: Column, i: Column) -> Column:
        at = F.pmod(i, F.lit(256)) + 1
        return (
            F.when(c.between("0", "9"), F.substring(digits, at, F.lit(1)))
            .when(c.between("a", "z"), F.substring(letters, at, F.lit(1)))
            .when(c.between("A", "Z"), F.upper(F.substring(letters, at, F.lit(1))))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), swap), "")


def _passes(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _with_check_digit(digits: Column) -> Column:
    """``digits`` with the last one set so that the number passes the Luhn check."""
    stem = F.substring(digits, F.lit(1), F.length(digits) - 1)
    return F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(stem, d.cast("string"))), _passes)[0]


def _pick(names: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, names)), number + 1)


def _name(value: Column, gender: Column, stream: Column, attempt: Column) -> Column:
    """A name of the same gender and script; further attempts get longer family names."""
    c = None
    places = F.sequence(F.lit(0), F.least(attempt, F.lit(20)) + 2)
    for script, syllables in SYLLABLES.items():
        family = F.initcap(F.array_join(F.transform(places, lambda i: _pick(syllables, _number(stream, i, len(syllables)))), ""))
        female, male = (_pick(GIVEN[script, g], _number(stream, 30, len(GIVEN[script, g]))) for g in "fm")
        given = F.when((gender == "f") | ((gender == "") & (_number(stream, 31, 2) == 0)), female).otherwise(male)
        name = F.when(value.contains(" "), F.concat_ws(" ", given, family)).otherwise(family)
        c = name if c is None else F.when(value.rlike(r"^\p{IsCyrillic}"), name).otherwise(c)
    return c


def _with_surrogate(values: DataFrame, key: str) -> DataFrame:
    """Add ``surrogate``: the replacement of each value, for its current attempt."""
    kind, value, trait, attempt = F.col("kind"), F.col("value"), F.col("trait"), F.col("attempt")
    # Stored as columns, or the hashes would be computed again for every character.
    stream, host = F.col("_stream"), F.col("_host")
    drawn = values.withColumns({
        "_stream": _stream(key, kind, value, attempt),
        "_host": _stream(key, F.lit("host"), F.substring_index(value, "@", -1), F.lit(0)),
    })
    more = F.repeat(F.lit("0"), F.greatest(attempt - SAME_LENGTH_DRAWS, F.lit(0)))
    shaped = _same_shape(F.concat(value, more), stream)
    surrogate = (
        F.when(kind == "email", F.concat(_same_shape(F.concat(F.substring_index(value, "@", 1), more), stream), F.lit("@"),
                                         _same_shape(F.lit("abcdefgh"), host), F.lit(".example.com")))
        .when(kind == "secret", F.when(value.rlike("^[0-9a-f]+$"), _same_shape(value, stream, hexadecimal=True))
              .otherwise(F.concat(F.substring(value, 1, 4), F.substring(shaped, F.lit(5), F.length(shaped)))))
        .when(kind == "ip", F.concat_ws(".", *[_number(stream, i, 254) + 1 for i in range(4)]))
        .when((kind == "card") & _passes(value), _with_check_digit(shaped))
        .when(kind == "phone", F.concat(trait, F.substring(shaped, F.length(trait) + 1, F.length(shaped))))
        .when(kind == "name", _name(value, trait, stream, attempt))
        .otherwise(shaped)
    )
    return drawn.withColumn("surrogate", surrogate).drop("_stream", "_host")


def _written(m: Column, kind: Column, value: Column, surrogate: Column) -> Column:
    """The surrogate in the form of a mention: its separators or title, and the part of the name it gives."""
    part = (
        F.when(value == _bare(m), surrogate)
        .when(F.endswith(value, F.concat(F.lit(" "), _bare(m))), F.substring_index(surrogate, " ", -1))
        .otherwise(F.substring_index(surrogate, " ", 1))
    )
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("n"))

    def put(done: Column, c: Column) -> Column:
        digit = c.between("0", "9")
        return F.struct(
            F.concat(done["text"], F.when(digit, F.substring(surrogate, done["n"] + 1, F.lit(1))).otherwise(c)).alias("text"),
            (done["n"] + digit.cast("int")).alias("n"),
        )

    def end(done: Column) -> Column:
        return F.concat(done["text"], F.substring(surrogate, done["n"] + 1, F.length(surrogate)))

    return (
        F.when(kind.isin("card", "phone", "id"), F.aggregate(F.split(m, ""), start, put, end))
        .when(kind == "name", F.concat(F.regexp_extract(m, f"^{_ANY_TITLE} ", 0), part))
        .otherwise(surrogate)
    )


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct ``kind`` and ``value``, no two alike and none a real value."""
    ensure_checkpoint_dir(values.sparkSession)
    drawn = values.groupBy("kind", "value").agg(F.max("trait").alias("trait")).withColumn("attempt", F.lit(0))
    while True:
        drawn = _with_surrogate(drawn, key).checkpoint()
        turn = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("attempt", "value"))
        real = drawn.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        checked = drawn.withColumn("turn", turn).join(real, ["kind", "surrogate"], "left")
        again = (F.col("turn") > 1) | F.col("real").isNotNull()
        if checked.where(again).isEmpty():
            return drawn.select("kind", "value", "surrogate")
        drawn = checked.select("kind", "value", "trait", (F.col("attempt") + again.cast("int")).alias("attempt"))


def session_key(spark) -> str:
    """The secret set as ``spark.quarry.surrogateKey``; surrogates can be guessed without one."""
    return spark.conf.get("spark.quarry.surrogateKey", "")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every e-mail, secret, IP address, card, phone and id number and titled name in ``text`` replaced.

    A name with a title is also replaced where the same text has it, or a part of it, without one.
    All columns are kept.  The same ``key`` gives the same surrogates again; without it they
    cannot be traced back.  Null and empty texts stay as they are, and so does all text
    outside the entities.  Repeated rows stay repeated.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col("text").cast("string")
    row = F.md5(text)
    names, untitled = F.col("names"), F.col("untitled")
    found = (
        docs.where(text.isNotNull()).select(row.alias("_row"), text.alias("t"), F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)).alias("found"))
        .withColumn("names", F.array_distinct(F.filter("found", lambda m: m.rlike(f"^{_ANY_TITLE} "))))
        .withColumn("untitled", F.when(F.size("names") > 0, _untitled(F.col("t"), names)))
        .withColumn("found", F.when(untitled != "", F.regexp_extract_all("t", _pattern(untitled), F.lit(0))).otherwise(F.col("found")))
        .withColumn("found", F.transform("found", lambda m: F.struct(m.alias("m"), F.when(F.size(names) > 0, _full_name(m, names)).alias("whole"))))
    )
    mentions = explode_rows(found, ["_row", "untitled"], F.col("found"), "f", "at")
    mentions = mentions.select("_row", "at", "f.*", F.when(F.col("at") == 0, untitled).alias("untitled")).distinct()
    mentions = mentions.withColumn("kind", _kind(F.col("m"))).withColumn("value", F.coalesce("whole", _value(F.col("kind"), F.col("m")))).checkpoint()
    table = surrogate_table(mentions.select("kind", "value", _trait(F.col("kind"), F.col("m")).alias("trait")), key)
    written = mentions.join(bounded_broadcast(table), ["kind", "value"]).withColumn("new", _written(F.col("m"), F.col("kind"), F.col("value"), F.col("surrogate")))
    by_row = written.groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("at", "new")))["new"].alias("_new"), F.max("untitled").alias("_untitled")).checkpoint()
    gaps = F.split(text, _pattern(F.col("_untitled")), -1)
    rebuilt = F.array_join(F.flatten(F.zip_with(gaps, "_new", lambda g, n: F.array(g, F.coalesce(n, F.lit(""))))), "")
    return (
        docs.withColumn("_row", row).join(bounded_broadcast(by_row), "_row", "left")
        .withColumn("text", F.when(F.col("_new").isNull(), text).otherwise(rebuilt))
        .select(docs.columns)
    )


def document_surrogates(spark, base_dir: str) -> DataFrame:
    """The ``documents`` table with personal data replaced, under the session's key."""
    return replace_personal_data(read_table(spark, base_dir, "documents"), session_key(spark))
