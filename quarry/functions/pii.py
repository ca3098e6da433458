"""Personal-data patterns and span arithmetic as native Spark expressions.

A text is scanned once with a combined pattern.  ``regexp_extract_all`` gives
the matched spans in order and ``split`` with the same pattern gives the gaps
between them; because both walk the text with the same left-to-right search,
span offsets follow from summing gap and span lengths (``length`` counts code
points, unlike ``regexp_instr``).  The scan keeps the earliest match and, at a
given start, the first alternative that matches; the alternatives are ordered
so that this is also the longest candidate, and kept spans never overlap.

Digit boundaries are spelled out with ASCII lookarounds: a span never touches a
digit on either side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Core categories.  A digit is ASCII 0-9.  A host name is read character by character, not
# label by label: the matcher nests once per repeat of a group of varying length.
EMAIL = r"[A-Za-z0-9._%+-]+@(?!\.)(?:(?!\.\.)[A-Za-z0-9.-])*\.[A-Za-z]{2,}"
CPF = r"[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}|[0-9]{11}"
RG = r"[0-9]{2}\.[0-9]{3}\.[0-9]{3}-[0-9Xx]"
PHONE = r"(?:\+55 )?(?:[0-9]{2} |\([0-9]{2}\) )[0-9]{4,5}-[0-9]{4}"

# Cue phrases that introduce a person's name, in Portuguese, Spanish and English.
NAME_CUES = [
    "Meu nome e", "Meu nome é", "meu nome e", "meu nome é",
    "Aqui quem fala e", "Aqui quem fala é", "aqui quem fala e", "aqui quem fala é",
    "Me chamo", "me chamo", "Cliente", "cliente",
    "Mi nombre es", "mi nombre es", "Me llamo", "me llamo",
    "My name is", "my name is",
]
# Words that open a street address.
STREET_WORDS = [
    "Rua", "Avenida", "Av.", "Travessa", "Alameda", "Praça", "Praca", "Rodovia",
    "Estrada", "Largo", "Calle", "Avenue", "Street",
]

_NAME_WORD = r"\p{Lu}[\p{L}'\-]+"
# The capital and the space are tried first: looking behind for every cue is slow.
NAME = (
    r"(?=\p{Lu})(?<= )(?<=(?:" + "|".join(c.replace(".", r"\.") for c in NAME_CUES) + r") )"
    + _NAME_WORD + r"(?: (?:(?:da|de|do|das|dos) )?" + _NAME_WORD + r")*+"
)
ADDRESS = (
    r"(?:" + "|".join(w.replace(".", r"\.") for w in STREET_WORDS) + r")"
    r" [\p{L}0-9'. ]+?, ?(?:n[º°o.]? ?)?[0-9]+"
)

# What every core span begins with.  Tried first, it spares most places of a text the
# slower alternatives; names and addresses begin with a capital.
BEGIN = r"[0-9+(]|[A-Za-z0-9._%+-]++@"
_CORE = r"(?<![0-9])(?:" + "|".join([EMAIL, CPF, RG, PHONE]) + r")(?![0-9])"
CORE_PATTERN = f"(?={BEGIN}){_CORE}"
FULL_PATTERN = rf"(?={BEGIN}|\p{{Lu}})(?:{_CORE}|{ADDRESS}|{NAME})"

#: Spans whose lengths are summed together.
BLOCK = 256

# Marker text per category; names and addresses only with the full rule set.
MARKERS = {
    "CPF": "[CPF]", "RG": "[RG]", "EMAIL": "[EMAIL]", "TELEFONE": "[TELEFONE]",
    "NOME": "[NOME]", "ENDERECO": "[ENDERECO]",
}
CORE_CATEGORIES = ["CPF", "RG", "EMAIL", "TELEFONE"]


def pattern(full: bool = False) -> str:
    return FULL_PATTERN if full else CORE_PATTERN


def category_of(m: Column, full: bool = False) -> Column:
    """Category of a matched span, decided from its text alone."""
    street = r"^(?:" + "|".join(w.replace(".", r"\.") for w in STREET_WORDS) + r") "
    c = F.when(m.contains("@"), F.lit("EMAIL"))
    if full:
        c = c.when(m.rlike(street), F.lit("ENDERECO"))
    c = (
        c.when(m.rlike(r"^(?:[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}|[0-9]{11})$"), F.lit("CPF"))
        .when(m.rlike(r"^[0-9]{2}\.[0-9]{3}\.[0-9]{3}-[0-9Xx]$"), F.lit("RG"))
    )
    if full:
        c = c.when(m.rlike(r"[0-9]{4}$"), F.lit("TELEFONE")).otherwise(F.lit("NOME"))
    else:
        c = c.otherwise(F.lit("TELEFONE"))
    return c


def marker_of(category: Column) -> Column:
    m = F.create_map(*[x for k, v in MARKERS.items() for x in (F.lit(k), F.lit(v))])
    return m[category]


def scan(text: Column, full: bool = False) -> tuple[Column, Column]:
    """(gaps, matches) of ``text``: ``len(gaps) == len(matches) + 1``."""
    pat = pattern(full)
    return F.split(text, pat, -1), F.regexp_extract_all(text, F.lit(pat), 0)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, x: a + x)


def steps(gaps: Column, matches: Column) -> Column:
    """The length of each gap with the match after it."""
    return F.zip_with(gaps, matches, lambda g, m: F.length(g) + F.coalesce(F.length(m), F.lit(0)))


def block_steps(steps: Column) -> Column:
    """Sums of ``BLOCK`` steps each, so that an offset needs no sum over all spans before it."""
    starts = F.sequence(F.lit(0), F.floor(F.size(steps) / BLOCK).cast("int"))
    return F.transform(starts, lambda b: _sum(F.slice(steps, b * BLOCK + 1, F.lit(BLOCK))))


def spans(gaps: Column, matches: Column, steps: Column, blocks: Column, full: bool = False) -> Column:
    """array<struct<category, value, offset, length>> in offset order.

    All arguments should be stored columns: expressions would run once per span.
    """

    def one(m, i):
        block = F.floor(i / BLOCK).cast("int")
        before = (
            _sum(F.slice(blocks, F.lit(1), block)) + _sum(F.slice(steps, block * BLOCK + 1, F.pmod(i, F.lit(BLOCK))))
            + F.length(F.get(gaps, i))
        )
        return F.struct(
            category_of(m, full).alias("category"),
            m.alias("value"),
            before.cast("int").alias("offset"),
            F.length(m).cast("int").alias("length"),
        )

    return F.transform(matches, one)


def rebuild(gaps: Column, matches: Column, replace) -> Column:
    """Join gaps with ``replace(match)`` put back between them."""
    return F.array_join(
        F.transform(
            gaps,
            lambda g, i: F.concat(
                g, F.when(i < F.size(matches), replace(F.get(matches, i))).otherwise(F.lit(""))
            ),
        ),
        "",
    )


def redacted(gaps: Column, matches: Column, full: bool = False) -> Column:
    return rebuild(gaps, matches, lambda m: marker_of(category_of(m, full)))


def entities(span_array: Column) -> Column:
    """array<struct<type, value>> from a span array, in offset order."""
    return F.transform(span_array, lambda s: F.struct(s["category"].alias("type"), s["value"].alias("value")))
