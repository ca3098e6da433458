"""Clears texts of card numbers, addresses of machines, secrets and personal data.

The categories to look for are chosen for each call.  A secret is told by the word before
it (``password: ...``), which may stand in another span or at any distance of white space.
So the places where secrets begin are marked first, with a code that is no character, and
one scan then finds the spans of all categories.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import pii

_MARK = "\uffff"
_SPACE = r"\s\x{85}\p{Z}"
_BYTE = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

#: Spans by category; none may touch a digit.
PATTERNS = {
    "EMAIL": pii.EMAIL,
    "CPF": pii.CPF,
    "RG": pii.RG,
    "TELEFONE": pii.PHONE,
    "CARTAO": r"[0-9]{16}|[0-9]{4}(?:[ -][0-9]{4}){3}",
    "IP": rf"(?<![0-9]\.){_BYTE}(?:\.{_BYTE}){{3}}(?!\.[0-9])",
}
SECRET = "SEGREDO"
CATEGORIES = (*PATTERNS, SECRET)
#: What stands before a secret, up to its first character.
SECRET_CUE = rf"(?i)(?<![\p{{L}}0-9])(?:token|secret|password|senha|api_key)[{_SPACE}]*[=:][{_SPACE}]*[\"']?(?=[^{_SPACE}\"'])"


def _pattern(categories: Collection[str]) -> str:
    """Of the spans that begin at a place, the longest is tried first."""
    spans = "|".join(p for c, p in PATTERNS.items() if c in categories)
    whole = rf"(?<![0-9])(?:{spans})(?![0-9])" if spans else "(?!)"
    if SECRET not in categories:
        return f"(?={pii.BEGIN}){whole}"
    # A secret ends at white space: spans that hold some, or end there too, come before it.
    ends = rf"(?=[{_SPACE}\"']|\z)"
    spaced = "|".join(PATTERNS[c] for c in ("TELEFONE", "CARTAO") if c in categories)
    spaced = rf"(?<![0-9])(?:{spaced})(?![0-9])(?<= [0-9-]{{4,14}})|" if spaced else ""
    return rf"(?:(?={pii.BEGIN})|(?<={_MARK}))(?:{spaced}{whole}{ends}|(?<={_MARK})[^{_SPACE}\"']+|{whole})"


def _category(value: Column, categories: Collection[str]) -> Column:
    found = F.lit(None).cast("string")
    for c in reversed([c for c in PATTERNS if c in categories]):
        found = F.when(value.rlike(rf"\A(?:{PATTERNS[c]})\z"), c).otherwise(found)
    return F.coalesce(found, F.lit(SECRET))


def clean_documents(docs: DataFrame, categories: Collection[str] = CATEGORIES) -> DataFrame:
    """``doc_id``, ``redacted_text`` and ``detected_entities`` for each row.

    Each span of the chosen ``categories`` is replaced by its category in square brackets
    and listed with its text, in order.  Where spans overlap the earliest wins, then the
    longest; a secret that is wholly of another category counts as that one.  A null text
    stays null and has an empty list.
    """
    if unknown := set(categories) - set(CATEGORIES):
        raise ValueError(f"unknown categories: {sorted(unknown)}")
    text = F.col("text").cast("string")
    marked = F.regexp_replace(text, SECRET_CUE, f"$0{_MARK}") if SECRET in categories else text
    pattern = _pattern(categories)
    rows = docs.select("doc_id", marked.alias("marked")).select(
        "doc_id", F.split("marked", pattern, -1).alias("gaps"), F.regexp_extract_all("marked", F.lit(pattern), 0).alias("found"))
    plain = F.transform("found", lambda m: F.replace(m, F.lit(_MARK), F.lit("")))
    entities = F.transform(plain, lambda m: F.struct(_category(m, categories).alias("type"), m.alias("value")))
    rows = rows.select("doc_id", "gaps", entities.alias("entities"))
    joined = F.zip_with("gaps", "entities", lambda g, e: F.concat(g, F.coalesce(F.concat(F.lit("["), e["type"], F.lit("]")), F.lit(""))))
    none = F.array().cast("array<struct<type:string,value:string>>")
    return rows.select(
        "doc_id", F.replace(F.array_join(joined, ""), F.lit(_MARK), F.lit("")).alias("redacted_text"), F.coalesce("entities", none).alias("detected_entities"))
