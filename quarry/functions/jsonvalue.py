"""Strict JSON parsing into ``variant`` columns.

``try_parse_json`` accepts a valid JSON value followed by arbitrary trailing
text (``42 is it {...}`` parses as ``42``).  To require that the *whole* text
is one value, the text is wrapped as ``[<text>,"<md5 of text>"]``: that array
only parses to two elements ending in the digest when the text itself is a
single JSON value.  NaN and repeated object keys are rejected by Spark's
variant parser, which is the behaviour we want.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_exact(text: Column) -> Column:
    """Variant of ``text`` if it is exactly one JSON value, else SQL null."""
    digest = F.md5(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    ok = (F.try_variant_get(wrapped, "$[1]", "string") == digest) & (
        F.size(F.try_variant_get(wrapped, "$", "array<variant>")) == 2
    )
    return F.when(ok, F.try_variant_get(wrapped, "$[0]", "variant"))


def kind(v: Column) -> Column:
    """JSON type name of a variant: object, array, string, number, boolean, null."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .otherwise("number")
    )


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))


def as_string(v: Column, path: str = "$") -> Column:
    """The value at ``path`` only when it is a JSON string (numbers stay null)."""
    sub = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(sub) == "STRING", F.try_variant_get(sub, "$", "string"))


def as_array(v: Column, path: str = "$") -> Column:
    """The value at ``path`` as ``array<variant>`` when it is a JSON array."""
    return F.try_variant_get(v, path, "array<variant>")


def as_members(v: Column, path: str = "$") -> Column:
    """The value at ``path`` as ``map<string,variant>`` when it is an object."""
    return F.try_variant_get(v, path, "map<string,variant>")


def outer_slice(text: Column, open_ch: str, close_ch: str) -> Column:
    """Text from the first ``open_ch`` to the last ``close_ch``, when ordered so."""
    first = F.instr(text, open_ch)
    last = F.length(text) - F.instr(F.reverse(text), close_ch) + 1
    has = (first > 0) & (F.instr(text, close_ch) > 0) & (first < last)
    return F.when(has, text.substr(first, last - first + 1))


def python_strip(text: Column) -> Column:
    """Remove outer Unicode white space (like Python's ``str.strip``)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
