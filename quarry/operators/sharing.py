"""A copy of the response log that can leave the team: no personal data, links kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import pii
from quarry.operators import responses as R

# Control characters never stand raw in JSON text, so they can mark places in it.
_ESCAPE, _QUOTE, _CUT = "\x01", "\x02", "\x04"


def _split_strings(json: Column) -> Column:
    """JSON text cut at its quotes: structure and string contents by turns.

    Escape sequences are fenced by marks, so that their letters and digits are never
    read as part of the text around them.
    """
    fenced = F.regexp_replace(json, r'\\(u[0-9A-Fa-f]{4}|[^"])', f"{_ESCAPE}$1{_ESCAPE}")
    return F.split(F.replace(fenced, F.lit('\\"'), F.lit(_QUOTE)), '"', -1)


def _join_strings(parts: Column) -> Column:
    """The JSON text that :func:`_split_strings` cut."""
    fenced = F.replace(F.array_join(parts, '"'), F.lit(_QUOTE), F.lit('\\"'))
    return F.regexp_replace(fenced, f"{_ESCAPE}([^{_ESCAPE}]+){_ESCAPE}", r"\\$1")


def _is_text(parts: Column, i: Column) -> Column:
    """Whether part ``i`` is a string value, and not that of a member named id or ending in _id."""
    name = F.get(parts, i - 2)
    named_id = (F.get(parts, i - 1) == ":") & ((name == "id") | name.endswith("_id"))
    return (i % 2 == 1) & ~F.get(parts, i + 1).startswith(":") & ~F.coalesce(named_id, F.lit(False))


def share_log(responses: DataFrame, secret: str) -> DataFrame:
    """One row per response with personal data redacted and users under keyed pseudonyms.

    Every string value of a payload is redacted by the full rules, at any depth, but for
    members named ``id`` or ending in ``_id``, which link records.  All strings of a payload
    are scanned as one text, cut by a mark that no pattern crosses.  An unreadable payload
    becomes null.  ``user_key`` is the same for a user in every run with the same ``secret``;
    whoever knows the secret can find a user's key, and so can anyone if it is empty.
    """
    keep = ["response_id", "previous_response_id", "created_at", "agent_name", "user_id", "model", "status"]
    parsed = R.parse_payloads(responses.select(*keep, "payload").dropDuplicates(["response_id"]))
    shape, _ = R.shape_and_answer()
    parts = parsed.select(*keep, F.when(shape != "invalid", F.to_json(R.PAYLOAD)).alias("_json"))
    parts = parts.withColumn("_parts", _split_strings(F.col("_json"))).drop("_json")
    texts = F.transform("_parts", lambda s, i: F.when(_is_text(F.col("_parts"), i), s).otherwise(""))
    gaps, matches = pii.scan(F.col("_texts"), full=True)
    scanned = parts.withColumn("_texts", F.array_join(texts, _CUT)).withColumns({"_gaps": gaps, "_matches": matches})
    clean = scanned.withColumn("_clean", F.split(pii.redacted(F.col("_gaps"), F.col("_matches"), full=True), _CUT, -1))
    # Zipped, since a column used once inside a lambda would be computed again per element.
    # Redaction empties no text, so what is empty was either no text or empty before.
    merged = F.transform(F.arrays_zip("_parts", "_clean"), lambda p: F.when(p["_clean"] != "", p["_clean"]).otherwise(p["_parts"]))
    user = F.sha2(F.concat_ws(":", F.sha2(F.lit(secret), 256), F.col("user_id").cast("string")), 256)
    return clean.select(
        "response_id", "previous_response_id", "created_at", "agent_name", user.alias("user_key"), "model", "status",
        _join_strings(merged).alias("payload"),
        F.coalesce(F.array_size("_matches"), F.lit(0)).cast("int").alias("n_redacted"),
    )
