"""Checks redactions that a model made, and redacts by rule where they fail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.context import ensure_checkpoint_dir
from quarry.functions import pii
from quarry.operators import privacy, tools

MARKER = r"\[(?:" + "|".join(pii.MARKERS) + r")\]"


def _status() -> Column:
    """What is wrong with a reply, the gravest fault first, or ``ok``."""
    text, redacted, found = F.col("text"), F.col("redacted_text"), F.col("detected_entities")

    def empty(c):
        return F.coalesce(F.length(c), F.lit(0)) == 0

    markers = F.transform(found, lambda e: F.concat(F.lit("["), e["type"], F.lit("]")))
    restored = F.zip_with(F.split(redacted, MARKER, -1), found, lambda gap, e: F.concat(F.coalesce(gap, F.lit("")), F.coalesce(e["value"], F.lit(""))))
    return (
        F.when(redacted.isNull() | found.isNull() | F.exists(found, lambda e: empty(e["type"]) | empty(e["value"])), "invalid")
        .when(redacted.rlike(pii.FULL_PATTERN) | F.exists(found, lambda e: redacted.contains(e["value"])), "leaking")
        .when(F.exists(found, lambda e: ~text.contains(e["value"])), "invented")
        .when((F.regexp_extract_all(redacted, F.lit(MARKER), 0) != markers) | (F.array_join(restored, "") != text), "changed")
        .otherwise("ok")
    )


def check_redactions(texts: DataFrame, replies: DataFrame, rejected_path: str) -> DataFrame:
    """``doc_id``, ``status`` and ``safe_text`` for each text that is not null.

    ``replies`` has ``doc_id`` and ``reply``, which should hold a JSON object with
    ``redacted_text`` and ``detected_entities``, maybe inside prose.  A reply is

    - ``invalid`` if it is missing or lacks one of these, or an entity's type or value;
    - ``leaking`` if personal data is left in the redacted text;
    - ``invented`` if an entity does not stand in the text;
    - ``changed`` if the entities, put in place of the markers, do not give the text;
    - ``ok`` otherwise.

    ``safe_text`` is the model's redaction if it is ok, else the one by rule.  All other
    replies are written unaltered to the new folder ``rejected_path``.  Of several replies
    to one text the smallest counts.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    texts = texts.where("text is not null").select("doc_id", "text", F.col("text").alias("scanned"))
    by_rule = privacy.redact_pii(texts, "scanned", keys=("doc_id", "text"), full=True, out_text="by_rule")
    answered = by_rule.drop("detected_entities").join(replies.groupBy("doc_id").agg(F.min("reply").alias("reply")), "doc_id", "left")
    # Stored, so that neither the scan nor the parsing is repeated for each comparison.
    read = tools.recover_model_json(answered, "reply", keys=("doc_id", "text", "by_rule", "reply")).drop("status").checkpoint()
    checked = read.withColumn("status", _status())
    checked.where("status <> 'ok'").select("doc_id", "status", "reply").write.parquet(rejected_path)
    return checked.select("doc_id", "status", F.when(F.col("status") == "ok", F.col("redacted_text")).otherwise(F.col("by_rule")).alias("safe_text"))
