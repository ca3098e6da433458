"""Finding, masking and redacting personal data in text tables.

All span work happens inside one row (no shuffle), so these operators accept
streaming DataFrames as well.  Only the summaries aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import pii
from quarry.functions.rows import explode_rows, inline_rows

_GAPS = "__pii_gaps"
_MATCHES = "__pii_matches"
_STEPS = "__pii_steps"
_BLOCKS = "__pii_blocks"


def with_spans(df: DataFrame, text_col: str = "text", out: str = "spans", full: bool = False) -> DataFrame:
    """Add ``out``: array<struct<category,value,offset,length>> (null for null text).

    Also keeps the scan columns used by :func:`finish_rewrites`.
    """
    gaps, matches = pii.scan(F.col(text_col), full)
    return (
        df.withColumn(_GAPS, gaps)
        .withColumn(_MATCHES, matches)
        .withColumn(_STEPS, pii.steps(F.col(_GAPS), F.col(_MATCHES)))
        .withColumn(_BLOCKS, pii.block_steps(F.col(_STEPS)))
        .withColumn(out, pii.spans(*map(F.col, (_GAPS, _MATCHES, _STEPS, _BLOCKS)), full))
    )


def detect_pii(docs: DataFrame, text_col: str = "text", keys=("doc_id",), full: bool = False) -> DataFrame:
    """One row per personal-data span: keys, category, value, offset, length."""
    keys = list(keys)
    scanned = with_spans(docs.select(*keys, text_col), text_col, "spans", full)
    return inline_rows(scanned, keys, F.col("spans")).select(*keys, "category", "value", "offset", "length")


def mask_pii(docs: DataFrame, text_col: str = "text", keys=("doc_id",), char: str = "*") -> DataFrame:
    """Overwrite every span with ``char``, keeping the length in code points."""
    keys = list(keys)
    gaps, matches = pii.scan(F.col(text_col))
    scanned = docs.select(*keys, gaps.alias(_GAPS), matches.alias(_MATCHES))
    matches = F.col(_MATCHES)
    masked = pii.rebuild(F.col(_GAPS), matches, lambda m: F.repeat(F.lit(char), F.length(m)))
    return scanned.select(
        *keys,
        masked.alias("masked_text"),
        F.coalesce(F.array_size(matches), F.lit(0)).cast("int").alias("n_spans"),
    )


def redact_pii(docs: DataFrame, text_col: str = "text", keys=("doc_id",), full: bool = False,
               out_text: str = "redacted_text") -> DataFrame:
    """Replace spans with typed markers; list ``{type, value}`` per span in order."""
    keys = list(keys)
    scanned = with_spans(docs.select(*keys, text_col), text_col, "spans", full)
    return scanned.select(
        *keys,
        pii.redacted(F.col(_GAPS), F.col(_MATCHES), full).alias(out_text),
        F.coalesce(pii.entities(F.col("spans")), F.array().cast(
            "array<struct<type:string,value:string>>")).alias("detected_entities"),
    )


def privacy_report(docs: DataFrame, text_col: str = "text", keys=("doc_id",),
                   copy_cols=("lang", "source"), advice: DataFrame | None = None) -> DataFrame:
    """Per text: status (error, clean, has_pii), counts per category, redacted text.

    ``advice`` (category, recommendation) optionally adds the recommendations
    for the categories found, from a small lookup table.
    """
    keys = list(keys)
    scanned = with_spans(docs.select(*keys, *copy_cols, text_col), text_col, "spans")
    cats = F.transform(F.col("spans"), lambda s: s["category"])

    def n_of(cat):
        return F.coalesce(F.array_size(F.filter(cats, lambda c: c == cat)), F.lit(0)).cast("int")

    out = scanned.select(
        *keys,
        *copy_cols,
        F.when(F.col(text_col).isNull(), "error")
        .when(F.size("spans") == 0, "clean")
        .otherwise("has_pii")
        .alias("status"),
        n_of("CPF").alias("n_cpf"),
        n_of("RG").alias("n_rg"),
        n_of("EMAIL").alias("n_email"),
        n_of("TELEFONE").alias("n_phone"),
        F.coalesce(F.array_size("spans"), F.lit(0)).cast("int").alias("n_total"),
        pii.redacted(F.col(_GAPS), F.col(_MATCHES)).alias("redacted_text"),
        F.array_distinct(cats).alias("_cats"),
    )
    if advice is not None:
        # advice is a per-category table: its size does not grow with the data.
        adv = F.broadcast(advice.select(F.col("category").alias("_c"), "recommendation"))
        recs = (
            explode_rows(out, keys, F.col("_cats"), "_c")
            .join(adv, "_c")
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_set("recommendation")).alias("recommendations"))
        )
        out = out.join(recs, keys, "left")
    return out.drop("_cats")


def pii_summary(spans: DataFrame, doc_key: str = "doc_id") -> DataFrame:
    """Mentions, distinct values and texts per category plus a total row.

    ``spans`` has one row per span with ``category`` and ``value``.
    """
    names = ["mentions", "distinct_values", "documents"]
    found = spans.rollup("category").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("category", "value").alias("distinct_values"),
        F.count_distinct(doc_key).alias("documents"),
    )
    # Without spans there is no total to roll up, so a total of zero is always added in.
    none = spans.sparkSession.range(1).select(F.lit(None).cast("string").alias("category"), *[F.lit(0).cast("long").alias(n) for n in names])
    return found.select("category", *names).union(none).groupBy("category").agg(*[F.max(n).alias(n) for n in names])


def pii_distinct_values_approx(spans: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact mentions and HyperLogLog++ distinct values per category.

    Keeps a fixed-size sketch per category, so memory does not grow with the
    number of distinct values.
    """
    return spans.groupBy("category").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.approx_count_distinct("value", rsd).alias("approx_distinct"),
    )


def pii_by_source(docs: DataFrame, text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Mentions and affected texts per source and category, beside all texts of the source.

    ``docs`` has one row per text.  Each text adds its own counts, so rows combine
    before the only shuffle, however large a source is.
    """
    cats = with_spans(docs.select(source_col, text_col), text_col).where(F.col(text_col).isNotNull()).select(
        source_col, F.transform("spans", lambda s: s["category"]).alias("_cats"))
    # The entry without a category counts the text itself.
    entries = F.transform(
        F.concat(F.array_distinct("_cats"), F.array(F.lit(None).cast("string"))),
        lambda c: F.struct(c.alias("category"), F.size(F.filter("_cats", lambda x: x == c)).alias("n")))
    found = inline_rows(cats, [source_col], entries).groupBy(source_col, "category").agg(
        F.sum("n").alias("mentions"), F.count(F.lit(1)).alias("documents"))
    texts = F.max(F.when(F.col("category").isNull(), F.col("documents"))).over(Window.partitionBy(source_col))
    return found.withColumn("texts", texts).where(F.col("category").isNotNull())


def valid_cpf(value: Column) -> Column:
    """Whether both check digits of a CPF fit; eleven equal digits never do."""
    digits = F.regexp_replace(value, "[^0-9]", "")

    def check(n):
        total = sum((digits.substr(i + 1, 1).cast("int") * (n + 1 - i) for i in range(n)), F.lit(0))
        return F.when(total % 11 < 2, 0).otherwise(11 - total % 11)

    fits = (digits.substr(10, 1).cast("int") == check(9)) & (digits.substr(11, 1).cast("int") == check(10))
    return fits & ~digits.rlike(r"^([0-9])\1{10}$")


def grade_entities(spans: DataFrame) -> DataFrame:
    """Add ``valid_cpf`` (null for other categories), ``subcategory`` and ``confidence`` to spans.

    Telephones are told apart as mobile (nine digits) and landline.  Confidence falls
    with the chance that a pattern hits something else: a bare run of eleven digits
    whose check digits fail is most likely no CPF.
    """
    value, category = F.col("value"), F.col("category")
    mobile = value.rlike("[0-9]{5}-[0-9]{4}$")
    return spans.withColumn("valid_cpf", F.when(category == "CPF", valid_cpf(value))).select(
        *spans.columns,
        "valid_cpf",
        F.when(category == "TELEFONE", F.when(mobile, "CELULAR").otherwise("FIXO")).otherwise("N/A").alias("subcategory"),
        F.when(F.col("valid_cpf"), 0.98)
        .when(category == "CPF", F.when(value.contains("-"), 0.6).otherwise(0.2))
        .when(category == "EMAIL", 0.95)
        .when(category == "TELEFONE", 0.85)
        .otherwise(0.7)
        .alias("confidence"),
    )


def case_reports(docs: DataFrame, advice: DataFrame, text_col: str = "text", keys=("doc_id",)) -> DataFrame:
    """Per text: mentions per category, the text with names and addresses redacted too, and advice.

    ``advice`` (category, priority, advice) is a short list kept by hand: one sorted
    array of it serves all rows, so texts are not shuffled.  Advice comes by priority,
    then category, each wording once.  A null text has empty lists.
    """
    keys = list(keys)
    ordered = advice.select("priority", "category", "advice").agg(
        F.sort_array(F.collect_set(F.struct("priority", "category", "advice")))).scalar()
    scanned = with_spans(docs.select(*keys, text_col), text_col, "spans", full=True).select(
        *keys,
        pii.redacted(F.col(_GAPS), F.col(_MATCHES), True).alias("redacted_text"),
        F.coalesce(F.transform("spans", lambda s: s["category"]), F.array().cast("array<string>")).alias("_cats"),
        ordered.alias("_advice"),
    )
    summary = F.transform(F.sort_array(F.array_distinct("_cats")), lambda c: F.struct(
        c.alias("category"), F.size(F.filter("_cats", lambda x: x == c)).alias("mentions")))
    chosen = F.filter("_advice", lambda a: F.array_contains("_cats", a["category"]))
    return scanned.select(
        *keys, summary.alias("summary"), "redacted_text",
        F.array_distinct(F.transform(chosen, lambda a: a["advice"])).alias("recommendations"),
    )


def identifier_of(category: Column, value: Column) -> Column:
    """One spelling for all ways to write the same e-mail, CPF, RG or telephone."""
    return (
        F.when(category == "EMAIL", F.lower(value))
        .when(category == "RG", F.upper(F.regexp_replace(value, "[^0-9Xx]", "")))
        .otherwise(F.regexp_replace(F.regexp_replace(value, r"^\+55 ", ""), "[^0-9]", ""))
    )


def inventory(spans: dict[str, DataFrame]) -> DataFrame:
    """Where and when each identifier occurs, over several kinds of records.

    ``spans`` maps a kind (``texts``, ``turns``, ...) to its spans: category, value,
    ``record`` (text key of the record) and ``at`` (its time).  Each kind becomes a
    column that counts the records holding the identifier.  Spans are first combined
    per record, so an identifier found everywhere does not meet in one task.
    """
    rows = reduce(DataFrame.unionByName, [
        df.select("category", identifier_of(F.col("category"), F.col("value")).alias("identifier"),
                  F.lit(kind).alias("kind"), F.col("record"), F.col("at"))
        for kind, df in spans.items()
    ])
    held = rows.groupBy("category", "identifier", "kind", "record").agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    return held.groupBy("category", "identifier").agg(
        F.sum("n").alias("mentions"),
        *[F.count(F.when(F.col("kind") == kind, 1)).alias(kind) for kind in spans],
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )
