"""Image-analysis results: contents, typed fields, summaries and fallback.

A logged result is a JSON envelope with ``contents`` (and ``summary``) at the
top level or under ``result``.  Everything except the choice of the final
attempt per image is a per-row expression over the parsed ``variant``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import jsonvalue as jv
from quarry.functions.rows import explode_map_rows, explode_rows

UNKNOWN_TYPE = "(desconhecido)"
DEFAULT_ANALYZER = "prebuilt-document"
# Members that may carry a field's value, in the order they are tried.
VALUE_KEYS = [
    "valueString", "valueNumber", "valueInteger", "valueBoolean", "valueDate",
    "valueTime", "valueArray", "valueObject", "valueJson",
    "value_string", "value_number", "value_integer", "value_boolean", "value_date",
    "value_time", "value_array", "value_object", "value_json",
]
# Envelope paths tried for a summary, in order.
SUMMARY_PATHS = [
    ("summary", "$.summary"),
    ("result.summary", "$.result.summary"),
    ("result.contents[0].summary", "$.result.contents[0].summary"),
    ("contents[0].summary", "$.contents[0].summary"),
    ("contents[0].markdown", "$.contents[0].markdown"),
]
DECLARED_FIELDS = T.StructType([
    T.StructField("descricao", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("preco", T.DoubleType()),
    T.StructField("quantidade", T.LongType()),
])

PAYLOAD = "__payload"


def _p():
    return F.col(PAYLOAD)


def parsed(results: DataFrame) -> DataFrame:
    return results.withColumn(PAYLOAD, jv.parse_exact(F.col("payload")))


def _text(v):
    """A string holding some non-white-space character, untrimmed; else null."""
    s = jv.as_string(v)
    return F.when(s.rlike(r"(?U)\S"), s)


def contents(p=None):
    """The contents list: top-level if a list (even empty), else result.contents."""
    p = _p() if p is None else p
    top = jv.as_array(p, "$.contents")
    nested = jv.as_array(p, "$.result.contents")
    return F.filter(F.when(top.isNotNull(), top).otherwise(nested), lambda x: jv.is_object(x))


def has_content(p=None):
    """True when contents or result.contents is a non-empty list."""
    p = _p() if p is None else p
    return F.coalesce(F.size(jv.as_array(p, "$.contents")) > 0, F.lit(False)) | F.coalesce(
        F.size(jv.as_array(p, "$.result.contents")) > 0, F.lit(False)
    )


def content_type(x):
    a = jv.as_string(x, "$.contentType")
    b = jv.as_string(x, "$.content_type")
    return F.coalesce(F.when(F.length(a) > 0, a), F.when(F.length(b) > 0, b), F.lit(UNKNOWN_TYPE))


def analysis_contents(results: DataFrame, keys=("result_id", "analyzer_id")) -> DataFrame:
    keys = list(keys)
    df = parsed(results.select(*keys, "payload"))
    return explode_rows(df, keys, contents(), "item", pos="pos").select(
        *keys,
        (F.col("pos") + 1).cast("int").alias("item_no"),
        content_type(F.col("item")).alias("content_type"),
        _text(F.try_variant_get(F.col("item"), "$.summary", "variant")).alias("summary"),
    )


def item_fields(x):
    """An item's fields object as map<string,variant>: fields, else result.fields."""
    own = jv.as_members(x, "$.fields")
    return F.when(own.isNotNull(), own).otherwise(jv.as_members(x, "$.result.fields"))


def value_key(field):
    """Name of the first value member present in a field object, else null."""
    keys = F.map_keys(jv.as_members(field))
    return F.get(F.filter(F.array(*[F.lit(k) for k in VALUE_KEYS]), lambda k: F.array_contains(keys, k)), 0)


def field_value(field):
    """The typed value member of a field object, or the whole field when none."""
    k = value_key(field)
    return F.coalesce(F.element_at(jv.as_members(field), k), field)


def analysis_fields(results: DataFrame, keys=("result_id", "analyzer_id")) -> DataFrame:
    keys = list(keys)
    items = explode_rows(parsed(results.select(*keys, "payload")), keys, contents(), "item", pos="pos").select(
        *keys, (F.col("pos") + 1).cast("int").alias("item_no"), "item"
    )
    return explode_map_rows(items, [*keys, "item_no"], item_fields(F.col("item")), "field_name", "field").select(
        *keys, "item_no", "field_name",
        value_key(F.col("field")).alias("value_key"),
        F.to_json(field_value(F.col("field"))).alias("value"),
    )


def summary_and_source(p=None):
    p = _p() if p is None else p
    summary = F.lit(None).cast("string")
    source = F.lit(None).cast("string")
    for name, path in reversed(SUMMARY_PATHS):
        s = _text(F.try_variant_get(p, path, "variant"))
        summary = F.when(s.isNotNull(), s).otherwise(summary)
        source = F.when(s.isNotNull(), F.lit(name)).otherwise(source)
    return summary, source


def analysis_summaries(results: DataFrame, keys=("result_id", "analyzer_id")) -> DataFrame:
    keys = list(keys)
    df = parsed(results.select(*keys, "payload"))
    summary, source = summary_and_source()
    return df.select(*keys, summary.alias("summary"), source.alias("source"))


def merge_fallback(results: DataFrame, fallback_id: str = DEFAULT_ANALYZER) -> DataFrame:
    """The final attempt per result_id: the first if it has content, else the retry.

    One shuffle on ``result_id``; each group holds the attempts of one image.
    """
    df = parsed(results.select("result_id", "image_path", "analyzer_id", "analyzed_at", "payload"))
    attempt = F.struct("analyzer_id", "image_path", "payload", has_content().alias("has_content"))
    per = df.groupBy("result_id").agg(
        F.min_by(attempt, F.col("analyzed_at")).alias("first"),
        F.first(F.when(F.col("analyzer_id") == fallback_id, attempt), ignorenulls=True).alias("retry"),
    )
    first_ok = F.col("first.has_content") | (F.col("first.analyzer_id") == fallback_id)
    use_retry = ~first_ok & F.col("retry").isNotNull()
    final = F.when(use_retry, F.col("retry")).otherwise(F.col("first"))
    return per.select(
        "result_id",
        final["image_path"].alias("image_path"),
        final["analyzer_id"].alias("analyzer_id"),
        final["has_content"].alias("has_content"),
        use_retry.alias("fallback_used"),
        (~first_ok & F.col("retry").isNull()).alias("needs_retry"),
        final["payload"].alias("payload"),
    )


def retry_empty(final: DataFrame, analyze, fallback_id: str = DEFAULT_ANALYZER) -> DataFrame:
    """Re-analyse only the results that still need a retry, then merge them back.

    ``final`` is the output of :func:`merge_fallback`.  ``analyze`` is a
    DataFrame transform: it receives (result_id, image_path) rows, runs the
    ``fallback_id`` analyzer on them (for example through ``batch_infer``) and
    returns (result_id, payload).  Rows that need no retry pass through
    untouched, so the analyzer runs on the empty results alone; a result whose
    new payload is missing keeps its first attempt and stays flagged.
    """
    todo = final.where(F.col("needs_retry"))
    done = final.where(~F.col("needs_retry"))
    fresh = parsed(analyze(todo.select("result_id", "image_path")).select("result_id", "payload")).select(
        "result_id", F.col("payload").alias("_payload"), has_content().alias("_has_content"))
    got = F.col("_payload").isNotNull()
    redone = todo.join(fresh, "result_id", "left").select(
        "result_id",
        "image_path",
        F.when(got, F.lit(fallback_id)).otherwise(F.col("analyzer_id")).alias("analyzer_id"),
        F.when(got, F.col("_has_content")).otherwise(F.col("has_content")).alias("has_content"),
        got.alias("fallback_used"),
        (~got).alias("needs_retry"),
        F.when(got, F.col("_payload")).otherwise(F.col("payload")).alias("payload"),
    )
    return done.unionByName(redone)


def _convert(v, dtype: T.DataType):
    """Typed value of a field value variant, null when of another JSON type."""
    kind = jv.kind(v)
    if isinstance(dtype, T.StringType):
        return F.when(kind == "string", F.try_variant_get(v, "$", "string"))
    if isinstance(dtype, T.DoubleType):
        return F.when(kind == "number", F.try_variant_get(v, "$", "double"))
    if isinstance(dtype, T.LongType):
        d = F.try_variant_get(v, "$", "decimal(38,10)")
        return F.when((kind == "number") & (d == F.floor(d)), F.try_variant_get(v, "$", "bigint"))
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StringType):
        arr = jv.as_array(v)

        def elem(e):
            direct = jv.as_string(e)
            wrapped = jv.as_string(e, "$.valueString")
            return F.when(direct.isNotNull(), direct).otherwise(wrapped)

        ok = F.forall(arr, lambda e: elem(e).isNotNull())
        return F.when(ok, F.transform(arr, elem))
    if isinstance(dtype, T.BooleanType):
        return F.when(kind == "boolean", F.try_variant_get(v, "$", "boolean"))
    return F.try_variant_get(v, "$", dtype.simpleString())


def apply_field_schema(final: DataFrame, schema: T.StructType = DECLARED_FIELDS, keys=("result_id",)) -> DataFrame:
    """Typed columns for the declared fields of the first content item.

    Reads the fields map of item 1 directly, so no pivot (and no shuffle) is
    needed.  ``missing`` and ``mistyped`` list declared names, sorted.  Each
    intermediate value is its own projection, so no parse is repeated.
    """
    keys = list(keys)
    fields = sorted(schema.fields, key=lambda f: f.name)
    base = parsed(final).withColumn("_m", item_fields(F.get(contents(), 0)))
    m = F.col("_m")
    staged = base.select(
        *base.columns,
        *[F.coalesce(F.map_contains_key(m, f.name), F.lit(False)).alias(f"_p_{f.name}") for f in fields],
        *[F.element_at(m, f.name).alias(f"_f_{f.name}") for f in fields],
    )
    valued = staged.select(
        *staged.columns, *[field_value(F.col(f"_f_{f.name}")).alias(f"_v_{f.name}") for f in fields]
    )
    typed = valued.select(
        *valued.columns,
        *[F.when(F.col(f"_p_{f.name}"), _convert(F.col(f"_v_{f.name}"), f.dataType)).cast(f.dataType).alias(f.name)
          for f in fields],
    )
    missing = [F.when(~F.col(f"_p_{f.name}"), F.lit(f.name)) for f in fields]
    mistyped = [
        F.when(F.col(f"_p_{f.name}") & ~F.coalesce(F.is_variant_null(F.col(f"_v_{f.name}")), F.lit(True))
               & F.col(f.name).isNull(), F.lit(f.name))
        for f in fields
    ]
    out = typed.select(
        *df_cols(final, keys),
        *[f.name for f in fields],
        F.filter(F.array(*missing), lambda x: x.isNotNull()).alias("missing"),
        F.filter(F.array(*mistyped), lambda x: x.isNotNull()).alias("mistyped"),
    )
    return out


def df_cols(df: DataFrame, keys) -> list[str]:
    """The input's own columns (keys first), without the parsed payload."""
    return list(dict.fromkeys([*keys, *[c for c in df.columns if c != PAYLOAD]]))


def n_items(p=None):
    return F.array_size(contents(p))
