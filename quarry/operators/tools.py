"""Tool results, tool choice and local evaluation of function calls."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import jsonvalue as jv
from quarry.functions.joins import bounded_broadcast

TOOL_ERROR_PREFIX = "an error occurred invoking"
# Exact names preferred for redaction, then the fragments a normalized name may contain.
PREFERRED_TOOLS = ["redact_pii_from_text", "redact_pii_from_document"]
TOOL_NAME_FRAGMENTS = ["pii", "personally-identifiable", "redact"]
KEEP_NULLS = {"ignoreNullFields": "false"}


def tool_result_texts(parts: DataFrame) -> DataFrame:
    """Each result's non-empty text parts joined by newline in ``pos`` order.

    One shuffle on ``result_id``: repeated parts are removed inside the
    group (copies are identical), which avoids a separate de-dupe shuffle.
    """
    usable = F.col("text").isNotNull() & (F.col("text") != "")
    agg = parts.groupBy("result_id").agg(
        F.first("server_id").alias("server_id"),
        F.first("tool_name").alias("tool_name"),
        F.sort_array(F.array_distinct(F.collect_list(F.when(usable, F.struct("pos", "text"))))).alias("_p"),
    )
    n = F.size("_p")
    return agg.select(
        "result_id", "server_id", "tool_name",
        F.when(n > 0, F.array_join(F.transform("_p", lambda x: x["text"]), "\n")).alias("text"),
        n.cast("int").alias("n_parts"),
    )


def recover_json(text) -> tuple:
    """(status, variant) for raw tool output text, as expressions.

    In order: the whole text as one JSON value; a tool error message; the
    slice from the first ``{`` to the last ``}``; the same with brackets.  A
    brace slice that fails is final.  Use :func:`with_recovered` to stage
    the work as separate projections.
    """
    whole = jv.parse_exact(text)
    is_error = F.lower(jv.python_strip(text)).startswith(TOOL_ERROR_PREFIX)
    brace = jv.outer_slice(text, "{", "}")
    bracket = jv.outer_slice(text, "[", "]")
    return _settle(text, whole, is_error, brace, bracket, jv.parse_exact(brace), jv.parse_exact(bracket))


def _settle(text, whole, is_error, brace, bracket, v_brace, v_bracket):
    value = (
        F.when(whole.isNotNull(), whole)
        .when(is_error, F.lit(None))
        .when(brace.isNotNull(), v_brace)
        .when(bracket.isNotNull(), v_bracket)
    )
    status = (
        F.when(text.isNull(), "empty")
        .when(whole.isNotNull(), "ok")
        .when(is_error, "tool_error")
        .when(brace.isNotNull(), F.when(v_brace.isNotNull(), "ok").otherwise("invalid"))
        .when(bracket.isNotNull(), F.when(v_bracket.isNotNull(), "ok").otherwise("invalid"))
        .otherwise("invalid")
    )
    return status, value


def with_recovered(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``status`` and ``_v`` (variant), each parse computed once."""
    t = F.col(text_col)
    a = df.withColumn("_brace", jv.outer_slice(t, "{", "}")).withColumn("_bracket", jv.outer_slice(t, "[", "]"))
    b = a.select(
        *a.columns,
        jv.parse_exact(t).alias("_whole"),
        F.lower(jv.python_strip(t)).startswith(TOOL_ERROR_PREFIX).alias("_err"),
        jv.parse_exact(F.col("_brace")).alias("_vb"),
        jv.parse_exact(F.col("_bracket")).alias("_vk"),
    )
    status, value = _settle(t, F.col("_whole"), F.col("_err"), F.col("_brace"), F.col("_bracket"),
                            F.col("_vb"), F.col("_vk"))
    return b.select(*df.columns, status.alias("status"), value.alias("_v"))


def recover_tool_json(texts: DataFrame, text_col: str = "text", keys=("result_id",)) -> DataFrame:
    """status, value (JSON text) and json_type per row; works on streams too."""
    rec = with_recovered(texts.select(*keys, text_col), text_col)
    return rec.select(*keys, "status", F.to_json("_v").alias("value"), jv.kind(F.col("_v")).alias("json_type"))


def recover_model_object(text) -> tuple:
    """(status, variant) for a model reply expected to hold one JSON object."""
    whole = jv.parse_exact(text)
    sliced = jv.parse_exact(jv.outer_slice(text, "{", "}"))
    value = F.when(jv.is_object(whole), whole).when(jv.is_object(sliced), sliced)
    return F.when(value.isNotNull(), "ok").otherwise("invalid"), value


def recover_model_json(answers: DataFrame, text_col: str = "answer", keys=("response_id",)) -> DataFrame:
    """Typed redaction fields from replies holding a JSON object, maybe in prose."""
    status, value = recover_model_object(F.col(text_col))
    ents = F.transform(
        jv.as_array(F.col("_v"), "$.detected_entities"),
        lambda e: F.struct(jv.as_string(e, "$.type").alias("type"), jv.as_string(e, "$.value").alias("value")),
    )
    return answers.select(*keys, status.alias("status"), value.alias("_v")).select(
        *keys, "status", jv.as_string(F.col("_v"), "$.redacted_text").alias("redacted_text"),
        ents.alias("detected_entities"),
    )


def _normalized(name):
    return F.regexp_replace(F.lower(jv.python_strip(name)), "_", "-")


def select_tools(tools: DataFrame, preferred=PREFERRED_TOOLS, fragments=TOOL_NAME_FRAGMENTS) -> DataFrame:
    """The redaction tool to call per server: preferred names, else first match."""
    name = F.col("tool_name")
    norm = _normalized(name)
    matches = F.lit(False)
    for frag in fragments:
        matches = matches | norm.contains(frag)
    aggs = [F.max(F.when(name == p, F.lit(True))).alias(f"_p{i}") for i, p in enumerate(preferred)]
    aggs.append(F.min(F.when(matches, F.struct("pos", "tool_name"))).alias("_m"))
    agg = tools.groupBy("server_id").agg(*aggs)
    choice = F.lit(None).cast("string")
    status = F.when(F.col("_m").isNotNull(), "matched").otherwise("no_match")
    choice = F.col("_m.tool_name")
    for i, p in reversed(list(enumerate(preferred))):
        choice = F.when(F.col(f"_p{i}"), F.lit(p)).otherwise(choice)
        status = F.when(F.col(f"_p{i}"), F.lit("preferred")).otherwise(status)
    return agg.select("server_id", choice.alias("tool_name"), status.alias("status"))


def redaction_records(results: DataFrame, choices: DataFrame) -> DataFrame:
    """One record per tool result: selection flag, status, redacted text, entities."""
    chosen = bounded_broadcast(choices.select("server_id", F.col("tool_name").alias("_chosen")))
    parsed = with_recovered(results.select("result_id", "server_id", "tool_name", "text"))
    return parsed.join(chosen, "server_id", "left").select(
        "result_id", "server_id", "tool_name",
        F.coalesce(F.col("tool_name") == F.col("_chosen"), F.lit(False)).alias("selected"),
        "status",
        jv.as_string(F.col("_v"), "$.redacted_text").alias("redacted_text"),
        F.array_size(jv.as_array(F.col("_v"), "$.entities")).alias("_n"),
        "text",
    ).withColumn("n_entities", F.when(F.col("_n") >= 0, F.col("_n")).cast("int")).drop("_n")


def lookup_args(calls: DataFrame, member: str = "nome") -> DataFrame:
    """Calls whose arguments are a JSON object, with the string ``member`` (or null)."""
    v = jv.parse_exact(F.col("arguments"))
    return calls.withColumn("_obj", jv.is_object(v)).withColumn("_arg", jv.as_string(v, f"$.{member}"))


def enrich_lookup(calls: DataFrame, lookup: DataFrame, member: str = "nome", key: str = "name",
                  keys=("response_id", "pos")) -> DataFrame:
    """Attach lookup attributes to calls naming a key; misses give nulls.

    The lookup must have unique keys.  It is broadcast when its size is
    within bound, so repeated popular names cause no skewed shuffle.
    """
    args = lookup_args(calls.select(*keys, "arguments"), member).where(
        F.col("_obj") & F.col("_arg").isNotNull()
    )
    lk = bounded_broadcast(lookup.withColumn("_found", F.lit(True)).withColumnRenamed(key, "_key"))
    attrs = [c for c in lookup.columns if c != key]
    return args.join(lk, args["_arg"] == lk["_key"], "left").select(
        *keys, F.col("_arg").alias(key), *attrs, F.coalesce(F.col("_found"), F.lit(False)).alias("found")
    )


def age_lookup_tool(lookup: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Function tool answering ``{"nome": ...}`` with age and count from ``lookup``."""

    def run(calls: DataFrame) -> DataFrame:
        args = lookup_args(calls)
        ok = args.where(F.col("_obj") & F.col("_arg").isNotNull())
        bad = args.where(~(F.col("_obj") & F.col("_arg").isNotNull()))
        lk = bounded_broadcast(lookup.select(F.col("name").alias("_key"), "age", "count"))
        answered = ok.join(lk, ok["_arg"] == lk["_key"], "left").select(
            "response_id", "pos", "call_id",
            F.to_json(F.struct(F.col("_arg").alias("nome"), F.col("age").alias("idade"),
                               F.col("count").alias("contagem")), KEEP_NULLS).alias("output"),
        )
        refused = bad.select("response_id", "pos", "call_id",
                             F.lit('{"error": "Argumentos invalidos"}').alias("output"))
        return answered.unionByName(refused)

    return run


def run_tools(calls: DataFrame, registry: dict[str, Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Evaluate calls by name through ``registry``; unknown names give an error.

    Each registered tool is a DataFrame transform over the calls routed to
    it (filter first, so no tool runs on rows that are not its own).
    """
    names = list(registry)
    outs = [registry[n](calls.where(F.col("name") == n)).select("response_id", "pos", "call_id", "output")
            for n in names]
    unknown = calls.where(~F.col("name").isin(names) if names else F.lit(True)).select(
        "response_id", "pos", "call_id",
        F.to_json(F.struct(F.concat(F.lit("Funcao nao suportada: "), F.col("name")).alias("error"))).alias(
            "output"),
    )
    out = unknown
    for o in outs:
        out = out.unionByName(o)
    return out.select("response_id", "pos", "call_id", F.lit("function_call_output").alias("type"), "output")
