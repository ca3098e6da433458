"""Model response logs: answers, tool items, function calls and approvals.

A log row holds one response as JSON text in either of two shapes: a chat
completion (``choices[].message.content``) or a response object
(``output_text`` and an ``output[]`` item list).  Payloads are parsed once into
a ``variant`` column with :func:`parse_payloads`; every operator here works
row by row without a shuffle until the final, narrow de-duplication on the
output key (repeated deliveries are identical, so any copy will do).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import jsonvalue as jv
from quarry.functions.rows import inline_rows
from quarry.functions.times import utc_date

NO_CHOICES = "(sem resposta)"
NO_OUTPUT_TEXT = "(sem resposta textual)"
TOOL_KEYWORDS = ("code_interpreter", "web_search", "file_search", "openapi", "mcp")

PAYLOAD = "__payload"


def parse_payloads(responses: DataFrame, col: str = "payload") -> DataFrame:
    """Add the parsed payload (variant; null when not exactly one JSON value)."""
    return responses.withColumn(PAYLOAD, jv.parse_exact(F.col(col)))


def _p():
    return F.col(PAYLOAD)


def shape_and_answer(p=None):
    """(shape, answer) columns for a parsed payload."""
    p = _p() if p is None else p
    is_obj = jv.is_object(p)
    has_choices = F.try_variant_get(p, "$.choices", "variant").isNotNull()
    shape = F.when(~is_obj, "invalid").when(has_choices, "chat").otherwise("response")
    choices = jv.as_array(p, "$.choices")
    chat_answer = F.when(F.size(choices) == 0, F.lit(NO_CHOICES)).otherwise(
        F.try_variant_get(p, "$.choices[0].message.content", "string")
    )
    out_text = jv.as_string(p, "$.output_text")
    resp_answer = F.when(F.length(out_text) > 0, out_text).otherwise(F.lit(NO_OUTPUT_TEXT))
    answer = F.when(shape == "chat", chat_answer).when(shape == "response", resp_answer)
    return shape, answer


def response_texts(responses: DataFrame) -> DataFrame:
    """One answer per response, whichever payload shape it uses."""
    parsed = parse_payloads(responses.select("response_id", "payload"))
    shape, answer = shape_and_answer()
    return parsed.select("response_id", shape.alias("shape"), answer.alias("answer")).dropDuplicates(
        ["response_id"]
    )


def _items():
    return jv.as_array(_p(), "$.output")


def _type(x):
    return jv.as_string(x, "$.type")


def is_tool_item(x, keywords=TOOL_KEYWORDS):
    t = F.lower(_type(x))
    cond = t.contains("tool")
    for k in keywords:
        cond = cond | t.contains(k)
    return F.coalesce(cond, F.lit(False))


def tool_item_array(keywords=TOOL_KEYWORDS):
    """array<struct<item_no, item_type, item_json>> of a parsed payload's tool items."""
    matched = F.filter(_items(), lambda x: is_tool_item(x, keywords))
    return F.transform(matched, lambda x, i: F.struct(
        (i + 1).cast("int").alias("item_no"), _type(x).alias("item_type"), F.to_json(x).alias("item_json")))


def function_call_array():
    """array<struct<pos, call_id, name, arguments>> of a parsed payload's function calls.

    ``pos`` is the item's index in the whole output list.
    """
    def call(x, i):
        return F.struct(
            i.cast("int").alias("pos"),
            F.coalesce(F.try_variant_get(x, "$.call_id", "string"), F.lit("")).alias("call_id"),
            F.coalesce(F.try_variant_get(x, "$.name", "string"), F.lit("")).alias("name"),
            F.coalesce(F.try_variant_get(x, "$.arguments", "string"), F.lit("{}")).alias("arguments"),
            (_type(x) == "function_call").alias("_is_call"),
        )

    calls = F.filter(F.transform(_items(), call), lambda c: F.coalesce(c["_is_call"], F.lit(False)))
    return F.transform(calls, lambda c: F.struct(*[c[n].alias(n) for n in ("pos", "call_id", "name", "arguments")]))


def tool_items(responses: DataFrame, keywords=TOOL_KEYWORDS, extra_cols=()) -> DataFrame:
    """One row per tool item of each response, numbered from 1 after filtering."""
    parsed = parse_payloads(responses.select("response_id", *extra_cols, "payload"))
    return (
        inline_rows(parsed, ["response_id", *extra_cols], tool_item_array(keywords))
        .dropDuplicates(["response_id", "item_no"])
    )


def function_calls(responses: DataFrame, extra_cols=()) -> DataFrame:
    """Name, call id and arguments of every ``function_call`` output item."""
    parsed = parse_payloads(responses.select("response_id", *extra_cols, "payload"))
    return (
        inline_rows(parsed, ["response_id", *extra_cols], function_call_array())
        .select("response_id", "pos", "call_id", "name", "arguments", *extra_cols)
        .dropDuplicates(["response_id", "pos"])
    )


def function_call_stats(calls: DataFrame) -> DataFrame:
    """Calls, calls without id and calls whose arguments are not a JSON object."""
    bad = ~jv.is_object(jv.parse_exact(F.col("arguments")))
    return calls.groupBy("agent_name", "name").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(F.when(F.col("call_id") == "", 1).otherwise(0)).cast("bigint").alias("missing_call_id"),
        F.sum(F.when(bad, 1).otherwise(0)).cast("bigint").alias("bad_arguments"),
    )


def decide_approvals(responses: DataFrame, allowed=None) -> DataFrame:
    """Reply to each response's first tool-approval request.

    ``approve`` is null when the request has no id (no reply can be sent),
    true when ``allowed`` is None or lists the tool, false otherwise.
    """
    parsed = parse_payloads(responses.select("response_id", "payload"))
    first = F.get(F.filter(_items(), lambda x: F.lower(_type(x)) == "mcp_approval_request"), 0)
    req = parsed.select("response_id", first.alias("req")).where(F.col("req").isNotNull())
    rid = F.try_variant_get(F.col("req"), "$.id", "string")
    tool = F.try_variant_get(F.col("req"), "$.name", "string")
    if allowed is None:
        verdict = F.lit(True)
    else:
        verdict = F.coalesce(tool.isin(list(allowed)), F.lit(False))
    return req.select(
        "response_id",
        rid.alias("approval_request_id"),
        tool.alias("tool_name"),
        F.try_variant_get(F.col("req"), "$.server_label", "string").alias("server_label"),
        F.when(rid.isNotNull(), verdict).alias("approve"),
    ).dropDuplicates(["response_id"])


def approval_outcomes(decisions: DataFrame) -> DataFrame:
    """Approved, denied and unanswerable requests per server and tool."""
    a = F.col("approve")
    return decisions.groupBy("server_label", "tool_name").agg(
        F.count(F.when(a, 1)).alias("approved"),
        F.count(F.when(~a, 1)).alias("denied"),
        F.count(F.when(a.isNull(), 1)).alias("no_id"),
    )


def approval_replies(decisions: DataFrame) -> DataFrame:
    """Request bodies answering approvals, ready to send back with the response id."""
    return decisions.where(F.col("approve").isNotNull()).select(
        "response_id",
        F.to_json(
            F.struct(
                F.lit("mcp_approval_response").alias("type"),
                F.col("approval_request_id").alias("approval_request_id"),
                F.col("approve").alias("approve"),
            )
        ).alias("reply"),
    )


def tool_usage_by_day(items: DataFrame) -> DataFrame:
    """Daily tool items and responses per agent and lower-cased item type."""
    return items.groupBy(
        "agent_name", utc_date(F.col("created_at")).alias("day"), F.lower("item_type").alias("item_type")
    ).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct("response_id").alias("n_responses"),
    )


def ingest_rows(responses: DataFrame, with_items: bool = False) -> DataFrame:
    """Per response: metadata, shape, answer and counts of tool items and calls.

    With ``with_items`` the rows also carry the ``tool_items`` and
    ``function_calls`` arrays, so one parse of the payload feeds the side
    tables too.  Works on a batch or a stream (no aggregation or shuffle).
    """
    parsed = parse_payloads(responses)
    shape, answer = shape_and_answer()
    is_resp = shape == "response"
    staged = parsed.select(
        "response_id", "created_at", "logged_at", "agent_name", "user_id", "model", "status",
        shape.alias("shape"),
        answer.alias("answer"),
        F.when(is_resp, tool_item_array()).alias("tool_items"),
        F.when(is_resp, function_call_array()).alias("function_calls"),
        "payload",
    )
    out = staged.select(
        "response_id", "created_at", "logged_at", "agent_name", "user_id", "model", "status", "shape", "answer",
        F.coalesce(F.array_size("tool_items"), F.lit(0)).cast("int").alias("n_tool_items"),
        F.coalesce(F.array_size("function_calls"), F.lit(0)).cast("int").alias("n_function_calls"),
        (F.col("shape") != "invalid").alias("valid"),
        "payload",
        *(["tool_items", "function_calls"] if with_items else []),
    )
    return out


CLEAN_COLUMNS = [
    "response_id", "created_at", "logged_at", "agent_name", "user_id", "model", "status",
    "shape", "answer", "n_tool_items", "n_function_calls", "valid",
]
