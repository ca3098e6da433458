"""Requests that carry a logged response on: tool outputs, approvals and sources.

A response that called functions or asked for a tool approval waits until the next
request names it as predecessor and brings the answers.  These operators find such
responses in the log and render the requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import responses as R


def continue_runs(responses: DataFrame, outputs: DataFrame, decisions: DataFrame) -> DataFrame:
    """response_id, n_outputs, blocked, body: the next request of each waiting response.

    ``outputs`` holds function outputs (response_id, pos, call_id, output) and
    ``decisions`` approval replies (response_id, approval_request_id, approve), one per
    response.  Responses that another one already continues are left out.  Where an
    answer lacks the id it must name, ``blocked`` is true and ``body`` null.
    """
    log = responses.select("response_id", "previous_response_id", "agent_name", "model")
    continued = (
        log.where("previous_response_id <> response_id").select(F.col("previous_response_id").alias("response_id")).distinct()
    )
    answers = outputs.groupBy("response_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "call_id", "output"))).alias("_outputs"))
    replies = decisions.select("response_id", F.struct("approval_request_id", "approve").alias("_reply"))
    waiting = answers.join(replies, "response_id", "full").join(continued, "response_id", "left_anti")
    rows = log.drop("previous_response_id").dropDuplicates(["response_id"]).join(waiting, "response_id")

    null = F.lit(None).cast("string")
    sent = F.transform(F.coalesce("_outputs", F.array()), lambda o: F.struct(
        F.lit("function_call_output").alias("type"), o["call_id"].alias("call_id"), o["output"].alias("output"),
        null.alias("approval_request_id"), F.lit(None).cast("boolean").alias("approve")))
    reply = F.struct(
        F.lit("mcp_approval_response").alias("type"), null.alias("call_id"), null.alias("output"),
        F.col("_reply.approval_request_id").alias("approval_request_id"), F.col("_reply.approve").alias("approve"))
    named = F.col("agent_name").isNotNull()
    # Absent members are null here and left out of the JSON.
    body = F.to_json(F.struct(
        F.col("response_id").alias("previous_response_id"),
        F.when(F.col("_reply").isNull(), sent).otherwise(F.concat(sent, F.array(reply))).alias("input"),
        F.when(named, F.struct(F.col("agent_name").alias("name"), F.lit("agent_reference").alias("type"))).alias("agent_reference"),
        F.when(~named, F.col("model")).alias("model"),
    ))
    nameless = F.exists(F.coalesce("_outputs", F.array()), lambda o: F.coalesce(o["call_id"], F.lit("")) == "")
    blocked = nameless | (F.col("_reply").isNotNull() & F.col("_reply.approval_request_id").isNull())
    return rows.select(
        "response_id",
        F.coalesce(F.array_size("_outputs"), F.lit(0)).cast("int").alias("n_outputs"),
        blocked.alias("blocked"),
        F.when(~blocked, body).alias("body"),
    )


def source_requests(responses: DataFrame, prompt: str) -> DataFrame:
    """response_id, n_searches, body: ``prompt`` as the next question to each answer from a web search."""
    searches = F.filter(R.tool_item_array(), lambda i: F.lower(i["item_type"]).contains("web_search"))
    counted = R.parse_payloads(responses.select("response_id", "model", "payload")).select(
        "response_id", "model", F.coalesce(F.array_size(searches), F.lit(0)).cast("int").alias("n_searches"))
    # Filtered after removing copies: a filter before it would parse each payload twice.
    found = counted.dropDuplicates(["response_id"]).where("n_searches > 0")
    body = F.to_json(F.struct(
        "model", F.lit(prompt).alias("input"), F.col("response_id").alias("previous_response_id"),
        F.array(F.struct(F.lit("web_search").alias("type"))).alias("tools"),
    ))
    return found.select("response_id", "n_searches", body.alias("body"))
