"""Jobs over tool results, server tool lists and function calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import ensure_checkpoint_dir, new_work_dir, read_spread, read_table
from quarry.operators import followups, tools
from quarry.operators import responses as R
from quarry.plans.responses import ALLOWED_TOOLS


def tool_result_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return tools.tool_result_texts(read_table(spark, base_dir, "tool_parts"))


def recover_tool_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return tools.recover_tool_json(tools.tool_result_texts(read_table(spark, base_dir, "tool_parts")))


def select_tools(spark: SparkSession, base_dir: str) -> DataFrame:
    return tools.select_tools(read_table(spark, base_dir, "server_tools"))


def tool_redaction_results(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Redaction record per tool result; ok rows and failures written apart."""
    out_dir = out_dir or new_work_dir(spark, "tool-results")
    texts = tools.tool_result_texts(read_table(spark, base_dir, "tool_parts"))
    choices = tools.select_tools(read_table(spark, base_dir, "server_tools"))
    records = tools.redaction_records(texts, choices)
    cols = ["result_id", "server_id", "tool_name", "selected", "status", "redacted_text", "n_entities"]
    records.where(F.col("status") == "ok").select(*cols).write.mode("overwrite").parquet(f"{out_dir}/results")
    records.where(F.col("status").isin("tool_error", "invalid")).select(*cols, "text").write.mode(
        "overwrite").parquet(f"{out_dir}/failures")
    rest = records.where(~F.col("status").isin("ok", "tool_error", "invalid")).select(*cols)
    return (
        spark.read.parquet(f"{out_dir}/results")
        .unionByName(spark.read.parquet(f"{out_dir}/failures").select(*cols))
        .unionByName(rest)
    )


def recover_model_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Redaction fields from model answers holding a JSON object."""
    answers = R.response_texts(read_spread(spark, base_dir, "responses", "response_id")).where(F.col("answer").isNotNull())
    return tools.recover_model_json(answers)


def enrich_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    calls = R.function_calls(read_spread(spark, base_dir, "responses", "response_id"))
    out = tools.enrich_lookup(calls, read_table(spark, base_dir, "person_ages"))
    return out.select("response_id", "pos", "name", "age", "count", "found")


def run_tools(spark: SparkSession, base_dir: str) -> DataFrame:
    # The calls are stored once: every tool reads its own from there, not from the log.
    ensure_checkpoint_dir(spark)
    calls = R.function_calls(read_spread(spark, base_dir, "responses", "response_id")).checkpoint()
    registry = {"consultar_idade": tools.age_lookup_tool(read_table(spark, base_dir, "person_ages"))}
    return tools.run_tools(calls, registry)


def continue_agent_runs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The next request of every response that waits for function outputs or an approval.

    Requests and blocked responses are written as two tables below ``out_dir`` and read back.
    """
    out_dir = out_dir or new_work_dir(spark, "follow-ups")
    log = read_spread(spark, base_dir, "responses", "response_id")
    rows = followups.continue_runs(log, run_tools(spark, base_dir), R.decide_approvals(log, ALLOWED_TOOLS)).checkpoint()
    rows.where("not blocked").write.mode("overwrite").parquet(f"{out_dir}/requests")
    rows.where("blocked").write.mode("overwrite").parquet(f"{out_dir}/blocked")
    return spark.read.parquet(f"{out_dir}/requests").unionByName(spark.read.parquet(f"{out_dir}/blocked"))


def ask_for_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """A follow-up question for the sources of every answer that used web search."""
    log = read_spread(spark, base_dir, "responses", "response_id")
    return followups.source_requests(log, "Agora cite as fontes usadas na busca, se houver.")


def build_response_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """A responses-style redaction request per text to screen."""
    from quarry.operators import requests

    texts = read_table(spark, base_dir, "pii_texts").where(F.col("text").isNotNull())
    content = F.concat(F.lit("TEXTO:\n"), F.col("text"))
    return requests.response_requests(
        texts, "doc_id", content, "gpt-4.1-mini", "Retorne JSON com redacted_text e detected_entities", 0
    ).select("request_id", "doc_id", "body")


# Reference SQL (DuckDB dialect) for the tool jobs it can state.
SELECT_TOOLS_SQL = """
WITH t AS (SELECT DISTINCT server_id, pos, tool_name FROM server_tools),
agg AS (
  SELECT server_id,
         bool_or(tool_name = 'redact_pii_from_text') AS p0,
         bool_or(tool_name = 'redact_pii_from_document') AS p1,
         arg_min(tool_name, pos) FILTER (WHERE regexp_matches(
             replace(lower(regexp_replace(tool_name, '^\\s+|\\s+$', '', 'g')), '_', '-'),
             'pii|personally-identifiable|redact')) AS m
  FROM t GROUP BY server_id)
SELECT server_id,
       CASE WHEN p0 THEN 'redact_pii_from_text' WHEN p1 THEN 'redact_pii_from_document' ELSE m END AS tool_name,
       CASE WHEN p0 OR p1 THEN 'preferred' WHEN m IS NOT NULL THEN 'matched' ELSE 'no_match' END AS status
FROM agg
"""

TOOL_RESULT_TEXTS_SQL = """
WITH p AS (SELECT DISTINCT result_id, pos, text, server_id, tool_name FROM tool_parts)
SELECT result_id, any_value(server_id) AS server_id, any_value(tool_name) AS tool_name,
       string_agg(text, chr(10) ORDER BY pos) FILTER (WHERE text IS NOT NULL AND text <> '') AS text,
       (count(*) FILTER (WHERE text IS NOT NULL AND text <> ''))::INT AS n_parts
FROM p GROUP BY result_id
"""
