"""Jobs over chat turns, response threads and the agent catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import new_work_dir, read_spread, read_table
from quarry.functions import pii
from quarry.operators import agents, chat_blocks, conversations, requests, threads
from quarry.operators import responses as R

CHAT_MODEL = "gpt-4.1-mini"
SYSTEM_TEXT = "Voce e um assistente util"
MAX_TURNS = 8
SUMMARY_TEXT = "Resuma a conversa em portugues"
SUMMARY_CHARS = 6000


def conversation_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return conversations.conversation_history(read_table(spark, base_dir, "chat_turns"))


def conversation_history_last_n(spark: SparkSession, base_dir: str, max_turns: int = MAX_TURNS) -> DataFrame:
    return conversations.conversation_history(read_table(spark, base_dir, "chat_turns"), max_turns)


def build_chat_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """A chat-completion body per user turn from its last eight messages."""
    hist = conversation_history_last_n(spark, base_dir)
    return requests.chat_requests(hist, CHAT_MODEL, SYSTEM_TEXT, 0.2)


def summarize_long_chats(spark: SparkSession, base_dir: str, max_chars: int = SUMMARY_CHARS, out_dir: str | None = None) -> DataFrame:
    """Write a summary request for each block of a conversation that fits one model call."""
    blocks = chat_blocks.message_blocks(read_table(spark, base_dir, "long_chats"), max_chars)
    path = f"{out_dir or new_work_dir(spark, 'summaries')}/requests"
    chat_blocks.summary_requests(blocks, CHAT_MODEL, SUMMARY_TEXT).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def link_threads(spark: SparkSession, base_dir: str) -> DataFrame:
    return threads.link_threads(read_table(spark, base_dir, "responses"))


def thread_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    log = read_table(spark, base_dir, "responses")
    return threads.thread_summary(threads.link_threads(log), log)


def thread_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    log = read_table(spark, base_dir, "responses")
    answers = R.response_texts(read_spread(spark, base_dir, "responses", "response_id"))
    return threads.thread_transcripts(threads.link_threads(log), answers, log)


def _requests(spark, base_dir):
    return read_table(spark, base_dir, "responses").select("response_id", "agent_name", "created_at").dropDuplicates(
        ["response_id"]
    )


def resolve_agents_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    out = agents.resolve_latest(_requests(spark, base_dir), read_table(spark, base_dir, "agent_versions"))
    return out.select("response_id", "agent_name", "version", "model", "instructions", "tools")


def resolve_agents_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    out = agents.resolve_as_of(_requests(spark, base_dir), read_table(spark, base_dir, "agent_versions"))
    return out.select("response_id", "agent_name", "version", "model", "instructions", "tools")


def compare_agent_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether a new version of an agent did better: failures, missing answers and leaks."""
    log = read_spread(spark, base_dir, "responses", "response_id").where("agent_name is not null")
    _, answer = R.shape_and_answer()
    answers = R.parse_payloads(log).select("response_id", "agent_name", "created_at", "status", answer.alias("answer"))
    answer = F.col("answer")
    runs = answers.select(
        "response_id", "agent_name", "created_at",
        (F.col("status") == "completed").alias("completed"),
        (answer.isNull() | answer.isin(R.NO_CHOICES, R.NO_OUTPUT_TEXT)).alias("no_answer"),
        answer.rlike(pii.pattern()).alias("leaking"),
    ).dropDuplicates(["response_id"])
    resolved = agents.resolve_as_of(runs, read_table(spark, base_dir, "agent_versions"))
    return agents.compare_versions(resolved.where("version is not null"))


# Reference SQL (DuckDB dialect) for the jobs above that it can state.
_DISTINCT_TURNS = """
WITH t AS (
  SELECT conv_id, turn, role, text FROM (
    SELECT *, row_number() OVER (PARTITION BY conv_id, turn ORDER BY received_at) AS rn FROM chat_turns)
  WHERE rn = 1)
"""

CONVERSATION_HISTORY_SQL = _DISTINCT_TURNS + """
, h AS (
  SELECT conv_id, turn, role,
         list({'role': role, 'content': text}) OVER (
           PARTITION BY conv_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS messages
  FROM t)
SELECT conv_id, turn, messages, len(messages)::INT AS n_messages FROM h WHERE role = 'user'
"""

CONVERSATION_HISTORY_LAST_N_SQL = _DISTINCT_TURNS + """
, h AS (
  SELECT conv_id, turn, role,
         list({'role': role, 'content': text}) OVER (
           PARTITION BY conv_id ORDER BY turn ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS messages
  FROM t)
SELECT conv_id, turn, messages, len(messages)::INT AS n_messages FROM h WHERE role = 'user'
"""

RESOLVE_AGENTS_LATEST_SQL = """
WITH r AS (SELECT DISTINCT response_id, agent_name FROM responses),
v AS (SELECT DISTINCT a.* FROM agent_versions a
      JOIN (SELECT name, max(version) AS version FROM agent_versions GROUP BY name) m USING (name, version))
SELECT r.response_id, r.agent_name, v.version, v.model, v.instructions, v.tools
FROM r LEFT JOIN v ON r.agent_name = v.name
"""

RESOLVE_AGENTS_AS_OF_SQL = """
WITH r AS (SELECT DISTINCT response_id, agent_name, created_at FROM responses),
v AS (SELECT DISTINCT * FROM agent_versions),
j AS (
  SELECT r.response_id, r.agent_name, v.version, v.model, v.instructions, v.tools,
         row_number() OVER (PARTITION BY r.response_id ORDER BY v.created_at DESC, v.version DESC) AS rn
  FROM r LEFT JOIN v ON r.agent_name = v.name AND v.created_at <= r.created_at)
SELECT response_id, agent_name, version, model, instructions, tools FROM j WHERE rn = 1
"""

LINK_THREADS_SQL = """
WITH RECURSIVE n AS (SELECT DISTINCT response_id, previous_response_id AS prev FROM responses),
walk(start, cur, depth, path) AS (
  SELECT response_id, response_id, 0, [response_id] FROM n
  UNION ALL
  SELECT w.start, s.prev, w.depth + 1, list_append(w.path, s.prev)
  FROM walk w JOIN n s ON s.response_id = w.cur JOIN n p ON p.response_id = s.prev
  WHERE NOT list_contains(w.path, s.prev)),
last AS (SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start)
SELECT l.start AS response_id,
       CASE WHEN s.prev IS NULL OR p.response_id IS NULL THEN l.cur END AS root_id,
       (CASE WHEN s.prev IS NULL OR p.response_id IS NULL THEN l.depth END)::INT AS depth,
       CASE WHEN s.prev IS NULL THEN 'ok' WHEN p.response_id IS NULL THEN 'orphan' ELSE 'cycle' END AS status
FROM last l JOIN n s ON s.response_id = l.cur LEFT JOIN n p ON p.response_id = s.prev
"""
