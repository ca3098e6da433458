"""Jobs over the model response log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import new_work_dir, read_spread
from quarry.functions.rows import inline_rows
from quarry.functions.times import utc_date
from quarry.operators import responses as R
from quarry.operators.sharing import share_log

ALLOWED_TOOLS = ["redact_pii_from_text", "search_docs"]


def _log(spark, base_dir):
    return read_spread(spark, base_dir, "responses", "response_id")


def response_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.response_texts(_log(spark, base_dir))


def tool_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.tool_items(_log(spark, base_dir))


def function_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.function_calls(_log(spark, base_dir))


def function_call_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    calls = R.function_calls(_log(spark, base_dir), extra_cols=("agent_name",))
    return R.function_call_stats(calls)


def decide_approvals(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.decide_approvals(_log(spark, base_dir), ALLOWED_TOOLS)


def approval_outcomes_by_tool(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.approval_outcomes(R.decide_approvals(_log(spark, base_dir), ALLOWED_TOOLS))


def tool_usage_by_agent_day(spark: SparkSession, base_dir: str) -> DataFrame:
    items = R.tool_items(_log(spark, base_dir), extra_cols=("agent_name", "created_at"))
    return R.tool_usage_by_day(items)


def share_response_log(spark: SparkSession, base_dir: str, secret: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the response log as a table for sharing: redacted, users under pseudonyms.

    ``secret`` defaults to the session's ``spark.quarry.shareSecret``; set one, or user keys
    can be guessed.
    """
    secret = spark.conf.get("spark.quarry.shareSecret", "") if secret is None else secret
    path = f"{out_dir or new_work_dir(spark, 'shared')}/responses"
    share_log(_log(spark, base_dir), secret).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_response_log(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean table by day, quarantine of unreadable payloads, side tables.

    The log is parsed once: de-duplicated rows with their tool-item and
    function-call arrays are written to a staging table in the run's folder,
    and the four tables are projections of it.  Every write replaces its
    target, so rerunning over the same input yields the same tables.
    Returns the clean and quarantined rows read back.
    """
    out_dir = out_dir or new_work_dir(spark, "responses")
    log = _log(spark, base_dir)
    rows = R.ingest_rows(log, with_items=True).dropDuplicates(["response_id"])
    # Only quarantined rows keep their raw payload.
    rows.withColumn("payload", F.when(~F.col("valid"), F.col("payload"))).write.mode("overwrite").parquet(
        f"{out_dir}/stage")
    st = spark.read.parquet(f"{out_dir}/stage")
    (
        st.where("valid")
        .select(*R.CLEAN_COLUMNS, utc_date(F.col("created_at")).alias("day"))
        # Few files per day: adaptive execution merges small day groups and
        # splits a crowded day over several tasks.
        .hint("rebalance", "day")
        .write.mode("overwrite")
        .partitionBy("day")
        .parquet(f"{out_dir}/clean")
    )
    st.where(~F.col("valid")).select(*R.CLEAN_COLUMNS, "payload").write.mode("overwrite").parquet(
        f"{out_dir}/quarantine"
    )
    inline_rows(st, ["response_id"], F.col("tool_items")).write.mode("overwrite").parquet(f"{out_dir}/tool_items")
    inline_rows(st, ["response_id"], F.col("function_calls")).write.mode("overwrite").parquet(
        f"{out_dir}/function_calls")
    clean = spark.read.parquet(f"{out_dir}/clean").select(*R.CLEAN_COLUMNS)
    bad = spark.read.parquet(f"{out_dir}/quarantine").select(*R.CLEAN_COLUMNS)
    return clean.unionByName(bad)
