"""Folder readers, result export round trips and streams equal to batch."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import conversations, privacy
from quarry.streaming import jobs
from quarry.streaming import keyed_log as KL


def _put(root, rel, data: bytes):
    p = os.path.join(root, rel)
    os.makedirs(os.path.dirname(p), exist_ok=True)
    with open(p, "wb") as f:
        f.write(data)


T0 = dt.datetime(2026, 1, 1)


def _turn_rows():
    rows = []
    for c in range(3):
        for t in range(6):
            rows.append((c, t, "user" if t % 2 == 0 else "assistant", f"m{c}-{t}", T0 + dt.timedelta(minutes=t)))
    rows.append((1, 2, "user", "m1-2", T0 + dt.timedelta(hours=2)))      # resent copy, arrives later
    rows.append((2, 1, "assistant", "m2-1", T0 + dt.timedelta(hours=3)))  # resent long after
    return rows


def test_a_batch_writes_one_file_to_each_bucket(spark, tmp_dir):
    rows = spark.range(4000).repartition(8).withColumn("bucket", KL.bucket_of(F.col("id"), 4))
    KL.write_epoch(rows, f"{tmp_dir}/log", 0, bucketed=True)
    assert [len([f for f in fs if f.endswith(".parquet")]) for _, _, fs in os.walk(f"{tmp_dir}/log") if any(f.endswith(".parquet") for f in fs)] == [1] * 4


def test_stream_history_equals_batch(spark, tmp_dir):
    schema = "conv_id long, turn long, role string, text string, received_at timestamp"
    rows = _turn_rows()
    # Arrival order: conversation 0's turn 3 comes last, after its later turns.
    late = [r for r in rows if (r[0], r[1]) == (0, 3)]
    rest = [r for r in rows if (r[0], r[1]) != (0, 3)]
    rounds = [rest[:7], rest[7:14], rest[14:], late]
    watch = f"{tmp_dir}/in"
    for i, batch in enumerate(rounds):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(watch)
        src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(watch)
        jobs.stream_history(src, f"{tmp_dir}/out", f"{tmp_dir}/ck", 3, available_now=True).awaitTermination()
    got = {(r.conv_id, r.turn): [tuple(m) for m in r.messages] for r in
           jobs.read_histories(spark, f"{tmp_dir}/out").collect()}
    want = {(r.conv_id, r.turn): [tuple(m) for m in r.messages] for r in
            conversations.conversation_history(spark.createDataFrame(rows, schema), 3).collect()}
    assert got == want


def test_redact_stream_equals_batch(spark, tmp_dir):
    schema = "doc_id long, text string, received_at timestamp"
    rows = [(i, t, T0 + dt.timedelta(minutes=i)) for i, t in
            enumerate(["CPF 123.456.789-09", None, "", "a@b.com e (11) 3456-7890", "nada"])]
    watch = f"{tmp_dir}/in"
    for part in (rows[:2], rows[2:]):
        spark.createDataFrame(part, schema).write.mode("append").parquet(watch)
        src = spark.readStream.schema(schema).parquet(watch)
        jobs.redact_pii_stream(src, f"{tmp_dir}/out", f"{tmp_dir}/ck", available_now=True).awaitTermination()
    got = sorted(spark.read.parquet(f"{tmp_dir}/out").collect())
    want = sorted(privacy.redact_pii(spark.createDataFrame(rows, schema)).collect())
    assert got == want


def test_results_of_a_small_batch_are_parsed_in_all_tasks(spark, tmp_dir, monkeypatch):
    # Made up for the test: tool results of one part each.
    parts = spark.range(100).selectExpr(
        "string(id) result_id", "1 pos", "'text' part_type", "concat('{\"n\": ', id, '}') text", "'s' server_id", "'t' tool_name")
    parts.write.parquet(f"{tmp_dir}/in")
    tasks, recover = [], jobs.tools.recover_tool_json

    def counted(texts):
        tasks.append(texts.rdd.getNumPartitions())
        return recover(texts)

    monkeypatch.setattr(jobs.tools, "recover_tool_json", counted)
    source = spark.readStream.schema(parts.schema).parquet(f"{tmp_dir}/in")
    jobs.stream_tool_json(source, f"{tmp_dir}/out", f"{tmp_dir}/checkpoint", available_now=True).awaitTermination()
    assert tasks and min(tasks) >= spark.sparkContext.defaultParallelism
    assert jobs.read_tool_json(spark, f"{tmp_dir}/out").where("status = 'ok'").count() == 100


def test_payloads_of_a_small_batch_are_parsed_in_all_tasks(spark, tmp_dir, monkeypatch):
    # Made up for the test: short answers in a response log.
    log = spark.range(100).selectExpr(
        "string(id) response_id", "timestamp '2024-05-01' created_at", "timestamp '2024-05-01' logged_at", "'a' agent_name", "id user_id",
        "'m' model", "'completed' status", "concat('{\"output_text\": \"', id, '\"}') payload")
    log.write.parquet(f"{tmp_dir}/in")
    tasks, ingest = [], jobs.R.ingest_rows

    def counted(rows):
        tasks.append(rows.rdd.getNumPartitions())
        return ingest(rows)

    monkeypatch.setattr(jobs.R, "ingest_rows", counted)
    source = spark.readStream.schema(log.schema).parquet(f"{tmp_dir}/in")
    jobs.stream_response_log(source, f"{tmp_dir}/out", f"{tmp_dir}/checkpoint", available_now=True).awaitTermination()
    assert tasks and min(tasks) >= spark.sparkContext.defaultParallelism
    assert spark.read.parquet(f"{tmp_dir}/out").where("valid and answer = response_id").count() == 100
