"""Late, hostile and unusual input, with expected values worked out by hand."""

import datetime as dt
import json
import os
from quarry.operators import inference, privacy, responses
from quarry.streaming import jobs

DAY = dt.timedelta(days=1)
LOG = ("response_id string, previous_response_id string, created_at timestamp, logged_at timestamp, agent_name string, "
       "user_id long, model string, status string, payload string")


def test_log_stream_keeps_late_rows_and_drops_late_repeats(spark, tmp_dir):
    start = dt.datetime(2026, 3, 1)
    row = lambda name, day: (name, None, start, start + day * DAY, "a", 1, "m", "completed", json.dumps({"output_text": name}))
    batches = [[row("r1", 0), row("r2", 60)], [row("r3", 1), row("r1", 0)], [row("r2", 60), row("r4", 90), row("r4", 90)]]
    for batch in batches:  # each is a restart
        spark.createDataFrame(batch, LOG).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in")
        source = spark.readStream.schema(LOG).parquet(f"{tmp_dir}/in")
        jobs.stream_response_log(source, f"{tmp_dir}/out", f"{tmp_dir}/state", available_now=True).awaitTermination()
    got = spark.read.parquet(f"{tmp_dir}/out").select(*responses.CLEAN_COLUMNS)
    want = responses.ingest_rows(spark.createDataFrame([r for b in batches for r in b], LOG).dropDuplicates(["response_id"]))
    assert sorted(got.collect()) == sorted(want.select(*responses.CLEAN_COLUMNS).collect()) and got.count() == 4


def test_hostile_and_crowded_texts(spark):
    many = "a@b.co " * 20_000
    docs = spark.createDataFrame([(1, "a@" + "b." * 8000 + "1"), (2, many)], "doc_id long, text string")
    found = {r.offset: r.length for r in privacy.detect_pii(docs).collect()}
    assert found == {7 * i: 6 for i in range(20_000)}
    masked = {r.doc_id: r.masked_text for r in privacy.mask_pii(docs).collect()}
    assert masked[2] == "****** " * 20_000


def test_summary_without_spans_has_a_total(spark):
    none = spark.createDataFrame([], "doc_id long, category string, value string")
    assert [tuple(r) for r in privacy.pii_summary(none).collect()] == [(None, 0, 0, 0)]
    some = spark.createDataFrame([(1, "CPF", "a"), (1, "CPF", "a"), (2, "RG", "b")], none.schema)
    assert {tuple(r) for r in privacy.pii_summary(some).collect()} == {(None, 3, 2, 2), ("CPF", 2, 1, 1), ("RG", 1, 1, 1)}


def test_batch_inference_keeps_order_and_whole_errors(spark):
    def load():
        def model(bodies):
            if any("bad" in b for b in bodies):
                raise ValueError("no " * 1000)
            return [b.upper() for b in bodies]

        return model

    rows = spark.createDataFrame([("1", "a"), ("2", "bad"), ("3", "c")], "request_id string, body string")
    got = {r.request_id: r for r in inference.batch_infer(rows, load).collect()}
    assert [got[i].output for i in "123"] == ["A", None, "C"]
    assert got["2"].error.code == "ValueError" and got["2"].error.message == "no " * 1000 and got["1"].error is None
