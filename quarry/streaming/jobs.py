"""Streaming versions of the batch jobs, restartable from their checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.times import utc_date

from quarry.operators import conversations, privacy, tools
from quarry.operators import responses as R
from quarry.sources import sales_csv
from quarry.streaming import keyed_log as KL


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---- personal data ------------------------------------------------------

def redact_pii_stream(texts: DataFrame, table_path: str, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    """Append redacted texts to a Parquet table (exactly-once file sink)."""
    out = privacy.redact_pii(texts)
    w = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _start(w.option("path", table_path), available_now)


# ---- response log -------------------------------------------------------

def stream_response_log(log: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Ingest arriving log rows into the clean table, one row per response.

    A row is kept however late it arrives, and a repeated delivery is dropped
    however late: each micro-batch looks its response ids up in the table, in
    their buckets only.
    """
    spark = log.sparkSession

    def step(batch: DataFrame, epoch: int) -> None:
        arrived = batch.dropDuplicates(["response_id"]).withColumn(
            "bucket", KL.bucket_of(F.col("response_id"))).persist()
        try:
            fresh = KL.unseen(arrived, KL.read_log(spark, table_path), ["response_id"], epoch)
            clean = KL.dealt(fresh, "response_id").transform(R.ingest_rows).select(
                *R.CLEAN_COLUMNS, utc_date(F.col("created_at")).alias("day"), KL.bucket_of(F.col("response_id")).alias("bucket"))
            KL.write_epoch(clean, table_path, epoch, bucketed=True)
        finally:
            arrived.unpersist()

    w = log.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return _start(w, available_now)


# ---- keyed upserts through foreachBatch ---------------------------------

def stream_history(turns: DataFrame, out_dir: str, checkpoint: str, max_turns: int = 8,
                   available_now: bool = False) -> StreamingQuery:
    """Keep last-``max_turns`` histories of every user turn as turns arrive.

    State is the table of distinct turns seen so far (``<out>/turns``,
    bucketed by conversation).  Each micro-batch drops turns already stored
    by earlier batches, stores the new ones, and recomputes the histories of
    the conversations it touched, which upserts them by (conv_id, turn) into
    ``<out>/histories``; a late turn so replaces the rows it changes.
    """
    spark = turns.sparkSession
    turns_path, hist_path = f"{out_dir}/turns", f"{out_dir}/histories"
    cols = ["conv_id", "turn", "role", "text", "received_at"]

    def step(batch: DataFrame, epoch: int) -> None:
        arrived = conversations.distinct_turns(batch.select(*cols)).withColumn(
            "bucket", KL.bucket_of(F.col("conv_id"))).persist()
        fresh = KL.unseen(arrived, KL.read_log(spark, turns_path), ["conv_id", "turn"], epoch).persist()
        try:
            KL.write_epoch(fresh, turns_path, epoch, bucketed=True)
            buckets = [r[0] for r in fresh.select("bucket").distinct().collect()]
            if not buckets:
                return
            stored = KL.read_log(spark, turns_path).where(
                (F.col("epoch") <= epoch) & F.col("bucket").isin(buckets))
            touched = stored.join(fresh.select("conv_id").distinct(), "conv_id", "left_semi")
            hist = conversations.conversation_history(touched.select("conv_id", "turn", "role", "text"),
                                                      max_turns, dedupe=False)
            KL.write_epoch(hist, hist_path, epoch)
        finally:
            fresh.unpersist()
            arrived.unpersist()

    w = turns.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return _start(w, available_now)


def read_histories(spark: SparkSession, out_dir: str) -> DataFrame:
    log = spark.read.parquet(f"{out_dir}/histories")
    return KL.latest(log, ["conv_id", "turn"]).select("conv_id", "turn", "messages", "n_messages")


def stream_tool_json(parts: DataFrame, out_dir: str, checkpoint: str,
                     available_now: bool = False) -> StreamingQuery:
    """Parse tool results whose parts arrive in any order and may repeat.

    Parts are stored once each (``<out>/parts``); each micro-batch re-parses
    the results it touched from all their parts and upserts them by
    ``result_id`` into ``<out>/results``.
    """
    spark = parts.sparkSession
    parts_path, res_path = f"{out_dir}/parts", f"{out_dir}/results"
    cols = ["result_id", "pos", "part_type", "text", "server_id", "tool_name"]

    def step(batch: DataFrame, epoch: int) -> None:
        arrived = batch.select(*cols).dropDuplicates(["result_id", "pos"]).withColumn(
            "bucket", KL.bucket_of(F.col("result_id"))).persist()
        fresh = KL.unseen(arrived, KL.read_log(spark, parts_path), ["result_id", "pos"], epoch).persist()
        try:
            KL.write_epoch(fresh, parts_path, epoch, bucketed=True)
            buckets = [r[0] for r in fresh.select("bucket").distinct().collect()]
            if not buckets:
                return
            stored = KL.read_log(spark, parts_path).where(
                (F.col("epoch") <= epoch) & F.col("bucket").isin(buckets))
            touched = stored.join(fresh.select("result_id").distinct(), "result_id", "left_semi")
            res = tools.recover_tool_json(tools.tool_result_texts(KL.dealt(touched, "result_id")))
            KL.write_epoch(res.hint("rebalance"), res_path, epoch)
        finally:
            fresh.unpersist()
            arrived.unpersist()

    w = parts.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return _start(w, available_now)


def read_tool_json(spark: SparkSession, out_dir: str) -> DataFrame:
    log = spark.read.parquet(f"{out_dir}/results")
    return KL.latest(log, ["result_id"]).select("result_id", "status", "value", "json_type")


# ---- sales files --------------------------------------------------------

def sales_file_stream(spark: SparkSession, watch_dir: str, glob: str = "*.csv",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Whole CSV files landing below ``watch_dir`` as (file_name, value) rows.

    ``file_name`` is relative to ``watch_dir``.
    """
    from quarry.sources.files import _relative, plain_path, qualified_root

    root = qualified_root(spark, watch_dir)
    r = (spark.readStream.format("text").option("wholetext", "true")
         .option("recursiveFileLookup", "true").option("pathGlobFilter", glob))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    files = r.load(watch_dir).select(F.col("_metadata.file_path").alias("file_name"), "value")
    return files.withColumn("file_name", _relative(plain_path(F.col("file_name")), root))


def stream_sales_files(files: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = False) -> StreamingQuery:
    """Parse landing files; append valid rows to sales, invalid to quarantine.

    The file source records the files each batch read in the checkpoint, so
    a restart reads no file twice; each batch's output replaces its own
    ``epoch`` partition in both tables.
    """
    def step(batch: DataFrame, epoch: int) -> None:
        parsed = sales_csv.parse_lines(sales_csv.split_file_lines(batch)).persist()
        try:
            KL.write_epoch(parsed.where("is_valid").drop("bad_line"), f"{out_dir}/sales", epoch)
            KL.write_epoch(parsed.where(~F.col("is_valid")).select("file_name", "line_no", "bad_line"),
                           f"{out_dir}/quarantine", epoch)
        finally:
            parsed.unpersist()

    w = files.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return _start(w, available_now)
