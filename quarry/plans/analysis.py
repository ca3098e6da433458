"""Image-analysis jobs over logged analysis results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.context import new_work_dir, read_table
from quarry.operators import analysis as A


def _results(spark, base_dir):
    return read_table(spark, base_dir, "analysis_results")


def analysis_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.analysis_contents(_results(spark, base_dir))


def analysis_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.analysis_fields(_results(spark, base_dir))


def analysis_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.analysis_summaries(_results(spark, base_dir))


def merge_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.merge_fallback(_results(spark, base_dir))


def apply_field_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    final = A.merge_fallback(_results(spark, base_dir)).select("result_id", "payload")
    return A.apply_field_schema(final).select(
        "result_id", "descricao", "tags", "preco", "quantidade", "missing", "mistyped"
    )


def analyzer_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts, attempts with content, first attempts and fallbacks per analyzer."""
    rows = A.parsed(_results(spark, base_dir).select("result_id", "analyzer_id", "analyzed_at", "payload"))
    w = Window.partitionBy("result_id")
    rows = rows.select(
        "result_id", "analyzer_id", A.has_content().alias("has_content"),
        (F.col("analyzed_at") == F.min("analyzed_at").over(w)).alias("is_first"),
    )
    merged = A.merge_fallback(_results(spark, base_dir)).select("result_id", "fallback_used")
    joined = rows.join(merged, "result_id", "left")
    return joined.groupBy("analyzer_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("has_content"), 1)).alias("with_content"),
        F.count(F.when(F.col("is_first"), 1)).alias("as_first"),
        F.count(F.when(F.col("is_first") & F.col("fallback_used"), 1)).alias("fell_back"),
    )


EXTRACT_COLUMNS = [
    "result_id", "image_path", "analyzer_id", "fallback_used", "needs_retry", "has_content", "summary",
    "n_items", "descricao", "tags", "preco", "quantidade", "missing",
]


def image_analysis_extract(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final result per image with summary, item count and typed fields.

    Writes the typed table partitioned by analyzer and, apart, the results
    that still need a retry.  Returns the typed table read back.
    """
    out_dir = out_dir or new_work_dir(spark, "image-fields")
    final = A.merge_fallback(_results(spark, base_dir))
    typed = A.apply_field_schema(final)
    summary, _ = A.summary_and_source()
    out = A.parsed(typed).select(
        *[c for c in typed.columns if c != A.PAYLOAD],
        summary.alias("summary"),
        F.coalesce(A.n_items(), F.lit(0)).cast("int").alias("n_items"),
    ).select(*EXTRACT_COLUMNS)
    out.hint("rebalance", "analyzer_id").write.mode("overwrite").partitionBy("analyzer_id").parquet(
        f"{out_dir}/fields")
    out.where("needs_retry").write.mode("overwrite").parquet(f"{out_dir}/needs_retry")
    return spark.read.parquet(f"{out_dir}/fields").select(*EXTRACT_COLUMNS)
