"""Second analysis of images whose first analysis came back empty."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import analysis as A

ANSWER = "result_id string, payload string"


def finish_analyses(
    final: DataFrame,
    analyze: Callable[[DataFrame], DataFrame],
    answers: str,
    still_empty: str,
    fallback_id: str = A.DEFAULT_ANALYZER,
) -> DataFrame:
    """Send each result that needs a retry once to the fallback analyzer and merge the answers.

    ``final`` is the output of :func:`~quarry.operators.analysis.merge_fallback`.  ``analyze``
    gets rows of ``result_id`` and ``image_path`` and returns ``result_id`` and ``payload``.
    Its answers are added to the Parquet folder ``answers``; a result with an answer there
    is not sent again, so a later run, or one that follows a failure, sends only the rest.
    An answer is final even if it is empty; a null payload is a failed call, which is not
    stored and leaves the result as it was.  Results without content at the end are also
    written to the new folder ``still_empty``.

    Returns one row per result: ``retried`` tells whether the fallback answered, and
    ``summary`` is the best summary text of the final payload.
    """
    spark = final.sparkSession
    spark.createDataFrame([], ANSWER).write.mode("append").parquet(answers)  # so that a first run can read it
    todo = final.where("needs_retry").select("result_id", "image_path")
    unsent = todo.join(spark.read.schema(ANSWER).parquet(answers), "result_id", "left_anti")
    analyze(unsent).select("result_id", "payload").where("payload is not null").write.mode("append").parquet(answers)

    fresh = spark.read.schema(ANSWER).parquet(answers).groupBy("result_id").agg(F.min("payload").alias("answer"))
    retried = F.col("needs_retry") & F.col("answer").isNotNull()
    merged = final.join(fresh, "result_id", "left").select(
        "result_id", "image_path", retried.alias("retried"),
        F.when(retried, F.lit(fallback_id)).otherwise(F.col("analyzer_id")).alias("analyzer_id"),
        F.when(retried, F.col("answer")).otherwise(F.col("payload")).alias("payload"),
    )
    summary, _ = A.summary_and_source()
    out = A.parsed(merged).select(
        "result_id", "image_path", "analyzer_id", "retried", A.has_content().alias("has_content"), summary.alias("summary"), "payload"
    )
    out.where("not has_content").write.parquet(still_empty)
    return out
