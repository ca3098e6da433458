"""Rendering tables into request bodies for batch inference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP_NULLS = {"ignoreNullFields": "false"}
DATA_URL_PREFIX = "data:image/jpeg;base64,"
JPEG_PATH = r"(?i)\.(jpg|jpeg)$"


def chat_requests(histories: DataFrame, model: str, system: str | None = None,
                  temperature: float | None = None) -> DataFrame:
    """Chat-completion bodies from history rows (conv_id, turn, messages)."""
    msgs = F.col("messages")
    if system is not None:
        sys_msg = F.struct(F.lit("system").alias("role"), F.lit(system).alias("content"))
        msgs = F.concat(F.array(sys_msg), msgs)
    fields = [F.lit(model).alias("model"), msgs.alias("messages")]
    if temperature is not None:
        fields.append(F.lit(temperature).alias("temperature"))
    return histories.select(
        F.concat_ws(":", F.col("conv_id").cast("string"), F.col("turn").cast("string")).alias("request_id"),
        "conv_id",
        "turn",
        F.to_json(F.struct(*fields), KEEP_NULLS).alias("body"),
    )


def response_requests(df: DataFrame, id_col: str, text, model: str, instructions: str | None = None,
                      temperature: float | None = None) -> DataFrame:
    """Responses-style bodies with one user message whose content is ``text``."""
    fields = [F.lit(model).alias("model")]
    if instructions is not None:
        fields.append(F.lit(instructions).alias("instructions"))
    fields.append(F.array(F.struct(F.lit("user").alias("role"), text.alias("content"))).alias("input"))
    if temperature is not None:
        fields.append(F.lit(temperature).alias("temperature"))
    return df.select(
        F.col(id_col).cast("string").alias("request_id"),
        F.col(id_col),
        F.to_json(F.struct(*fields)).alias("body"),
    )


def data_url(content) -> str:
    """``data:image/jpeg;base64,`` plus standard base64 without line breaks."""
    return F.concat(F.lit(DATA_URL_PREFIX), F.regexp_replace(F.base64(content), r"[\r\n]", ""))


def image_requests(images: DataFrame, prompt: str, model: str, style: str = "chat",
                   temperature: float | None = 0.2) -> DataFrame:
    """Text-plus-image request per JPEG row (path, content).

    ``chat`` nests the URL in an ``image_url`` object; ``responses`` uses
    ``input_text``/``input_image`` parts with the URL as a plain string.
    Parts share one struct type; absent members are left out of the JSON.
    """
    jpg = images.where(F.col("path").rlike(JPEG_PATH))
    url = data_url(F.col("content"))
    null = F.lit(None).cast("string")
    if style == "chat":
        text_part = F.struct(F.lit("text").alias("type"), F.lit(prompt).alias("text"),
                             F.lit(None).cast("struct<url:string>").alias("image_url"))
        image_part = F.struct(F.lit("image_url").alias("type"), null.alias("text"),
                              F.struct(url.alias("url")).alias("image_url"))
        message = F.struct(F.lit("user").alias("role"), F.array(text_part, image_part).alias("content"))
        fields = [F.lit(model).alias("model")]
        if temperature is not None:
            fields.append(F.lit(temperature).alias("temperature"))
        fields.append(F.array(message).alias("messages"))
    elif style == "responses":
        text_part = F.struct(F.lit("input_text").alias("type"), F.lit(prompt).alias("text"),
                             null.alias("image_url"))
        image_part = F.struct(F.lit("input_image").alias("type"), null.alias("text"), url.alias("image_url"))
        message = F.struct(F.lit("user").alias("role"), F.array(text_part, image_part).alias("content"))
        fields = [F.lit(model).alias("model"), F.array(message).alias("input")]
    else:
        raise ValueError(f"unknown request style: {style}")
    return jpg.select("path", F.to_json(F.struct(*fields)).alias("body"))
