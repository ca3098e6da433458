"""Catalogue, image-request and inference jobs."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import read_table
from quarry.operators import catalogue, inference, requests
from quarry.plans import conversations

IMAGE_MODEL = "gpt-4.1-mini"
IMAGE_PROMPT = "Descreva a imagem em uma frase"
# Defaults printed by the catalogue listing for missing fields.
MISSING_DEFAULTS = {"model_name": "(sem model_name)", "sku": "(sem sku)"}


def catalogue_first_n(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    deps = read_table(spark, base_dir, "deployments")
    return catalogue.first_n(deps, "name", n, MISSING_DEFAULTS).select("position", "name", "model_name", "sku")


def build_image_requests_chat(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.image_requests(read_table(spark, base_dir, "image_blobs"), IMAGE_PROMPT, IMAGE_MODEL, "chat")


def build_image_requests_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.image_requests(read_table(spark, base_dir, "image_blobs"), IMAGE_PROMPT, IMAGE_MODEL,
                                   "responses", None)


def prompt_size_model():
    """A stand-in model for dry runs: reports the size of each request.

    Counts messages, words and characters of the text the request carries,
    which is what a cost estimate before a real run needs.  Bodies that are
    not JSON raise, and become row errors.
    """

    def texts(node):
        if isinstance(node, str):
            yield node
        elif isinstance(node, dict):
            for k, v in node.items():
                if k in ("content", "text", "instructions"):
                    yield from texts(v)
                elif isinstance(v, (list, dict)):
                    yield from texts(v)
        elif isinstance(node, list):
            for v in node:
                yield from texts(v)

    def model(bodies):
        out = []
        for b in bodies:
            req = json.loads(b)
            parts = list(texts(req))
            msgs = req.get("messages") or req.get("input") or []
            out.append(json.dumps({"messages": len(msgs), "words": sum(len(p.split()) for p in parts),
                                   "chars": sum(len(p) for p in parts)}))
        return out

    return model


def batch_infer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chat, redaction and image requests scored by the request-size model."""
    from quarry.plans import tools

    reqs = (
        conversations.build_chat_requests(spark, base_dir).select("request_id", "body")
        .unionByName(tools.build_response_requests(spark, base_dir).select(
            F.concat(F.lit("doc:"), "request_id").alias("request_id"), "body"))
        .unionByName(build_image_requests_chat(spark, base_dir).select(
            F.concat(F.lit("img:"), "path").alias("request_id"), "body"))
    )
    return inference.batch_infer(reqs, prompt_size_model, batch_size=64)


# Reference SQL (DuckDB dialect) for the catalogue listing.
CATALOGUE_FIRST_N_SQL = """
SELECT row_number() OVER (ORDER BY name)::INT AS position, name,
       coalesce(model_name, '(sem model_name)') AS model_name, coalesce(sku, '(sem sku)') AS sku
FROM deployments
ORDER BY name
LIMIT 10
"""
