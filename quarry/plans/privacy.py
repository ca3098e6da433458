"""Personal-data screening jobs over the text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import new_work_dir, read_spread, read_table
from quarry.functions import pii
from quarry.functions.rows import inline_rows
from quarry.operators import cleaning, conversations, privacy, pseudonyms, responses


def _texts(spark, base_dir):
    return read_spread(spark, base_dir, "pii_texts", "doc_id")


def detect_pii(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per CPF, RG, e-mail or phone span, with code-point offsets."""
    return privacy.detect_pii(_texts(spark, base_dir))


def detect_pii_names_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names after cue phrases and street addresses, besides the core spans."""
    spans = privacy.detect_pii(_texts(spark, base_dir), full=True)
    return spans.where(F.col("category").isin("NOME", "ENDERECO"))


def clean_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The document collection without card numbers, IP addresses, secrets and personal data."""
    return cleaning.clean_documents(read_spread(spark, base_dir, "documents", "doc_id"))


def mask_pii(spark: SparkSession, base_dir: str) -> DataFrame:
    return privacy.mask_pii(_texts(spark, base_dir))


def redact_pii(spark: SparkSession, base_dir: str) -> DataFrame:
    return privacy.redact_pii(_texts(spark, base_dir))


def redact_pii_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Redaction with [NOME] and [ENDERECO] markers as well."""
    return privacy.redact_pii(_texts(spark, base_dir), full=True)


def privacy_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return privacy.privacy_report(_texts(spark, base_dir)).select(
        "doc_id", "lang", "source", "status", "n_cpf", "n_rg", "n_email", "n_phone", "n_total",
        "redacted_text",
    )


def pii_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return privacy.pii_summary(privacy.detect_pii(_texts(spark, base_dir)))


def pii_distinct_values_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return privacy.pii_distinct_values_approx(privacy.detect_pii(_texts(spark, base_dir)))


def conversation_pii_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spans in chat messages; a resent turn is scanned once."""
    # A resent turn keeps its earliest arrival, as the conversation histories do.
    turns = conversations.distinct_turns(
        read_table(spark, base_dir, "chat_turns").select("conv_id", "turn", "role", "text", "received_at"))
    spans = privacy.detect_pii(turns, keys=("conv_id", "turn", "role"))
    return spans.select("conv_id", "turn", "role", "category", "value", "offset", "length")


def pseudonymize_chats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chats with numbered placeholders for personal data; the key table goes to a work folder."""
    turns = conversations.distinct_turns(read_table(spark, base_dir, "chat_turns"))
    return pseudonyms.pseudonymize_chats(turns, f"{new_work_dir(spark, 'chat-keys')}/keys")


def redact_response_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Redact the answer text of every logged response."""
    logs = read_spread(spark, base_dir, "responses", "response_id").select("response_id", "agent_name", "payload")
    parsed = responses.parse_payloads(logs)
    _, answer = responses.shape_and_answer()
    # Missing answers go after the grouping: a filter before it would parse the payload once more
    # for each place where its condition names it.
    found = F.when(F.col("answer").isNotNull(), F.struct("agent_name", "answer"))
    answers = parsed.select("response_id", "agent_name", answer.alias("answer")).groupBy("response_id").agg(
        F.max(found).alias("found")).where(F.col("found").isNotNull()).select("response_id", "found.*")
    red = privacy.redact_pii(answers, "answer", keys=("response_id", "agent_name"), out_text="redacted_answer")
    return red.select(
        "response_id", "agent_name", "redacted_answer", "detected_entities",
        F.size("detected_entities").cast("int").alias("n_spans"),
    )


def agent_pii_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per agent and category: spans, responses leaking and answered responses."""
    red = redact_response_answers(spark, base_dir)
    # An answer is one row, so its spans are counted in it and the log is read once.
    types = F.transform("detected_entities", lambda e: e["type"])
    counts = [(F.size(types) - F.size(F.array_remove(types, c))).alias(c) for c in pii.CORE_CATEGORIES]
    per_agent = red.select("agent_name", "response_id", *counts).groupBy("agent_name").agg(
        F.count(F.lit(1)).alias("answered"),
        F.array(*(F.struct(
            F.lit(c).alias("category"), F.sum(c).alias("spans"), F.count(F.when(F.col(c) > 0, F.col("response_id"))).alias("responses"),
        ) for c in pii.CORE_CATEGORIES)).alias("leaks"))
    return inline_rows(per_agent, ["agent_name", "answered"], F.col("leaks")).where("spans > 0").select(
        "agent_name", "category", "spans", "responses", "answered")


def pii_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which intake channel leaks most personal data."""
    return privacy.pii_by_source(_texts(spark, base_dir))


def grade_pii_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each span with a finer kind and a confidence; real CPFs told from look-alikes."""
    return privacy.grade_entities(privacy.detect_pii(_texts(spark, base_dir)).drop("length")).select(
        "doc_id", "offset", "category", "value", "valid_cpf", "subcategory", "confidence")


def privacy_case_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary, redacted text and recommendations for each text."""
    return privacy.case_reports(_texts(spark, base_dir), read_table(spark, base_dir, "privacy_advice"))


def personal_data_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each person's identifiers occur in texts, chats and model answers."""
    texts = privacy.detect_pii(_texts(spark, base_dir), keys=("doc_id", "received_at"))
    # A resent turn counts once, as it first arrived.
    turns = read_table(spark, base_dir, "chat_turns").groupBy("conv_id", "turn").agg(
        F.min_by(F.struct("text", "sent_at"), "received_at").alias("t")).select("conv_id", "turn", "t.*")
    turns = privacy.detect_pii(turns, keys=("conv_id", "turn", "sent_at"))
    log = read_spread(spark, base_dir, "responses", "response_id").select("response_id", "created_at", "payload")
    _, answer = responses.shape_and_answer()
    answers = responses.parse_payloads(log).select("response_id", "created_at", answer.alias("answer"))
    answers = privacy.detect_pii(answers.dropDuplicates(["response_id"]), "answer", keys=("response_id", "created_at"))
    return privacy.inventory({
        "texts": texts.select("category", "value", F.col("doc_id").cast("string").alias("record"), F.col("received_at").alias("at")),
        "turns": turns.select("category", "value", F.concat_ws(":", "conv_id", "turn").alias("record"), F.col("sent_at").alias("at")),
        "responses": answers.select("category", "value", F.col("response_id").alias("record"), F.col("created_at").alias("at")),
    })


EXPORT_SCHEMA = (
    "doc_id bigint, status string, n_total int, redacted_text string, "
    "detected_entities array<struct<type:string,value:string>>"
)


def export_results_jsonl(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         fmt: str = "json") -> DataFrame:
    """Write the privacy report with its entities as JSON Lines by status; read it back."""
    from quarry.context import new_work_dir
    from quarry.sources import files

    out_dir = out_dir or new_work_dir(spark, "export")
    texts = _texts(spark, base_dir)
    report = privacy.privacy_report(texts).select("doc_id", "status", "n_total", "redacted_text")
    ents = privacy.redact_pii(texts).select("doc_id", "detected_entities")
    rows = report.join(ents, "doc_id").select("doc_id", "status", "n_total", "redacted_text", "detected_entities")
    files.write_results(rows, out_dir, fmt, "status")
    return files.read_results(spark, out_dir, EXPORT_SCHEMA, fmt).select(
        "doc_id", "status", "n_total", "redacted_text", "detected_entities")
