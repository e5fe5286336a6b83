"""Queries that run each corpus operator with production settings on the full tables in a dataset directory."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from hoopmart.functions.text import literal
from hoopmart.llm import quality
from hoopmart.llm.chat import format_conversations, parse_conversations
from hoopmart.llm.collocations import rank_collocations, find_frequent_phrases
from hoopmart.llm.corpus import read_table
from hoopmart.llm.decontamination import build_contamination_report
from hoopmart.llm.embeddings import find_embedding_duplicates
from hoopmart.llm.licenses import scan_licenses
from hoopmart.llm.minhash import find_near_duplicates
from hoopmart.llm.mixing import assign_cyclic_weights, plan_mix
from hoopmart.llm.repeats import remove_repeats
from hoopmart.llm.secret_examples import generate_seed_findings
from hoopmart.llm.secret_scan import redact_secrets, train_secret_forest
from hoopmart.llm.token_counts import count_tokens, tokenizer_path
from hoopmart.llm.toxicity import DEFAULT_THRESHOLD, score_toxicity
from hoopmart.llm.toxicity_training import train_toxicity
from hoopmart.llm.vector_codes import compress_vectors
from hoopmart.operators.frames import (
    aggregate,
    is_underpartitioned,
    repartition_across_cores,
)

# Deterministic holdout sets whose labels must not be used for training: 25% of documents for toxicity, 20% for quality.
IS_HELD_OUT = "coalesce(crc32(CAST(doc_id AS string)) % 4 = 2, false)"
IS_HELD_OUT_FOR_QUALITY = "coalesce(crc32(CAST(doc_id AS string)) % 5 = 0, false)"
CONTEXT_TOKENS = 4_096


def load_reference_sql(name: str) -> str:
    """Load a query's independent reference implementation, written in DuckDB SQL over the dataset's tables."""
    return (files("hoopmart.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license phrases and notices in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one to keep."""
    return find_near_duplicates(_read_documents_repartitioned(spark, data_dir))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster within its label, and whether it is the one to keep."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 1, 2, 3."""
    documents = read_table(spark, data_dir, "documents")
    return plan_mix(documents, assign_cyclic_weights(documents))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate and secret counts, and the length and digest of its redacted text."""
    redacted = redact_secrets(
        read_table(spark, data_dir, "documents"),
        train_secret_forest(generate_seed_findings(spark)),
    )
    return redacted.selectExpr(
        "doc_id",
        "n_candidates",
        "n_secrets",
        "bigint(length(coalesce(text, ''))) AS redacted_chars",
        "sha2(coalesce(text, ''), 256) AS redacted_sha256",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and maximum item coverage."""
    report = build_contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.selectExpr(
        "doc_id", "contaminated", "bigint(size(item_ids)) AS n_items", "coverage"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    documents = _read_documents_repartitioned(spark, data_dir)
    model = train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    )
    return score_toxicity(documents, model).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {DEFAULT_THRESHOLD}D) AS predicted",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(
        _read_documents_repartitioned(spark, data_dir),
        tokenizer_path("piece_bpe_32k.model"),
    )
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 200+ bytes; return per-document removal counts and a digest of the remainder."""
    return remove_repeats(_read_documents_repartitioned(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(removed, 0L, (total, run) -> total + run.end - run.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's four-byte code, the per-vector and per-label errors, and a digest of the codebooks."""
    compressed = compress_vectors(read_table(spark, data_dir, "embeddings"))
    digest_expr = f"{literal(compressed.codebooks.sha256())} AS codebooks_sha256"
    return compressed.with_label_errors().selectExpr(
        "vec_id", "lower(hex(code)) AS code", "error", "label_error", digest_expr
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top collocations for each language.

    Each row has the phrase count, the counts of both parts at its weakest split, and the language's total word count.
    """
    return rank_collocations(
        find_frequent_phrases(_read_documents_repartitioned(spark, data_dir))
    ).selectExpr(
        "lang",
        "bigint(rank)",
        "phrase",
        "occurrences AS a",
        "left_count AS l",
        "right_count AS r",
        "lang_words AS n",
        "score",
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a line-level model trained without the held-out labels."""
    documents = _read_documents_repartitioned(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").filter(
        f"NOT {IS_HELD_OUT_FOR_QUALITY}"
    )
    return quality.score_quality(
        documents, quality.train_quality_model(documents, labels)
    ).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT_FOR_QUALITY} AS held_out",
        "score",
        f"int(score >= {quality.DEFAULT_THRESHOLD}D) AS predicted",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format the conversations, parse them back, and hash the turns and the text selected by the loss mask.

    Hashing is sequential, so unlike formatting it has to collect all parts of a conversation into one row.
    """
    serialized_turns = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    parts = parse_conversations(format_conversations(turns)).selectExpr(
        "conv_id",
        "size(turns) AS n_turns",
        "length(formatted) AS formatted_chars",
        f"struct(part, {serialized_turns} AS turns, loss_text) AS texts",
    )
    conversations = aggregate(
        parts,
        ["conv_id"],
        "sum(n_turns) AS n_turns",
        "sum(formatted_chars) AS formatted_chars",
        "sort_array(collect_list(texts)) AS texts",
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(texts.turns, ''), 256) AS turns_sha256",
        "bigint(length(array_join(texts.loss_text, ''))) AS loss_chars",
        "sha2(array_join(texts.loss_text, ''), 256) AS loss_sha256",
        "formatted_chars",
    )


def _read_documents_repartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it has too few files to use all cores."""
    documents = read_table(spark, data_dir, "documents")
    return (
        repartition_across_cores(documents, "doc_id")
        if is_underpartitioned(documents)
        else documents
    )
