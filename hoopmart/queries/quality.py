"""Data quality checks for the raw files, the event topic and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopmart.ingest import box_scores
from hoopmart.layouts.documents import flatten_documents
from hoopmart.quality import drift, keys, producers, rows
from hoopmart.queries.sandbox import STORED_STAR, Sandbox
from hoopmart.sources.dataset import Dataset
from hoopmart.streaming.events import validate_messages, get_valid_records
from hoopmart.tables import CONFERENCES, DOCUMENTS


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required fields missing from each stored document."""
    data = Sandbox(spark, data_dir)
    return rows.split_documents(data.documents(), data.store())


def column_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in the raw files that violate the warehouse's length and range constraints."""
    return rows.find_limit_violations(
        box_scores.clean_lines(Dataset(spark, data_dir).lines())
    )


def stat_line_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored stat lines that fail cross-field consistency checks."""
    return rows.find_inconsistencies(Dataset(spark, data_dir).star().facts)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate stat line keys within the raw files, the topic and each store, flagging conflicting values."""
    data = Dataset(spark, data_dir)
    sources = {
        "lines": box_scores.clean_lines(data.lines()),
        "events": get_valid_records(validate_messages(data.messages())),
        "documents": flatten_documents(data.documents()),
        "facts": data.star().facts,
    }
    return keys.duplicate_keys(sources)


def stored_key_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with missing or duplicate keys in each stored table."""
    data = Dataset(spark, data_dir)
    return keys.key_health(
        {table: data.read(table) for table in (*STORED_STAR, DOCUMENTS, CONFERENCES)}
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values in the star schema that have no matching dimension row."""
    return keys.orphans(Dataset(spark, data_dir).star())


def reconcile_star_and_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact table with the document collection and report discrepancies by game."""
    data = Dataset(spark, data_dir)
    return drift.reconcile(data.star().facts, data.documents())


def producer_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sent, duplicate, invalid and missing events for each producer run."""
    return producers.audit_runs(Dataset(spark, data_dir).messages())
