"""Audit producer runs using the trace metadata in their events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopmart.operators.frames import aggregate
from hoopmart.record import GAME_ID
from hoopmart.streaming.events import IS_VALID, validate_messages


def audit_runs(messages: DataFrame) -> DataFrame:
    """Count the messages, distinct events, invalid messages and missing sequence numbers for each producer run."""
    return aggregate(
        validate_messages(messages).filter("trace.producer_run_id IS NOT NULL"),
        ["trace.producer_run_id AS producer_run_id"],
        "count(*) AS messages",
        "count(DISTINCT event_id) AS distinct_events",
        f"count_if(NOT {IS_VALID}) AS invalid_messages",
        f"count(DISTINCT IF({IS_VALID}, {GAME_ID}, NULL)) AS games",
        "min(trace.source_line) AS first_line",
        "max(trace.source_line) AS last_line",
        "try_subtract(max(trace.source_line), min(trace.source_line)) - (count(DISTINCT trace.source_line) - 1) "
        "AS missing_lines",
        "min(msg_time) AS first_arrival",
        "max(msg_time) AS last_arrival",
    )
