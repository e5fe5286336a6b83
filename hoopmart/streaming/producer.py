"""Convert parsed records to events and publish them to a topic."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame

from hoopmart.functions.dates import format_utc_midnight
from hoopmart.functions.json_text import to_json_with_nulls
from hoopmart.functions.league import game_team_key
from hoopmart.functions.text import literal
from hoopmart.ingest.records import ParsedInput, numbered
from hoopmart.record import GAME_ID, TEAM_ID
from hoopmart.sources.topics import Topic
from hoopmart.storage.staging import Staging
from hoopmart.streaming.events import EVENT_TYPE, PAYLOAD_FIELDS, SCHEMA_VERSION

log = logging.getLogger(__name__)

DEFAULT_PRODUCER = "boxscore-producer"
EVENTS_PER_CORE = 500_000


@dataclass(frozen=True)
class PublishReport:
    """Summary of a producer run. Pass ``last_event_number`` as the next run's ``start_event`` to resume."""

    run_id: str
    start_event: int
    sent: int
    last_event_number: int


@dataclass(frozen=True)
class Producer:
    """A single producer run, which can be rerun after an interruption or with a higher limit.

    Event ids are derived from the run id and the record number, so events resent by a task retry or a rerun can be
    deduplicated. Events are published in batches of ``delivery_size`` (default: ``EVENTS_PER_CORE`` per core), so
    consumers can start on the first batch while the rest are being written.
    """

    topic: Topic
    name: str = DEFAULT_PRODUCER
    run_id: str = field(default_factory=lambda: str(uuid4()))
    delivery_size: int | None = None

    def publish(
        self, parsed: ParsedInput, start_event: int = 0, limit: int | None = None
    ) -> PublishReport:
        """Publish at most ``limit`` records after skipping the first ``start_event``.

        Each event's trace holds its record number in the full input. The report counts all events that the topic has
        received under this run id. If a batch is already committed, the topic returns its size and the run resumes
        after it. The topic rejects a run id that was used for different input.
        """
        if start_event < 0 or (limit is not None and limit < 0):
            raise ValueError(
                f"start and limit must not be negative, but are {start_event} and {limit}"
            )
        end_event = (
            parsed.record_count
            if limit is None
            else min(start_event + limit, parsed.record_count)
        )
        last_sent = (
            self._send(parsed, start_event, end_event)
            if start_event < end_event
            else start_event
        )
        report = PublishReport(
            self.run_id, start_event, last_sent - start_event, last_sent
        )
        log.info("%s", report)
        return report

    def messages(
        self, records_df: DataFrame, id_expr: str, source_line: str, skipped: int = 0
    ) -> DataFrame:
        """Convert records to messages whose offsets follow ``record_number``.

        The event id is a hash of the SQL expression ``id_expr``. ``source_line`` names the column stored in the trace.
        """
        key_expr = game_team_key(GAME_ID, TEAM_ID)
        hash_expr = f"md5({id_expr})"
        sent_at = datetime.now(UTC)
        payload = (
            f"{format_utc_midnight(name)} AS {name}" if name == "game_date" else name
            for name in PAYLOAD_FIELDS
        )
        trace = f"{literal(self.name)} AS producer_name, {literal(self.run_id)} AS producer_run_id, source_file"
        event_exprs = {
            "event_id": f"regexp_replace({hash_expr}, '(.{{8}})(.{{4}})(.{{4}})(.{{4}})', '$1-$2-$3-$4-')",
            "event_type": literal(EVENT_TYPE),
            "schema_version": literal(SCHEMA_VERSION),
            "partition_key": key_expr,
            "ingested_at_utc": literal(f"{sent_at:%Y-%m-%dT%H:%M:%SZ}"),
            "trace": f"struct({trace}, {source_line} AS source_line)",
            "payload": f"struct({', '.join(payload)})",
        }
        struct_fields = ", ".join(
            f"{expr} AS {name}" for name, expr in event_exprs.items()
        )
        return records_df.selectExpr(
            f"record_number - {skipped + 1} AS msg_offset",
            f"{key_expr} AS msg_key",
            f"{to_json_with_nulls(f'struct({struct_fields})')} AS msg_value",
            f"{literal(sent_at)} AS msg_time",
        )

    def _send(self, parsed: ParsedInput, last_sent: int, end_event: int) -> int:
        """Send records ``last_sent + 1`` through ``end_event`` and return the last committed record number."""
        batch_size = (
            self.delivery_size
            or EVENTS_PER_CORE * self.topic.spark.sparkContext.defaultParallelism
        )
        id_expr = f"concat({literal(self.run_id)}, ':', record_number)"
        records_df = numbered(
            parsed.records,
            last_sent,
            end_event - last_sent if end_event < parsed.record_count else None,
        )
        with Staging(self.topic.spark) as staging:
            if end_event - last_sent > batch_size:
                # Number the records once and stage them sorted, so each batch reads only its own range.
                records_df = staging.stage(records_df.orderBy("record_number"))
            while last_sent < end_event:
                batch_df = records_df.filter(
                    f"record_number > {last_sent} AND record_number <= {last_sent + batch_size}"
                )
                messages_df = self.messages(
                    batch_df, id_expr, source_line="record_number", skipped=last_sent
                )
                sent_count = self.topic.send(
                    messages_df, f"{self.run_id} after {last_sent}", parsed.fingerprint
                )
                if not sent_count:
                    raise RuntimeError(
                        f"records {last_sent + 1} to {end_event} have no number; do their lines lack ids?"
                    )
                last_sent += sent_count
        return last_sent
