"""Deduplicate an unbounded stream, using a watermark to keep state bounded.

A message is ``on_time`` if it arrives within the allowed delay of its send time. All on-time duplicates of an event
therefore arrive within that delay of each other, as ``dropDuplicatesWithinWatermark`` on arrival time requires. A
``late`` message could duplicate an event whose state has been evicted, so it goes to a side output. An ``unchecked``
message has no id or no plausible send time, and passes through.

Spark would silently drop an on-time message that the topic delivers after the watermark has passed it, which can
happen when one partition lags. The messages themselves therefore bypass that operator. It is used only to identify
first occurrences, and any message it may have dropped as too old goes to the side output as ``out_of_order``.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hoopmart.functions.dates import parse_utc_timestamp
from hoopmart.functions.text import first_matching_label, is_in
from hoopmart.operators.frames import with_columns, run_concurrently, union_all
from hoopmart.operators.merge import SOURCE_ORDER
from hoopmart.sources.topics import FolderTopic, Source
from hoopmart.storage.deliveries import CommitLog
from hoopmart.storage.staging import Staging
from hoopmart.streaming.events import parse_envelopes
from hoopmart.streaming.jobs import (
    DRAIN_TRIGGER,
    TriggerConfig,
    StreamJob,
    get_batch_label,
)
from hoopmart.streaming.order import PARTITION_COLUMN
from hoopmart.tables import ORDERED_EVENTS, Table

log = logging.getLogger(__name__)

ALLOWED_DELAY = timedelta(hours=1)

_SCREENING_FIELDS = {
    "event_id": "string",
    "sent_at": "timestamp",
    "route": "string",
    "delay_seconds": "bigint",
}
SCREENED = Table("screened", {**ORDERED_EVENTS.columns, **_SCREENING_FIELDS})

_IS_ON_TIME = "route = 'on_time'"
_IS_FIRST_COPY = "route = 'first_copy'"
_IS_ACCEPTED = is_in("route", ("on_time", "unchecked"))
# Spark treats a timestamp equal to the watermark as late, and tracks the watermark in milliseconds.
_MARGIN_MICROSECONDS = 1_000_000


@dataclass(frozen=True)
class ScreeningReport:
    """Message counts per route across all runs. ``retries`` counts the dropped duplicates."""

    on_time: int = 0
    unchecked: int = 0
    late: int = 0
    out_of_order: int = 0
    retries: int = 0


class Screener(StreamJob):
    """Writes deduplicated on-time messages and all unchecked messages to ``output``, and late ones to a side output.

    The deduplication key is the event id and send time. Messages that are not a complete JSON object are skipped.
    """

    def __init__(
        self,
        topic: Source,
        root: str,
        trigger: TriggerConfig = DRAIN_TRIGGER,
        allowed_delay: timedelta = ALLOWED_DELAY,
    ):
        if allowed_delay < timedelta():
            raise ValueError("the allowed delay must not be negative")
        super().__init__(topic, root, trigger)
        self.output = FolderTopic(
            self.spark, self.store.root / SCREENED.name, ORDERED_EVENTS
        )
        self._allowed = allowed_delay // timedelta(microseconds=1)
        self._passed = CommitLog(self.spark, self.output.path, SCREENED)
        self._late = CommitLog(self.spark, self.store.root / "late_messages", SCREENED)

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        routed_df = self._routed(messages_df)
        deduped_df = (
            routed_df.filter(_IS_ON_TIME)
            .select("event_id", "sent_at", "msg_time", SOURCE_ORDER)
            .withWatermark(
                "msg_time", f"{self._allowed + _MARGIN_MICROSECONDS} microseconds"
            )
            .dropDuplicatesWithinWatermark(["event_id", "sent_at"])
        )
        return union_all(
            [routed_df, with_columns(deduped_df, route="'first_copy'")]
        ).writeStream.foreachBatch(self._on_batch)

    def report(self) -> ScreeningReport:
        return ScreeningReport(**self.store.snapshot().note("report", {}))

    def late_messages(self) -> DataFrame:
        """Return the late and out-of-order messages, including ``msg_value``."""
        return self._late.read()

    def result(self) -> DataFrame:
        """Return the route of each retained message, with the delay in whole seconds for late ones."""
        return union_all([self._passed.read(), self._late.read()]).select(
            "msg_offset", *_SCREENING_FIELDS, PARTITION_COLUMN
        )

    def _routed(self, messages_df: DataFrame) -> DataFrame:
        delay_us = "unix_micros(msg_time) - unix_micros(sent_at)"
        routes = {
            "unchecked": f"event_id IS NULL OR coalesce({delay_us} < 0, true)",
            "late": f"{delay_us} > {self._allowed}",
        }
        return (
            parse_envelopes(messages_df)
            .selectExpr(
                *ORDERED_EVENTS.columns,
                "event_id",
                f"{parse_utc_timestamp('ingested_at_utc')} AS sent_at",
            )
            .selectExpr(
                "*", f"{first_matching_label(routes, default='on_time')} AS route"
            )
            .selectExpr(
                "*",
                f"IF(route = 'late', ({delay_us}) DIV 1000000, NULL) AS delay_seconds",
            )
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        label = get_batch_label(batch_df, batch_id)
        snapshot = self.store.snapshot()
        with Staging(self.spark) as staging:
            # A replayed batch must be computed even if its output is already committed, or its state would not be saved.
            batch_df, counts = staging.stage_measured(
                batch_df,
                on_time=f"count_if({_IS_FIRST_COPY})",
                unchecked="count_if(route = 'unchecked')",
                late="count_if(route = 'late')",
                latest=f"max(IF({_IS_ON_TIME}, unix_micros(msg_time), NULL))",
            )
            max_arrival_us = counts.pop("latest")
            if snapshot.note("batch") == label or (
                max_arrival_us is None and not any(counts.values())
            ):
                return
            # Spark does not expose its watermark to a batch, so track one that never lags behind it.
            watermark = snapshot.note("watermark", 0)
            counts |= self._deliver(batch_df, watermark, label, staging)
        report = ScreeningReport(
            **{
                route: total + counts[route]
                for route, total in asdict(self.report()).items()
            }
        )
        with self.store.change() as txn:
            txn.note("batch", label)
            txn.note("report", asdict(report))
            txn.note(
                "watermark",
                max(
                    watermark,
                    (max_arrival_us or 0) - self._allowed - _MARGIN_MICROSECONDS,
                ),
            )
        log.info("%s", report)

    def _deliver(
        self, batch_df: DataFrame, watermark: int, label: str, staging: Staging
    ) -> dict[str, int]:
        """Write a batch's messages to their sinks and return the retry and out-of-order counts."""
        unmatched_df = batch_df.filter(_IS_ON_TIME).join(
            batch_df.filter(_IS_FIRST_COPY), SOURCE_ORDER, "left_anti"
        )
        reason_expr = f"IF(unix_micros(msg_time) > {watermark}, 'retry', 'out_of_order') AS reason"
        unmatched_df, counts = staging.stage_measured(
            unmatched_df.selectExpr(SOURCE_ORDER, reason_expr),
            retries="count_if(reason = 'retry')",
            out_of_order="count_if(reason <> 'retry')",
        )
        messages_df = batch_df.filter(f"NOT {_IS_FIRST_COPY}").join(
            unmatched_df, SOURCE_ORDER, "left"
        )
        messages_df = with_columns(messages_df, route="coalesce(reason, route)").filter(
            "route <> 'retry'"
        )
        sink_filters = {self._passed: _IS_ACCEPTED, self._late: f"NOT {_IS_ACCEPTED}"}
        run_concurrently(
            self.spark,
            (
                partial(sink.append, messages_df.filter(predicate), label)
                for sink, predicate in sink_filters.items()
            ),
        )
        return counts
