"""Streaming ingestion of raw files: publish them to a topic, then load the topic into the layouts."""

from __future__ import annotations

from functools import partial

from hoopmart.ingest.records import RawInput
from hoopmart.operators.frames import run_concurrently
from hoopmart.storage.store import TableStore
from hoopmart.streaming.consumer import Consumer, Counters
from hoopmart.streaming.jobs import TriggerConfig
from hoopmart.streaming.producer import Producer, PublishReport
from hoopmart.warehouse import Warehouse

_POLL_SECONDS = 0.25


def publish_files(
    raw: RawInput,
    producer: Producer,
    quarantine: TableStore,
    start_event: int = 0,
    limit: int | None = None,
) -> PublishReport:
    """Publish one event per record, up to ``limit`` events from ``start_event``, and quarantine rejected records."""
    with raw.parsed() as parsed:
        actions = [
            partial(producer.publish, parsed, start_event, limit),
            partial(parsed.quarantine, quarantine),
        ]
        return run_concurrently(quarantine.spark, actions)[0]


def stream_files(
    raw: RawInput,
    producer: Producer,
    warehouse: Warehouse,
    layout: str = "all",
    limit: int | None = None,
    batch_size: int | None = None,
) -> tuple[PublishReport, dict[str, Counters]]:
    """Publish the files while a consumer loads the topic, and stop once every event is loaded.

    To resume an interrupted run, rerun with the same run id; committed deliveries are skipped.
    """
    trigger = TriggerConfig(batch_size, _POLL_SECONDS, drain=False)
    consumer = Consumer(producer.topic, warehouse, layout, trigger, keep_receipts=True)
    query = consumer.start()
    try:
        report = publish_files(raw, producer, warehouse.quarantine, limit=limit)
        # Wait twice: a poll that started before the last delivery may report no new data, but the next one will see it.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    return report, consumer.counters()
