"""Base classes for streaming jobs. Each job has a topic, a directory for its checkpoint and tables, and a trigger."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hoopmart.sources.topics import Source
from hoopmart.storage.staging import Staging
from hoopmart.storage.store import Transaction, TableStore
from hoopmart.streaming import order
from hoopmart.streaming.stopping import IdleStop

BATCH_BYTES_PER_CORE = 64 << 20
# Spark fixes this timestamp per batch, even on replay. In an aggregation it identifies what the latest batch added.
BATCH_TIME_EXPR = "current_timestamp() AS batch_time"


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch trigger settings: run until the topic is drained, or run one batch every ``flush_interval`` seconds.

    A batch is capped at roughly ``batch_bytes`` (default: ``BATCH_BYTES_PER_CORE`` per core), so a backlog of any size
    is committed incrementally. A consumer further splits each batch into flushes of ``batch_size`` messages.
    Without ``drain``, a job runs indefinitely, or until ``idle_polls`` consecutive polls return no messages.
    """

    batch_size: int | None = None
    flush_interval: float = 5.0
    drain: bool = True
    batch_bytes: int | None = None
    idle_polls: int | None = None

    def __post_init__(self) -> None:
        limits = (self.batch_size, self.batch_bytes, self.idle_polls)
        if (
            any(limit is not None and limit < 1 for limit in limits)
            or self.flush_interval < 0
        ):
            raise ValueError(
                "batch sizes and idle polls must be positive, and the flush interval must not be negative"
            )

    def trigger(self) -> dict:
        if self.drain:
            return {"availableNow": True}
        return {"processingTime": f"{round(self.flush_interval * 1000)} milliseconds"}


DRAIN_TRIGGER = TriggerConfig()


def get_query_id(batch: DataFrame) -> str:
    """Return the id of the micro-batch's streaming query, which is stable across restarts."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def get_batch_label(batch: DataFrame, batch_id: int) -> str:
    """Return a unique batch label. On restart, Spark replays at most the last batch, with the same rows and label."""
    return f"{get_query_id(batch)}/{batch_id}"


class StreamJob(ABC):
    """A streaming query over a topic. It resumes from its checkpoint when restarted with the same ``root``."""

    def __init__(
        self, topic: Source, root: str, trigger: TriggerConfig = DRAIN_TRIGGER
    ):
        self.spark = topic.spark
        self.topic = topic
        self.pace = trigger
        self.store = TableStore(self.spark, root)

    @abstractmethod
    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Build the stream writer that defines the job's transformation and sink."""

    def start(self) -> StreamingQuery:
        batch_bytes = (
            self.pace.batch_bytes
            or BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        writer = self.writer(self.topic.stream(batch_bytes)).trigger(
            **self.pace.trigger()
        )
        start_query = partial(
            writer.start, checkpointLocation=self.store.root / "checkpoint"
        )
        if self.pace.drain or self.pace.idle_polls is None:
            return start_query()
        return IdleStop(self.spark, self.pace.idle_polls).watch(start_query)

    def run(self) -> Self:
        """Start the query and block until it terminates, as determined by the trigger config."""
        self.start().awaitTermination()
        return self


class TableJob(StreamJob):
    """A job that stores its state in tables. Each batch is committed with its label, so it is applied exactly once."""

    @abstractmethod
    def apply(
        self, messages: DataFrame, txn: Transaction, staging: Staging, batch_label: str
    ) -> None:
        """Add one batch's writes to the transaction."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.foreachBatch(self.on_batch)

    def on_batch(self, messages: DataFrame, batch_id: int) -> None:
        batch_label = get_batch_label(messages, batch_id)
        if self.store.snapshot().note("batch") == batch_label:
            return
        with Staging(self.spark) as staging, self.store.change(
            source=self.topic.name
        ) as txn:
            if order.needs_sequencing(messages):
                positions = txn.before.note("positions", {})
                messages = staging.stage(
                    order.sequence_messages(staging.stage(messages), positions, staging)
                )
                txn.note("positions", order.advance_positions(messages, positions))
            self.apply(messages, txn, staging, batch_label)
            txn.note("batch", batch_label)
