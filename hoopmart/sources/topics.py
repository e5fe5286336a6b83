"""Message topics backed by Kafka, or by a directory of Parquet files when no broker is available.

Messages have the columns ``msg_offset``, ``msg_key``, ``msg_value`` and ``msg_time``. Changelog messages also have
``topic``, and messages from multi-partition topics have ``msg_partition``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hoopmart.operators.frames import (
    with_columns,
    is_underpartitioned,
    repartition_across_cores,
)
from hoopmart.storage.deliveries import CommitLog
from hoopmart.storage.paths import escape_glob
from hoopmart.tables import (
    EVENTS,
    DEDUPLICATED_EVENTS,
    PARTITIONED_EVENTS,
    ORDERED_EVENTS,
    Table,
)

_TYPICAL_MESSAGE_BYTES = 1_600


class Source(Protocol):
    """The minimal topic interface required by a streaming job."""

    spark: SparkSession

    @property
    def name(self) -> str:
        """The topic identifier. Offsets are comparable only between sources with the same name."""

    def stream(self, batch_bytes: int) -> DataFrame:
        """Stream messages from the earliest offset, limiting micro-batches to about ``batch_bytes`` stored bytes."""


class Topic(Source, Protocol):
    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def send(self, messages: DataFrame, label: str, origin: str = "") -> int:
        """Append messages in ``msg_offset`` order. Offsets must be non-negative.

        ``label`` is the idempotency key and ``origin`` identifies the input, so topics that can detect a repeated write
        may skip it. Returns the number of messages written to the topic under this label.
        """


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic that supports one producer at a time. Writes are atomic and idempotent per label.

    If the topic has too few files for the available cores when a stream starts, every micro-batch is repartitioned
    across the cores unless ``as_stored`` is set.
    """

    spark: SparkSession
    path: str
    table: Table = EVENTS
    messages_per_file: int = 500_000
    as_stored: bool = False

    @property
    def name(self) -> str:
        return self._deliveries.folder.uri

    @cached_property
    def _deliveries(self) -> CommitLog:
        return CommitLog(self.spark, self.path, self.table)

    def read(self) -> DataFrame:
        return self._deliveries.read()

    def stream(self, batch_bytes: int) -> DataFrame:
        self._deliveries.folder.create()
        reader = self.spark.readStream.schema(self.table.schema).option(
            "recursiveFileLookup", True
        )
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
        # The file stream source requires a directory or a glob. Using a glob also allows the path to be a single file.
        parent, separator, basename = escape_glob(self.path.rstrip("/")).rpartition("/")
        messages = reader.parquet(f"{parent}{separator}{{{basename}}}")
        return (
            repartition_across_cores(messages, "msg_offset")
            if not self.as_stored and is_underpartitioned(self.read())
            else messages
        )

    def send(self, messages: DataFrame, label: str, origin: str = "") -> int:
        rebased_df = with_columns(
            messages, msg_offset=f"bigint(msg_offset) + {self._next_offset()}"
        )
        return self._deliveries.append(
            rebased_df, label, origin, self.messages_per_file
        )

    def _next_offset(self) -> int:
        """Return the maximum offset plus one, scanning the full topic only if the latest commit is empty."""
        if not self._deliveries.folder.exists():
            return 0
        for read in (self._deliveries.read_last, self._deliveries.read):
            max_offset = read().selectExpr("max(msg_offset)").first()[0]
            if max_offset is not None:
                return max_offset + 1
        return 0


class DeduplicatedTopic(FolderTopic):
    """The consumer view of a topic written by a ``Deduplicator``, with the original topic's offsets.

    If an event's lowest-offset duplicate arrives late, it is appended as a replacement and the previously written
    record is filtered out. Only a stream that was running between the two writes sees both.
    """

    def read(self) -> DataFrame:
        return self._without_replaced(super().read())

    def stream(self, batch_bytes: int) -> DataFrame:
        messages = FolderTopic(
            self.spark, self.path, self.table, as_stored=self.as_stored
        ).stream(batch_bytes)
        return self._without_replaced(messages).drop("event_id")

    def _without_replaced(self, messages: DataFrame) -> DataFrame:
        replacements_df = (
            super()
            .read()
            .filter("is_replacement")
            .selectExpr("event_id AS lower_id", "source_order AS lower_place")
        )
        is_replaced = F.expr("event_id = lower_id AND source_order > lower_place")
        return messages.join(replacements_df, is_replaced, "left_anti").drop(
            "is_replacement"
        )


@dataclass(frozen=True)
class StreamSource:
    """Wraps a streaming DataFrame with ``key``, ``value``, ``partition``, ``offset`` and ``timestamp`` columns.

    ``name`` must be stable across runs, and each partition must arrive in offset order. Micro-batch size is controlled
    by the stream's own options.
    """

    rows: DataFrame
    name: str
    table: Table = EVENTS

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def stream(self, batch_bytes: int) -> DataFrame:
        return _as_messages(self.rows, self.table)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, or a comma-separated list of changelog topics. Requires Spark's Kafka connector.

    Supports any number of partitions, and Spark splits large partitions across tasks. Delivery is at least once.
    """

    spark: SparkSession
    servers: str
    topic: str
    table: Table = EVENTS

    @property
    def name(self) -> str:
        return f"kafka://{self.servers}/{self.topic}"

    def read(self) -> DataFrame:
        return self.from_kafka(
            self.spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(self, batch_bytes: int) -> DataFrame:
        return self.from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self.read_options(batch_bytes))
            .load()
        )

    def send(self, messages: DataFrame, label: str, origin: str = "") -> int:
        options = {"kafka.bootstrap.servers": self.servers, "kafka.acks": "all"}
        if "topic" not in self.table.columns:
            options["topic"] = self.topic
        observation = Observation()
        kafka_df = self.to_kafka(messages).observe(
            observation, F.count("*").alias("rows")
        )
        kafka_df.write.format("kafka").options(**options).save()
        return observation.get["rows"]

    def read_options(self, batch_bytes: int | None = None) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        if batch_bytes is not None:
            options["maxOffsetsPerTrigger"] = str(
                max(batch_bytes // _TYPICAL_MESSAGE_BYTES, 1)
            )
        return options

    def from_kafka(self, kafka_df: DataFrame) -> DataFrame:
        """Convert Kafka connector rows to the message schema."""
        return _as_messages(kafka_df, self.table)

    def to_kafka(self, messages: DataFrame) -> DataFrame:
        """Convert messages to Kafka rows. One task sends each key in offset order, so corrections take precedence."""
        topic_columns = ["topic"] if "topic" in self.table.columns else []
        sorted_df = messages.repartition("msg_key").sortWithinPartitions("msg_offset")
        return sorted_df.selectExpr(
            *topic_columns, "msg_key AS key", "msg_value AS value"
        )


def open_topic(spark: SparkSession, address: str, table: Table = EVENTS) -> Topic:
    """Open a topic from a ``kafka://host:port/name`` URI or a directory path.

    Use ``partitioned:folder`` for a multi-partition topic, ``kept:folder`` for ``Deduplicator`` output, and
    ``placed:folder`` for ``Screener`` or ``Sequencer`` output.
    """
    scheme, _, folder = address.partition(":")
    if scheme == "kept":
        return DeduplicatedTopic(spark, folder, DEDUPLICATED_EVENTS)
    if scheme in ("partitioned", "placed"):
        return FolderTopic(
            spark, folder, ORDERED_EVENTS if scheme == "placed" else PARTITIONED_EVENTS
        )
    if address.startswith("kafka://"):
        servers, _, topic = address.removeprefix("kafka://").partition("/")
        return KafkaTopic(spark, servers, topic, table)
    return FolderTopic(spark, address, table)


def _as_messages(df: DataFrame, table: Table) -> DataFrame:
    messages = with_columns(
        df,
        msg_offset="bigint(offset)",
        msg_key="string(key)",
        msg_value="string(value)",
        msg_time="timestamp",
        msg_partition="int(partition)",
    )
    return messages.selectExpr(*table.columns, "msg_partition")
