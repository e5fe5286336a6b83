"""Streaming jobs that validate, flatten, order or deduplicate messages for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hoopmart.operators.frames import aggregate, union_all
from hoopmart.operators.merge import SOURCE_ORDER
from hoopmart.record import RECORD_FIELDS
from hoopmart.sources.topics import FolderTopic, DeduplicatedTopic, Source
from hoopmart.storage.deliveries import CommitLog
from hoopmart.storage.staging import Staging
from hoopmart.storage.store import Transaction
from hoopmart.streaming import events
from hoopmart.streaming.jobs import (
    DRAIN_TRIGGER,
    TriggerConfig,
    StreamJob,
    TableJob,
    get_batch_label,
)
from hoopmart.streaming.order import PARTITION_COLUMN, with_source_order
from hoopmart.tables import DEDUPLICATED_EVENTS, ORDERED_EVENTS, Table

ROUTED = Table(
    "routed", {**events.DEAD_LETTERS.columns, **RECORD_FIELDS, "route": "string"}
)
FLAT_EVENTS = Table(
    "flat_events",
    {
        "msg_offset": "bigint",
        **events.FLAT_FIELDS,
        **dict.fromkeys(("game_team_key", "team_key", "player_key"), "string"),
        PARTITION_COLUMN: "int",
    },
)


class _FileSinkJob(StreamJob):
    """Appends to Spark's file sink, which writes exactly once via its metadata log and can be read as a stream."""

    def _sink(self, df: DataFrame, table: Table) -> DataStreamWriter:
        writer = df.selectExpr(*table.columns).writeStream
        return writer.format("parquet").option("path", self.store.root / table.name)

    def _written(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(
            self.store.root / table.name
        )


class Validator(_FileSinkJob):
    """Validates messages and routes them to the typed records or the dead letters in a single pass."""

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        route_expr = f"IF({events.IS_VALID}, 'records', 'dead_letters') AS route"
        return self._sink(
            events.validate_messages(messages_df).selectExpr("*", route_expr), ROUTED
        ).partitionBy("route")

    def records(self) -> DataFrame:
        valid_df = self._written(ROUTED).filter("route = 'records'")
        return valid_df.selectExpr(
            "msg_offset", "event_id", *RECORD_FIELDS, PARTITION_COLUMN
        )

    def dead_letters(self) -> DataFrame:
        return events.dead_letters(
            self._written(ROUTED).filter("route = 'dead_letters'")
        )

    def result(self) -> DataFrame:
        """Return the validation result for each message."""
        return self._written(ROUTED).selectExpr(
            "msg_offset", "event_id", "verdict", PARTITION_COLUMN
        )


class Flattener(_FileSinkJob):
    """Flattens each usable event and appends it to the file sink."""

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return self._sink(events.flat_events(messages_df), FLAT_EVENTS)

    def result(self) -> DataFrame:
        return self._written(FLAT_EVENTS)


class Sequencer(TableJob):
    """Writes the messages of a multi-partition topic to ``output`` with their exact global source order.

    Jobs that keep state in tables compute this order themselves. Jobs that use Spark's state store see one message at
    a time, and need this upstream step only if timestamps can decrease within a partition.
    """

    def __init__(
        self, topic: Source, root: str, trigger: TriggerConfig = DRAIN_TRIGGER
    ):
        super().__init__(topic, root, trigger)
        self.output = FolderTopic(
            self.spark, self.store.root / ORDERED_EVENTS.name, ORDERED_EVENTS
        )

    def apply(
        self, messages_df: DataFrame, txn: Transaction, staging: Staging, label: str
    ) -> None:
        CommitLog(self.spark, self.output.path, ORDERED_EVENTS).append(
            with_source_order(messages_df), label
        )

    def result(self) -> DataFrame:
        """Return the output messages without ``msg_value``."""
        return self.output.read().drop("msg_value")


class Deduplicator(StreamJob):
    """Writes the earliest message per event id to ``output``. Messages without an id pass through.

    Ids never expire from Spark's state store, so duplicates are detected however late they arrive. The state holds
    only the earliest source order and a count per id, not message values. ``dropDuplicates`` is not used because it
    keeps an arbitrary duplicate. Use ``Screener`` if state must stay bounded.
    """

    def __init__(
        self, topic: Source, root: str, trigger: TriggerConfig = DRAIN_TRIGGER
    ):
        super().__init__(topic, root, trigger)
        self.output = DeduplicatedTopic(
            self.spark, self.store.root / DEDUPLICATED_EVENTS.name, DEDUPLICATED_EVENTS
        )

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        incoming_df = events.parse_envelopes(messages_df).selectExpr(
            *ORDERED_EVENTS.columns, "event_id"
        )
        with_id_df = incoming_df.filter("event_id IS NOT NULL")
        state_df = aggregate(
            with_id_df,
            ["event_id"],
            f"min({SOURCE_ORDER}) AS first_place",
            "count(*) AS copies",
        )
        return (
            union_all([incoming_df, state_df])
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )

    def result(self) -> DataFrame:
        """Return the deduplicated messages without ``msg_value``."""
        return self.output.read().selectExpr(
            "msg_offset", "event_id", "msg_key", "msg_time", PARTITION_COLUMN
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch of messages plus one state row per event id with its running ``copies`` count."""
        label = get_batch_label(batch_df, batch_id)
        # A replayed batch must be computed even if its output is already committed, or its state would not be saved.
        with Staging(self.spark) as staging:
            batch_df = staging.stage(batch_df)
            duplicates_df = aggregate(
                batch_df.filter("event_id IS NOT NULL"),
                ["event_id"],
                "max(first_place) AS first_place",
                "max(copies) AS all_copies",
                "max(copies) > count_if(copies IS NULL) AS is_replacement",
            ).filter("all_copies > 1")
            incoming_df = (
                batch_df.filter("copies IS NULL")
                .drop("first_place")
                .join(staging.stage(duplicates_df), "event_id", "left")
            )
            deduped_df = incoming_df.filter(
                f"first_place IS NULL OR first_place = {SOURCE_ORDER}"
            )
            CommitLog(self.spark, self.output.path, DEDUPLICATED_EVENTS).append(
                deduped_df.fillna(False, ["is_replacement"]), label
            )
