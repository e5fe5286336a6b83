"""Load a topic into the warehouse layouts."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hoopmart.functions.text import literal
from hoopmart.operators.frames import (
    aggregate,
    with_columns,
    run_concurrently,
    repartition_across_cores,
)
from hoopmart.operators.merge import SOURCE_ORDER
from hoopmart.operators.ordered import number_rows
from hoopmart.sources.topics import FolderTopic, Source
from hoopmart.storage.deliveries import CommitLog
from hoopmart.storage.paths import PARQUET_CODEC
from hoopmart.storage.staging import Staging
from hoopmart.streaming import events, order
from hoopmart.streaming.jobs import (
    DRAIN_TRIGGER,
    TriggerConfig,
    StreamJob,
    get_batch_label,
    get_query_id,
)
from hoopmart.streaming.stopping import stop_within_batch
from hoopmart.tables import Table
from hoopmart.warehouse import Warehouse, resolve_layouts, upsert_records

log = logging.getLogger(__name__)

RECEIPTS = Table("receipts", {"msg_key": "string", "messages": "bigint"})

_BATCH_METRICS = {
    "consumed": "count(*)",
    "loaded": f"count_if({events.IS_VALID})",
    "first_offset": "min(msg_offset)",
    "last_offset": "max(msg_offset)",
}
# Sort key for the messages in a batch. ``serial`` is the final tiebreaker.
_RANK_COLUMNS = (
    f"{SOURCE_ORDER}.major",
    f"{SOURCE_ORDER}.minor",
    f"{SOURCE_ORDER}.step",
    "msg_key",
    "serial",
)
_RANK_TYPE = (
    "struct<major: bigint, minor: int, step: bigint, msg_key: string, serial: bigint>"
)


@dataclass(frozen=True)
class Counters:
    """Consumer metrics for one layout. ``failed`` counts the records in this run whose flush raised an error."""

    consumed: int = 0
    loaded: int = 0
    invalid: int = 0
    failed: int = 0
    flushes: int = 0

    def after_flush(self, chunk: _Batch) -> Counters:
        return replace(
            self,
            consumed=self.consumed + chunk.consumed,
            loaded=self.loaded + chunk.loaded,
            invalid=self.invalid + chunk.consumed - chunk.loaded,
            flushes=self.flushes + 1,
        )


@dataclass(frozen=True)
class RunReport(Counters):
    """Metrics, consumed offset range and stop reason for one run on one layout.

    ``stop_reason`` is ``limit`` if the run reached its message limit, ``error`` after a failed flush, and
    ``idle`` if the topic had no more messages.
    """

    first_offset: int | None = None
    last_offset: int | None = None
    stop_reason: str = "idle"

    def after_flush(self, chunk: _Batch) -> RunReport:
        offsets = {
            self.first_offset,
            self.last_offset,
            chunk.first_offset,
            chunk.last_offset,
        } - {None}
        return replace(
            super().after_flush(chunk),
            first_offset=min(offsets),
            last_offset=max(offsets),
        )


class Consumer(StreamJob):
    """Validates each batch once, dead-letters invalid messages and upserts the records into one or all layouts.

    A batch is flushed in source order, in chunks of at most ``TriggerConfig.batch_size`` messages. Each layout commits
    a flush's rows, its position in the batch, the partition positions and the counters in one transaction. When a
    batch is replayed after a restart, each layout therefore resumes from its first uncommitted message.

    A run stops after exactly ``limit`` messages, valid or not, even mid-batch. Consumers with the same ``group`` and
    layout selection resume where the previous one stopped, while a new group reads the topic from the beginning.
    """

    def __init__(
        self,
        topic: Source,
        warehouse: Warehouse,
        layout: str = "all",
        trigger: TriggerConfig = DRAIN_TRIGGER,
        keep_receipts: bool = False,
        group: str = "",
        limit: int | None = None,
    ):
        if limit is not None and limit < 0:
            raise ValueError(f"the limit must not be negative, but is {limit}")
        subscription = f"{topic.name} by {group}" if group else topic.name
        self.name = f"{layout}-{hashlib.sha256(subscription.encode()).hexdigest()[:12]}"
        if isinstance(topic, FolderTopic):
            topic = replace(topic, as_stored=True)
        super().__init__(topic, warehouse.root / f"consumers/{self.name}", trigger)
        self.warehouse = warehouse
        self.layouts = resolve_layouts(layout)
        self.keep_receipts = keep_receipts
        self.limit = limit
        self._run = dict.fromkeys(self.layouts, RunReport())
        self._dead_letters = CommitLog(
            self.spark, self.store.root / "dead_letters", events.DEAD_LETTERS
        )
        self._receipts = CommitLog(
            self.spark, self.store.root / RECEIPTS.name, RECEIPTS
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.foreachBatch(self._on_batch)

    def start(self) -> StreamingQuery:
        self._run = dict.fromkeys(self.layouts, RunReport())
        return super().start()

    def counters(self) -> dict[str, Counters]:
        """Return each layout's cumulative counters across all runs of this consumer."""
        return {
            layout: replace(
                Counters(**self._progress(layout).counters), failed=run.failed
            )
            for layout, run in self._run.items()
        }

    def report(self) -> dict[str, RunReport]:
        """Return the latest run's report for each layout."""
        overrides = {"stop_reason": "limit"} if self._remaining() == 0 else {}
        return {
            layout: run if run.failed else replace(run, **overrides)
            for layout, run in self._run.items()
        }

    def positions(self, layout: str) -> dict[str, int]:
        """Return a layout's last committed offset per partition. Empty for an unpartitioned topic."""
        return {
            partition: offset
            for partition, (offset, _) in self._progress(layout).positions.items()
        }

    def dead_letters(self) -> DataFrame:
        return self._dead_letters.read()

    def receipts(self) -> DataFrame:
        """Return the message count per ``msg_key`` for each batch consumed with ``keep_receipts``."""
        return self._receipts.read()

    def _progress(self, layout: str) -> _Progress:
        return _Progress(
            **self.warehouse.store(layout).snapshot().note(f"consumer {self.name}", {})
        )

    def _remaining(self) -> int | None:
        return (
            None
            if self.limit is None
            else self.limit - max(run.consumed for run in self._run.values())
        )

    def _on_batch(self, messages: DataFrame, batch_id: int) -> None:
        if self._remaining() != 0:
            with Staging(self.spark, compression=PARQUET_CODEC) as staging:
                self._take(messages, get_batch_label(messages, batch_id), staging)
        if self._remaining() == 0:
            stop_within_batch(self.spark, get_query_id(messages))

    def _take(self, messages: DataFrame, batch_label: str, staging: Staging) -> None:
        """Load a batch, up to the remaining message limit."""
        progress = {layout: self._progress(layout) for layout in self.layouts}
        committed = {
            layout: state.messages if state.batch == batch_label else 0
            for layout, state in progress.items()
        }
        # Shuffling the raw messages is only worth it if at least half of the cores would otherwise be idle.
        if (
            2 * messages.rdd.getNumPartitions()
            <= self.spark.sparkContext.defaultParallelism
        ):
            messages = repartition_across_cores(messages, "msg_offset")
        # Keep the event id only for dead letters, since random ids compress poorly.
        checked = with_columns(
            events.validate_messages(messages),
            event_id=f"IF({events.IS_VALID}, NULL, event_id)",
        )
        checked = checked.drop("trace")
        start_positions = None
        if order.needs_sequencing(messages):
            start_positions = _get_start_positions(batch_label, list(progress.values()))
            checked = order.sequence_messages(
                staging.stage(checked), start_positions, staging
            )
        checked = checked.selectExpr("*", "monotonically_increasing_id() AS serial")
        checked, metrics = staging.stage_measured(checked, **_BATCH_METRICS)
        batch = _Batch(batch_label, start_positions, checked, **metrics)

        end = (
            batch.consumed
            if self.limit is None
            else min(batch.consumed, min(committed.values()) + self._remaining())
        )
        chunk_size = self.pace.batch_size or max(batch.consumed, 1)
        if chunk_size < batch.consumed:
            batch = batch.numbered(staging)
        else:
            logged_counts = (
                batch.covered_by(commit_log)
                for commit_log in (self._receipts, self._dead_letters)
            )
            batch = batch.cut_after({end, *committed.values(), *logged_counts}, staging)
        writes = [
            partial(
                self._flush_all,
                layout,
                batch,
                range(committed[layout], end, chunk_size),
            )
            for layout in self.layouts
        ]
        if self.keep_receipts:
            writes.append(partial(batch.append_to, self._receipts, _receipts, end))
        if batch.loaded < batch.consumed:
            writes.append(
                partial(batch.append_to, self._dead_letters, events.dead_letters, end)
            )
        run_concurrently(self.spark, writes)

    def _flush_all(self, layout: str, batch: _Batch, chunk_starts: range) -> None:
        for start in chunk_starts:
            end = min(start + chunk_starts.step, chunk_starts.stop)
            self._flush(layout, batch.part(start, end), end)

    def _flush(self, layout: str, chunk: _Batch, end: int) -> None:
        progress = self._progress(layout)
        run = self._run[layout]
        new_progress = _Progress(
            chunk.label, end, asdict(Counters(**progress.counters).after_flush(chunk))
        )
        if chunk.began_at is not None:
            positions = order.advance_positions(chunk.checked, progress.positions)
            new_progress = replace(
                new_progress, began_at=chunk.began_at, positions=positions
            )
        try:
            with Staging(self.spark) as staging, self.warehouse.store(layout).change(
                self.topic.name
            ) as txn:
                upsert_records(
                    txn, layout, events.get_valid_records(chunk.checked), staging
                )
                txn.note(f"consumer {self.name}", asdict(new_progress))
        except Exception:
            self._run[layout] = replace(run, failed=chunk.loaded, stop_reason="error")
            log.error(
                "%s layout: a flush of %d records failed and will be repeated on restart",
                layout,
                chunk.loaded,
            )
            raise
        self._run[layout] = run.after_flush(chunk)
        log.info("%s layout: %s", layout, new_progress.counters)


@dataclass(frozen=True)
class _Progress:
    """A layout's committed progress: the first ``messages`` messages of ``batch``, plus all earlier batches.

    ``began_at`` holds the partition positions at the start of the batch, and ``positions`` holds the current ones.
    """

    batch: str | None = None
    messages: int = 0
    counters: dict[str, int] = field(default_factory=dict)
    began_at: order.Positions = field(default_factory=dict)
    positions: order.Positions = field(default_factory=dict)


@dataclass(frozen=True)
class _Batch:
    """Validated messages with their ``_BATCH_METRICS`` and, for a partitioned topic, the batch's start positions."""

    label: str
    began_at: order.Positions | None
    checked: DataFrame
    consumed: int
    loaded: int
    first_offset: int | None
    last_offset: int | None
    cuts: dict[int, str] = field(default_factory=dict)

    def cut_after(self, row_numbers: Collection[int], staging: Staging) -> _Batch:
        """Record the sort keys at a few row numbers, so the batch can be split there without shuffling the messages."""
        if not (
            split_points := [
                row_number
                for row_number in row_numbers
                if 0 < row_number < self.consumed
            ]
        ):
            return self
        sort_keys = self.checked.selectExpr(*_RANK_COLUMNS)
        numbered = number_rows(sort_keys, "place", sort_keys.columns, staging=staging)
        boundaries = (
            numbered.filter(numbered["place"].isin(split_points))
            .select("place", *sort_keys.columns)
            .collect()
        )
        return replace(
            self,
            cuts={
                row_number: _build_rank_expr(*map(literal, key))
                for row_number, *key in boundaries
            },
        )

    def numbered(self, staging: Staging) -> _Batch:
        """Number and stage the messages in source order, so that reading one chunk skips the other chunks' files."""
        numbered = number_rows(
            self.checked, "place", [SOURCE_ORDER, "msg_key"], staging=staging
        )
        return replace(
            self, checked=staging.stage(numbered.repartitionByRange("place"))
        )

    def part(self, start: int, end: int) -> _Batch:
        """Return the messages in rows ``(start, end]``. A partial range needs ``numbered`` or ``cut_after`` first."""
        checked = self._between(start, end)
        if checked is self.checked:
            return self
        return _Batch(
            self.label,
            self.began_at,
            checked,
            *checked.selectExpr(*_BATCH_METRICS.values()).first(),
        )

    def covered_by(self, commit_log: CommitLog) -> int:
        """Return how many of the batch's leading messages earlier runs have already processed into the commit log."""
        start = 0
        while logged_end := commit_log.origin_of(f"{self.label} after {start}"):
            start = int(logged_end)
        return start

    def append_to(
        self,
        commit_log: CommitLog,
        transform: Callable[[DataFrame], DataFrame],
        end: int,
    ) -> None:
        """Append rows for the first ``end`` messages, skipping those logged by earlier runs, whatever their limit."""
        start = self.covered_by(commit_log)
        if start < end:
            commit_log.append(
                transform(self._between(start, end)),
                f"{self.label} after {start}",
                origin=str(end),
            )

    def _between(self, start: int, end: int) -> DataFrame:
        if (start, end) == (0, self.consumed):
            return self.checked
        if not self.cuts:
            return self.checked.filter(f"place > {start} AND place <= {end}")
        lower_bound = (
            f"{_build_rank_expr(*_RANK_COLUMNS)} > {self.cuts[start]}"
            if start
            else "true"
        )
        upper_bound = (
            f"{_build_rank_expr(*_RANK_COLUMNS)} <= {self.cuts[end]}"
            if end < self.consumed
            else "true"
        )
        return self.checked.filter(f"{lower_bound} AND {upper_bound}")


def _build_rank_expr(*field_exprs: str) -> str:
    return f"CAST(struct({', '.join(field_exprs)}) AS {_RANK_TYPE})"


def _get_start_positions(
    batch_label: str, progress: list[_Progress]
) -> order.Positions:
    """Return the saved start positions of a replayed batch, or else each partition's minimum across all layouts."""
    for state in progress:
        if state.batch == batch_label:
            return state.began_at
    common_partitions = set.intersection(*(set(state.positions) for state in progress))
    return {
        partition: min(state.positions[partition] for state in progress)
        for partition in common_partitions
    }


def _receipts(checked: DataFrame) -> DataFrame:
    return aggregate(checked, ["msg_key"], "count(*) AS messages")
