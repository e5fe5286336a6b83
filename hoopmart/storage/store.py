"""A versioned store of Parquet tables with atomic multi-table commits.

Spark cannot overwrite a table it is reading, or several tables atomically. Each write therefore goes to a new
directory, and a small JSON manifest, published last, lists the directories that make up each table::

    root/versions/0000000007.json    root/dim_team/0000000007-<id>/part-*.parquet
                                     root/dim_game/0000000007-<id>/games=00224/part-*.parquet
                                     root/dim_player/0000000007-<id>/keys=41/part-*.parquet

An interrupted job commits nothing, and readers of earlier versions are unaffected. Growing tables are stored as plain
partitioned Parquet, and a transaction reads and rewrites only the partitions that contain its keys.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hoopmart.functions.text import is_in
from hoopmart.operators import merge
from hoopmart.operators.frames import run_concurrently, union_all
from hoopmart.operators.reduction import (
    bloom_anti_join,
    prune_partitions,
    bloom_semi_join,
)
from hoopmart.record import GAME_ID
from hoopmart.storage.partitioning import (
    MERGE_TASK_COLUMN,
    Partitioning,
    choose_game_partition_digits,
    choose_key_partition_count,
)
from hoopmart.storage.paths import (
    PARQUET_CODEC,
    Folder,
    get_compression_codec,
    with_concurrent_writers,
    write_new,
)
from hoopmart.storage.staging import Staging
from hoopmart.tables import GAME_DIGITS, Table

# A collection of partition values, or None for the entire table.
Partitions = Collection[str] | None

# Up to this many stat lines, a full shuffle is cheaper than identifying the affected rows.
SMALL_MERGE_ROWS = 100_000
# Existing rows are compacted by a shuffle if their output files would average fewer rows than this.
MIN_ROWS_PER_FILE = 5_000
# Each task in a large merge sorts about this many stat lines, which take roughly 100 MB of memory as documents.
MERGE_ROWS_PER_TASK = 100_000


@dataclass
class Version:
    """The manifest of a committed version. ``epoch`` increments whenever the ``source`` of the rows changes.

    ``wholes`` maps each table to its base directory, and ``partitions`` overrides it for individual partitions.
    ``key_partitions`` holds the partition count of each hash-partitioned table, and ``game_digits`` the number of
    trailing game ID digits dropped for each game-partitioned table.
    """

    number: int = 0
    source: str | None = None
    epoch: int = 0
    wholes: dict[str, str] = field(default_factory=dict)
    partitions: dict[str, dict[str, str]] = field(default_factory=dict)
    key_partitions: dict[str, int] = field(default_factory=dict)
    game_digits: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def forget(self, table: Table) -> None:
        for entries in (
            self.wholes,
            self.partitions,
            self.key_partitions,
            self.game_digits,
        ):
            entries.pop(table.name, None)


@dataclass(frozen=True)
class Snapshot:
    """A read-only view of all tables in a store as of one version."""

    root: Folder
    version: Version
    wanted_games: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    def has(self, table: Table) -> bool:
        return (
            table.name in self.version.wholes or table.name in self.version.partitions
        )

    def note(self, name: str, default: Any = None) -> Any:
        return self.version.notes.get(name, default)

    def near(self, games_df: DataFrame) -> Snapshot:
        """Return a snapshot whose scans prune, at runtime, the partitions that contain none of the given games."""
        return replace(self, wanted_games=games_df.select(GAME_ID))

    def read(self, table: Table, partitions: Partitions = None) -> DataFrame:
        """Read the table, or only the given ``partitions``. The result is empty if the table was never written."""
        return self._read(table, partitions)

    def read_with_order(self, table: Table, partitions: Partitions = None) -> DataFrame:
        """Like ``read``, but include merge metadata columns such as ``load_order``."""
        return self._read(merge.with_merge_metadata(table), partitions)

    def loaded_since(self, earlier: Snapshot, table: Table) -> DataFrame:
        """Return all rows upserted since an earlier snapshot."""
        df = self.read_with_order(table, self.changed_since(earlier, table))
        return (
            df.filter(f"{merge.UPDATED_IN} > {earlier.version.number}")
            if earlier.has(table)
            else df
        )

    def partitioning(self, table: Table) -> Partitioning | None:
        if num_partitions := self.version.key_partitions.get(table.name):
            return Partitioning.by_key(table, num_partitions)
        digits = self.version.game_digits.get(table.name, GAME_DIGITS)
        return Partitioning.by_game(table, digits) if table.by_game else None

    def partitions_of(self, table: Table, keys_df: DataFrame) -> Partitions:
        """Return the partitions that the given keys map to, or None if the table is unpartitioned."""
        partitioning = self.partitioning(table)
        return partitioning and partitioning.names(keys_df)

    def changed_since(self, earlier: Snapshot, table: Table) -> Partitions:
        """Return the partitions written since ``earlier``, or None if the base directory or partitioning changed."""
        old_dirs, new_dirs = (
            snapshot.version.partitions.get(table.name, {})
            for snapshot in (earlier, self)
        )
        same_base = earlier.version.wholes.get(table.name) == self.version.wholes.get(
            table.name
        )
        if not same_base or earlier.partitioning(table) != self.partitioning(table):
            return None
        return sorted(
            name
            for name in {*old_dirs, *new_dirs}
            if old_dirs.get(name) != new_dirs.get(name)
        )

    def _read(self, table: Table, partitions: Partitions) -> DataFrame:
        partition_dirs = self.version.partitions.get(table.name, {})
        base_dir = self.version.wholes.get(table.name)
        partitioning = self.partitioning(table)
        games_df = self.wanted_games if table.by_game else None
        dfs = []
        if names := sorted(
            partition_dirs if partitions is None else partition_dirs.keys() & partitions
        ):
            paths = [
                self.root / f"{partition_dirs[name]}/{partitioning.column}={name}"
                for name in names
            ]
            schema = f"{table.schema}, {partitioning.column} string"
            # These options let Spark read partitions from multiple write directories as one partitioned table.
            reader = self.spark.read.options(
                basePath=self.root / table.name, ignoreInvalidPartitionPaths=True
            )
            scan_df = reader.load(paths, table.format, schema)
            if games_df is not None:
                scan_df = prune_partitions(
                    scan_df, partitioning.column, partitioning.labelled(games_df), names
                )
            dfs.append(scan_df.selectExpr(*table.columns))
        if base_dir and (partitions is None or set(partitions) - partition_dirs.keys()):
            # Only external data registered with ``adopt`` is recorded by URI, so the store can be relocated.
            base_df = self.spark.read.load(
                base_dir if ":/" in base_dir else self.root / base_dir,
                table.format,
                table.schema,
            )
            if partitions is not None:
                base_df = base_df.filter(
                    is_in(
                        partitioning.value,
                        sorted(set(partitions) - partition_dirs.keys()),
                    )
                )
            elif partition_dirs:
                base_df = base_df.filter(
                    f"NOT {is_in(partitioning.value, partition_dirs)}"
                )
            dfs.append(
                base_df
                if games_df is None
                else bloom_semi_join(base_df, games_df, partitioning.value)
            )
        return union_all(dfs) if dfs else table.empty(self.spark)


class Transaction:
    """The pending writes for a store's next version. ``before`` is the snapshot they are based on."""

    def __init__(self, before: Snapshot, source: str | None):
        self.before = before
        self._writes: dict[Table, Callable[[], None]] = {}
        base_version = before.version
        epoch = (
            base_version.epoch
            if source is not None and source == base_version.source
            else base_version.epoch + 1
        )
        self._next = replace(
            deepcopy(base_version),
            number=base_version.number + 1,
            source=source,
            epoch=epoch,
        )
        self._after = Snapshot(before.root, self._next)

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet data as the table's base. The data is never copied or modified."""
        self._next.forget(table)
        self._next.wholes[table.name] = Folder(self.before.spark, path).uri
        if table.by_key:
            self._next.key_partitions[table.name] = choose_key_partition_count(
                self._after.read(table).count()
            )

    def note(self, name: str, value: Any) -> None:
        """Store a small JSON value, such as job progress, in the version manifest."""
        self._next.notes[name] = value

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the entire table with the given rows."""
        self._add(
            table, partial(self._write_whole, table, rows.selectExpr(*table.columns))
        )

    def replace_matching(
        self, table: Table, keys_df: DataFrame, rows: DataFrame
    ) -> None:
        """Replace all rows matching ``keys_df``, which holds full keys, or game IDs for a game-partitioned table."""

        def build_output(affected_partitions: Partitions) -> DataFrame:
            unmatched_df = self.before.read(table, affected_partitions).join(
                keys_df, keys_df.columns, "left_anti"
            )
            return unmatched_df.unionByName(rows.selectExpr(*table.columns))

        self._add(table, partial(self._write_touched, table, keys_df, build_output))

    def upsert(self, table: Table, rows: DataFrame | merge.IncomingRows) -> None:
        """Upsert rows by the table's key. Rows with the same key are ordered by ``source_order``, if present.

        The input is read more than once, so stage it first if it is expensive to compute.
        """
        load_context = merge.LoadContext(
            self._next.number, self._next.epoch, self._next.source
        )
        incoming = (
            rows if isinstance(rows, merge.IncomingRows) else merge.IncomingRows(rows)
        )
        partitioning = self.before.partitioning(table)
        if partitioning and partitioning.may_be_skewed:
            self._add(table, partial(self._merge_lines, table, incoming, load_context))
            return

        def build_output(affected_partitions: Partitions) -> DataFrame:
            existing_df = (
                self.before.read_with_order(table, affected_partitions)
                if self.before.has(table)
                else None
            )
            return merge.merge(table, existing_df, incoming.joined(table), load_context)

        self._add(
            table, partial(self._write_touched, table, incoming.rows, build_output)
        )

    def publish(self) -> None:
        run_concurrently(self.before.spark, self._writes.values())
        self.before.root.publish_text(
            _get_version_path(self._next.number), json.dumps(asdict(self._next))
        )

    def _add(self, table: Table, write: Callable[[], None]) -> None:
        if table in self._writes:
            raise ValueError(f"{table.name} is written twice in one change")
        self._writes[table] = write

    def _merge_lines(
        self,
        table: Table,
        incoming: merge.IncomingRows,
        load_context: merge.LoadContext,
    ) -> None:
        """Upsert stat lines. In a large merge, rows of unaffected games are rewritten without a shuffle."""
        (
            incoming_df,
            existing_df,
            unchanged_df,
            affected_partitions,
            file_count,
            existing_count,
        ) = (incoming.rows, None, None, None, 0, 0)
        if self.before.has(table):
            partitioning = self.before.partitioning(table)
            if not (sizes := partitioning.sizes(incoming_df)):
                return
            affected_partitions = sorted(sizes)
            incoming_count = sum(sizes.values())
            existing_df = self.before.read_with_order(table, affected_partitions)
            file_count, existing_count = partitioning.pieces(existing_df)
        else:
            incoming_count = incoming_df.count()
            self._cut_by_game(table, incoming_df)
        is_large = incoming_count + existing_count > SMALL_MERGE_ROWS
        if (
            is_large
            and existing_df is not None
            and existing_count >= file_count * MIN_ROWS_PER_FILE
        ):
            existing_df, unchanged_df = bloom_semi_join(
                existing_df, incoming_df, GAME_ID
            ), bloom_anti_join(existing_df, incoming_df, GAME_ID)
        if is_large and not merge.is_key_only(table):
            partitioning = self._after.partitioning(table)
            games_df = union_all(
                df.select(GAME_ID)
                for df in (incoming_df, existing_df)
                if df is not None
            )
            sizes, max_game_rows = partitioning.sizes_and_largest_game(games_df)
            # A game too large for one task needs the join-based merge, which spreads its keys and reduces duplicates.
            if max_game_rows <= MERGE_ROWS_PER_TASK:
                combined_df = merge.union_merge_inputs(
                    table, existing_df, incoming, load_context
                )
                combined_df = partitioning.in_even_tasks(
                    combined_df, sizes, MERGE_ROWS_PER_TASK
                )
                merged_df = merge.merge_within_partitions(
                    table,
                    combined_df,
                    load_context,
                    (partitioning.column, GAME_ID, MERGE_TASK_COLUMN),
                ).drop(MERGE_TASK_COLUMN)
                self._write_dealt(
                    table,
                    merged_df.sortWithinPartitions(partitioning.column, GAME_ID),
                    affected_partitions,
                    unchanged_df,
                )
                return
        self._write_partitions(
            table,
            merge.merge(table, existing_df, incoming.joined(table), load_context),
            affected_partitions,
            unchanged_df,
        )

    def _write_touched(
        self,
        table: Table,
        keys_df: DataFrame,
        build_output: Callable[[Partitions], DataFrame],
    ) -> None:
        if table.by_game and not self.before.has(table):
            self._cut_by_game(table, keys_df)
            self._write_partitions(table, build_output(None), None)
            return
        if not self.before.has(table):
            key_count_expr = (
                f"approx_count_distinct(xxhash64({', '.join(table.key)}), 0.1)"
            )
            self._write_whole(
                table,
                build_output(None),
                keys_df.selectExpr(key_count_expr).first()[0] if table.by_key else None,
            )
            return
        affected_partitions = self.before.partitions_of(table, keys_df)
        if affected_partitions is None:
            self._write_whole(table, build_output(None))
        elif affected_partitions:
            rows_per_partition = self._write_partitions(
                table, build_output(affected_partitions), affected_partitions
            ) // len(affected_partitions)
            num_partitions = self._next.key_partitions.get(table.name)
            # Rehash into more partitions once the table reaches four times the size its partition count is meant for.
            if (
                num_partitions
                and choose_key_partition_count(rows_per_partition * num_partitions // 4)
                > num_partitions
            ):
                self._write_whole(
                    table,
                    self._after.read_with_order(table),
                    rows_per_partition * num_partitions,
                )

    def _cut_by_game(self, table: Table, keys_df: DataFrame) -> None:
        """Set a new table's partition granularity: as configured, or coarser if the initial load is too sparse."""
        digits = table.game_digits
        if digits < GAME_DIGITS:
            digits = choose_game_partition_digits(
                Partitioning.by_game(table, digits).sizes(keys_df), digits
            )
        self._next.game_digits[table.name] = digits

    def _write_whole(
        self, table: Table, rows: DataFrame, row_count: int | None = None
    ) -> None:
        if table.by_key and row_count is None:
            with Staging(self.before.spark) as staging:
                rows, metrics = staging.stage_measured(rows, size="count(*)")
                self._write_whole(table, rows, metrics["size"])
            return
        self._next.forget(table)
        if table.by_key:
            self._next.key_partitions[table.name] = choose_key_partition_count(
                row_count
            )
        if table.by_game:
            self._next.game_digits[table.name] = table.game_digits
        if self._after.partitioning(table):
            self._write_partitions(table, rows, None)
        else:
            self._next.wholes[table.name] = folder = self._new_folder(table)
            write_new(
                rows,
                self.before.root / folder,
                table.format,
                compression=get_compression_codec(table.format),
            )

    def _write_partitions(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Partitions,
        unchanged_df: DataFrame | None = None,
    ) -> int:
        """Overwrite the given partitions, or those the rows map to, and return the number of rows written.

        Additional rows in ``unchanged_df`` are written without a shuffle by the tasks that read them.
        """
        num_partitions = (
            len(partitions) if partitions else self._next.key_partitions.get(table.name)
        )
        return self._write_dealt(
            table,
            self._after.partitioning(table).dealt(rows, num_partitions),
            partitions,
            unchanged_df,
        )

    def _write_dealt(
        self,
        table: Table,
        partitioned_df: DataFrame,
        partitions: Partitions,
        unchanged_df: DataFrame | None,
    ) -> int:
        """Like ``_write_partitions``, for rows that already have the partition column and are repartitioned."""
        root = self.before.root
        folder = self._new_folder(table)
        partitioning = self._after.partitioning(table)
        prefix = f"{folder}/{partitioning.column}="
        observation = Observation()
        if unchanged_df is not None:
            partitioned_df = with_concurrent_writers(
                partitioning.labelled(unchanged_df).unionByName(partitioned_df)
            )
        observed_df = partitioned_df.observe(observation, F.count("*").alias("rows"))
        write_new(
            observed_df,
            root / folder,
            partitionBy=partitioning.column,
            compression=PARQUET_CODEC,
        )
        written_partitions = {
            name.partition("=")[2] for name in root.names(f"{prefix}*")
        }
        empty_partitions = set(partitions or ()) - written_partitions
        for name in empty_partitions:
            # Spark does not create a directory for a partition that no longer has any rows.
            root.create(prefix + name)
        self._next.partitions.setdefault(table.name, {}).update(
            dict.fromkeys(sorted(written_partitions | empty_partitions), folder)
        )
        return observation.get["rows"] if written_partitions else 0

    def _new_folder(self, table: Table) -> str:
        return f"{table.name}/{self._next.number:010d}-{uuid4().hex[:12]}"


def _get_version_path(number: int) -> str:
    return f"versions/{number:010d}.json"


class TableStore:
    """Versioned tables under one root directory. If two writers start from one version, the second commit fails."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    def snapshot(self, number: int | None = None) -> Snapshot:
        """Return a snapshot of the given version, or of the latest by default. Version 0 is the empty store."""
        if number is None:
            number = self.root.last_number(_get_version_path)
        elif number and not self.root.exists(_get_version_path(number)):
            raise FileNotFoundError(f"{self.root.path} has no version {number}")
        version = (
            Version(**json.loads(self.root.read_text(_get_version_path(number))))
            if number
            else Version()
        )
        return Snapshot(self.root, version)

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def change(self, source: str | None = None) -> Iterator[Transaction]:
        """Open a transaction whose writes are run and committed atomically on exit. Nothing is committed on error.

        A transaction takes precedence over all earlier ones, except that rows from the same named ``source``, such as
        a topic, are ordered only by ``source_order``. Those rows may therefore arrive out of order or more than once.
        """
        transaction = Transaction(self.snapshot(), source)
        yield transaction
        transaction.publish()

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite one table and return its committed contents."""
        with self.change() as transaction:
            transaction.replace(table, rows)
        return self.read(table)

    def upsert(self, table: Table, rows: DataFrame) -> DataFrame:
        """Upsert rows into one table and return its committed contents."""
        with self.change() as transaction:
            transaction.upsert(table, rows)
        return self.read(table)
