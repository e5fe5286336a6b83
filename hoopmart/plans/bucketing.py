"""A copy of the fact and game tables, bucketed by game so that they can be joined and grouped without a shuffle.

Nearly every report joins these two tables, and both grow, so neither will stay small enough to broadcast. The copy
incurs that shuffle once. It is stored separately from the star schema because a bucket spans a whole season, which is
too expensive to rewrite on each load. Spark reads bucketing metadata only from its catalog, so the copy is read through
external tables that each session registers on demand.

A bucket is read by one task and cannot be split. If a single game has too many facts for one task, run reports against
the star schema instead, where adaptive query execution splits the skewed partition.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import asdict, dataclass, field
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.text import literal, is_in
from hoopmart.layouts.view import StarView
from hoopmart.operators.frames import run_concurrently
from hoopmart.operators.reduction import prune_partitions
from hoopmart.record import GAME_ID
from hoopmart.storage.paths import PARQUET_CODEC
from hoopmart.storage.store import Partitions, Snapshot
from hoopmart.tables import DIM_GAME, FACTS, Table
from hoopmart.warehouse import STAR, Warehouse

BUCKETED = "bucketed"
FACTS_PER_BUCKET = 10_000_000
# Target rows per write task, small enough to sort in memory.
ROWS_PER_TASK = 250_000
# Spark's default limit on buckets per table.
MAX_BUCKETS = 100_000

_TABLES = (FACTS, DIM_GAME)
_SEASON = "season_digits"
_SEASON_OF_GAME = rf"coalesce(nullif(regexp_extract({GAME_ID}, r'\A\d{{3}}(\d\d)\d{{5,40}}\z'), ''), 'other')"


@dataclass(frozen=True)
class RefreshResult:
    """The bucket count per table and the seasons written, identified by the two season digits in their game ids."""

    buckets: int
    seasons: list[str]


@dataclass(frozen=True)
class _Snapshot:
    """Metadata for the copy: its source star schema version, bucket count and each table's season directories."""

    star_version: int = 0
    buckets: int = 0
    folders: dict[str, dict[str, str]] = field(default_factory=dict)


class BucketedStar:
    """The bucketed copy of a warehouse's star schema. Refreshes are atomic and do not affect concurrent readers."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self._star = warehouse.store(STAR)
        self._store = warehouse.store(BUCKETED)

    def exists(self) -> bool:
        return bool(self._copy().buckets)

    def refresh(
        self, num_buckets: int | None = None, source: Snapshot | None = None
    ) -> RefreshResult:
        """Sync the copy to a star schema snapshot (the latest by default) by rewriting the changed seasons.

        The first refresh defaults to one bucket per core or per ``FACTS_PER_BUCKET`` facts, whichever gives more.
        Changing ``num_buckets`` later triggers a full rewrite.
        """
        source = source or self._star.snapshot()
        with self._store.change() as txn:
            previous = _Snapshot(**txn.before.note("copy", {}))
            num_buckets = (
                num_buckets or previous.buckets or self._default_buckets(source)
            )
            stale_seasons = (
                self._changed_seasons(previous, source)
                if num_buckets == previous.buckets
                else None
            )
            write_tasks = [
                partial(self._write, source, table, stale_seasons, num_buckets)
                for table in _TABLES
            ]
            table_dirs, written_seasons = {}, set()
            for table, written_dirs in zip(
                _TABLES, run_concurrently(self.spark, write_tasks)
            ):
                existing_dirs = (
                    {} if stale_seasons is None else previous.folders[table.name]
                )
                table_dirs[table.name] = {
                    season: existing_dirs[season]
                    for season in existing_dirs
                    if season not in stale_seasons
                } | written_dirs
                written_seasons |= written_dirs.keys()
            txn.note(
                "copy",
                asdict(_Snapshot(source.version.number, num_buckets, table_dirs)),
            )
        return RefreshResult(num_buckets, sorted(written_seasons))

    def view(self) -> StarView:
        """Return a view of the star schema as of the last refresh, for use in reports."""
        return self._view(self._copy(), None)

    def _view(self, snapshot: _Snapshot, games_df: DataFrame | None) -> StarView:
        def read_table(table: Table) -> DataFrame:
            if not snapshot.folders.get(table.name):
                return self._star.snapshot(snapshot.star_version).read(table)
            scan_df = self.spark.table(self._registered(snapshot, table))
            if games_df is not None:
                seasons_df = games_df.selectExpr(f"{_SEASON_OF_GAME} AS {_SEASON}")
                scan_df = prune_partitions(
                    scan_df, _SEASON, seasons_df, snapshot.folders[table.name]
                )
            return scan_df.selectExpr(*table.columns)

        return StarView(read_table, partial(self._view, snapshot))

    def _copy(self) -> _Snapshot:
        return _Snapshot(**self._store.snapshot().note("copy", {}))

    def _default_buckets(self, source: Snapshot) -> int:
        buckets_by_size = math.ceil(source.read(FACTS).count() / FACTS_PER_BUCKET)
        return min(
            max(buckets_by_size, self.spark.sparkContext.defaultParallelism),
            MAX_BUCKETS,
        )

    def _changed_seasons(
        self, previous: _Snapshot, source: Snapshot
    ) -> set[str] | None:
        changed_partitions = [
            source.changed_since(self._star.snapshot(previous.star_version), table)
            for table in _TABLES
        ]
        if None in changed_partitions:
            return None
        return {_season_of(name) for names in changed_partitions for name in names}

    def _write(
        self, source: Snapshot, table: Table, seasons: set[str] | None, num_buckets: int
    ) -> dict[str, str]:
        """Write the given seasons (all if ``None``) with one file per bucket, and return each season's directory."""
        if seasons == set():
            return {}
        df = source.read(
            table,
            None if seasons is None else _get_season_partitions(source, table, seasons),
        )
        df = df.selectExpr("*", f"{_SEASON_OF_GAME} AS {_SEASON}")
        if seasons is not None:
            df = df.filter(is_in(_SEASON, sorted(seasons)))
        temp_table = f"{table.name}_{uuid4().hex}"
        root = self._store.root
        writer = (
            _repartition_by_season_and_bucket(df, num_buckets)
            .write.bucketBy(num_buckets, GAME_ID)
            .sortBy(GAME_ID)
        )
        # Bucketed writes require a catalog table. This one is external, so dropping it keeps the files.
        writer.saveAsTable(
            temp_table,
            "parquet",
            partitionBy=_SEASON,
            path=f"{root.uri}/{temp_table}",
            compression=PARQUET_CODEC,
        )
        self.spark.sql(f"DROP TABLE {temp_table}")
        return {
            name.partition("=")[2]: f"{temp_table}/{name}"
            for name in root.names(f"{temp_table}/{_SEASON}=*")
        }

    def _registered(self, snapshot: _Snapshot, table: Table) -> str:
        """Register an external table over exactly this snapshot's files, if needed, and return its name."""
        root = self._store.root.uri
        season_dirs = snapshot.folders[table.name]
        table_name = f"{table.name}_{hashlib.sha256(repr((root, season_dirs)).encode()).hexdigest()[:16]}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({table.schema}, {_SEASON} string) USING parquet "
            f"PARTITIONED BY ({_SEASON}) CLUSTERED BY ({GAME_ID}) SORTED BY ({GAME_ID}) INTO {snapshot.buckets} BUCKETS "
            f"LOCATION {literal(root)}"
        )
        partition_specs = (
            f"PARTITION ({_SEASON} = '{season}') LOCATION {literal(f'{root}/{path}')}"
            for season, path in season_dirs.items()
        )
        self.spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
        return table_name


def _repartition_by_season_and_bucket(df: DataFrame, num_buckets: int) -> DataFrame:
    """Repartition by season and bucket so that no task has to sort a bucket's rows across all seasons."""
    num_partitions = max(math.ceil(df.count() / ROWS_PER_TASK), num_buckets)
    return df.repartition(
        num_partitions, _SEASON, F.pmod(F.hash(GAME_ID), F.lit(num_buckets))
    )


def _get_season_partitions(
    source: Snapshot, table: Table, seasons: set[str]
) -> Partitions:
    """Return the partitions for these seasons, or ``None`` (a full scan) for imported data with no named partitions."""
    if table.name in source.version.wholes:
        return None
    return [
        name
        for name in source.version.partitions.get(table.name, {})
        if _season_of(name) in seasons
    ]


def _season_of(partition: str) -> str:
    return partition[3:5] if partition.isdigit() else "other"
