"""The warehouse: table stores for the three layouts, the summaries and the quarantine under one root folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hoopmart.functions.text import literal
from hoopmart.layouts import documents, graph, star
from hoopmart.layouts.view import StarView
from hoopmart.operators.frames import union_all
from hoopmart.record import GAME_ID, PERSON_ID, TEAM_ID
from hoopmart.sources.dataset import Dataset
from hoopmart.storage.paths import Folder
from hoopmart.storage.staging import Staging
from hoopmart.storage.store import Transaction, TableStore
from hoopmart.tables import Table

STAR, DOCUMENT, GRAPH = ALL_LAYOUTS = ("star", "document", "graph")
LAYOUTS = {STAR: star, DOCUMENT: documents, GRAPH: graph}


def resolve_layouts(layout: str) -> tuple[str, ...]:
    """Resolve a layout name or ``all`` to a tuple of layout names."""
    if layout == "all":
        return ALL_LAYOUTS
    if layout not in LAYOUTS:
        raise ValueError(
            f"unknown layout {layout!r}; choose one of {', '.join(ALL_LAYOUTS)} or all"
        )
    return (layout,)


def upsert_records(
    txn: Transaction, layout: str, records_df: DataFrame, staging: Staging
) -> None:
    """Upsert records into a layout's tables. Commit ``txn`` before the ``staging`` context exits."""
    for table, updates_df in (
        LAYOUTS[layout]
        .upserts(records_df, txn.before, datetime.now(UTC), staging)
        .items()
    ):
        txn.upsert(table, updates_df)


class Warehouse:
    """Provides the table stores. Layouts commit independently, so one can fail or lag without blocking the others."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    def store(self, name: str) -> TableStore:
        """Return the table store for a layout or another job."""
        return TableStore(self.spark, self.root / name)

    @property
    def summaries(self) -> TableStore:
        return self.store("summaries")

    @property
    def quarantine(self) -> TableStore:
        return self.store("quarantine")

    def adopt(
        self, dataset: Dataset, tables: Sequence[Table], copy: bool = False
    ) -> None:
        """Bootstrap layouts that have no commits from a dataset's tables, without modifying the dataset.

        By default the tables are read in place, so loads and season reports have to scan them. With ``copy``, they
        are written once as partitioned tables, which enables partition pruning.
        """
        for name, layout in LAYOUTS.items():
            layout_tables = [table for table in tables if table in layout.TABLES]
            if layout_tables and not self.store(name).snapshot().version.number:
                with self.store(name).change() as txn:
                    for table in layout_tables:
                        if copy:
                            txn.replace(table, dataset.read(table))
                        else:
                            txn.adopt(table, dataset.path(table))

    def view(self, layout: str = STAR) -> StarView:
        """Return a star schema view of a layout's current snapshot for reporting."""
        return LAYOUTS[layout].view(self.store(layout).snapshot())

    def holdings(self, layout: str = "all") -> DataFrame:
        """Return one row of counts and stat totals per layout, each computed from that layout alone."""
        return union_all(
            self.view(name).facts.selectExpr(
                f"{literal(name)} AS layout",
                "count(*) AS stat_lines",
                f"count(DISTINCT {GAME_ID}) AS games",
                f"count(DISTINCT {TEAM_ID}) AS teams",
                f"count(DISTINCT {PERSON_ID}) AS players",
                "coalesce(sum(points), 0) AS total_points",
                "coalesce(sum(assists), 0) AS total_assists",
                "coalesce(sum(rebounds_total), 0) AS total_rebounds",
            )
            for name in resolve_layouts(layout)
        )
