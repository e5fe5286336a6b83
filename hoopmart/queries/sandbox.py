"""A dataset paired with a scratch directory for job output."""

from __future__ import annotations

from functools import cached_property

from hoopmart.ingest.records import RawInput
from hoopmart.sources.dataset import Dataset
from hoopmart.sources.topics import FolderTopic
from hoopmart.storage.staging import create_scratch_folder
from hoopmart.storage.store import TableStore
from hoopmart.tables import DIM_GAME, DIM_PLAYER, DIM_TEAM, EVENTS, FACTS, Table
from hoopmart.warehouse import Warehouse

STORED_STAR = (FACTS, DIM_GAME, DIM_TEAM, DIM_PLAYER)


class Sandbox(Dataset):
    @cached_property
    def output(self) -> str:
        return create_scratch_folder(self.spark, "run").path

    def raw(self) -> RawInput:
        return RawInput(self.lines(), self.season_files())

    def store(self) -> TableStore:
        return TableStore(self.spark, self.output)

    def warehouse(self, *seed_tables: Table, copy: bool = False) -> Warehouse:
        """Create a warehouse seeded with only the given tables from the dataset."""
        warehouse = Warehouse(self.spark, f"{self.output}/warehouse")
        warehouse.adopt(self, seed_tables, copy)
        return warehouse

    def new_topic(self, table: Table = EVENTS) -> FolderTopic:
        return FolderTopic(self.spark, f"{self.output}/{table.name}", table)
