"""Read tables stored under one directory as ``<name>.parquet``, each a single file or a directory of files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hoopmart import tables
from hoopmart.layouts.view import StarView
from hoopmart.operators.frames import is_underpartitioned, repartition_across_cores
from hoopmart.sources.topics import FolderTopic
from hoopmart.storage.paths import Folder
from hoopmart.tables import Table


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the raw inputs, topics and stored tables in one directory."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{str(self.folder).rstrip('/')}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        return Folder(self.spark, self.path(table)).exists()

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def lines(self) -> DataFrame:
        return self._for_parsing(tables.BOX_SCORE_LINES, "line_id")

    def season_files(self) -> DataFrame:
        return self._for_parsing(tables.SEASON_FILES, "file_id")

    def messages(self) -> DataFrame:
        """Read the event topic as a batch DataFrame."""
        return self._for_parsing(tables.EVENTS, "msg_offset")

    def failed_lines(self) -> DataFrame:
        return self.read(tables.FAILED_GAME_LINES)

    def documents(self) -> DataFrame:
        return self.read(tables.DOCUMENTS)

    def conferences(self) -> DataFrame:
        return self.read(tables.CONFERENCES)

    def star(self) -> StarView:
        return StarView(self.read)

    def events(self) -> FolderTopic:
        return FolderTopic(self.spark, self.path(tables.EVENTS))

    def changelog(self) -> FolderTopic:
        return FolderTopic(self.spark, self.path(tables.CHANGELOG), tables.CHANGELOG)

    def _for_parsing(self, table: Table, unique_column: str) -> DataFrame:
        df = self.read(table)
        return (
            repartition_across_cores(df, unique_column)
            if is_underpartitioned(df)
            else df
        )
