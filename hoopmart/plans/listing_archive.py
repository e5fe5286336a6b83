"""Consolidate the listing files from all folders into one normalized listing per season and season type.

Each slice is a folder named after its listing, such as ``games_2024-25_Playoffs.json``. Each line of its part files is
a JSON array of the rows from one source file, so slices of any size can be written and read in parallel. An empty slice
contains ``[]``, which marks it as complete for later runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hoopmart.functions.dates import season_label
from hoopmart.functions.json_text import to_json_with_nulls
from hoopmart.functions.league import SEASON_TYPES
from hoopmart.functions.text import literal, is_in
from hoopmart.ingest.listings import (
    LISTING_COLUMNS,
    ROW_FORM,
    SLICE_KEY,
    listing_file_stem,
    listing_rows,
)
from hoopmart.operators.frames import aggregate
from hoopmart.sources.files import read_numbered_lines
from hoopmart.storage.paths import Folder, ScratchFolder, escape_glob
from hoopmart.storage.staging import Staging

FIRST_YEAR, LAST_YEAR = 2000, 2025

_PART_FILE_GLOB = f"games_*{ROW_FORM}/part-*"


def season_slices(
    spark: SparkSession, start_years: Iterable[int], season_types: Sequence[str]
) -> DataFrame:
    """Return every combination of season and season type, with its listing name."""
    unknown_types = set(season_types) - set(SEASON_TYPES)
    if unknown_types:
        raise ValueError(f"unknown season types: {', '.join(sorted(unknown_types))}")
    type_literals = ", ".join(map(literal, dict.fromkeys(season_types)))
    return (
        spark.sql(
            f"SELECT explode(CAST(array({', '.join(map(str, start_years))}) AS array<int>)) AS first_year"
        )
        .selectExpr(
            f"{season_label('first_year')} AS season_label",
            f"explode(array({type_literals})) AS season_type",
        )
        .selectExpr("*", f"{listing_file_stem()} AS listing_name")
    )


class ListingArchive:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def exists(self) -> bool:
        return self.folder.last_name(_PART_FILE_GLOB) is not None

    def write(self, season_files: DataFrame, slices: DataFrame) -> None:
        """Write the missing slices. Each is published atomically, so an interrupted run can be resumed."""
        existing_names = [
            name.removesuffix(ROW_FORM)
            for name in self.folder.names(f"games_*{ROW_FORM}")
        ]
        pending_slices = slices.filter(f"NOT {is_in('listing_name', existing_names)}")
        row_expr = f"struct({', '.join(f'{name} AS {name.upper()}' for name in LISTING_COLUMNS)})"
        body_expr = to_json_with_nulls(
            f"sort_array(collect_list(struct(row_pos, {row_expr} AS listed))).listed"
        )
        rows = listing_rows(season_files).join(
            pending_slices, list(SLICE_KEY), "left_semi"
        )
        with Staging(self.spark) as staging:
            lines = staging.stage(
                aggregate(
                    rows,
                    [f"{listing_file_stem()} AS listing_name", "file_id"],
                    f"{body_expr} AS body",
                )
            )
            empty_markers = pending_slices.join(
                lines, "listing_name", "left_anti"
            ).selectExpr("listing_name", "0L", "'[]'")
            self._publish(lines.union(empty_markers))

    def counts(self, slices: DataFrame) -> DataFrame:
        """Read the archive back and count the rows and distinct games in each slice."""
        lines = self.spark.read.text(self._parts).selectExpr(
            "0L AS line_id", "_metadata.file_path AS source_file", "value AS body"
        )
        agg_exprs = (
            "count(*) AS listing_rows",
            "count(DISTINCT game_id) AS unique_games",
        )
        return slices.join(
            aggregate(listing_rows(_to_file_rows(lines)), SLICE_KEY, *agg_exprs),
            list(SLICE_KEY),
            "left",
        ).fillna(0)

    def season_files(self) -> DataFrame:
        """Read the archive in the season-file format that a load expects."""
        return _to_file_rows(read_numbered_lines(self.spark, self._parts))

    @property
    def _parts(self) -> str:
        return f"{escape_glob(self.folder.path)}/{_PART_FILE_GLOB}"

    def _publish(self, lines: DataFrame) -> None:
        sort_columns = ("listing_name", "file_id")
        num_partitions = self.spark.sparkContext.defaultParallelism
        sorted_lines = lines.repartitionByRange(
            num_partitions, *sort_columns
        ).sortWithinPartitions(*sort_columns)
        temp_folder = ScratchFolder(self.spark, self.folder.path, "_draft")
        try:
            sorted_lines.drop("file_id").write.partitionBy("listing_name").text(
                temp_folder.path
            )
            for partition in temp_folder.names("listing_name=*"):
                self.folder.publish(
                    f"{temp_folder.name}/{partition}",
                    partition.partition("=")[2] + ROW_FORM,
                )
        finally:
            temp_folder.remove()


def _to_file_rows(lines: DataFrame) -> DataFrame:
    slice_folder = "regexp_extract(source_file, '([^/]*)/[^/]*$', 1)"
    return lines.selectExpr(
        "line_id AS file_id",
        "string(line_id) AS folder",
        f"{slice_folder} AS file_name",
        "body",
    )
