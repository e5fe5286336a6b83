"""Bulk download of the selected seasons' listed games from a feed into an archive with one normalised line per game."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hoopmart.functions.dates import season_start_year
from hoopmart.functions.league import SEASON_TYPES
from hoopmart.functions.text import first_matching_label, is_in
from hoopmart.ingest.listings import get_expected_games
from hoopmart.ingest.records import RawInput
from hoopmart.ingest.uniform import extract_game_ids, normalize_lines
from hoopmart.operators.frames import aggregate, left_join_all, union_all
from hoopmart.plans.downloads import FAILED_IDS, MANIFEST, failed_games, manifest_rows
from hoopmart.plans.listing_archive import FIRST_YEAR, LAST_YEAR
from hoopmart.storage.deliveries import CommitLog
from hoopmart.storage.staging import Staging, stage
from hoopmart.storage.store import TableStore
from hoopmart.tables import Table

log = logging.getLogger(__name__)

ARCHIVE = Table("box_scores", {"body": "string"}, format="text")
ARCHIVED_GAMES = Table("archived_games", {"game_id": "string"})


@dataclass(frozen=True)
class DownloadReport:
    written: int
    skipped: int
    failed: int


@dataclass(frozen=True)
class DownloadResult:
    """The counts for a run, plus each listed game with its ``status`` and, if written, its archived line."""

    report: DownloadReport
    games: DataFrame


class BoxScoreArchive:
    """A JSON Lines archive that batch loads can read from ``lines_path``, with a manifest and sorted failed game ids.

    Lines are committed atomically with an index of their games, from which the manifest and failure list are derived.
    If a run is interrupted at any point, the next one writes no duplicate lines and brings that metadata up to date.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.books = TableStore(spark, root)
        self.lines_path = self.books.root / ARCHIVE.name
        self._lines = CommitLog(spark, self.lines_path, ARCHIVE)

    def download(
        self,
        feed: RawInput,
        failed_lines_df: DataFrame,
        start_year: int = FIRST_YEAR,
        end_year: int = LAST_YEAR,
        season_types: Sequence[str] = SEASON_TYPES,
        resume: bool = False,
    ) -> DownloadResult:
        """Archive the feed's latest box score for each game listed in the selected seasons.

        A game with no box score is marked as failed without failing the run. With ``resume``, archived games are
        skipped and failed games are retried. Otherwise the archive must be empty, since nothing is ever overwritten.
        ``failed_lines_df`` holds failures that predate the archive's own failure list.
        """
        if not resume and not self._archived().isEmpty():
            raise FileExistsError(
                f"{self.lines_path} holds games already; resume it or choose a new folder"
            )
        year_filter = (
            f"{season_start_year('season_label')} BETWEEN {start_year} AND {end_year}"
        )
        season_filter = f"{year_filter} AND {is_in('season_type', season_types)}"
        with Staging(self.spark) as staging, self.books.change() as txn:
            expected_df = staging.stage(
                get_expected_games(feed.season_files).filter(season_filter)
            )
            stored_failures_df = txn.before.read(FAILED_IDS).selectExpr(
                "game_id AS body"
            )
            prior_failures_df = failed_games(
                failed_lines_df.select("body").union(stored_failures_df)
            )
            games_df, report = self._outcomes(
                expected_df.select("game_id").distinct(), feed.lines, prior_failures_df
            )

            normalized_df = stage(
                normalize_lines(
                    feed.lines.select("line_id", "body").join(games_df, "line_id")
                )
            )
            if report.written:
                self._lines.append(
                    normalized_df, str(uuid4()), index=normalized_df.select("game_id")
                )

            all_failures_df = union_all(
                [prior_failures_df, games_df.filter("status = 'failed'")]
            ).filter("game_id <> ''")
            failed_df = all_failures_df.selectExpr(
                "game_id", "true AS has_failed"
            ).distinct()
            failed_df = staging.stage(
                failed_df.join(self._archived(), "game_id", "left_anti")
            )
            unchanged_manifest_df = txn.before.read(MANIFEST).filter(
                f"NOT ({season_filter})"
            )
            txn.replace(FAILED_IDS, failed_df.orderBy("game_id"))
            txn.replace(
                MANIFEST,
                manifest_rows(expected_df, self._archived(), failed_df).unionByName(
                    unchanged_manifest_df
                ),
            )
        log.info("%s", report)
        output_cols = (
            "game_id",
            "status",
            "failed_before",
            "line_id",
            "player_rows",
            "filled_fields",
            "body",
        )
        return DownloadResult(
            report,
            union_all([normalized_df, games_df.filter("status <> 'written'")]).select(
                *output_cols
            ),
        )

    def _archived(self) -> DataFrame:
        return self._lines.read_index(ARCHIVED_GAMES).selectExpr(
            "game_id", "true AS is_downloaded"
        )

    def _outcomes(
        self, expected_df: DataFrame, lines_df: DataFrame, failed_df: DataFrame
    ) -> tuple[DataFrame, DownloadReport]:
        """Determine each game's status and the line to write for it. Only game ids are parsed from the lines."""
        latest_lines_df = aggregate(
            extract_game_ids(lines_df), ["game_id"], "max(line_id) AS line_id"
        )
        status = first_matching_label(
            {"skipped": "is_downloaded", "failed": "line_id IS NULL"}, default="written"
        )
        games_df = left_join_all(
            expected_df, ["game_id"], self._archived(), failed_df, latest_lines_df
        ).selectExpr(
            "game_id",
            f"{status} AS status",
            "has_failed IS NOT NULL AS failed_before",
            "IF(is_downloaded, NULL, line_id) AS line_id",
        )
        counts = {
            status: f"count_if(status = '{status}')"
            for status in ("written", "skipped", "failed")
        }
        games_df, counts = Staging(self.spark).stage_measured(games_df, **counts)
        return games_df, DownloadReport(**counts)
