"""Queries for season listings, download tracking and new game discovery."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hoopmart.functions.league import SEASON_TYPES
from hoopmart.operators.frames import run_concurrently, union_all
from hoopmart.plans import downloads
from hoopmart.plans.bulk_download import BoxScoreArchive
from hoopmart.plans.discovery import (
    BY_DATE,
    BY_ID,
    BY_KIND,
    CATCH_UP,
    Discovery,
    ScanConfig,
    late_games,
)
from hoopmart.plans.listing_archive import (
    FIRST_YEAR,
    LAST_YEAR,
    ListingArchive,
    season_slices,
)
from hoopmart.plans.nightly import run_nightly
from hoopmart.queries.sandbox import STORED_STAR, Sandbox
from hoopmart.sources.dataset import Dataset
from hoopmart.tables import DOCUMENTS

log = logging.getLogger(__name__)

# Range of season start years for the date-based and id-based scans.
RECENT_YEARS = (2024, 2026)


def write_season_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one listing per season and season type, even if empty, and return their row and game counts."""
    data = Sandbox(spark, data_dir)
    slices = season_slices(spark, range(FIRST_YEAR, LAST_YEAR + 1), SEASON_TYPES)
    archive = ListingArchive(spark, data.output)
    archive.write(data.season_files(), slices)
    return archive.counts(slices)


def rebuild_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the manifest of expected, completed and failed game ids for each folder's listings.

    Logs an error and returns an empty DataFrame if no games are listed.
    """
    data = Sandbox(spark, data_dir)
    try:
        return downloads.rebuild_manifest(
            data.season_files(), data.lines(), data.failed_lines(), data.store()
        )
    except downloads.NoListedGamesError as error:
        log.error("%s", error)
        return downloads.MANIFEST.empty(spark)


def manifest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report download completeness by season and season type, with an exit code for a scheduler."""
    data = Dataset(spark, data_dir)
    return downloads.download_status(data.season_files(), data.lines())


def resume_download_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed games pending download, in order, flagging those that previously failed."""
    data = Sandbox(spark, data_dir)
    return downloads.download_plan(
        data.season_files(), data.lines(), data.failed_lines(), data.store()
    )


def bulk_download_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the listed games into a new archive and return each game's status and normalized line."""
    data = Sandbox(spark, data_dir)
    return (
        BoxScoreArchive(spark, data.output)
        .download(data.raw(), data.failed_lines())
        .games
    )


def discover_new_games_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed games that are not yet stored and are dated after the latest stored game."""
    return _build_discovery(
        Dataset(spark, data_dir), ScanConfig(BY_DATE, *RECENT_YEARS)
    ).new_games()


def discover_new_games_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed games whose id sorts after the maximum stored id."""
    return _build_discovery(
        Dataset(spark, data_dir), ScanConfig(BY_ID, *RECENT_YEARS)
    ).new_games()


def discover_new_games_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed games from any season whose id sorts after the maximum stored id of the same game kind."""
    return _build_discovery(Dataset(spark, data_dir), ScanConfig(BY_KIND)).new_games()


def late_listed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed games that were never loaded and are behind the date watermark, so nightly runs skip them."""
    data = Dataset(spark, data_dir)
    return late_games(data.season_files(), data.star())


def nightly_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the nightly run's discovery results for the date-based and id-based scans."""
    preview_tasks = [
        partial(_preview, Dataset(spark, data_dir), mode) for mode in (BY_DATE, BY_ID)
    ]
    return union_all(run_concurrently(spark, preview_tasks))


def nightly_new_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job to fetch, publish and load new games, and return each game's outcome."""
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse(*STORED_STAR, DOCUMENTS)
    return run_nightly(
        data.raw(), warehouse, data.new_topic(), ScanConfig(BY_DATE, *RECENT_YEARS)
    ).games


def nightly_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all listed games missing from the warehouse and return the run report with star schema totals."""
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse(*STORED_STAR, DOCUMENTS)
    report = run_nightly(
        data.raw(), warehouse, data.new_topic(), ScanConfig(CATCH_UP)
    ).report()
    star = warehouse.view()
    return report.select(
        *("producer_run_id", "latest_game_id", "watermark_date", "scan_start_year"),
        *("discovered_games", "already_loaded_candidates", "new_games", "late_games"),
        *("downloaded_games", "failed_games", "failed_game_ids", "streamed_events"),
        star.games.selectExpr("count(*)").scalar().alias("stored_games"),
        star.facts.selectExpr("count(*)").scalar().alias("stored_facts"),
        star.facts.selectExpr("coalesce(sum(points), 0)")
        .scalar()
        .alias("stored_points"),
    )


def _build_discovery(data: Dataset, scan_config: ScanConfig) -> Discovery:
    return Discovery(data.season_files(), data.star(), scan_config)


def _preview(data: Dataset, mode: str) -> DataFrame:
    return _build_discovery(data, ScanConfig(mode, *RECENT_YEARS)).preview()
