"""Queries that read, clean and export the raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopmart.ingest import box_scores, export, listings, records
from hoopmart.queries.sandbox import Sandbox
from hoopmart.record import BOX_SCORE_FIELDS, GAME_ID, TEAM_ID
from hoopmart.sources.dataset import Dataset


def flatten_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the column-oriented game documents into one row of raw strings per player entry."""
    return box_scores.flatten(Dataset(spark, data_dir).lines())


def clean_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed, trimmed row for each valid player entry and quarantine the invalid entries."""
    data = Sandbox(spark, data_dir)
    parsed = records.ParsedInput.of(box_scores.validate_lines(data.lines()))
    parsed.quarantine(data.store())
    return parsed.records.selectExpr(*box_scores.ROW_ORDER, *BOX_SCORE_FIELDS)


def box_score_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines and player rows, and return them with their rejection reasons."""
    data = Sandbox(spark, data_dir)
    rejects = box_scores.get_rejected_records(box_scores.validate_lines(data.lines()))
    return data.store().upsert(box_scores.QUARANTINE, rejects).drop("raw_content")


def minutes_to_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each distinct raw playing time value to seconds and flag those that needed repair."""
    return box_scores.audit_playing_time(Dataset(spark, data_dir).lines())


def read_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all season listing rows, with the season and season type parsed from the file name."""
    return listings.listing_rows(Dataset(spark, data_dir).season_files())


def expected_game_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the expected game ids from each folder's listings, in any of the three file formats."""
    return listings.get_expected_games(Dataset(spark, data_dir).season_files())


def enrich_game_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each game-team pair in the raw files with game type, season, date, matchup and home/away role."""
    data = Dataset(spark, data_dir)
    game_teams = (
        box_scores.clean_lines(data.lines()).selectExpr(GAME_ID, TEAM_ID).distinct()
    )
    return records.with_game_fields(
        game_teams, listings.listing_rows(data.season_files())
    )


def changed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare incoming and stored stat line hashes to show which rows a load would insert or change."""
    data = Dataset(spark, data_dir)
    return records.compare_fingerprints(
        box_scores.clean_lines(data.lines()), data.star().facts
    )


def export_box_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored games in the raw JSON Lines format."""
    data = Sandbox(spark, data_dir)
    return export.export_lines(data.star(), data.output)
