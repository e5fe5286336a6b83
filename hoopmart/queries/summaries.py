"""Queries that build and refresh the summary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopmart.plans import batch
from hoopmart.plans import summaries as upkeep
from hoopmart.plans.bucketing import BucketedStar
from hoopmart.queries.sandbox import Sandbox
from hoopmart.reports import summaries
from hoopmart.sources.dataset import Dataset
from hoopmart.tables import DIM_GAME, FACTS
from hoopmart.warehouse import STAR


def team_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return thirteen box score totals for each team in each game."""
    return summaries.team_game_totals(Dataset(spark, data_dir).star())


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return game counts, totals and averages by player, season and team."""
    return summaries.player_season_totals(Dataset(spark, data_dir).star())


def document_team_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team-game totals from the documents and upsert them into their summary collection."""
    data = Sandbox(spark, data_dir)
    totals = summaries.compute_document_team_game_totals(data.documents())
    return data.store().upsert(summaries.DOCUMENT_TEAM_GAME_SUMMARY, totals)


def document_player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute player-season totals from the documents and upsert them into their summary collection."""
    data = Sandbox(spark, data_dir)
    totals = summaries.compute_document_player_season_totals(data.documents())
    return data.store().upsert(summaries.DOCUMENT_PLAYER_SEASON_SUMMARY, totals)


def refresh_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both summary tables together and return their row counts and point totals."""
    warehouse = Sandbox(spark, data_dir).warehouse(FACTS, DIM_GAME)
    upkeep.refresh_summaries(warehouse)
    return upkeep.summary_counts(warehouse)


def incremental_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw files and return the changed player-season rows, computed incrementally from the loaded games."""
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse(FACTS, DIM_GAME)
    upkeep.refresh_summaries(warehouse)
    batch.load(data.raw(), warehouse, STAR)
    return upkeep.refresh_incrementally(warehouse)


def bucketed_team_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team-game totals from bucketed copies of the fact and game tables to avoid a shuffle."""
    bucketed = BucketedStar(Sandbox(spark, data_dir).warehouse(FACTS, DIM_GAME))
    bucketed.refresh()
    return summaries.team_game_totals(bucketed.view())


def bucketed_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw files into a bucketed warehouse and return the refreshed player-season summary.

    Only the loaded seasons are rewritten in the bucketed copy.
    """
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse(FACTS, DIM_GAME)
    BucketedStar(warehouse).refresh()
    batch.load(data.raw(), warehouse, STAR)
    upkeep.refresh_summaries(warehouse)
    return warehouse.summaries.read(summaries.PLAYER_SEASON_SUMMARY)
