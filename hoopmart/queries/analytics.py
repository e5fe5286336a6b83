"""Queries for player careers, matchups, the teammate graph, aggregate overviews and ML models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopmart.analytics import careers, matchups, overviews, teammates
from hoopmart.models import home_win, player_points, positions, profiles
from hoopmart.queries.sandbox import Sandbox
from hoopmart.sources.dataset import Dataset


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the teammate graph."""
    return teammates.components(Dataset(spark, data_dir).star().facts)


def teammate_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's degrees of separation from the players of the most active team."""
    return teammates.compute_degrees_of_separation(
        Dataset(spark, data_dir).star().facts
    )


def teammate_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's PageRank in the teammate graph."""
    return teammates.page_rank(Dataset(spark, data_dir).star().facts)


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's rating per season, based on point margins and opponent strength."""
    return matchups.strength_ratings(Dataset(spark, data_dir).star())


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's record against each opponent, by season and game type."""
    return matchups.head_to_head(Dataset(spark, data_dir).star())


def player_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's game log with cumulative career points, rolling form and rest days."""
    return careers.rolling_form(Dataset(spark, data_dir).star())


def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's stints of consecutive games with the same team."""
    return careers.team_stints(Dataset(spark, data_dir).star())


def calendar_position_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up scoring and shooting stats by year, quarter and position group, with subtotals."""
    return overviews.calendar_position_rollup(Dataset(spark, data_dir).star())


def approx_season_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's approximate distinct player and game counts, per season and across all seasons."""
    return overviews.estimate_season_distinct_counts(Dataset(spark, data_dir).star())


def approx_scoring_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of points and playing time per stat line, by season."""
    return overviews.estimate_scoring_percentiles(Dataset(spark, data_dir).star())


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each established player's five nearest neighbors by statistical profile."""
    return profiles.similar_players(Dataset(spark, data_dir).star().facts)


def player_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster established players into six playing styles."""
    data = Sandbox(spark, data_dir)
    return profiles.player_archetypes(data.star().facts, data.store())


def predict_home_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the home win probability for each game in the two latest seasons, training on earlier seasons."""
    data = Sandbox(spark, data_dir)
    return home_win.predict_home_win(data.star(), data.output).predictions


def classify_player_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each established player's position, training on players with a known position."""
    data = Sandbox(spark, data_dir)
    return positions.classify_positions(data.star(), data.output).predictions


def forecast_player_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each player's points for each game in the two latest seasons, based on their earlier games."""
    data = Sandbox(spark, data_dir)
    return player_points.forecast_points(data.star(), data.output).predictions
