"""Team, season, playoff and graph reports over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopmart.layouts import documents
from hoopmart.queries.sandbox import STORED_STAR, Sandbox
from hoopmart.reports import alumni, playoffs, seasons, teams
from hoopmart.sources.dataset import Dataset


def teams_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league team with its all-time points leader, assists leader and title count."""
    return teams.teams_overview(Dataset(spark, data_dir).star())


def other_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams that never played a regular-season game."""
    return teams.other_teams(Dataset(spark, data_dir).star())


def team_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one nested row per team: all-time totals and rates, top players, seasons and title seasons."""
    return teams.team_detail(Dataset(spark, data_dir).star())


def team_top_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's ten highest-scoring players of all time."""
    return teams.get_team_top_players(Dataset(spark, data_dir).star())


def team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return game counts and scoring stats by team and season."""
    return teams.compute_team_seasons(Dataset(spark, data_dir).star())


def title_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasons in which each team won at least four finals games."""
    return teams.get_title_seasons(Dataset(spark, data_dir).star())


def document_team_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's regular-season name history, with the years each name was used."""
    return teams.get_team_name_history(Dataset(spark, data_dir).documents())


def seasons_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game count, team count and scoring stats for each regular season."""
    return seasons.seasons_overview(Dataset(spark, data_dir).star())


def season_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one nested row per season: summary, standings, leaders, playoff series and winner."""
    data = Dataset(spark, data_dir)
    return seasons.season_detail(data.star(), data.conferences())


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked standings for each regular season, with each team's wins, losses and average points."""
    return seasons.season_standings(Dataset(spark, data_dir).star())


def standings_against_all_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standings that count games with more than two teams once per opponent instead of excluding them."""
    return seasons.season_standings(
        Dataset(spark, data_dir).star(), every_opponent=True
    )


def document_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standings from the document collection alone, without dimension tables."""
    return seasons.season_standings(
        documents.build_star_view(Dataset(spark, data_dir).documents())
    )


def conference_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Eastern and Western Conference standings, flagging teams that reached the playoffs."""
    data = Dataset(spark, data_dir)
    return seasons.conference_standings(data.star(), data.conferences())


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regular season's top ten players in points, assists and rebounds."""
    return seasons.season_leaders(Dataset(spark, data_dir).star())


def latest_season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest season's leaders, using partition pruning to read only that season's facts."""
    return seasons.season_leaders(
        Sandbox(spark, data_dir)
        .warehouse(*STORED_STAR, copy=True)
        .view()
        .of_latest_season()
    )


def missing_season_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regular-season games that were loaded without a season."""
    return seasons.missing_season_games(Dataset(spark, data_dir).star())


def playoff_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group playoff games into series and count each team's wins."""
    return playoffs.playoff_series(Dataset(spark, data_dir).star())


def infer_playoff_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' playoff round, inferred backwards from the finals when the game ids do not encode it."""
    data = Dataset(spark, data_dir)
    return playoffs.compute_playoff_rounds(data.star(), data.conferences())


def playoff_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team that won each season's last playoff game."""
    return playoffs.playoff_winner(Dataset(spark, data_dir).star())


def playoff_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's playoff bracket and whether its finals are decided."""
    data = Dataset(spark, data_dir)
    return playoffs.playoff_bracket(data.star(), data.conferences())


def graph_team_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per game and team, aggregated over all players who ever played for that team."""
    return alumni.compute_team_game_totals(Dataset(spark, data_dir).star())


def graph_player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's full-season totals, repeated for every team they ever played for."""
    return alumni.compute_player_season_totals(Dataset(spark, data_dir).star())


def graph_team_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's top ten current or former players by career points."""
    return alumni.team_top_scorers(Dataset(spark, data_dir).star())
