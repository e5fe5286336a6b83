"""Queries for streaming aggregations and leaderboards. Each returns the final state after its topic is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopmart.queries.sandbox import Sandbox
from hoopmart.streaming import totals
from hoopmart.streaming.corrections import CorrectedTotals, Scoreboard
from hoopmart.streaming.dashboard import (
    PLAYER_LEADERBOARD,
    TEAM_LEADERBOARD,
    Dashboard,
    DashboardState,
    LiveLeaderboard,
)
from hoopmart.streaming.totals import RunningTotals, TotalsSpec
from hoopmart.tables import CHANGELOG


def live_team_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals for each team in each game."""
    return _run_with_changelog(totals.TEAM_GAME_TOTALS, Sandbox(spark, data_dir))


def live_player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's all-time running totals with their latest name and team."""
    return _run_with_changelog(totals.PLAYER_TOTALS, Sandbox(spark, data_dir))


def live_team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's all-time running totals, exact game count and latest attributes."""
    return _run_with_changelog(totals.TEAM_TOTALS, Sandbox(spark, data_dir))


def live_approx_team_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct game and player counts, using bounded state per team."""
    data = Sandbox(spark, data_dir)
    return RunningTotals(totals.TEAM_REACH, data.events(), data.output).run().result()


def live_ingest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message volume, retries and maximum delivery latency per producer and hourly send-time window."""
    data = Sandbox(spark, data_dir)
    return (
        RunningTotals(totals.INGEST_WINDOWS, data.events(), data.output).run().result()
    )


def live_team_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the league's teams by total points in the stream."""
    data = Sandbox(spark, data_dir)
    return (
        LiveLeaderboard(
            TEAM_LEADERBOARD, data.conferences(), data.events(), data.output
        )
        .run()
        .result()
    )


def live_player_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's top five players in each of points, assists and rebounds."""
    data = Sandbox(spark, data_dir)
    return (
        LiveLeaderboard(
            PLAYER_LEADERBOARD, data.conferences(), data.events(), data.output
        )
        .run()
        .result()
    )


def live_corrected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team totals that count replayed or corrected stat lines once, along with the overcount of a naive sum."""
    data = Sandbox(spark, data_dir)
    return CorrectedTotals(data.events(), data.output).run().result()


def live_game_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home and away score of each streamed game, with corrections applied."""
    data = Sandbox(spark, data_dir)
    return Scoreboard(data.events(), data.output).run().result()


def dashboard_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the latest totals for each team and player from the two changelog topics."""
    data = Sandbox(spark, data_dir)
    return DashboardState(data.changelog(), data.output).run().result()


def dashboard_team_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's team leaderboard from the changelog topics."""
    data = Sandbox(spark, data_dir)
    return (
        DashboardState(data.changelog(), data.output)
        .run()
        .board(TEAM_LEADERBOARD, data.conferences())
    )


def dashboard_player_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's three top-five player leaderboards from the changelog topics."""
    data = Sandbox(spark, data_dir)
    return (
        DashboardState(data.changelog(), data.output)
        .run()
        .board(PLAYER_LEADERBOARD, data.conferences())
    )


def dashboard_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard as a single row: readiness, last update, team leaderboard and three top-five lists."""
    data = Sandbox(spark, data_dir)
    return Dashboard(data.conferences(), data.changelog(), data.output).run().result()


def _run_with_changelog(spec: TotalsSpec, data: Sandbox) -> DataFrame:
    return (
        RunningTotals(
            spec, data.events(), data.output, changelog=data.new_topic(CHANGELOG)
        )
        .run()
        .result()
    )
