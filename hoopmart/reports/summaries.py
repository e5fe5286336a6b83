"""Team-game and player-season summaries for the star schema and document layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopmart.functions.dates import date_key
from hoopmart.layouts.documents import flatten_documents
from hoopmart.layouts.view import StarView
from hoopmart.operators.frames import aggregate
from hoopmart.record import GAME_ID, PERSON_ID, TEAM_ID, get_field_types
from hoopmart.reports.measures import (
    BOX_SCORE_STATS,
    HEADLINE_STATS,
    SHOOTING_STATS,
    build_average_exprs,
    totals,
)
from hoopmart.tables import Table

TEAM_GAME_KEY = (GAME_ID, TEAM_ID)
TEAM_GAME_STATS = (*BOX_SCORE_STATS, *SHOOTING_STATS, "minutes_seconds")
PLAYER_SEASON_KEY = ("season_label", PERSON_ID, TEAM_ID)
PLAYER_SEASON_STATS = (*BOX_SCORE_STATS, "minutes_seconds")
AVERAGE_TYPE = "decimal(10,2)"
SUMMARY_SEASON_EXPR = "coalesce(season_label, 'UNKNOWN')"

_TEAM_GAME_TOTAL_FIELDS = {f"total_{stat}": "bigint" for stat in TEAM_GAME_STATS}
_PLAYER_SEASON_TOTAL_FIELDS = {
    **get_field_types(*PLAYER_SEASON_KEY),
    "games_played": "bigint",
    **{f"total_{stat}": "bigint" for stat in PLAYER_SEASON_STATS},
}

TEAM_GAME_SUMMARY = Table(
    "agg_team_game_totals",
    {**get_field_types(*TEAM_GAME_KEY), "date_key": "int", **_TEAM_GAME_TOTAL_FIELDS},
    key=TEAM_GAME_KEY,
    by_game=True,
)
PLAYER_SEASON_SUMMARY = Table(
    "agg_player_season_totals",
    {
        **_PLAYER_SEASON_TOTAL_FIELDS,
        **{f"avg_{stat}": AVERAGE_TYPE for stat in HEADLINE_STATS},
    },
    key=PLAYER_SEASON_KEY,
    by_key=True,
)
DOCUMENT_TEAM_GAME_SUMMARY = Table(
    "doc_team_game_totals",
    {**get_field_types(*TEAM_GAME_KEY), **_TEAM_GAME_TOTAL_FIELDS},
    key=TEAM_GAME_KEY,
)
DOCUMENT_PLAYER_SEASON_SUMMARY = Table(
    "doc_player_season_totals",
    {
        **_PLAYER_SEASON_TOTAL_FIELDS,
        **{f"avg_{stat}": "double" for stat in HEADLINE_STATS},
    },
    key=PLAYER_SEASON_KEY,
)


def team_game_totals(star: StarView) -> DataFrame:
    """Sum ``TEAM_GAME_STATS`` per game and team, for games present in the game dimension."""
    game_totals = aggregate(star.facts, TEAM_GAME_KEY, *totals(TEAM_GAME_STATS))
    game_dates = star.games.selectExpr(GAME_ID, f"{date_key('game_date')} AS date_key")
    return game_totals.join(game_dates, GAME_ID).selectExpr(*TEAM_GAME_SUMMARY.columns)


def player_season_totals(star: StarView) -> DataFrame:
    """Compute games played, totals and averages per season, player and team. Null seasons map to ``UNKNOWN``.

    A player has one fact per game and team, so the row count equals the distinct game count.
    """
    stat_lines = star.facts.join(
        star.games.selectExpr(GAME_ID, f"{SUMMARY_SEASON_EXPR} AS season_label"),
        GAME_ID,
    )
    season_totals = aggregate(
        stat_lines,
        PLAYER_SEASON_KEY,
        "count(*) AS games_played",
        *totals(PLAYER_SEASON_STATS),
    )
    return season_totals.selectExpr("*", *build_average_exprs(AVERAGE_TYPE))


def compute_document_team_game_totals(documents: DataFrame) -> DataFrame:
    """Sum ``TEAM_GAME_STATS`` per game and team, skipping documents with a null game or team id."""
    return aggregate(
        flatten_documents(documents).dropna(subset=list(TEAM_GAME_KEY)),
        TEAM_GAME_KEY,
        *totals(TEAM_GAME_STATS),
    )


def compute_document_player_season_totals(documents: DataFrame) -> DataFrame:
    """Compute totals and unrounded averages per season, player and team, counting each document as one game."""
    stat_lines = (
        flatten_documents(documents)
        .dropna(subset=[PERSON_ID, TEAM_ID])
        .fillna("", ["season_label"])
    )
    season_totals = aggregate(
        stat_lines,
        PLAYER_SEASON_KEY,
        "count(*) AS games_played",
        *totals(PLAYER_SEASON_STATS),
    )
    return season_totals.selectExpr(
        "*", *(f"total_{stat} / games_played AS avg_{stat}" for stat in HEADLINE_STATS)
    )
