"""Game scores and matchups used to compute standings, playoffs and ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopmart.functions.text import is_not_blank, literal
from hoopmart.layouts.view import StarView
from hoopmart.operators.frames import aggregate
from hoopmart.record import GAME_ID, TEAM_ID


def filter_season_games(games: DataFrame, game_type: str | None = None) -> DataFrame:
    """Filter to rows with a non-blank season label and, optionally, the given game type."""
    season_games = games.filter(is_not_blank("season_label"))
    return (
        season_games
        if game_type is None
        else season_games.filter(f"game_type = {literal(game_type)}")
    )


def sum_team_points(facts: DataFrame) -> DataFrame:
    """Sum points per game and team as ``score``."""
    # Filter null keys up front. Otherwise a later join on either id pushes this filter into its own branch only,
    # which prevents shuffle reuse.
    return aggregate(
        facts.filter(f"{GAME_ID} IS NOT NULL AND {TEAM_ID} IS NOT NULL"),
        [GAME_ID, TEAM_ID],
        "sum(points) AS score",
    )


def compute_team_scores(star: StarView) -> DataFrame:
    """Aggregate facts to a ``score`` per game and team, then inner join the game dimension."""
    return sum_team_points(star.facts).join(star.games, GAME_ID)


def build_game_matchups(scores: DataFrame, game_columns: Sequence[str]) -> DataFrame:
    """Return one row per game with its team count in ``teams``.

    ``one`` and ``two`` hold the id and score of the teams with the lowest and highest id, respectively.
    """
    team_score_expr = f"struct({TEAM_ID} AS id, score)"
    return aggregate(
        scores,
        [GAME_ID, *game_columns],
        "count(*) AS teams",
        f"min({team_score_expr}) AS one",
        f"max({team_score_expr}) AS two",
    )


def compute_game_results(scores: DataFrame) -> DataFrame:
    """Return the season, opponent and both scores per game and team, for games with exactly two teams."""
    results_expr = "array((one.id, one.score, two.id, two.score), (two.id, two.score, one.id, one.score))"
    return (
        build_game_matchups(scores, ["season_label"])
        .filter("teams = 2")
        .selectExpr(
            "season_label",
            f"inline({results_expr}) AS ({TEAM_ID}, score, opponent_team_id, opponent_score)",
        )
    )


def join_opponents(scores: DataFrame) -> DataFrame:
    """Self-join scores to pair each team with every other team in the same game.

    The input has one row per game and team, regardless of the number of stat lines.
    """
    opponents = scores.selectExpr(
        GAME_ID, f"{TEAM_ID} AS opponent_team_id", "score AS opponent_score"
    )
    return scores.join(opponents, GAME_ID).filter(f"{TEAM_ID} <> opponent_team_id")
