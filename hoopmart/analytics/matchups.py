"""Head-to-head records and opponent-adjusted team ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopmart.functions.league import REGULAR_SEASON
from hoopmart.layouts.view import StarView
from hoopmart.operators.frames import aggregate
from hoopmart.operators.graphs import iterate
from hoopmart.record import TEAM_ID
from hoopmart.reports.games import (
    filter_season_games,
    join_opponents,
    compute_game_results,
    compute_team_scores,
)
from hoopmart.storage.staging import stage

INITIAL_RATING = 100
RATING_ITERATIONS = 20


def head_to_head(star: StarView) -> DataFrame:
    """Return each team's record and points against each opponent, by season and game type."""
    return aggregate(
        join_opponents(filter_season_games(compute_team_scores(star))).fillna(
            "unknown", ["game_type"]
        ),
        ["season_label", "game_type", TEAM_ID, "opponent_team_id"],
        "count_if(score > opponent_score) AS wins",
        "count_if(score < opponent_score) AS losses",
        "count_if(score = opponent_score) AS draws",
        "sum(score) AS points_for",
        "sum(opponent_score) AS points_against",
    )


def strength_ratings(star: StarView) -> DataFrame:
    """Compute regular-season ratings from scoring margin, adjusted for opponent strength.

    Each iteration moves a rating halfway to the mean of margin plus opponent rating over the team's games. Games
    are pre-aggregated per team pair, so the cost of an iteration does not grow with the number of games.
    """
    team_keys = ["season_label", TEAM_ID]
    games = compute_game_results(
        filter_season_games(compute_team_scores(star), REGULAR_SEASON)
    )
    # Add one zero-margin self-loop per game, which is equivalent to retaining half of the previous rating.
    edges = games.selectExpr(
        *team_keys,
        f"stack(2, opponent_team_id, score - opponent_score, {TEAM_ID}, 0L) AS (rated, margin)",
    )
    schedule = stage(
        aggregate(
            edges, [*team_keys, "rated"], "count(*) AS weight", "sum(margin) AS margin"
        )
    )

    def update_ratings(ratings: DataFrame, iteration: int) -> DataFrame:
        previous_ratings = ratings.selectExpr(
            "season_label", f"{TEAM_ID} AS rated", "rating"
        )
        return aggregate(
            schedule.join(previous_ratings, ["season_label", "rated"]),
            team_keys,
            "sum(weight) div 2 AS games",
            "2 * sum(margin) / sum(weight) AS avg_margin",
            "sum(margin + weight * rating) / sum(weight) AS rating",
        )

    initial_ratings = schedule.filter(f"rated = {TEAM_ID}").selectExpr(
        *team_keys, f"double({INITIAL_RATING}) AS rating"
    )
    return iterate(initial_ratings, update_ratings, RATING_ITERATIONS, stage_every=10)
