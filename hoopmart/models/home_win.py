"""Predict home win probability with logistic regression on the difference between the teams' past point margins."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame

from hoopmart.functions.league import REGULAR_SEASON
from hoopmart.functions.text import literal
from hoopmart.layouts.view import StarView
from hoopmart.models.training import (
    ModelRun,
    finish_run,
    linear_predictor_expr,
    compute_trailing_sums,
    with_features,
    with_test_seasons,
)
from hoopmart.operators.frames import aggregate
from hoopmart.record import GAME_ID, TEAM_ID
from hoopmart.reports.games import filter_season_games, compute_team_scores
from hoopmart.storage.staging import Staging, stage

# Each feature is a mean margin over a lookback window in days, smoothed toward 0 by a few zero-margin pseudo-games.
HORIZONS = {"form": 180, "standing": 730, "history": None}
LEVEL_GAMES = 8


def predict_home_win(star: StarView, output_dir: str) -> ModelRun:
    """Train on the earlier regular seasons and predict the games of the latest two, excluding ties."""
    games, train_stats = Staging(star.facts.sparkSession).stage_measured(
        build_game_features(star),
        home_share="coalesce(avg(IF(is_test, NULL, int(home_won))), 0.5D)",
    )
    baseline = literal(train_stats["home_share"])
    model = None
    train_df = games.filter("NOT is_test")
    if 0 < train_stats["home_share"] < 1 and not train_df.isEmpty():
        labelled_df = with_features(
            train_df.selectExpr("*", "double(home_won) AS label"), list(HORIZONS)
        )
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(labelled_df)
    predictions = games.filter("is_test").selectExpr(
        GAME_ID,
        "season_label",
        "home_team_id",
        "away_team_id",
        "home_won",
        f"{probability(model) if model else baseline} AS home_win_probability",
    )
    return finish_run(
        predictions,
        model,
        output_dir,
        squared_error="avg(pow(home_win_probability - int(home_won), 2))",
        baseline_squared_error=f"avg(pow({baseline} - int(home_won), 2))",
    )


def probability(model: LogisticRegressionModel) -> str:
    """Return a SQL expression that applies a fitted or loaded model to the output of ``build_game_features``."""
    return f"1 / (1 + exp(-({linear_predictor_expr(model, list(HORIZONS))})))"


def build_game_features(star: StarView) -> DataFrame:
    """Build features for each regular-season game with a date and a winner, as of the day before the game."""
    scores = filter_season_games(compute_team_scores(star), REGULAR_SEASON).filter(
        "game_date IS NOT NULL"
    )
    home_score, away_score = (
        f"max(IF({TEAM_ID} = {side}_team_id, score, NULL))" for side in ("home", "away")
    )
    game_cols = [GAME_ID, "season_label", "game_date", "home_team_id", "away_team_id"]
    games = with_test_seasons(
        stage(
            aggregate(
                scores, game_cols, f"{home_score} - {away_score} AS margin"
            ).filter("margin <> 0")
        )
    )

    team_margins = games.selectExpr(
        "*", "stack(2, home_team_id, margin, away_team_id, -margin) AS (team, lead)"
    )
    trailing_sums = compute_trailing_sums(team_margins, "team", "lead", HORIZONS)
    for side in ("home", "away"):
        mean_exprs = (
            f"{name}_sum / ({name}_count + {LEVEL_GAMES}) AS {side}_{name}"
            for name in HORIZONS
        )
        team_features = trailing_sums.selectExpr(
            f"team AS {side}_team_id", "game_date", "is_test", *mean_exprs
        )
        games = games.join(team_features, [f"{side}_team_id", "game_date", "is_test"])
    diff_exprs = (f"home_{name} - away_{name} AS {name}" for name in HORIZONS)
    return games.selectExpr(
        *game_cols, "is_test", "margin > 0 AS home_won", *diff_exprs
    )
