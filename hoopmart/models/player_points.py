"""Predict a player's points in a game with linear regression on their scoring history."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame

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
from hoopmart.record import GAME_ID, STAT_LINE_KEY, PERSON_ID
from hoopmart.reports.games import filter_season_games
from hoopmart.storage.staging import Staging, stage

HORIZONS = {"recent": 120, "career": None}

# Each mean is smoothed with one pseudo-game. That game's weight is a separate feature, which lets the model learn a
# prior for players with no history.
FEATURES = {
    **{
        f"{horizon}_mean": f"{horizon}_sum / ({horizon}_count + 1)"
        for horizon in HORIZONS
    },
    **{f"{horizon}_unknown": f"1 / ({horizon}_count + 1)" for horizon in HORIZONS},
}


def forecast_points(star: StarView, output_dir: str) -> ModelRun:
    """Train on the earlier seasons and forecast points for every appearance in the latest two."""
    stat_lines, train_stats = Staging(star.facts.sparkSession).stage_measured(
        build_line_features(star),
        mean="coalesce(avg(IF(is_test, NULL, points)), 0D)",
        varies="min(IF(is_test, NULL, points)) < max(IF(is_test, NULL, points))",
    )
    baseline = literal(train_stats["mean"])
    model = None
    if train_stats["varies"]:
        regression = LinearRegression(
            labelCol="points", solver="normal", regParam=0.001
        )
        model = regression.fit(
            with_features(stat_lines.filter("NOT is_test"), list(FEATURES))
        )
    forecast_expr = expected_points_expr(model) if model else f"greatest({baseline}, 0)"
    return finish_run(
        stat_lines.filter("is_test").selectExpr(
            *STAT_LINE_KEY,
            "season_label",
            "points",
            f"{forecast_expr} AS predicted_points",
        ),
        model,
        output_dir,
        absolute_error="avg(abs(predicted_points - points))",
        baseline_absolute_error=f"avg(abs({baseline} - points))",
    )


def expected_points_expr(model: LinearRegressionModel) -> str:
    """Return a SQL expression that applies a fitted or loaded model to the output of ``build_line_features``."""
    return f"greatest({linear_predictor_expr(model, list(FEATURES))}, 0)"


def build_line_features(star: StarView) -> DataFrame:
    """Build features for each player appearance in a dated season game, as of the day before the game."""
    games = filter_season_games(star.games).filter("game_date IS NOT NULL")
    appearances = star.facts.filter("minutes_played_seconds > 0").join(games, GAME_ID)
    stat_lines = with_test_seasons(
        stage(
            appearances.selectExpr(
                *STAT_LINE_KEY, "season_label", "game_date", "points"
            )
        )
    )
    joined_df = stat_lines.join(
        compute_trailing_sums(stat_lines, PERSON_ID, "points", HORIZONS),
        [PERSON_ID, "game_date", "is_test"],
    )
    return joined_df.selectExpr(
        *stat_lines.columns, *(f"{sql} AS {name}" for name, sql in FEATURES.items())
    )
