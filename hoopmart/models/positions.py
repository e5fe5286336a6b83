"""Classify player positions by playing style, using multinomial logistic regression on career rates."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame

from hoopmart.functions.text import first_matching_label, literal, lookup, is_in
from hoopmart.layouts.view import StarView
from hoopmart.models.profiles import compute_career_rates
from hoopmart.models.training import ModelRun, finish_run, with_features
from hoopmart.record import PERSON_ID
from hoopmart.storage.staging import Staging

POSITIONS = ("C", "F", "G")
FEATURES = (
    "points",
    "field_goals_attempted",
    "three_pointers_attempted",
    "free_throws_attempted",
    "rebounds_offensive",
    "rebounds_defensive",
    "assists",
    "steals",
    "blocks",
    "turnovers",
    "fouls_personal",
)
# Every fifth player with a known position is held out to measure accuracy.
HOLD_OUT_EVERY = 5


def classify_positions(star: StarView, output_dir: str) -> ModelRun:
    """Train on qualified players whose stored position is C, F or G, and predict one for every qualified player."""
    players, class_counts = Staging(star.facts.sparkSession).stage_measured(
        build_player_features(star),
        **{
            code: f"count_if(split = 'train' AND known_position = '{code}')"
            for code in POSITIONS
        },
    )
    train_classes = [code for code in POSITIONS if class_counts[code]]
    majority_class_expr = (
        f"string({literal(max(train_classes, key=class_counts.get, default=None))})"
    )
    model = None
    predictions = players.selectExpr(
        "*", f"{majority_class_expr} AS predicted_position"
    )
    if len(train_classes) > 1:
        label_expr = lookup(
            "known_position", {code: index for index, code in enumerate(POSITIONS)}
        )
        labelled_df = with_features(
            players.filter("split = 'train'").selectExpr("*", f"{label_expr} AS label"),
            FEATURES,
        )
        model = LogisticRegression(family="multinomial", regParam=0.01, tol=1e-3).fit(
            labelled_df
        )
        predictions = with_predicted_position(model, players)
    return finish_run(
        predictions.selectExpr(
            PERSON_ID, "split", "known_position", "predicted_position"
        ),
        model,
        output_dir,
        accuracy="avg(IF(split = 'test', int(known_position = predicted_position), NULL))",
        baseline_accuracy=f"avg(IF(split = 'test', int(known_position = {majority_class_expr}), NULL))",
    )


def with_predicted_position(
    model: LogisticRegressionModel, players: DataFrame
) -> DataFrame:
    """Apply a fitted or loaded model to the output of ``build_player_features``."""
    position_expr = lookup("int(prediction)", dict(enumerate(POSITIONS)))
    predictions = model.transform(with_features(players, FEATURES))
    return predictions.selectExpr(
        *players.columns, f"{position_expr} AS predicted_position"
    )


def build_player_features(star: StarView) -> DataFrame:
    """Return the career rates, ``known_position`` and ``split`` of each qualified player in the player dimension."""
    known_position_expr = f"IF({is_in('primary_position', POSITIONS)}, primary_position, NULL) AS known_position"
    split_conditions = {
        "unlabelled": "known_position IS NULL",
        "test": f"{PERSON_ID} % {HOLD_OUT_EVERY} = 0",
    }
    players = compute_career_rates(star.facts, FEATURES).join(
        star.players.selectExpr(PERSON_ID, known_position_expr), PERSON_ID
    )
    return players.selectExpr(
        "*", f"{first_matching_label(split_conditions, default='train')} AS split"
    )
