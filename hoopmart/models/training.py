"""Shared training utilities: the train/test split by season, point-in-time features, and saving models and metrics."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from hoopmart.functions.text import literal, is_in
from hoopmart.operators.frames import aggregate, run_concurrently
from hoopmart.storage.paths import Folder
from hoopmart.storage.staging import Staging

log = logging.getLogger(__name__)

TEST_SEASONS = 2


@dataclass(frozen=True)
class ModelRun:
    """Predictions, model and baseline metrics, and the saved model's path (None if no model could be trained)."""

    predictions: DataFrame
    metrics: dict[str, float | None]
    model_path: str | None


def with_test_seasons(df: DataFrame) -> DataFrame:
    """Mark the rows of the two latest seasons as ``is_test``."""
    latest_seasons = (
        df.selectExpr("season_label")
        .distinct()
        .orderBy("season_label", ascending=False)
        .take(TEST_SEASONS)
    )
    return df.selectExpr(
        "*",
        f"{is_in('season_label', [season.season_label for season in latest_seasons])} AS is_test",
    )


def compute_trailing_sums(
    df: DataFrame, entity_col: str, value_col: str, horizons: Mapping[str, int | None]
) -> DataFrame:
    """Compute ``<horizon>_sum`` and ``<horizon>_count`` over prior days, per entity, ``game_date`` and ``is_test``.

    A horizon is a lookback in days, or None for all history, and excludes the current day. Training rows aggregate only
    training rows, which prevents test data leakage. Rows are pre-aggregated by day, so each window's size is bounded by
    the number of calendar days.
    """
    key_cols = [entity_col, "game_date", "is_test"]
    daily_totals = aggregate(
        df,
        [*key_cols, "unix_date(game_date) AS day"],
        f"sum({value_col}) AS day_sum",
        "count(*) AS day_count",
    )

    def running_sum_expr(lag_days: int, measure: str) -> str:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {lag_days} PRECEDING"
        window = f"OVER (PARTITION BY {entity_col} ORDER BY day {frame})"
        return f"coalesce(IF(is_test, sum(day_{measure}) {window}, sum(IF(is_test, 0, day_{measure})) {window}), 0)"

    # Subtracting two running sums takes one pass, whereas a sliding window frame is recomputed for every row.
    feature_exprs = (
        f"{running_sum_expr(1, measure)} - {running_sum_expr(lookback_days + 1, measure) if lookback_days else 0} AS {horizon}_{measure}"
        for horizon, lookback_days in horizons.items()
        for measure in ("sum", "count")
    )
    return daily_totals.selectExpr(*key_cols, *feature_exprs)


def with_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def linear_predictor_expr(model: Model, feature_cols: Sequence[str]) -> str:
    """Render a linear model as a SQL expression. Weights are rounded because their last digits vary with task order."""
    weights = (
        round(float(weight), 6) for weight in (model.intercept, *model.coefficients)
    )
    return " + ".join(
        f"{literal(weight)} * {name}"
        for weight, name in zip(weights, ("1", *feature_cols), strict=True)
    )


def finish_run(
    predictions: DataFrame, model: Model | None, output_dir: str, **metric_exprs: str
) -> ModelRun:
    """Compute predictions and metrics, and save the model and ``metrics.json`` in the new directory ``output_dir``."""
    spark = predictions.sparkSession
    folder = Folder(spark, output_dir)
    model_path = folder / "model" if model else None
    actions = [partial(Staging(spark).stage_measured, predictions, **metric_exprs)]
    if model:
        actions.append(partial(model.save, model_path))
    staged_df, metrics = run_concurrently(spark, actions)[0]
    folder.publish_text("metrics.json", json.dumps(metrics))
    log.info("model in %s: %s", output_dir, metrics)
    return ModelRun(staged_df, metrics, model_path)
