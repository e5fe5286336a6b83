"""Warehouse-wide rollups and approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.league import position_group
from hoopmart.functions.numbers import distinct_sketch
from hoopmart.layouts.view import StarView
from hoopmart.operators.frames import aggregate
from hoopmart.record import GAME_ID, PERSON_ID, TEAM_ID
from hoopmart.reports.games import filter_season_games

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Rollup columns, mapped to the placeholder that replaces null in subtotal rows.
_SUBTOTAL_PLACEHOLDERS = {"year_num": 0, "quarter_num": 0, "position_group": "ALL"}


def calendar_position_rollup(star: StarView) -> DataFrame:
    """Roll up scoring and shooting by year, quarter and position group, with subtotals and exact distinct counts.

    Facts are pre-aggregated per game and per player to avoid expanding every fact row once per rollup level.
    """
    sum_exprs = (
        "sum(points) AS points",
        "sum(field_goals_made) AS made",
        "sum(field_goals_attempted) AS attempted",
    )
    per_game = aggregate(
        star.facts, [GAME_ID, "position_code"], "count(*) AS stat_lines", *sum_exprs
    )
    scoring = _rolled_up(
        _with_rollup_columns(per_game, star),
        "sum(stat_lines) AS stat_lines",
        f"count(DISTINCT {GAME_ID}) AS games",
        "sum(points) AS total_points",
        "try_divide(sum(made), sum(attempted)) AS field_goal_rate",
    )
    per_player = (
        _with_rollup_columns(star.facts, star)
        .selectExpr(*_SUBTOTAL_PLACEHOLDERS, PERSON_ID)
        .distinct()
    )
    rollup = scoring.join(
        _rolled_up(per_player, f"count(DISTINCT {PERSON_ID}) AS players"),
        list(_SUBTOTAL_PLACEHOLDERS),
    )
    return rollup.selectExpr(
        *_SUBTOTAL_PLACEHOLDERS,
        "stat_lines",
        "games",
        "players",
        "total_points",
        "field_goal_rate",
    )


def _with_rollup_columns(df: DataFrame, star: StarView) -> DataFrame:
    return df.join(star.games.filter("game_date IS NOT NULL"), GAME_ID).selectExpr(
        "*",
        "year(game_date) AS year_num",
        "quarter(game_date) AS quarter_num",
        f"{position_group('position_code', default='Unknown')} AS position_group",
    )


def _rolled_up(df: DataFrame, *measures: str) -> DataFrame:
    return (
        df.rollup(*_SUBTOTAL_PLACEHOLDERS)
        .agg(*map(F.expr, measures))
        .fillna(_SUBTOTAL_PLACEHOLDERS)
    )


def estimate_season_distinct_counts(star: StarView) -> DataFrame:
    """Estimate distinct players and games per team and season. All-time rows merge the per-season HLL sketches."""
    season_sketches = aggregate(
        star.facts.join(filter_season_games(star.games), GAME_ID),
        [TEAM_ID, "season_label AS season"],
        "count(*) AS stat_lines",
        f"{distinct_sketch(PERSON_ID)} AS players",
        f"{distinct_sketch(GAME_ID)} AS games",
    )
    return aggregate(
        season_sketches.selectExpr(
            "*", "stack(2, 'season', season, 'all_time', '') AS (scope, season_label)"
        ),
        [TEAM_ID, "scope", "season_label"],
        "sum(stat_lines) AS stat_lines",
        "hll_sketch_estimate(hll_union_agg(players)) AS approx_players",
        "hll_sketch_estimate(hll_union_agg(games)) AS approx_games",
    )


def estimate_scoring_percentiles(
    star: StarView, relative_error: float = 0.001
) -> DataFrame:
    """Estimate the median and upper percentiles of points and playing time per stat line, by season."""
    stat_lines = star.facts.filter("minutes_played_seconds > 0").join(
        filter_season_games(star.games), GAME_ID
    )
    measures = ("points", "minutes_played_seconds")
    quantiles = f"array({', '.join(map(str, PERCENTILES.values()))})"
    agg_exprs = (
        f"percentile_approx({name}, {quantiles}, {round(1 / relative_error)}) AS {name}"
        for name in measures
    )
    per_season = aggregate(
        stat_lines, ["season_label"], "count(*) AS stat_lines", *agg_exprs
    )
    return per_season.unpivot(
        ["season_label", "stat_lines"], list(measures), "measure", "estimates"
    ).selectExpr(
        "season_label",
        "measure",
        "stat_lines",
        *(f"estimates[{index}] AS {name}" for index, name in enumerate(PERCENTILES)),
    )
