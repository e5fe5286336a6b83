"""Season reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopmart.functions.league import REGULAR_SEASON
from hoopmart.functions.numbers import rounded_ratio
from hoopmart.functions.text import is_blank
from hoopmart.layouts.view import StarView
from hoopmart.operators.frames import aggregate, left_join_all
from hoopmart.operators.ranking import row_number, top_k
from hoopmart.record import GAME_ID, PERSON_ID, TEAM_ID
from hoopmart.reports import playoffs
from hoopmart.reports.games import (
    filter_season_games,
    join_opponents,
    compute_game_results,
    compute_team_scores,
)
from hoopmart.reports.measures import (
    HEADLINE_STATS,
    build_category_unpivot_expr,
    build_sorted_list_expr,
    totals,
)
from hoopmart.reports.teams import get_team_names
from hoopmart.storage.staging import stage

LEADERS_LIMIT = 10

_LEADER_LISTS = {
    "points": "top_scorers",
    "assists": "top_assists",
    "rebounds": "top_rebounds",
}
_RECORD_COLUMNS = ("name", "wins", "losses", "points_for", "points_against")


def seasons_overview(star: StarView) -> DataFrame:
    """Return game counts, team counts and scoring statistics for each regular season."""
    return _compute_overview(compute_team_scores(star))


def season_standings(star: StarView, every_opponent: bool = False) -> DataFrame:
    """Rank known teams by regular-season record within each season.

    By default, only games with exactly two teams count. With ``every_opponent``, each team is compared with every
    other team in the game.
    """
    return _compute_standings(star, compute_team_scores(star), every_opponent)


def conference_standings(star: StarView, conferences: DataFrame) -> DataFrame:
    """Rank the standings within each conference and flag teams whose tricode appears in the playoffs."""
    scores = compute_team_scores(star)
    playoff_teams = (
        playoffs.aggregate_series(playoffs.get_playoff_games(star, scores))
        .selectExpr(
            "season_label", f"explode(array(team_one_id, team_two_id)) AS {TEAM_ID}"
        )
        .join(get_team_names(star), TEAM_ID)
        .selectExpr("season_label", "tricode", "true AS in_playoffs")
        .distinct()
    )
    return (
        _compute_standings(star, scores)
        .join(conferences.withColumnRenamed("team_tricode", "tricode"), "tricode")
        .join(playoff_teams, ["season_label", "tricode"], "left")
        .selectExpr(
            "season_label",
            TEAM_ID,
            "conference",
            f"{row_number(['season_label', 'conference'], ['standing'])} AS conference_rank",
            "tricode",
            *_RECORD_COLUMNS,
            "coalesce(in_playoffs, false) AS in_playoffs",
        )
    )


def season_leaders(star: StarView, k: int = LEADERS_LIMIT) -> DataFrame:
    """Return each regular season's top ``k`` players in points, assists and rebounds.

    Traded players are ranked separately for each team tricode.
    """
    teams = star.teams.selectExpr(
        "*", "count(*) OVER (PARTITION BY team_tricode) > 1 AS shares_tricode"
    )
    stat_lines = star.facts.join(
        filter_season_games(star.games, REGULAR_SEASON), GAME_ID
    ).join(teams, TEAM_ID)
    # A group can have multiple facts per game only if teams share a tricode, so only those rows need a distinct count.
    game_count_expr = f"count_if(NOT shares_tricode) + count(DISTINCT IF(shares_tricode, {GAME_ID}, NULL)) AS games"
    season_totals = aggregate(
        stat_lines,
        ["season_label", PERSON_ID, "team_tricode"],
        game_count_expr,
        *totals(HEADLINE_STATS),
    )
    candidates = season_totals.join(
        star.players.selectExpr(PERSON_ID, "display_name AS player_name"), PERSON_ID
    )
    partition_by = ["season_label", "category"]
    order_by = [
        "total DESC",
        "total / games DESC",
        "player_name",
        PERSON_ID,
        "team_tricode",
    ]
    return top_k(
        candidates.selectExpr("*", build_category_unpivot_expr()),
        partition_by,
        order_by,
        k,
        "leader_rank",
    ).selectExpr(
        *partition_by,
        "leader_rank",
        PERSON_ID,
        "player_name",
        "team_tricode",
        "total",
        f"{rounded_ratio('total', 'games', 2)} AS per_game",
    )


def season_detail(
    star: StarView, conferences: DataFrame, season_label: str | None = None
) -> DataFrame:
    """Return one nested row per regular season with its summary, standings, leaders, playoff series and winner.

    Pass ``season_label`` to limit the report to one season.
    """
    star = star.of_season(season_label)
    # Stage the team scores: four of the five report sections use them, and they are much smaller than the facts.
    scores = stage(
        compute_team_scores(star).selectExpr(
            GAME_ID, TEAM_ID, "score", "game_type", "season_label", "game_date"
        )
    )
    playoff_games = playoffs.get_playoff_games(star, scores)
    season_key = ["season_label"]

    record_list_expr = build_sorted_list_expr([TEAM_ID, *_RECORD_COLUMNS], ["standing"])
    leader_list_exprs = (
        build_sorted_list_expr(
            ["player_name", "team_tricode", "total", "per_game"],
            ["leader_rank"],
            f"category = '{category}'",
        )
        + f" AS {name}"
        for category, name in _LEADER_LISTS.items()
    )
    series_list_expr = build_sorted_list_expr(
        ["round_num", "series_key", *playoffs.SERIES_SCORE_COLUMNS],
        ["round_num", "latest_game_date IS NULL", "latest_game_date", "series_key"],
    )
    series_with_rounds = playoffs.with_rounds(
        playoffs.aggregate_series(playoff_games), star, conferences
    )
    overview = _compute_overview(scores)
    detail = left_join_all(
        overview,
        season_key,
        aggregate(
            _compute_standings(star, scores),
            season_key,
            f"{record_list_expr} AS team_records",
        ),
        aggregate(season_leaders(star), season_key, *leader_list_exprs),
        aggregate(
            series_with_rounds,
            season_key,
            f"{series_list_expr} AS playoff_series",
            f"{playoffs.FINALS_DECIDED_EXPR} AS finals_decided",
        ),
        playoffs.get_last_game_winners(playoff_games).selectExpr(
            "season_label", f"{TEAM_ID} AS winner_team_id"
        ),
    )
    array_columns = ("team_records", *_LEADER_LISTS.values(), "playoff_series")
    return detail.selectExpr(
        *overview.columns,
        *(f"coalesce({name}, array()) AS {name}" for name in array_columns),
        "winner_team_id",
        "coalesce(finals_decided, false) AS playoffs_complete",
    )


def missing_season_games(star: StarView) -> DataFrame:
    """Return regular-season games loaded without a season label, with their available details and total count."""
    games = star.games.filter(
        f"game_type = '{REGULAR_SEASON}' AND {is_blank('season_label')}"
    )
    participant_counts = aggregate(
        star.facts.join(games, GAME_ID, "left_semi"),
        [GAME_ID],
        f"count(DISTINCT {TEAM_ID}) AS teams_in_stats",
        f"count(DISTINCT {PERSON_ID}) AS players_in_stats",
    )
    enriched_games = games.join(participant_counts, GAME_ID, "left")
    for side in ("home_team", "away_team"):
        tricodes = star.teams.selectExpr(
            f"{TEAM_ID} AS {side}_id", f"team_tricode AS {side}"
        )
        enriched_games = enriched_games.join(tricodes, f"{side}_id", "left")
    defaults = {
        "home_team": "?",
        "away_team": "?",
        "teams_in_stats": 0,
        "players_in_stats": 0,
    }
    report = enriched_games.fillna(defaults).selectExpr(GAME_ID, "game_date", *defaults)
    return report.withColumn(
        "missing_games_count", games.selectExpr("count(*)").scalar()
    )


def _compute_overview(scores: DataFrame) -> DataFrame:
    return aggregate(
        filter_season_games(scores, REGULAR_SEASON),
        ["season_label"],
        f"count(DISTINCT {GAME_ID}) AS games",
        f"count(DISTINCT {TEAM_ID}) AS teams",
        "sum(score) AS total_points",
        f"{rounded_ratio('sum(score)', 'count(*)', 2)} AS avg_team_points",
    )


def _compute_standings(
    star: StarView, scores: DataFrame, every_opponent: bool = False
) -> DataFrame:
    regular_season_scores = filter_season_games(scores, REGULAR_SEASON)
    team_records = aggregate(
        (
            join_opponents(regular_season_scores)
            if every_opponent
            else compute_game_results(regular_season_scores)
        ),
        ["season_label", TEAM_ID],
        "count_if(score > opponent_score) AS wins",
        "count_if(score < opponent_score) AS losses",
        f"{rounded_ratio('sum(score)', 'count(*)', 2)} AS points_for",
        f"{rounded_ratio('sum(opponent_score)', 'count(*)', 2)} AS points_against",
    )
    order_by = ["wins DESC", "losses", "points_for DESC", "name", TEAM_ID]
    return team_records.join(get_team_names(star), TEAM_ID).selectExpr(
        "season_label",
        TEAM_ID,
        f"{row_number(['season_label'], order_by)} AS standing",
        "tricode",
        "name",
        "wins",
        "losses",
        "concat(wins, '-', losses) AS record",
        "points_for",
        "points_against",
    )
