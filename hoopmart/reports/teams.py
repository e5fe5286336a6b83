"""Team reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from hoopmart.functions.league import (
    FINALS_ROUND,
    PLAYOFFS,
    REGULAR_SEASON,
    WINS_FOR_TITLE,
    playoff_round,
    team_full_name,
)
from hoopmart.layouts.documents import flatten_documents
from hoopmart.layouts.view import StarView
from hoopmart.operators.frames import (
    aggregate,
    left_join_all,
    run_concurrently,
    with_global_aggregate,
)
from hoopmart.operators.ranking import top_k
from hoopmart.record import GAME_ID, PERSON_ID, TEAM_ID
from hoopmart.reports.games import (
    filter_season_games,
    sum_team_points,
    compute_team_scores,
)
from hoopmart.reports.measures import (
    HEADLINE_STATS,
    build_sorted_list_expr,
    per_game,
    build_rollup_exprs,
    totals,
)
from hoopmart.storage.staging import stage

TOP_PLAYERS_LIMIT = 10

_PLAYER_COLUMNS = (
    "player_name",
    "games",
    "total_points",
    "ppg",
    "total_assists",
    "apg",
    "total_rebounds",
    "rpg",
)


def get_team_names(star: StarView) -> DataFrame:
    """Return each team's id, ``tricode`` and full ``name``."""
    return star.teams.selectExpr(
        TEAM_ID, "team_tricode AS tricode", f"{team_full_name()} AS name"
    )


def teams_overview(star: StarView) -> DataFrame:
    """Return all-time regular-season leaders and the title count for each team with a regular-season game."""
    stat_lines = star.facts.join(_get_regular_season_games(star), GAME_ID)
    career_totals = aggregate(
        stat_lines, [TEAM_ID, PERSON_ID], *totals(["points", "assists"])
    )
    leaders = aggregate(
        career_totals.join(star.players, PERSON_ID, "left"),
        [TEAM_ID],
        f"{_build_leader_expr('points')} AS top_scorer",
        f"{_build_leader_expr('assists')} AS top_assist",
    )
    return (
        get_team_names(star)
        .join(leaders, TEAM_ID)
        .join(count_titles(star), TEAM_ID, "left")
        .fillna(0, ["titles"])
    )


def other_teams(star: StarView) -> DataFrame:
    """Return teams with no regular-season games, such as guest and all-star teams, and their total count."""
    # Use a left join: under a semi or anti join the optimizer would drop these aggregates and shuffle every fact row.
    fact_counts = aggregate(star.facts, [GAME_ID, TEAM_ID], "count(*) AS facts")
    league_teams = aggregate(
        fact_counts.join(_get_regular_season_games(star), GAME_ID),
        [TEAM_ID],
        "sum(facts) AS facts",
    )
    non_league_teams = (
        get_team_names(star)
        .join(league_teams, TEAM_ID, "left")
        .filter("facts IS NULL")
        .drop("facts")
    )
    return with_global_aggregate(non_league_teams, "other_teams_count", "count(*)")


def count_titles(star: StarView) -> DataFrame:
    """Count the seasons in which each team won at least four finals games. Tied games go to the lower team id."""
    winners = aggregate(
        _get_finals_scores(star),
        [GAME_ID, "season_label"],
        f"min_by({TEAM_ID}, struct(-score, {TEAM_ID})) AS {TEAM_ID}",
    )
    title_seasons = aggregate(
        winners, [TEAM_ID, "season_label"], "count(*) AS wins"
    ).filter(f"wins >= {WINS_FOR_TITLE}")
    return aggregate(title_seasons, [TEAM_ID], "count(*) AS titles")


def get_title_seasons(star: StarView) -> DataFrame:
    """Return the seasons in which a team outscored a finals opponent at least four times. Ties do not count as wins."""
    outscored_expr = (
        f"rank() OVER (PARTITION BY {GAME_ID} ORDER BY score) - 1 AS outscored"
    )
    finals_scores = (
        _get_finals_scores(star)
        .filter("season_label IS NOT NULL")
        .selectExpr("*", outscored_expr)
    )
    season_wins = aggregate(
        finals_scores, [TEAM_ID, "season_label"], "sum(outscored) AS finals_wins"
    )
    return season_wins.filter(f"finals_wins >= {WINS_FOR_TITLE}")


def get_team_top_players(star: StarView, k: int = TOP_PLAYERS_LIMIT) -> DataFrame:
    """Return each team's top ``k`` known players by all-time points, with totals and per-game averages."""
    return _rank_top_players(star, _aggregate_career_totals(star), k)


def compute_team_seasons(star: StarView) -> DataFrame:
    """Compute game counts and scoring statistics per known team and season."""
    return _aggregate_team_seasons(star, sum_team_points(star.facts))


def team_season_rosters(star: StarView) -> DataFrame:
    """Compute game counts, player counts and scoring statistics per team and season."""
    season_totals = aggregate(
        filter_season_games(star.facts_with_season()),
        [TEAM_ID, "season_label"],
        f"count(DISTINCT {GAME_ID}) AS games",
        f"count(DISTINCT {PERSON_ID}) AS players",
        *totals(["points"]),
    )
    return season_totals.selectExpr("*", per_game("points"))


def team_detail(star: StarView, team_id: int | None = None) -> DataFrame:
    """Return one nested row per team with its all-time totals, top players, seasons and title seasons.

    Pass ``team_id`` to limit the report to one team.
    """
    team_view = star.of_team(team_id)
    # Stage both aggregates: each is used by two report sections and is much smaller than the facts.
    scores, career_totals = run_concurrently(
        team_view.facts.sparkSession,
        [
            partial(stage, sum_team_points(team_view.facts)),
            partial(stage, _aggregate_career_totals(team_view)),
        ],
    )
    player_list_expr = build_sorted_list_expr(_PLAYER_COLUMNS, ["player_rank"])
    season_list_expr = build_sorted_list_expr(
        ["season_label", "games", "total_points", "ppg"], ["season_label"]
    )
    detail = left_join_all(
        get_team_names(team_view),
        [TEAM_ID],
        aggregate(scores, [TEAM_ID], "count(*) AS games_count"),
        aggregate(
            career_totals,
            [TEAM_ID],
            "count(*) AS players_count",
            *build_rollup_exprs(HEADLINE_STATS),
        ),
        aggregate(
            get_title_seasons(star),
            [TEAM_ID],
            "sort_array(collect_list(season_label), false) AS title_seasons",
        ),
        aggregate(
            _rank_top_players(team_view, career_totals, TOP_PLAYERS_LIMIT),
            [TEAM_ID],
            f"{player_list_expr} AS top_players",
        ),
        aggregate(
            _aggregate_team_seasons(team_view, scores),
            [TEAM_ID],
            f"reverse({season_list_expr}) AS seasons",
        ),
    )
    return detail.fillna(0).selectExpr(
        TEAM_ID,
        "tricode",
        "name AS full_name",
        "games_count",
        "players_count",
        *(f"total_{stat}" for stat in HEADLINE_STATS),
        *(per_game(stat, "games_count") for stat in HEADLINE_STATS),
        "coalesce(array_size(title_seasons), 0L) AS titles",
        *(
            f"coalesce({name}, array()) AS {name}"
            for name in ("title_seasons", "top_players", "seasons")
        ),
    )


def get_team_name_history(documents: DataFrame) -> DataFrame:
    """Return each name a team used in regular-season games and the years it was used.

    Only the document layout retains historical names.
    """
    group_columns = [TEAM_ID, "team_tricode", "team_city", "team_name"]
    stat_lines = flatten_documents(documents).filter(
        f"game_type = '{REGULAR_SEASON}' AND {TEAM_ID} IS NOT NULL"
    )
    return aggregate(
        stat_lines.fillna("", group_columns),
        group_columns,
        "sort_array(collect_set(year(game_date))) AS years",
        f"count(DISTINCT {GAME_ID}) AS games",
    )


def _aggregate_career_totals(star: StarView) -> DataFrame:
    return aggregate(
        star.facts, [TEAM_ID, PERSON_ID], "count(*) AS games", *totals(HEADLINE_STATS)
    )


def _rank_top_players(star: StarView, career_totals: DataFrame, k: int) -> DataFrame:
    player_names = star.players.selectExpr(PERSON_ID, "display_name AS player_name")
    candidates = career_totals.join(star.teams.selectExpr(TEAM_ID), TEAM_ID).join(
        player_names, PERSON_ID
    )
    top_players = top_k(
        candidates,
        [TEAM_ID],
        ["total_points DESC", "player_name", PERSON_ID],
        k,
        "player_rank",
    )
    with_rates = top_players.selectExpr("*", *map(per_game, HEADLINE_STATS))
    return with_rates.selectExpr(TEAM_ID, "player_rank", PERSON_ID, *_PLAYER_COLUMNS)


def _aggregate_team_seasons(star: StarView, scores: DataFrame) -> DataFrame:
    season_scores = scores.join(filter_season_games(star.games), GAME_ID)
    season_totals = aggregate(
        season_scores,
        [TEAM_ID, "season_label"],
        "count(*) AS games",
        "sum(score) AS total_points",
    )
    return season_totals.join(star.teams.selectExpr(TEAM_ID), TEAM_ID).selectExpr(
        "*", per_game("points")
    )


def _get_regular_season_games(star: StarView) -> DataFrame:
    return star.games.filter(f"game_type = '{REGULAR_SEASON}'")


def _get_finals_scores(star: StarView) -> DataFrame:
    return compute_team_scores(
        star.of_games_where(
            f"game_type = '{PLAYOFFS}' AND {playoff_round(GAME_ID)} = {FINALS_ROUND}"
        )
    )


def _build_leader_expr(stat: str) -> str:
    leader_expr = f"min(struct(-total_{stat}, display_name)) FILTER (WHERE display_name IS NOT NULL)"
    return f"coalesce(({leader_expr}).display_name, 'No data')"
