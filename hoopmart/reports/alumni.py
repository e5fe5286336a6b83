"""Graph analyses along ``(Team)<-[REPRESENTED_TEAM]-(Player)-[PLAYED_IN]->(Game)``.

Unlike the team reports, these attribute a player's games to every team that the player ever represented.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopmart.functions.numbers import rounded_ratio
from hoopmart.layouts.view import StarView
from hoopmart.operators.frames import aggregate, with_columns, join_skewed
from hoopmart.operators.ranking import top_k
from hoopmart.record import GAME_ID, PERSON_ID, TEAM_ID
from hoopmart.reports.measures import (
    BOX_SCORE_STATS,
    HEADLINE_STATS,
    build_average_exprs,
    count_of,
    build_rollup_exprs,
    totals,
)

TOP_SCORERS_LIMIT = 10

# Window over a player's aggregated totals, which have at most one row per season and team.
_PLAYER_WINDOW = f"(PARTITION BY {PERSON_ID})"


def compute_team_game_totals(star: StarView) -> DataFrame:
    """Sum stats per game and team over all its past, present and future players, whichever team they played for.

    Stat lines are repartitioned by game before being exploded by each player's teams. A task then aggregates whole
    games instead of holding a partial aggregate for nearly every stat line and team. Very large games are still split.
    """
    edge_key = (PERSON_ID, TEAM_ID)
    player_teams = _join_team_and_player_names(
        _get_facts_with_season(star).selectExpr(*edge_key).distinct(), star
    ).selectExpr(*edge_key)
    teams_by_player = aggregate(
        player_teams, [PERSON_ID], f"collect_list({TEAM_ID}) AS teams"
    )
    stat_lines = join_skewed(
        _get_facts_with_season(star), teams_by_player, PERSON_ID
    ).select(GAME_ID, "teams", *map(count_of, BOX_SCORE_STATS))
    # The generator stops the aggregate from relying on this shuffle's partitioning, so AQE can split skewed partitions.
    rebalanced = stat_lines.hint("rebalance", GAME_ID).selectExpr(
        "inline_outer(array(struct(*)))"
    )
    exploded = rebalanced.selectExpr("*", f"explode(teams) AS {TEAM_ID}")
    game_totals = aggregate(
        exploded, [GAME_ID, TEAM_ID], *totals(BOX_SCORE_STATS)
    ).join(star.teams, TEAM_ID)
    return game_totals.selectExpr(
        GAME_ID, TEAM_ID, "team_name", *(f"total_{stat}" for stat in BOX_SCORE_STATS)
    )


def compute_player_season_totals(star: StarView) -> DataFrame:
    """Aggregate each player's full-season totals, then explode them to every team the player represented."""
    player_team_totals = aggregate(
        _get_facts_with_season(star),
        ["season_label", PERSON_ID, TEAM_ID],
        "count(*) AS games",
        *totals(HEADLINE_STATS),
    )
    season_totals = aggregate(
        player_team_totals.selectExpr(
            "*", f"collect_set({TEAM_ID}) OVER {_PLAYER_WINDOW} AS teams"
        ),
        ["season_label", PERSON_ID],
        "any_value(teams) AS teams",
        "sum(games) AS games_played",
        *build_rollup_exprs(HEADLINE_STATS),
    )
    exploded = season_totals.filter("season_label IS NOT NULL").selectExpr(
        "*", f"explode(teams) AS {TEAM_ID}"
    )
    return _join_team_and_player_names(exploded, star).selectExpr(
        "season_label",
        PERSON_ID,
        TEAM_ID,
        "player_name",
        "team_name",
        "games_played",
        *(f"total_{stat}" for stat in HEADLINE_STATS),
        *build_average_exprs("double"),
    )


def team_top_scorers(star: StarView, k: int = TOP_SCORERS_LIMIT) -> DataFrame:
    """Return the top ``k`` players who represented each team, ranked by career points across all teams."""
    player_team_totals = aggregate(
        _get_facts_with_season(star),
        [PERSON_ID, TEAM_ID],
        "count(*) AS games",
        "sum(points) AS points",
    )
    career_totals = with_columns(
        player_team_totals,
        games_played=f"sum(games) OVER {_PLAYER_WINDOW}",
        total_points=f"sum(points) OVER {_PLAYER_WINDOW}",
    )
    candidates = _join_team_and_player_names(career_totals, star)
    return top_k(
        candidates, [TEAM_ID], ["total_points DESC", PERSON_ID], k, "scorer_rank"
    ).selectExpr(
        TEAM_ID,
        "scorer_rank",
        PERSON_ID,
        "player_name",
        "games_played",
        "total_points",
        f"{rounded_ratio('total_points', 'games_played', 2)} AS avg_points",
    )


def _get_facts_with_season(star: StarView) -> DataFrame:
    return star.facts.join(star.games.selectExpr(GAME_ID, "season_label"), GAME_ID)


def _join_team_and_player_names(df: DataFrame, star: StarView) -> DataFrame:
    """Add team and player names, dropping rows whose team or player is missing from its dimension."""
    with_teams = df.join(star.teams.selectExpr(TEAM_ID, "team_name"), TEAM_ID)
    return with_teams.join(
        star.players.selectExpr(PERSON_ID, "display_name AS player_name"), PERSON_ID
    )
