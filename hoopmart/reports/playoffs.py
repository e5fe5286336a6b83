"""Playoff series, rounds, brackets and winners.

Each season has a single bracket, so window partitions over a season's series stay small regardless of warehouse size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopmart.functions.league import (
    FINALS_ROUND,
    PLAYOFFS,
    ROUND_NAMES,
    WINS_FOR_TITLE,
    playoff_round,
)
from hoopmart.functions.text import first_matching_label, lookup
from hoopmart.layouts.view import StarView
from hoopmart.operators.frames import aggregate, with_columns
from hoopmart.operators.ranking import row_number, top_k
from hoopmart.record import GAME_ID, TEAM_ID
from hoopmart.reports.games import (
    filter_season_games,
    build_game_matchups,
    compute_team_scores,
)
from hoopmart.reports.teams import get_team_names

SERIES_KEY = ("season_label", "series_key")
SERIES_SCORE_COLUMNS = ("team_one_id", "team_two_id", "team_one_wins", "team_two_wins")
# Aggregate over a season's series (requires round_num): true if its first finals series has a winner.
FINALS_DECIDED_EXPR = f"min_by({WINS_FOR_TITLE} IN (team_one_wins, team_two_wins), IF(round_num = {FINALS_ROUND}, series_key, NULL))"

_SEASON_WINDOW = "(PARTITION BY season_label)"


def playoff_series(star: StarView) -> DataFrame:
    """Group playoff games into series and count each team's wins."""
    return aggregate_series(get_playoff_games(star)).drop("first_game")


def compute_playoff_rounds(star: StarView, conferences: DataFrame) -> DataFrame:
    """Return the round of each series and whether it was inferred."""
    return with_rounds(
        aggregate_series(get_playoff_games(star)), star, conferences
    ).selectExpr(
        *SERIES_KEY,
        "round_num",
        f"{lookup('round_num', ROUND_NAMES)} AS round_name",
        "round_num IS DISTINCT FROM parsed_round AS inferred",
    )


def playoff_winner(star: StarView) -> DataFrame:
    """Return each season's playoff winner with its team name."""
    winners = get_last_game_winners(get_playoff_games(star)).join(
        get_team_names(star), TEAM_ID
    )
    return winners.selectExpr(
        "season_label", TEAM_ID, "tricode", "name", GAME_ID, "game_date"
    )


def playoff_bracket(star: StarView, conferences: DataFrame) -> DataFrame:
    """Assign each series a bracket position: West on the left, East on the right and the finals in the middle."""
    side_conditions = {
        "finals": f"round_num = {FINALS_ROUND}",
        "left": "conference_one = 'West'",
        "right": "conference_one = 'East'",
    }
    bracket_series = with_columns(
        with_rounds(aggregate_series(get_playoff_games(star)), star, conferences),
        side=first_matching_label(side_conditions),
        playoffs_complete=f"coalesce({FINALS_DECIDED_EXPR} OVER {_SEASON_WINDOW}, false)",
    )
    return bracket_series.selectExpr(
        *SERIES_KEY,
        "side",
        f"CASE side WHEN 'left' THEN round_num WHEN 'right' THEN {FINALS_ROUND} - round_num ELSE 1 END AS column_num",
        f"{row_number(['season_label', 'side', 'round_num'], ['series_key'])} AS slot",
        "round_num",
        *SERIES_SCORE_COLUMNS,
        "playoffs_complete",
    ).filter("side IN ('left', 'right') OR (side = 'finals' AND slot = 1)")


def get_playoff_games(star: StarView, scores: DataFrame | None = None) -> DataFrame:
    """Return matchups of known teams in playoff games with a season label, reusing ``scores`` if provided."""
    if scores is None:
        # Playoff games are a small subset, so filter the facts before any aggregation or shuffle.
        scores = compute_team_scores(star.of_games_where(f"game_type = '{PLAYOFFS}'"))
    playoff_scores = filter_season_games(scores, PLAYOFFS)
    return build_game_matchups(
        playoff_scores.join(star.teams.selectExpr(TEAM_ID), TEAM_ID),
        ["season_label", "game_date"],
    )


def aggregate_series(games: DataFrame) -> DataFrame:
    """Group games into series by the game id's first nine characters if it encodes a round, otherwise by team pair.

    Series with more than two teams are dropped because their game ids are unreliable.
    """
    keyed_games = with_columns(
        games.filter("teams = 2"), parsed_round=playoff_round(GAME_ID)
    ).selectExpr(
        "*",
        f"IF(parsed_round IS NULL, concat(one.id, '-', two.id), left({GAME_ID}, 9)) AS series_key",
    )
    series = aggregate(
        keyed_games,
        SERIES_KEY,
        "max(parsed_round) AS parsed_round",
        "min(one.id) AS team_one_id",
        "max(two.id) AS team_two_id",
        "count_if(one.score > two.score) AS team_one_wins",
        "count_if(two.score > one.score) AS team_two_wins",
        "count(*) AS games",
        "max(game_date) AS latest_game_date",
        f"min(struct(game_date, {GAME_ID})) AS first_game",
        "min(one.id) = max(one.id) AND min(two.id) = max(two.id) AS same_teams",
    )
    return series.filter("same_teams").drop("same_teams")


def with_rounds(
    all_series: DataFrame, star: StarView, conferences: DataFrame
) -> DataFrame:
    """Add ``round_num`` and both teams' conferences.

    If any game id in a season does not encode a round, rounds are inferred backwards from the finals. An East-West
    series is the finals. A finalist's latest series within its conference is the conference final. The latest other
    series won by each conference finalist is a semifinal. All remaining series are first round. A series with a null
    date is treated as the latest.
    """
    team_conferences = star.teams.join(
        conferences.filter("conference IN ('East', 'West')"), "team_tricode"
    )
    for side in ("one", "two"):
        conference_lookup = team_conferences.selectExpr(
            f"{TEAM_ID} AS team_{side}_id", f"conference AS conference_{side}"
        )
        all_series = all_series.join(conference_lookup, f"team_{side}_id", "left")

    enriched_series = with_columns(
        all_series,
        sides="array(team_one_id, team_two_id)",
        winner="CASE sign(team_one_wins - team_two_wins) WHEN 1 THEN team_one_id WHEN -1 THEN team_two_id END",
        recency="struct(latest_game_date IS NULL, latest_game_date, series_key)",
        is_open="parsed_round IS NULL AND conference_one = conference_two",
        is_finals=f"conference_one <> conference_two AND bool_or(parsed_round IS NULL) OVER {_SEASON_WINDOW}",
    )
    with_finalists = with_columns(
        enriched_series,
        finalists=f"max_by(sides, IF(is_finals, first_game, NULL)) OVER {_SEASON_WINDOW}",
    )
    with_conference_finals = with_columns(
        with_finalists,
        conference_final="max_by(struct(series_key, sides), IF(is_open AND arrays_overlap(sides, finalists), recency, "
        "NULL)) OVER (PARTITION BY season_label, conference_one)",
    )
    with_qualifiers = with_columns(
        with_conference_finals,
        qualifier="IF(is_open AND series_key <> conference_final.series_key "
        "AND array_contains(conference_final.sides, winner), recency, NULL)",
    )
    round_expr = (
        f"CASE WHEN is_finals THEN {FINALS_ROUND} WHEN parsed_round IS NOT NULL THEN parsed_round "
        "WHEN series_key = conference_final.series_key THEN 3 "
        "WHEN qualifier = max(qualifier) OVER (PARTITION BY season_label, winner) THEN 2 ELSE 1 END"
    )
    return with_qualifiers.selectExpr(*all_series.columns, f"{round_expr} AS round_num")


def get_last_game_winners(games: DataFrame) -> DataFrame:
    """Return the winner of each season's highest-id game, if it has exactly two teams. Ties go to the lower team id."""
    return (
        top_k(games, ["season_label"], [f"{GAME_ID} DESC"], 1, "recency")
        .filter("teams = 2")
        .selectExpr(
            "season_label",
            f"IF(one.score >= two.score, one.id, two.id) AS {TEAM_ID}",
            GAME_ID,
            "game_date",
        )
    )
