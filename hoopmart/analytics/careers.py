"""Player career analytics over chronologically ordered games.

Blank person ids are all stored as 0, so the facts can be heavily skewed on that key. ``OrderedGroups`` handles the
skew by splitting large groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopmart.functions.league import PLAYOFFS, REGULAR_SEASON
from hoopmart.functions.text import is_in
from hoopmart.layouts.view import StarView
from hoopmart.operators.frames import aggregate, join_skewed
from hoopmart.operators.ordered import OrderedGroups
from hoopmart.record import GAME_ID, STAT_LINE_KEY, PERSON_ID, TEAM_ID
from hoopmart.storage.staging import stage
from hoopmart.storage.staging import stage

RECENT_FORM_GAMES = 5


def rolling_form(star: StarView) -> DataFrame:
    """Return career points, rolling average points and rest days for each dated game a player played in."""
    game_log = (
        _group_career_games(star.facts.filter("minutes_played_seconds > 0"), star.games)
        .preceding("recent", "struct(game_date, points)", RECENT_FORM_GAMES - 1)
        .running_totals(game_number="1", career_points="points")
    )
    recent_points = " + ".join(
        f"coalesce(get(recent, {offset}).points, 0L)"
        for offset in range(RECENT_FORM_GAMES - 1)
    )
    return game_log.rows.selectExpr(
        *STAT_LINE_KEY,
        "game_date",
        "game_number",
        "points",
        "career_points",
        f"(points + {recent_points}) / (size(recent) + 1) AS form_points",
        "datediff(game_date, get(recent, 0).game_date) AS rest_days",
    )


def team_stints(star: StarView) -> DataFrame:
    """Group each player's dated regular-season and playoff games into stints of consecutive games with one team."""
    game_log = (
        _group_career_games(
            star.facts,
            star.games.filter(is_in("game_type", [REGULAR_SEASON, PLAYOFFS])),
        )
        .preceding("last_team", TEAM_ID, 1)
        .running_totals(stint_num=f"IF(get(last_team, 0) = {TEAM_ID}, 0, 1)")
    )
    stints = stage(
        aggregate(
            game_log.rows,
            [PERSON_ID, "int(stint_num) AS stint_num", TEAM_ID],
            "min(game_date) AS first_date",
            "max(game_date) AS last_date",
            "count(*) AS games",
            "sum(points) AS total_points",
        )
    )
    latest_stints = aggregate(stints, [PERSON_ID], "max(stint_num) AS stints")
    return join_skewed(stints, latest_stints, PERSON_ID).selectExpr(
        *stints.columns, "stint_num = stints AS is_current"
    )


def _group_career_games(facts: DataFrame, games: DataFrame) -> OrderedGroups:
    dated_facts = facts.join(games.filter("game_date IS NOT NULL"), GAME_ID).selectExpr(
        *STAT_LINE_KEY, "game_date", "points"
    )
    return OrderedGroups.of(
        stage(dated_facts), [PERSON_ID], ["game_date", GAME_ID, TEAM_ID]
    )
