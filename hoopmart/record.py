"""Record schema: one player's stat line for one team in one game. All loads and events share these fields."""

from __future__ import annotations

GAME_ID = "source_game_id"
TEAM_ID = "source_team_id"
PERSON_ID = "source_person_id"
STAT_LINE_KEY = (GAME_ID, TEAM_ID, PERSON_ID)

TEAM_NAME_COLUMNS = ("team_city", "team_name", "team_tricode", "team_slug")
PLAYER_NAME_COLUMNS = (
    "first_name",
    "family_name",
    "display_name",
    "name_initial",
    "player_slug",
)

MEASURE_FIELDS = {
    "minutes_played_seconds": "int",
    "field_goals_made": "int",
    "field_goals_attempted": "int",
    "field_goals_percentage": "double",
    "three_pointers_made": "int",
    "three_pointers_attempted": "int",
    "three_pointers_percentage": "double",
    "free_throws_made": "int",
    "free_throws_attempted": "int",
    "free_throws_percentage": "double",
    "rebounds_offensive": "int",
    "rebounds_defensive": "int",
    "rebounds_total": "int",
    "assists": "int",
    "steals": "int",
    "blocks": "int",
    "turnovers": "int",
    "fouls_personal": "int",
    "points": "int",
    "plus_minus_points": "double",
}
COUNT_COLUMNS = tuple(
    name for name, data_type in MEASURE_FIELDS.items() if data_type == "int"
)
SHOT_TYPES = ("field_goals", "three_pointers", "free_throws")
PERCENTAGE_COLUMNS = tuple(f"{shot}_percentage" for shot in SHOT_TYPES)

# Stat line fields available from the box score alone.
BOX_SCORE_FIELDS = {
    GAME_ID: "string",
    TEAM_ID: "bigint",
    **dict.fromkeys(TEAM_NAME_COLUMNS, "string"),
    PERSON_ID: "bigint",
    **dict.fromkeys(PLAYER_NAME_COLUMNS, "string"),
    "position_code": "string",
    "player_status_comment": "string",
    "jersey_number": "string",
    "minutes_raw": "string",
    **MEASURE_FIELDS,
}

# Fields added from the season listings.
GAME_FIELDS = {
    "game_type": "string",
    "season_label": "string",
    "game_date": "date",
    "matchup_label": "string",
    "home_away": "string",
}

RECORD_FIELDS = {**BOX_SCORE_FIELDS, **GAME_FIELDS, "source_row_hash": "string"}

REQUIRED_STRING_FIELDS = (
    *TEAM_NAME_COLUMNS,
    "first_name",
    "family_name",
    "display_name",
)
REQUIRED_FIELDS = (
    *STAT_LINE_KEY,
    *REQUIRED_STRING_FIELDS,
    *COUNT_COLUMNS,
    "plus_minus_points",
)


def _to_camel_case(name: str) -> str:
    head, *rest = name.split("_")
    return head + "".join(word.capitalize() for word in rest)


# Maps each record field to its source field in the raw box-score document, in document order.
SOURCE_FIELD_NAMES = {
    GAME_ID: "gameId",
    TEAM_ID: "teamId",
    **{name: _to_camel_case(name) for name in TEAM_NAME_COLUMNS},
    PERSON_ID: "personId",
    "first_name": "firstName",
    "family_name": "familyName",
    "name_initial": "nameI",
    "player_slug": "playerSlug",
    "position_code": "position",
    "player_status_comment": "comment",
    "jersey_number": "jerseyNum",
    "minutes_raw": "minutes",
    **{
        name: _to_camel_case(name)
        for name in MEASURE_FIELDS
        if name != "minutes_played_seconds"
    },
}


def get_field_types(*names: str) -> dict[str, str]:
    """Return a mapping of the given record fields to their data types."""
    return {name: RECORD_FIELDS[name] for name in names}
