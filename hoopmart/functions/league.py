"""League constants and SQL expressions for parsing game ids, matchups, names and playing time."""

from __future__ import annotations

from hoopmart.functions.text import (
    first_matching_label,
    let,
    lookup,
    is_full_match,
    trim_whitespace,
)

REGULAR_SEASON = "regular_season"
PLAYOFFS = "playoffs"

# Game type lookups, keyed by listing season type and by game id prefix.
GAME_TYPE_BY_SEASON_TYPE = {
    "Regular Season": REGULAR_SEASON,
    "Playoffs": PLAYOFFS,
    "Pre Season": "preseason",
    "All Star": "all_star",
    "PlayIn": "play_in",
}
GAME_TYPE_BY_ID_PREFIX = {
    "001": "preseason",
    "002": REGULAR_SEASON,
    "003": "all_star",
    "004": PLAYOFFS,
    "005": "play_in",
}
SEASON_TYPES = tuple(GAME_TYPE_BY_SEASON_TYPE)

# Position group for each known position code. An empty code means no position.
POSITION_GROUPS = {
    "G": "Backcourt",
    "F": "Frontcourt",
    "C": "Frontcourt",
    "G-F": "Hybrid",
    "F-C": "Hybrid",
    "": "Unknown",
}

# Playoff round names by round number.
ROUND_NAMES = {
    1: "First Round",
    2: "Conference Semifinals",
    3: "Conference Finals",
    4: "Finals",
}
FINALS_ROUND = 4
WINS_FOR_TITLE = 4

_CLOCK_PATTERN = r"(?<!\d)\d++:\d{1,2}"


def game_type(season_type: str, game_id: str) -> str:
    """Derive the game type from the listing's season type, falling back to the game id prefix, then ``unknown``."""
    type_from_prefix = lookup(
        f"left({game_id}, 3)", GAME_TYPE_BY_ID_PREFIX, default="unknown"
    )
    return (
        f"coalesce({lookup(season_type, GAME_TYPE_BY_SEASON_TYPE)}, {type_from_prefix})"
    )


def home_or_away(matchup: str) -> str:
    """Return ``home`` for ``AAA vs. BBB``, ``away`` for ``AAA @ BBB``, otherwise an empty string."""
    return first_matching_label(
        {"home": f"contains({matchup}, 'vs.')", "away": f"contains({matchup}, '@')"},
        default="",
    )


def playoff_round(game_id: str) -> str:
    """Extract the playoff round from the game id's eighth character; null for early seasons, which don't encode it."""
    return lookup(
        f"substring({game_id}, 8, 1)", {str(number): number for number in ROUND_NAMES}
    )


def position_group(code: str, default: str | None = None) -> str:
    """Map a position code to its group, or to ``default`` if the code is unknown."""
    return lookup(code, POSITION_GROUPS, default)


def game_team_key(game_id: str, team_id: str) -> str:
    """Build the composite key ``game:team``; null if either id is null."""
    return f"concat({game_id}, ':', CAST({team_id} AS string))"


def team_full_name(city: str = "team_city", name: str = "team_name") -> str:
    """Concatenate the city and team name, omitting the city if the name already contains it."""
    city, name = (trim_whitespace(f"coalesce({text}, '')") for text in (city, name))
    return (
        f"CASE WHEN {name} = '' THEN {city} WHEN contains(lower({name}), lower({city})) THEN {name} "
        f"ELSE concat({city}, ' ', {name}) END"
    )


def display_name(first_name: str, family_name: str, name_initial: str) -> str:
    """Build a player's display name from cleaned name parts, which are null or empty when unknown."""
    full_name = f"nullif(trim(concat_ws(' ', {first_name}, {family_name})), '')"
    return f"coalesce({full_name}, {name_initial}, 'Unknown Player')"


def parse_playing_seconds(minutes: str) -> str:
    """Parse trimmed playing time into seconds: strip hyphens, then use the first ``M:SS``, else whole minutes, else 0.

    For example, ``0:0-48`` becomes ``0:048`` and parses as four seconds. Values that overflow an int return 0.
    """
    clock = f"regexp_extract(bare, r'{_CLOCK_PATTERN}', 0)"
    minutes_part, seconds_part = (
        f"try_cast(substring_index(clock, ':', {index}) AS int)" for index in (1, -1)
    )
    total_seconds = (
        f"CASE WHEN clock <> '' THEN try_add(try_multiply({minutes_part}, 60), {seconds_part}) "
        f"WHEN {is_full_match('bare', '[0-9]+')} THEN try_multiply(try_cast(bare AS int), 60) END"
    )
    return let(
        "bare",
        f"replace({minutes}, '-', '')",
        let("clock", clock, f"coalesce({total_seconds}, 0)"),
    )


def playing_time_parse_status(minutes: str) -> str:
    """Return a status label describing how ``parse_playing_seconds`` interprets the trimmed text."""
    without_hyphens = f"replace({minutes}, '-', '')"
    status_conditions = {
        "blank": f"{minutes} = ''",
        "clock": is_full_match(minutes, _CLOCK_PATTERN),
        "repaired": f"{without_hyphens} RLIKE r'{_CLOCK_PATTERN}'",
        "minutes_only": is_full_match(without_hyphens, "[0-9]+"),
    }
    return first_matching_label(status_conditions, default="invalid")
