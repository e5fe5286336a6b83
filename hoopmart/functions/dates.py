"""SQL expressions for dates, UTC timestamps and season labels, independent of the session time zone and locale."""

from __future__ import annotations

from hoopmart.functions.text import is_full_match, trim_whitespace

SEASON_START_MONTH = 10

_DATE_PATTERN = r"(?!0000)\d{4}-\d{1,2}-\d{1,2}"
_UTC_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ"


def parse_strict_date(text: str) -> str:
    """Parse the entire string as ``YYYY-MM-DD``, or return null if invalid. Month and day may have one digit."""
    return f"IF({is_full_match(text, _DATE_PATTERN)}, try_cast({text} AS date), NULL)"


def parse_date_prefix(text: str) -> str:
    """Parse the first ten characters of the trimmed string as a date, ignoring any trailing time component."""
    return parse_strict_date(f"left({trim_whitespace(text)}, 10)")


def parse_utc_timestamp(text: str) -> str:
    """Parse the entire string as a ``YYYY-MM-DDTHH:MM:SSZ`` timestamp, or return null if invalid."""
    return f"IF({is_full_match(text, _UTC_TIMESTAMP_PATTERN)}, try_cast({text} AS timestamp_ltz), NULL)"


def format_utc_midnight(date: str) -> str:
    """Format a date as ``YYYY-MM-DDT00:00:00Z``."""
    return f"concat(CAST({date} AS string), 'T00:00:00Z')"


def truncate_to_utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds(unix_seconds({timestamp}) - pmod(unix_seconds({timestamp}), 3600))"


def date_key(date: str) -> str:
    """Convert a date to a ``yyyymmdd`` integer key."""
    return f"(year({date}) * 10000 + month({date}) * 100 + day({date}))"


def calendar_columns(date: str) -> list[str]:
    """Return the date dimension's column expressions. Weekdays are numbered 1 (Monday) to 7 (Sunday)."""
    return [
        f"{date_key(date)} AS date_key",
        f"{date} AS full_date",
        f"day({date}) AS day_of_month",
        f"month({date}) AS month_num",
        f"date_format({date}, 'MMMM') AS month_name",
        f"quarter({date}) AS quarter_num",
        f"year({date}) AS year_num",
        f"weekday({date}) + 1 AS day_of_week_num",
        f"date_format({date}, 'EEEE') AS day_of_week_name",
        f"weekday({date}) >= 5 AS is_weekend",
    ]


def season_label(start_year: str) -> str:
    """Build a season label, such as ``2009-10``, from its start year."""
    return f"concat({start_year}, '-', lpad(({start_year} + 1) % 100, 2, '0'))"


def season_of_date(date: str) -> str:
    """Return the season label for a date. Seasons run from October to September."""
    return season_label(
        f"year({date}) - IF(month({date}) < {SEASON_START_MONTH}, 1, 0)"
    )


def season_start_year(label: str) -> str:
    """Extract the start year from a season label."""
    return f"try_cast(left({label}, 4) AS int)"
