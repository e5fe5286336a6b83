"""SQL expression helpers for literals, lookups and whitespace handling."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime

Constant = str | int | float | date | datetime | None

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_TRIM_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}+|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z"
)


def literal(value: Constant) -> str:
    """Render a Python value as a SQL literal, escaping quotes, backslashes and ``${variables}`` in strings."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_LTZ '{value.astimezone(UTC).isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, str):
        return (
            "'"
            + re.sub(r"['\\$]|[^\S ]", lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    return str(value)


def literal_array(values: Iterable[Constant]) -> str:
    return f"array({', '.join(map(literal, values))})"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def is_in(value: str, allowed: Iterable[Constant]) -> str:
    """Check whether the value is one of the allowed constants."""
    literals = ", ".join(map(literal, allowed))
    return f"({value} IN ({literals}))" if literals else "false"


def lookup(
    value: str, mapping: Mapping[Constant, Constant], default: Constant = None
) -> str:
    """Build a CASE expression that looks up the value in a small static mapping."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(result)}" for key, result in mapping.items()
    )
    return f"CASE {value} {branches} ELSE {literal(default)} END"


def first_matching_label(
    conditions: Mapping[str, str], default: str | None = None
) -> str:
    """Return the label of the first true condition, or ``default`` if none match."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(default)} END"


def all_matching_labels(conditions: Mapping[str, str]) -> str:
    """Return an array of the labels of all true conditions."""
    labels = ", ".join(
        f"IF({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"array_compact(array({labels}))"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    # Fast path: most values are ASCII and already trimmed, and checking for that is much cheaper than the regex.
    has_unpadded_ends = f"{text} >= '!' AND substring({text}, -1) >= '!'"
    is_trimmed_ascii = f"{text} = '' OR ({has_unpadded_ends} AND length({text}) = octet_length({text}))"
    return f"IF({is_trimmed_ascii}, {text}, regexp_replace({text}, r'{_TRIM_PATTERN}', ''))"


def is_not_blank(text: str) -> str:
    """Check whether the text contains a non-whitespace character."""
    return f"({text} IS NOT NULL AND {text} RLIKE r'[^{_WHITESPACE_PATTERN}]')"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only whitespace."""
    return f"(NOT {is_not_blank(text)})"


def normalize_whitespace(text: str) -> str:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return f"trim(regexp_replace({text}, r'{_WHITESPACE_PATTERN}+', ' '))"


def is_full_match(text: str, pattern: str) -> str:
    """Check whether the entire text matches the regular expression."""
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"
