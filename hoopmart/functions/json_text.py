"""Strict JSON parsing and canonical JSON serialization using Spark built-in functions."""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from hoopmart.functions.text import let, literal

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'complaint')"
# Final field of the envelope that wraps the input. The name is random so the input cannot forge the envelope's end.
_END_SENTINEL = f"closed_{uuid4().hex}"
_WRITE_NULLS_OPTION = "'ignoreNullFields', 'false'"

# Number literals that may not survive a round trip through a double: those with an exponent, a long fraction, a
# trailing zero or eight digits before the decimal point, and negative zero.
_LOSSY_NUMBER_PATTERN = (
    r"[.eE-](?:(?<=\d\.)(?:\d{4}|\d\d?0(?!\d)|(?<=\d{8}\.))|(?<=\d[eE])|(?<=-)0[^.])"
)
# Captures the text up to the next number outside a string (group 1) and the number itself (group 2).
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)'

# Patterns for JSON values that are guaranteed to parse as each data type.
_SIMPLE_VALUE_PATTERNS = {
    "string": r'"[^"\\]*+(?:\\.[^"\\]*+)*+"',
    "int": r"-?\d{1,9}+",
    "bigint": r"-?\d{1,18}+",
    "double": r"-?\d{1,18}+(?:\.\d{1,18}+)?+",
}


def build_simple_object_pattern(schema: Mapping[str, str | Mapping]) -> str:
    """Build a regex for JSON objects with exactly these fields, in order, each null or a simple value of its type.

    The regex never backtracks and is much faster than parsing, but a match does not guarantee well-formed JSON.
    """
    patterns = (
        (
            f"(?>{_SIMPLE_VALUE_PATTERNS[dtype]}|null)"
            if isinstance(dtype, str)
            else build_simple_object_pattern(dtype)
        )
        for dtype in schema.values()
    )
    return (
        r"\{"
        + ", ?+".join(
            f'"{name}": ?+{pattern}'
            for name, pattern in zip(schema, patterns, strict=True)
        )
        + r"\}"
    )


def parse_strict_json(text: str, value_type: str) -> str:
    """Parse the text as ``value_type``, returning null unless it is exactly one well-formed JSON value of that shape.

    A field with a type mismatch becomes null without affecting other fields. On its own, ``from_json`` returns partial
    results for truncated input and ignores trailing content, so the input is wrapped in an envelope whose sentinel
    field is only reached after a complete value. If the parser flags a corrupt record, a second, schemaless parse
    distinguishes type mismatches from syntax errors.
    """
    envelope = f"""concat('{{"items":[', {text}, '],"{_END_SENTINEL}":true}}')"""
    envelope_schema = (
        f"items array<{value_type}>, {_END_SENTINEL} boolean, complaint string"
    )
    is_well_formed = (
        f"parsed.complaint IS NULL OR try_parse_json({envelope}) IS NOT NULL"
    )
    value = f"IF(parsed.{_END_SENTINEL} AND size(parsed.items) = 1 AND ({is_well_formed}), get(parsed.items, 0), NULL)"
    return let(
        "parsed",
        f"from_json({envelope}, '{envelope_schema}', {_STRICT_JSON_OPTIONS})",
        value,
    )


def preserve_number_literals(text: str) -> str:
    """Rewrite JSON so that numbers keep their original formatting when read as strings.

    Spark reads ``1.50`` into a string column as ``1.5``. Numbers are quoted only in the rare inputs with such a literal.
    """
    quoted = f"""regexp_replace({text}, r'{_NEXT_NUMBER_PATTERN}', '$1"$2"')"""
    return f"IF({text} RLIKE r'{_LOSSY_NUMBER_PATTERN}', {quoted}, {text})"


def variant_string_value(variant: str) -> str:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return (
        f"IF(schema_of_variant({variant}) = 'STRING', CAST({variant} AS string), NULL)"
    )


def variant_integer_text(variant: str) -> str:
    """Cast an integer or string variant to string; return null for fractional numbers and all other values."""
    return f"IF(schema_of_variant({variant}) IN ('BIGINT', 'STRING'), CAST({variant} AS string), NULL)"


def to_json_string(text: str) -> str:
    """Serialize text as a quoted JSON string."""
    return f"btrim(to_json(array({text})), '[]')"


def to_json_with_nulls(struct: str) -> str:
    """Serialize a struct to JSON, including null fields."""
    return f"to_json({struct}, map({_WRITE_NULLS_OPTION}))"


def to_ascii_json(struct: str) -> str:
    """Serialize a struct to compact, printable-ASCII JSON with explicit nulls and lowercase ``\\uxxxx`` escapes."""
    serialized = f"to_json({struct}, map({_WRITE_NULLS_OPTION}, 'writeNonAsciiCharacterAsCodePoint', 'true'))"
    del_char = literal("\x7f")
    tokens = r"regexp_extract_all(json, r'\\u.{4}|\\.|[^\\]+', 0)"
    normalized = rf"array_join(transform({tokens}, piece -> IF(startswith(piece, r'\u'), lower(piece), piece)), '')"
    return let(
        "json",
        rf"replace({serialized}, {del_char}, r'\u007f')",
        rf"IF(contains(json, r'\u'), {normalized}, json)",
    )
