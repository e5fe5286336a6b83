"""SQL expressions for numeric parsing and exact rounding. Invalid input text never raises an error."""

from __future__ import annotations

from hoopmart.functions.text import is_blank, is_full_match, trim_whitespace

# HyperLogLog sketches use 2^14 registers, giving a standard error of 0.8%.
HLL_PRECISION_BITS = 14

_DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d{1,4})?"
_SHORT_DECIMAL_PATTERN = r"-?\d{1,9}(?:\.\d+)?"


def parse_integer(text: str) -> str:
    """Parse an optionally signed string of digits as a bigint; return null for any other input."""
    return f"IF({is_full_match(text, '[+-]?[0-9]+')}, try_cast({text} AS bigint), NULL)"


def parse_truncated_integer(text: str, integer_type: str) -> str:
    """Trim and parse a decimal string, truncating toward zero; return 0 if blank and null if invalid or out of range.

    The value is never cast to double, which would lose precision on 64-bit ids.
    """
    trimmed = trim_whitespace(text)
    decimal_value = (
        rf"try_cast(regexp_replace({trimmed}, r'\.\d*\z', '.0') AS decimal(38, 18))"
    )
    fallback = (
        f"CASE WHEN {is_blank(text)} THEN 0 "
        f"WHEN {is_full_match(trimmed, _DECIMAL_PATTERN)} THEN try_cast({decimal_value} AS {integer_type}) END"
    )
    return (
        f"IF({text} = '', 0, coalesce(try_cast({text} AS {integer_type}), {fallback}))"
    )


def parse_double_or_nan(text: str) -> str:
    """Trim and parse a decimal string as a double; return null if blank and NaN if invalid or non-finite."""
    value = f"try_cast({trim_whitespace(text)} AS double)"
    return (
        f"CASE WHEN {is_full_match(text, _SHORT_DECIMAL_PATTERN)} THEN CAST({text} AS double) WHEN {is_blank(text)} THEN NULL "
        f"WHEN {is_full_match(trim_whitespace(text), _DECIMAL_PATTERN)} AND abs({value}) < double('Infinity') THEN {value} "
        "ELSE double('NaN') END"
    )


def rounded_ratio(
    numerator: str, denominator: str, scale: int, result_type: str = "double"
) -> str:
    """Divide two integers, rounding half away from zero; return 0 if the denominator is 0 or null."""
    return f"CAST(coalesce(round(try_divide(CAST({numerator} AS decimal(20, 0)), {denominator}), {scale}), 0) AS {result_type})"


def distinct_sketch(value: str) -> str:
    """Aggregate the distinct non-null values into a mergeable HyperLogLog sketch."""
    return f"hll_sketch_agg({value}, {HLL_PRECISION_BITS})"
