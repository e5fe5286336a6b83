"""Parse raw box-score lines into typed rows.

Each line holds one game as column-oriented JSON: ``{"gameId": {"0": ..., "1": ...}, "points": {"0": ...}, ...}``.
Lines are parsed and validated independently, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopmart.functions import league
from hoopmart.functions.json_text import preserve_number_literals, parse_strict_json
from hoopmart.functions.numbers import parse_double_or_nan, parse_truncated_integer
from hoopmart.functions.text import (
    first_matching_label,
    is_blank,
    is_not_blank,
    let,
    literal_array,
    is_full_match,
    trim_whitespace,
)
from hoopmart.operators.frames import aggregate, with_columns, evaluate_once
from hoopmart.record import (
    BOX_SCORE_FIELDS,
    GAME_ID,
    REQUIRED_STRING_FIELDS,
    SOURCE_FIELD_NAMES,
)
from hoopmart.tables import Table, build_struct_ddl

ROW_ORDER = ("line_id", "row_key")
WHOLE_LINE_ROW_KEY = -1

QUARANTINE = Table(
    "box_score_rejects",
    {
        "line_id": "bigint",
        "row_key": "int",
        "source_file": "string",
        "reason": "string",
        "bad_fields": "array<string>",
        "raw_content": "string",
    },
    key=("source_file", *ROW_ORDER),
    by_key=True,
)

# The expression that cleans a cell for each data type, and the SQL function that detects a numeric parse failure.
_CLEANING_RULES = {
    "string": trim_whitespace("cell"),
    "bigint": parse_truncated_integer("cell", "bigint"),
    "int": parse_truncated_integer("cell", "int"),
    "double": parse_double_or_nan("cell"),
}
_PARSE_FAILURE_CHECKS = {"bigint": "isnull", "int": "isnull", "double": "isnan"}
# Source fields grouped by data type. The game id is excluded because it passes through unchanged.
_FIELDS_BY_TYPE = {
    dtype: [
        name
        for name in SOURCE_FIELD_NAMES
        if BOX_SCORE_FIELDS[name] == dtype and name != GAME_ID
    ]
    for dtype in _CLEANING_RULES
}
_CELL_ORDER = [GAME_ID, *(name for names in _FIELDS_BY_TYPE.values() for name in names)]
_ROW_KEYS_EXPR = "array_distinct(map_keys(game.gameId))"


def parse_lines(lines_df: DataFrame, fields: Sequence[str] = (GAME_ID,)) -> DataFrame:
    """Add a ``game`` struct with a map of row key to raw string per source field (null for non-object fields).

    ``game`` itself is null unless the line is a complete JSON object.
    """
    game_schema = build_struct_ddl(
        {SOURCE_FIELD_NAMES[name]: "map<string, string>" for name in fields}
    )
    return evaluate_once(
        lines_df,
        "game",
        parse_strict_json(preserve_number_literals("body"), game_schema),
    )


def sorted_row_keys() -> str:
    """Build an expression for the original row key strings of a parsed ``game``, sorted numerically."""
    parsed_keys = (
        f"transform({_ROW_KEYS_EXPR}, key -> struct({_row_key_expr()}, key AS key))"
    )
    return f"sort_array(filter({parsed_keys}, entry -> entry.row_key IS NOT NULL)).key"


def flatten(
    lines_df: DataFrame,
    fields: Sequence[str] = tuple(SOURCE_FIELD_NAMES),
    strict: bool = False,
) -> DataFrame:
    """Return one row of raw strings per line and row key. Malformed lines are skipped, or fail the job if ``strict``."""
    cell_exprs = (f"get(cells, {index}) AS {name}" for index, name in enumerate(fields))
    return (
        _explode_player_entries(lines_df, fields, strict)
        .filter("line_problem IS NULL")
        .selectExpr(*ROW_ORDER, *cell_exprs)
    )


def validate_lines(lines_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse, clean and validate lines in a single pass, returning one row per player entry or malformed line.

    Invalid rows have ``reason`` and ``raw_content`` set; split the result with ``get_valid_records`` and
    ``get_rejected_records``. If ``strict``, a malformed line fails the job. All input columns except ``body`` are kept.
    """
    typed_df = evaluate_once(
        _explode_player_entries(lines_df, _CELL_ORDER, strict),
        "typed",
        _typed_cells_expr(),
    )
    field_exprs = _record_field_exprs()
    bad_fields = _unparseable_fields_expr()
    row_error = first_matching_label(
        {
            "no_game_id": is_blank(field_exprs[GAME_ID]),
            "bad_number": f"size({bad_fields}) > 0",
        }
    )
    raw_row = f"to_json(map_from_arrays({literal_array(map(SOURCE_FIELD_NAMES.get, _CELL_ORDER))}, cells))"
    return typed_df.selectExpr(
        "*", f"coalesce(line_problem, {row_error}) AS reason"
    ).selectExpr(
        *_get_line_metadata_columns(lines_df),
        "row_key",
        *(f"{field_exprs[name]} AS {name}" for name in BOX_SCORE_FIELDS),
        "reason",
        f"IF(reason = 'bad_number', sort_array({bad_fields}), array()) AS bad_fields",
        f"IF(reason IS NOT NULL, coalesce(bad_line, {raw_row}), NULL) AS raw_content",
    )


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the rejection columns."""
    return validated_df.filter("reason IS NULL").drop(
        "reason", "bad_fields", "raw_content"
    )


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows and lines in the quarantine schema. A line-level reject has row key -1."""
    return validated_df.filter("reason IS NOT NULL").selectExpr(*QUARANTINE.columns)


def clean_lines(lines_df: DataFrame) -> DataFrame:
    """Return the valid typed rows, without deduplicating or adding game fields."""
    return get_valid_records(validate_lines(lines_df))


def audit_playing_time(lines_df: DataFrame) -> DataFrame:
    """Report the parsed seconds, parse status and row count for each distinct raw playing time value."""
    trimmed_minutes = f"coalesce({trim_whitespace('minutes_raw')}, '') AS minutes_raw"
    return aggregate(
        flatten(lines_df, ["minutes_raw"]), [trimmed_minutes], "count(*) AS source_rows"
    ).selectExpr(
        "minutes_raw",
        f"{league.parse_playing_seconds('minutes_raw')} AS minutes_played_seconds",
        f"{league.playing_time_parse_status('minutes_raw')} AS outcome",
        "source_rows",
    )


def _typed_cells_expr() -> str:
    """Build an expression that converts a row's ``cells`` into one array of cleaned values per data type.

    Inlining the rules for each field would make the generated method too large for the JVM to compile.
    """
    array_exprs = []
    for dtype, names in _FIELDS_BY_TYPE.items():
        cells = f"slice(cells, {_CELL_ORDER.index(names[0]) + 1}, {len(names)})"
        array_exprs.append(
            f"transform({cells}, cell -> {_CLEANING_RULES[dtype]}) AS {dtype}s"
        )
    return f"struct({', '.join(array_exprs)})"


def _record_field_exprs() -> dict[str, str]:
    """Map each record field to the expression that derives it from the ``typed`` cells."""
    exprs = {GAME_ID: "get(cells, 0)"}
    for dtype, names in _FIELDS_BY_TYPE.items():
        exprs |= {
            name: _with_default(name, f"typed.{dtype}s[{index}]")
            for index, name in enumerate(names)
        }
    exprs["display_name"] = league.display_name(
        exprs["first_name"], exprs["family_name"], exprs["name_initial"]
    )
    exprs["minutes_played_seconds"] = league.parse_playing_seconds(exprs["minutes_raw"])
    return exprs


def _unparseable_fields_expr() -> str:
    """Build an expression listing the numeric fields whose ``typed`` cell failed to parse."""
    failures_by_type = (
        f"filter({literal_array(_FIELDS_BY_TYPE[dtype])}, (name, index) -> {failure_check}(typed.{dtype}s[index]))"
        for dtype, failure_check in _PARSE_FAILURE_CHECKS.items()
    )
    return f"concat({', '.join(failures_by_type)})"


def _with_default(name: str, value: str) -> str:
    """Apply the field's default to blank values. Blank integers are already parsed as 0."""
    if name in REQUIRED_STRING_FIELDS:
        return f"coalesce({value}, '')"
    if BOX_SCORE_FIELDS[name] == "string":
        return f"IF({value} = '', NULL, {value})"
    return f"coalesce({value}, 0)" if name == "plus_minus_points" else value


def _get_line_metadata_columns(lines_df: DataFrame) -> list[str]:
    return [name for name in lines_df.columns if name != "body"]


def _explode_player_entries(
    lines_df: DataFrame, fields: Sequence[str], strict: bool
) -> DataFrame:
    """Explode lines into one row of raw ``cells`` per player. A malformed line yields one row with ``line_problem``."""
    is_malformed = f"game.gameId IS NULL AND {is_not_blank('body')}"
    line_error = "IF(game IS NULL, 'bad_json', 'no_game_id')"
    if strict:
        line_error = f"raise_error(concat('malformed box-score line ', line_id, ' of ', source_file, ': ', {line_error}))"
    games_df = parse_lines(lines_df, [GAME_ID, *fields]).selectExpr(
        "*",
        f"IF({is_malformed}, string({line_error}), NULL) AS line_problem",
        f"IF({is_malformed}, body, NULL) AS bad_line",
    )
    explode_expr = f"inline_outer({_transpose_to_rows([SOURCE_FIELD_NAMES[name] for name in fields])})"
    entries_df = games_df.selectExpr(
        *_get_line_metadata_columns(lines_df), "line_problem", "bad_line", explode_expr
    )
    return with_columns(
        entries_df, row_key=f"IF(line_problem IS NULL, row_key, {WHOLE_LINE_ROW_KEY})"
    ).filter("row_key IS NOT NULL")


def _transpose_to_rows(source_fields: list[str]) -> str:
    """Transpose a game's columns into an array of rows, each with its ``row_key`` and ``cells``."""
    field_maps = (
        f"array({', '.join(f'game.{source_field}' for source_field in source_fields)})"
    )
    # Reparse a line to extract scalar values only if it has a non-object field.
    reparsed = f"from_json({preserve_number_literals('body')}, 'map<string, string>')"
    scalar_values = (
        f"IF(exists({field_maps}, field -> field IS NULL), {reparsed}, NULL)"
    )
    # Fall back to per-key lookups only when a field's row keys, or their order, differ from the game id field's.
    columns = (
        f"zip_with({field_maps}, {literal_array(source_fields)}, (field, source) -> "
        "CASE WHEN field IS NULL THEN array_repeat(line.plain[source], size(line.keys)) "
        "WHEN map_keys(field) = line.keys THEN map_values(field) "
        "ELSE transform(line.keys, key -> field[key]) END)"
    )
    row = (
        f"struct({_row_key_expr()}, transform(columns, cells -> cells[index]) AS cells)"
    )
    rows = f"transform({_ROW_KEYS_EXPR}, (key, index) -> {row})"
    return let(
        "columns",
        let(
            "line",
            f"struct({_ROW_KEYS_EXPR} AS keys, {scalar_values} AS plain)",
            columns,
        ),
        rows,
    )


def _row_key_expr() -> str:
    """Parse ``key`` as an int row key, or null if invalid. If keys differ only in leading zeros, keep the shortest."""
    is_shorter_equivalent = "length(other) < length(key) AND other <> '' AND lpad(other, length(key), '0') = key"
    is_duplicate = (
        f"key LIKE '0_%' AND exists({_ROW_KEYS_EXPR}, other -> {is_shorter_equivalent})"
    )
    return f"IF({is_full_match('key', '[0-9]+')} AND NOT ({is_duplicate}), try_cast(key AS int), NULL) AS row_key"
