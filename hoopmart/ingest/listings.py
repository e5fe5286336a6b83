"""Parse season listings, which contain the scheduled games with their dates and matchups.

Each listing covers one *slice*: a season and season type, both encoded in the file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopmart.functions.json_text import variant_integer_text, parse_strict_json
from hoopmart.functions.league import SEASON_TYPES
from hoopmart.functions.numbers import parse_integer
from hoopmart.functions.text import literal, lookup
from hoopmart.operators.frames import evaluate_once
from hoopmart.operators.ranking import top_k
from hoopmart.tables import build_struct_ddl

SLICE_KEY = ("season_label", "season_type")
LISTING_ORDER = ("file_id", "row_pos")
LISTING_COLUMNS = ("game_id", "game_date", "team_id", "team_abbreviation", "matchup")

# File suffixes in priority order: an array of rows, one columnar object per line, a single columnar object.
ROW_FORM, LINES_FORM, COLUMNAR_FORM = FILE_FORMS = (".json", ".jsonl", "_columnar.json")

_SEASON_TYPE_PATTERN = "|".join(
    season_type.replace(" ", "_") for season_type in SEASON_TYPES
)
_FILE_NAME_PATTERN = rf"r'\Agames_(\d{{4}}-\d\d)_({_SEASON_TYPE_PATTERN})({'|'.join(FILE_FORMS).replace('.', '[.]')})\z'"
_ROW_SCHEMA = build_struct_ddl(
    {
        name.upper(): "variant" if name == "team_id" else "string"
        for name in LISTING_COLUMNS
    }
)


def listing_file_stem(
    season_label: str = "season_label", season_type: str = "season_type"
) -> str:
    """Build an expression for a slice's file name without its suffix."""
    return f"concat('games_', {season_label}, '_', replace({season_type}, ' ', '_'))"


def listing_rows(files_df: DataFrame) -> DataFrame:
    """Return one row per object in listings that are complete JSON arrays. Other files are silently skipped.

    Slice filters are pushed down to the file names, so files for other slices are not parsed.
    """
    parsed_array = parse_strict_json("body", "array<variant>")
    elements_df = (
        _filter_listing_files(files_df)
        .filter(f"file_form = {literal(ROW_FORM)}")
        .selectExpr(
            "file_id",
            *SLICE_KEY,
            f"posexplode(coalesce({parsed_array}, {_parse_elements_individually('body')})) AS (row_pos, element)",
        )
    )
    return (
        evaluate_once(elements_df, "listed", f"try_cast(element AS {_ROW_SCHEMA})")
        .filter("listed IS NOT NULL")
        .selectExpr(
            *LISTING_ORDER,
            *SLICE_KEY,
            "listed.GAME_ID AS game_id",
            "listed.GAME_DATE AS game_date",
            f"{parse_integer(variant_integer_text('listed.TEAM_ID'))} AS team_id",
            "listed.TEAM_ABBREVIATION AS team_abbreviation",
            "listed.MATCHUP AS matchup",
        )
    )


def get_expected_games(files_df: DataFrame) -> DataFrame:
    """Return distinct game ids per folder and slice, using only the highest-priority file even if it is malformed."""
    format_priority = lookup(
        "file_form", {suffix: rank for rank, suffix in enumerate(FILE_FORMS)}
    )
    preferred_df = top_k(
        _filter_listing_files(files_df),
        ["folder", *SLICE_KEY],
        [format_priority],
        1,
        "preference",
    )
    is_jsonl = f"file_form = {literal(LINES_FORM)}"
    documents_df = preferred_df.selectExpr(
        "folder",
        *SLICE_KEY,
        "file_form",
        rf"explode(IF({is_jsonl}, split(body, r'\n'), array(body))) AS text",
    )
    extract_ids = "try_cast({} AS array<struct<GAME_ID: string>>).GAME_ID".format
    ids_from_rows = f"IF({is_jsonl}, NULL, IF(listing IS NULL, {extract_ids(_parse_elements_individually('text'))}, {extract_ids('listing')}))"
    ids_from_columns = (
        "map_values(try_variant_get(listing, '$.GAME_ID', 'map<string, string>'))"
    )
    return (
        evaluate_once(documents_df, "listing", parse_strict_json("text", "variant"))
        .selectExpr(
            "folder",
            *SLICE_KEY,
            f"explode(coalesce({ids_from_rows}, {ids_from_columns})) AS game_id",
            "file_form",
        )
        .filter("game_id IS NOT NULL")
        .distinct()
    )


def _parse_elements_individually(text: str) -> str:
    """Parse each object in a JSON array as a variant. Fallback for the rare case of an object with duplicate keys."""
    element_schema = build_struct_ddl(
        {name.upper(): "variant" for name in LISTING_COLUMNS}
    )
    element_expr = f"IF(startswith(written, '{{'), to_variant_object(from_json(written, '{element_schema}')), NULL)"
    return f"transform({parse_strict_json(text, 'array<string>')}, written -> {element_expr})"


def _filter_listing_files(files_df: DataFrame) -> DataFrame:
    return files_df.filter(f"file_name RLIKE {_FILE_NAME_PATTERN}").selectExpr(
        "*",
        f"regexp_extract(file_name, {_FILE_NAME_PATTERN}, 1) AS season_label",
        f"replace(regexp_extract(file_name, {_FILE_NAME_PATTERN}, 2), '_', ' ') AS season_type",
        f"regexp_extract(file_name, {_FILE_NAME_PATTERN}, 3) AS file_form",
    )
