"""Normalize box-score service payloads into a uniform line format, without cleaning values or shuffling."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopmart.functions.json_text import parse_strict_json
from hoopmart.functions.text import literal, literal_array
from hoopmart.ingest.box_scores import sorted_row_keys, parse_lines
from hoopmart.operators.frames import evaluate_once
from hoopmart.record import BOX_SCORE_FIELDS, SOURCE_FIELD_NAMES
from hoopmart.tables import build_struct_ddl

_SOURCE_FIELDS = list(SOURCE_FIELD_NAMES.values())


def extract_game_ids(lines_df: DataFrame) -> DataFrame:
    """Return ``line_id`` and ``game_id`` for each well-formed line with rows, using the game id of its first row."""
    games_df = parse_lines(lines_df).selectExpr(
        "line_id", f"game.gameId[get({sorted_row_keys()}, 0)] AS game_id"
    )
    return games_df.filter("game_id IS NOT NULL")


def normalize_lines(payloads_df: DataFrame) -> DataFrame:
    """Normalize the ``body`` of well-formed lines, adding a ``player_rows`` count and the sorted ``filled_fields``.

    The new body has exactly the source fields, each with row keys "0", "1" and so on. Values keep their JSON type.
    Scalars are repeated for every row. Missing fields default to "" (strings) or 0 and are listed in ``filled_fields``.
    """
    field_maps = (
        f"array({', '.join(f'game.{source_field}' for source_field in _SOURCE_FIELDS)})"
    )
    scalar_values = f"from_json(body, '{build_struct_ddl(dict.fromkeys(_SOURCE_FIELDS, 'variant'))}')"
    # Reparse only lines with a non-object field, to distinguish scalar values from missing fields.
    reparse_if_needed = (
        f"IF(exists({field_maps}, cells -> cells IS NULL), {{}}, {{}})".format
    )
    missing_fields = f"sort_array(array_except({literal_array(_SOURCE_FIELDS)}, json_object_keys(body)))"
    df = payloads_df
    for name, expr in {
        "game": parse_strict_json(
            "body",
            build_struct_ddl(dict.fromkeys(_SOURCE_FIELDS, "map<string, variant>")),
        ),
        "row_keys": sorted_row_keys(),
        "plain": reparse_if_needed(scalar_values, "NULL"),
        "filled_fields": reparse_if_needed(missing_fields, "array()"),
    }.items():
        df = evaluate_once(df, name, expr)
    metadata_columns = (name for name in payloads_df.columns if name != "body")
    return df.selectExpr(
        *metadata_columns,
        "bigint(size(row_keys)) AS player_rows",
        "filled_fields",
        f"{_normalized_body_expr()} AS body",
    )


def _normalized_body_expr() -> str:
    field_structs = []
    for name, source_field in SOURCE_FIELD_NAMES.items():
        default_json = literal('""' if BOX_SCORE_FIELDS[name] == "string" else "0")
        scalar_json = f"IF(array_contains(filled_fields, '{source_field}'), {default_json}, to_json(plain.{source_field}))"
        field_structs.append(
            f"struct('{source_field}' AS name, game.{source_field} AS cells, {scalar_json} AS everywhere)"
        )
    values = """CASE WHEN field.cells IS NULL THEN array_repeat(field.everywhere, size(row_keys))
        WHEN map_keys(field.cells) = row_keys THEN transform(map_values(field.cells), cell -> to_json(cell))
        ELSE transform(row_keys, key -> to_json(field.cells[key])) END"""
    cells = f"""array_join(transform({values}, (text, row) -> concat('"', row, '":', coalesce(text, 'null'))), ',')"""
    json_fields = f"""transform(array({', '.join(field_structs)}), field -> concat('"', field.name, '":{{', {cells}, '}}'))"""
    return f"concat('{{', array_join({json_fields}, ','), '}}')"
