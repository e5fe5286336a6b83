"""Export stored stat lines in the batch load's raw input format: one column-oriented JSON line per game."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopmart.functions.json_text import to_json_string
from hoopmart.layouts.view import StarView
from hoopmart.operators.frames import aggregate, with_columns, evaluate_once
from hoopmart.operators.ordered import number_rows
from hoopmart.operators.ranking import row_number
from hoopmart.record import (
    BOX_SCORE_FIELDS,
    GAME_ID,
    PERSON_ID,
    SOURCE_FIELD_NAMES,
    TEAM_ID,
)
from hoopmart.storage.paths import escape_glob
from hoopmart.tables import build_struct_ddl

ROWS_PER_PIECE = 10_000
# Size tasks by row count, because a row's in-memory size is several times its shuffle size.
ROWS_PER_TASK = 50_000

_PLAYING_TIME_EXPR = (
    "IF(minutes_played_seconds > 0, "
    "concat(minutes_played_seconds div 60, ':', lpad(minutes_played_seconds % 60, 2, '0')), '')"
)
# Fields also returned as array columns, so callers can verify a line without parsing it.
_ARRAY_COLUMN_SOURCES = {
    "person_ids": PERSON_ID,
    "family_names": "family_name",
    "minutes": "minutes_raw",
    "points": "points",
}


def build_box_score_lines(star: StarView) -> DataFrame:
    """Build one JSON ``body`` per game. Row keys are assigned by team, then person; nulls become "" or 0."""
    return _with_line_metadata(_build_json_bodies(star))


def export_lines(star: StarView, path: str, compression: str = "gzip") -> DataFrame:
    """Write games as JSON Lines to a new directory and read them back in the ``build_box_score_lines`` schema.

    The batch load reads compressed files directly. Set ``compression`` to ``none`` for uncompressed output.
    """
    bodies_df = _build_json_bodies(star)
    bodies_df.write.text(path, compression)
    return _with_line_metadata(bodies_df.sparkSession.read.text(escape_glob(path)))


def _build_json_bodies(star: StarView) -> DataFrame:
    """Build each game's JSON line. Rows of large games are numbered, serialized and concatenated in bounded chunks.

    The single task that produces a game's line then only has to concatenate the chunks.
    """
    row_counts_df = aggregate(star.facts, [GAME_ID], "count(*) AS size")
    max_game_rows, total_rows = row_counts_df.selectExpr(
        "coalesce(max(size), 0)", "coalesce(sum(size), 0)"
    ).first()
    num_partitions = max(
        math.ceil(total_rows / ROWS_PER_TASK),
        row_counts_df.sparkSession.sparkContext.defaultParallelism,
    )
    stats_df = with_columns(
        star.facts, **{GAME_ID: _coalesce_to_default(GAME_ID)}
    ).join(star.players, PERSON_ID, "left")

    def build_export_rows(df: DataFrame) -> DataFrame:
        field_exprs = (
            f"{_coalesce_to_default(name)} AS {name}"
            for name in SOURCE_FIELD_NAMES
            if name != GAME_ID
        )
        return df.join(star.teams, TEAM_ID, "left").selectExpr(GAME_ID, *field_exprs)

    if max_game_rows <= ROWS_PER_PIECE:
        row_number_expr = f"{row_number([GAME_ID], [TEAM_ID, PERSON_ID])} AS number"
        games_df = _format_json_cells(
            build_export_rows(stats_df.repartition(num_partitions, GAME_ID)).selectExpr(
                "*", row_number_expr
            ),
            [GAME_ID],
        )
    else:
        numbered_df = number_rows(
            build_export_rows(stats_df), "number", [TEAM_ID, PERSON_ID], [GAME_ID]
        )
        numbered_df = numbered_df.selectExpr(
            "*", f"number div {ROWS_PER_PIECE} AS piece"
        ).repartition(num_partitions, GAME_ID, "piece")
        games_df = _concat_chunks(_format_json_cells(numbered_df, [GAME_ID, "piece"]))
    json_fields = ", ".join(
        f"""concat('"{source_field}":{{', cells[{index}], '}}')"""
        for index, source_field in enumerate(SOURCE_FIELD_NAMES.values())
    )
    return games_df.selectExpr(
        f"concat('{{', concat_ws(',', {json_fields}), '}}') AS body"
    )


def _with_line_metadata(bodies_df: DataFrame) -> DataFrame:
    """Add the game id, player row count and array columns to each JSON line."""
    field_types = {
        SOURCE_FIELD_NAMES[name]: f"map<string, {BOX_SCORE_FIELDS[name]}>"
        for name in (GAME_ID, *_ARRAY_COLUMN_SOURCES.values())
    }
    return evaluate_once(
        bodies_df.toDF("body"),
        "game",
        f"from_json(body, '{build_struct_ddl(field_types)}')",
    ).selectExpr(
        f"game.gameId['0'] AS {GAME_ID}",
        "bigint(size(game.gameId)) AS player_rows",
        *(
            f"map_values(game.{SOURCE_FIELD_NAMES[name]}) AS {alias}"
            for alias, name in _ARRAY_COLUMN_SOURCES.items()
        ),
        "body",
    )


def _coalesce_to_default(name: str) -> str:
    if name == "minutes_raw":
        return _PLAYING_TIME_EXPR
    return (
        f"coalesce({name}, '')"
        if BOX_SCORE_FIELDS[name] == "string"
        else f"coalesce({name}, 0)"
    )


def _format_json_cells(numbered_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate each group's numbered rows into ``cells``, one string of ``"key":value`` pairs per source field."""

    def serialize_field(name: str) -> str:
        json_value = (
            to_json_string(f"line.{name}")
            if BOX_SCORE_FIELDS[name] == "string"
            else f"string(line.{name})"
        )
        return f"array_join(transform(lines, line -> concat(line.label, {json_value})), ',')"

    row_struct = f"""struct(number, concat('"', number - 1, '":') AS label, {', '.join(SOURCE_FIELD_NAMES)})"""
    grouped_df = aggregate(
        numbered_df, group_keys, f"sort_array(collect_list({row_struct})) AS lines"
    )
    return evaluate_once(
        grouped_df,
        "cells",
        f"array({', '.join(map(serialize_field, SOURCE_FIELD_NAMES))})",
    ).drop("lines")


def _concat_chunks(chunks_df: DataFrame) -> DataFrame:
    """Merge each game's chunks into one row, concatenating each field's cells in chunk order."""
    field_expr = "array_join(transform(parts, part -> part.cells[index]), ',')"
    games_df = aggregate(
        chunks_df, [GAME_ID], "sort_array(collect_list(struct(piece, cells))) AS parts"
    )
    return evaluate_once(
        games_df, "cells", f"transform(parts[0].cells, (first, index) -> {field_expr})"
    )
