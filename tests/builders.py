"""Test data builders. All teams, players and games are fictional."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoopmart import tables
from hoopmart.ingest.records import RawInput
from hoopmart.layouts.view import StarView
from hoopmart.record import COUNT_COLUMNS, RECORD_FIELDS, REQUIRED_STRING_FIELDS
from hoopmart.sources.topics import FolderTopic
from hoopmart.storage.deliveries import CommitLog
from hoopmart.tables import Table

GAME = "0022400001"
OTHER_GAME = "0022400002"
NOON = datetime(2025, 1, 5, 12, tzinfo=UTC)


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(table.schema))
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the table's schema. Omitted columns are null."""
    rows = list(rows)
    return (
        spark.createDataFrame(make_arrow_table(table, rows))
        if rows
        else table.empty(spark)
    )


def make_df_from_tuples(
    spark: SparkSession, rows: Iterable[tuple], **columns: str
) -> DataFrame:
    return make_df(
        spark,
        Table("rows", columns),
        (dict(zip(columns, row, strict=True)) for row in rows),
    )


def entry(person=1, team=10, game=GAME, **members) -> dict:
    """Build one player's entry in a raw box score."""
    return {"gameId": game, "teamId": team, "personId": person, **members}


def make_box_score_line(*entries: dict) -> str:
    """Build a raw box-score line by encoding the entries as column-oriented JSON."""
    names = dict.fromkeys(name for row in entries for name in row)
    return json.dumps(
        {
            name: {
                str(index): row[name]
                for index, row in enumerate(entries)
                if name in row
            }
            for name in names
        }
    )


def lines(spark: SparkSession, *bodies: str) -> DataFrame:
    rows = (
        {"line_id": line_id, "source_file": "games.jsonl", "body": body}
        for line_id, body in enumerate(bodies, 1)
    )
    return make_df(spark, tables.BOX_SCORE_LINES, rows)


def make_schedule_entry(
    game=GAME, team=10, day="2025-01-05", matchup="AAA vs. BBB"
) -> dict:
    return {
        "GAME_ID": game,
        "GAME_DATE": day,
        "TEAM_ID": team,
        "TEAM_ABBREVIATION": "AAA",
        "MATCHUP": matchup,
    }


def make_season_file(
    content, name="games_2024-25_Regular_Season.json", folder="feed"
) -> dict:
    return {
        "folder": folder,
        "file_name": name,
        "body": content if isinstance(content, str) else json.dumps(content),
    }


def season_files(spark: SparkSession, *files: dict) -> DataFrame:
    return make_df(
        spark,
        tables.SEASON_FILES,
        ({"file_id": file_id, **file} for file_id, file in enumerate(files, 1)),
    )


def make_raw_input(
    spark: SparkSession, *bodies: str, schedule: list[dict] | None = None
) -> RawInput:
    schedule = (
        [make_schedule_entry(), make_schedule_entry(team=20, matchup="BBB @ AAA")]
        if schedule is None
        else schedule
    )
    return RawInput(
        lines(spark, *bodies), season_files(spark, make_season_file(schedule))
    )


def make_payload(person=1, team=10, game=GAME, **members) -> dict:
    return {
        **dict.fromkeys(RECORD_FIELDS),
        **dict.fromkeys(REQUIRED_STRING_FIELDS, ""),
        **dict.fromkeys(COUNT_COLUMNS, 0),
        "plus_minus_points": 0.0,
        "source_game_id": game,
        "source_team_id": team,
        "source_person_id": person,
        **members,
    }


def event(record=None, **envelope) -> str:
    defaults = {
        "event_id": "e",
        "event_type": "player_game_record",
        "schema_version": "1.0.0",
    }
    return json.dumps(
        {
            **defaults,
            "payload": make_payload() if record is None else record,
            **envelope,
        }
    )


def messages(
    spark: SparkSession,
    values: Mapping[int, str | None],
    table: Table = tables.EVENTS,
    **columns,
) -> DataFrame:
    rows = (
        {"msg_offset": offset, "msg_value": value, "msg_time": NOON, **columns}
        for offset, value in values.items()
    )
    return make_df(spark, table, rows)


def append_topic_file(
    topic: FolderTopic, values: Mapping[int, str | None], /, **columns
) -> None:
    """Append a single file to a topic, preserving the given offsets."""
    messages_df = messages(topic.spark, values, topic.table, **columns).coalesce(1)
    CommitLog(topic.spark, topic.path, topic.table).append(
        messages_df, label=repr((values, columns))
    )


def make_fact(game=GAME, team=10, person=1, **values) -> dict:
    key = {"source_game_id": game, "source_team_id": team, "source_person_id": person}
    return {
        **key,
        **dict.fromkeys(COUNT_COLUMNS, 0),
        "minutes_played_seconds": 600,
        **values,
    }


def make_game_facts(game: str, points_by_team: Mapping[int, int]) -> list[dict]:
    """Build fact rows for a game in which one player per team scores all of that team's points."""
    return [
        make_fact(game, team, person=team, points=points)
        for team, points in points_by_team.items()
    ]


def game_row(
    game=GAME,
    game_type="regular_season",
    season="2024-25",
    day=date(2025, 1, 5),
    **values,
) -> dict:
    return {
        "source_game_id": game,
        "game_type": game_type,
        "season_label": season,
        "game_date": day,
        **values,
    }


def team_row(team: int, **values) -> dict:
    names = {
        "team_city": f"City {team}",
        "team_name": "Owls",
        "team_tricode": f"T{team}",
        "team_slug": "owls",
    }
    return {"source_team_id": team, **names, **values}


def player_row(person: int, **values) -> dict:
    return {
        "source_person_id": person,
        "first_name": "",
        "family_name": "",
        "display_name": f"P{person}",
        **values,
    }


def star(spark: SparkSession, facts=(), games=(), teams=(), players=()) -> StarView:
    rows_by_table = {
        tables.FACTS: facts,
        tables.DIM_GAME: games,
        tables.DIM_TEAM: teams,
        tables.DIM_PLAYER: players,
    }
    return StarView(
        {
            table: make_df(spark, table, rows) for table, rows in rows_by_table.items()
        }.get
    )


def rows(df: DataFrame, *columns: str) -> list:
    """Collect a DataFrame as sorted tuples, or as sorted values for a single column. Nulls sort first."""
    selected_df = df.selectExpr(*columns) if columns else df
    sorted_rows = sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return (
        [row[0] for row in sorted_rows]
        if len(selected_df.columns) == 1
        else sorted_rows
    )
