"""Explicit schemas and merge rules for the raw inputs, topics and stored tables. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hoopmart.record import (
    GAME_FIELDS,
    GAME_ID,
    STAT_LINE_KEY,
    MEASURE_FIELDS,
    PERCENTAGE_COLUMNS,
    PERSON_ID,
    PLAYER_NAME_COLUMNS,
    TEAM_ID,
    TEAM_NAME_COLUMNS,
    get_field_types,
)

# Number of trailing game id digits ignored when partitioning. Live tables are updated every few seconds, so their
# partitions hold at most 1,000 games rather than 100,000, unless the initial backlog would leave most of those
# partitions nearly empty.
GAME_DIGITS, LIVE_GAME_DIGITS = 5, 3


def build_struct_ddl(fields: Mapping[str, str]) -> str:
    """Return the DDL for a struct with the given field names and types."""
    return (
        "struct<"
        + ", ".join(f"{name}: {data_type}" for name, data_type in fields.items())
        + ">"
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, merge rules and partitioning.

    An upsert keeps the latest row per ``key``, except that nulls never overwrite ``keep_known`` columns and
    ``keep_first`` columns retain their first stored value. Key columns may be nested field paths.

    Growing tables are partitioned so that write cost scales with the affected partitions: ``by_game`` if the key
    contains the game id, otherwise ``by_key`` (a hash of the key). Lowering ``game_digits`` makes writes cheaper but
    produces more files.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    keep_known: tuple[str, ...] = ()
    keep_first: tuple[str, ...] = ()
    format: str = "parquet"
    by_game: bool = False
    by_key: bool = False
    game_digits: int = GAME_DIGITS

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with this schema that the optimizer recognises as an empty relation."""
        null_columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in self.columns.items()
        )
        return spark.sql(f"SELECT {null_columns} WHERE false")


AUDIT_TIMESTAMP_FIELDS = {"created_at": "timestamp", "updated_at": "timestamp"}

BOX_SCORE_LINES = Table(
    "box_score_lines", {"line_id": "bigint", "source_file": "string", "body": "string"}
)
SEASON_FILES = Table(
    "season_files",
    {"file_id": "bigint", "folder": "string", "file_name": "string", "body": "string"},
)
FAILED_GAME_LINES = Table("failed_game_lines", {"body": "string"})

_MESSAGE_FIELDS = {
    "msg_offset": "bigint",
    "msg_key": "string",
    "msg_value": "string",
    "msg_time": "timestamp",
}
EVENTS = Table("player_game_events", _MESSAGE_FIELDS)
PARTITIONED_EVENTS = Table(
    "partitioned_events", {**_MESSAGE_FIELDS, "msg_partition": "int"}
)
# Sort key that orders messages across all partitions.
SOURCE_ORDER_TYPE = "struct<major: bigint, minor: int, step: bigint>"
ORDERED_EVENTS = Table(
    "placed_events", {**PARTITIONED_EVENTS.columns, "source_order": SOURCE_ORDER_TYPE}
)
DEDUPLICATED_EVENTS = Table(
    "deduplicated",
    {**ORDERED_EVENTS.columns, "event_id": "string", "is_replacement": "boolean"},
)
CHANGELOG = Table("totals_changelog", {"topic": "string", **_MESSAGE_FIELDS})

CONFERENCES = Table(
    "team_conferences",
    {"team_tricode": "string", "conference": "string"},
    key=("team_tricode",),
)

DIM_TEAM = Table(
    "dim_team", get_field_types(TEAM_ID, *TEAM_NAME_COLUMNS), key=(TEAM_ID,)
)
DIM_PLAYER = Table(
    "dim_player",
    {
        **get_field_types(PERSON_ID, *PLAYER_NAME_COLUMNS),
        "primary_position": "string",
        "jersey_number": "string",
    },
    key=(PERSON_ID,),
    by_key=True,
)
_GAME_ATTRIBUTES = {
    **get_field_types("game_type", "game_date", "season_label", "matchup_label"),
    "home_team_id": "bigint",
    "away_team_id": "bigint",
}
DIM_GAME = Table(
    "dim_game",
    {GAME_ID: "string", **_GAME_ATTRIBUTES},
    key=(GAME_ID,),
    keep_known=(*_GAME_ATTRIBUTES,),
    by_game=True,
)
DIM_DATE = Table(
    "dim_date",
    {
        "date_key": "int",
        "full_date": "date",
        "day_of_month": "int",
        "month_num": "int",
        "month_name": "string",
        "quarter_num": "int",
        "year_num": "int",
        "day_of_week_num": "int",
        "day_of_week_name": "string",
        "is_weekend": "boolean",
    },
    key=("date_key",),
)
DIM_POSITION = Table(
    "dim_position",
    {"position_code": "string", "position_group": "string"},
    key=("position_code",),
)
FACTS = Table(
    "fact_player_game_stats",
    {
        **get_field_types(*STAT_LINE_KEY, "position_code"),
        **{
            name: "decimal(5,4)" if name in PERCENTAGE_COLUMNS else "int"
            for name in MEASURE_FIELDS
        },
        **get_field_types("player_status_comment", "source_row_hash"),
        **AUDIT_TIMESTAMP_FIELDS,
    },
    key=STAT_LINE_KEY,
    keep_first=("created_at",),
    by_game=True,
)

DOCUMENT_SECTIONS = {
    "team": get_field_types(TEAM_ID, *TEAM_NAME_COLUMNS),
    "player": get_field_types(
        PERSON_ID, *PLAYER_NAME_COLUMNS, "position_code", "jersey_number"
    ),
    "stats": MEASURE_FIELDS,
}
DOCUMENTS = Table(
    "player_game_docs",
    {
        "doc_id": "bigint",
        **get_field_types(GAME_ID, *GAME_FIELDS),
        **{
            section: build_struct_ddl(fields)
            for section, fields in DOCUMENT_SECTIONS.items()
        },
        **get_field_types("player_status_comment", "source_row_hash"),
        **AUDIT_TIMESTAMP_FIELDS,
    },
    key=(GAME_ID, f"team.{TEAM_ID}", f"player.{PERSON_ID}"),
    keep_first=("doc_id", "created_at"),
    by_game=True,
)
