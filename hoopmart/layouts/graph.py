"""The property graph layout: one table per node label and edge type, so a graph pattern is a chain of equi-joins.

::

    (Player)-[PLAYED_IN {team, measures}]->(Game)-[ON_DATE]->(Date)
    (Player)-[REPRESENTED_TEAM]->(Team)    (Player)-[HAS_POSITION]->(Position)

Nodes and PLAYED_IN edges are upserted with their latest properties. The other edges are insert-only, which preserves a
player's history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from hoopmart.functions.dates import date_key
from hoopmart.functions.league import position_group
from hoopmart.functions.text import literal
from hoopmart.layouts import star
from hoopmart.layouts.view import StarView
from hoopmart.operators.frames import aggregate, with_columns, union_all
from hoopmart.operators.merge import LOAD_ORDER
from hoopmart.operators.ranking import last_known
from hoopmart.record import (
    GAME_ID,
    STAT_LINE_KEY,
    MEASURE_FIELDS,
    PERSON_ID,
    PLAYER_NAME_COLUMNS,
    TEAM_ID,
    get_field_types,
)
from hoopmart.storage.staging import Staging
from hoopmart.storage.store import Snapshot
from hoopmart.tables import (
    DIM_DATE,
    DIM_GAME,
    DIM_PLAYER,
    DIM_POSITION,
    DIM_TEAM,
    FACTS,
    Table,
)

PLAYER = Table(
    "node_player",
    get_field_types(PERSON_ID, *PLAYER_NAME_COLUMNS, "jersey_number"),
    key=(PERSON_ID,),
    by_key=True,
)
TEAM = Table("node_team", DIM_TEAM.columns, key=DIM_TEAM.key)
GAME = Table(
    "node_game",
    get_field_types(GAME_ID, "game_type", "season_label", "matchup_label", "game_date"),
    key=(GAME_ID,),
    keep_known=("game_date",),
    by_game=True,
)
DATE = Table("node_date", DIM_DATE.columns, key=DIM_DATE.key)
POSITION = Table("node_position", DIM_POSITION.columns, key=DIM_POSITION.key)

PLAYED_IN = Table(
    "edge_played_in",
    {
        **get_field_types(
            *STAT_LINE_KEY,
            "home_away",
            "position_code",
            *MEASURE_FIELDS,
            "player_status_comment",
        ),
        "updated_at": "timestamp",
    },
    key=STAT_LINE_KEY,
    by_game=True,
)
REPRESENTED_TEAM = Table(
    "edge_represented_team",
    get_field_types(PERSON_ID, TEAM_ID),
    key=(PERSON_ID, TEAM_ID),
    by_key=True,
)
HAS_POSITION = Table(
    "edge_has_position",
    get_field_types(PERSON_ID, "position_code"),
    key=(PERSON_ID, "position_code"),
    by_key=True,
)
ON_DATE = Table(
    "edge_on_date",
    {GAME_ID: "string", "date_key": "int"},
    key=(GAME_ID, "date_key"),
    by_game=True,
)

NODES = (PLAYER, TEAM, GAME, DATE, POSITION)
EDGES = (PLAYED_IN, REPRESENTED_TEAM, HAS_POSITION, ON_DATE)
TABLES = (*NODES, *EDGES)


def upserts(
    records: DataFrame, stored: Snapshot, loaded_at: datetime, staging: Staging
) -> dict[Table, DataFrame]:
    """Build the node and edge upserts. Both come from the same records, so there are no dangling edges."""
    lines = with_columns(
        records,
        position_code="coalesce(position_code, '')",
        date_key=date_key("game_date"),
        updated_at=literal(loaded_at),
    )
    dated_lines = lines.filter("date_key IS NOT NULL")
    return {
        PLAYED_IN: lines,
        REPRESENTED_TEAM: lines,
        HAS_POSITION: lines,
        ON_DATE: dated_lines,
        **build_node_upserts(records),
    }


def build_node_upserts(records: DataFrame) -> dict[Table, DataFrame]:
    """Build the node upserts, including every seed position whether or not it appears in the records."""
    seeds = star.build_position_seed_rows(records.sparkSession).selectExpr(
        "position_code"
    )
    codes = (
        records.selectExpr("coalesce(position_code, '') AS position_code")
        .union(seeds)
        .distinct()
    )
    positions = codes.selectExpr(
        "position_code", f"{position_group('position_code')} AS position_group"
    )
    return {
        PLAYER: records,
        TEAM: records,
        GAME: records,
        DATE: star.build_date_rows(records),
        POSITION: positions,
    }


def nodes(stored: Snapshot) -> DataFrame:
    """Union all node tables into one DataFrame of label, id, name and one descriptive property."""
    projections = {
        "Player": (PLAYER, "display_name", "jersey_number"),
        "Team": (TEAM, "team_name", "team_tricode"),
        "Game": (GAME, "matchup_label", "season_label"),
        "Date": (DATE, "CAST(full_date AS string)", "day_of_week_name"),
        "Position": (POSITION, "position_group", "NULL"),
    }
    return union_all(
        stored.read(table).selectExpr(
            f"'{label}' AS node_label",
            f"string({table.key[0]}) AS node_id",
            f"{name} AS name",
            f"{detail} AS detail",
        )
        for label, (table, name, detail) in projections.items()
    )


def edges(stored: Snapshot) -> DataFrame:
    """Union all edge tables into one DataFrame. PLAYED_IN edges include their team and main measures."""

    def select_edges(
        edge_type: str,
        table: Table,
        src: str,
        dst: str,
        team: str = "''",
        *properties: str,
    ) -> DataFrame:
        key_exprs = (
            f"string({src}) AS src",
            f"string({dst}) AS dst",
            f"string({team}) AS edge_team",
        )
        return stored.read(table).selectExpr(
            f"'{edge_type}' AS edge_type", *key_exprs, *properties
        )

    played_in_exprs = (
        "home_away",
        "minutes_played_seconds AS seconds_played",
        "points",
        "assists",
        "rebounds_total",
    )
    return union_all(
        [
            select_edges(
                "PLAYED_IN", PLAYED_IN, PERSON_ID, GAME_ID, TEAM_ID, *played_in_exprs
            ),
            select_edges("REPRESENTED_TEAM", REPRESENTED_TEAM, PERSON_ID, TEAM_ID),
            select_edges("HAS_POSITION", HAS_POSITION, PERSON_ID, "position_code"),
            select_edges("ON_DATE", ON_DATE, GAME_ID, "date_key"),
        ]
    )


def view(stored: Snapshot) -> StarView:
    """Expose PLAYED_IN edges as facts, attributed to the team on each edge, and nodes as dimensions.

    Columns that the graph does not store, such as a stat line's fingerprint, are null.
    """

    def conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
        missing = {
            name: f"CAST(NULL AS {dtype})"
            for name, dtype in table.columns.items()
            if name not in df.columns
        }
        return with_columns(df, **missing).selectExpr(*table.columns)

    readers = {
        FACTS: lambda: star.conform_to_fact_schema(stored.read(PLAYED_IN)),
        DIM_GAME: lambda: _get_games_with_teams(stored),
        DIM_TEAM: lambda: stored.read(TEAM),
        DIM_PLAYER: lambda: stored.read(PLAYER),
    }
    return StarView(
        lambda table: conform_to_schema(table, readers[table]()),
        lambda games: view(stored.near(games)),
    )


def _get_games_with_teams(stored: Snapshot) -> DataFrame:
    """Return the game nodes with home and away team ids derived from the PLAYED_IN edges."""
    game_rows = star.build_game_rows(stored.read_with_order(PLAYED_IN))
    game_teams = aggregate(
        game_rows, [GAME_ID], *last_known(["home_team_id", "away_team_id"], LOAD_ORDER)
    )
    return stored.read(GAME).join(game_teams, GAME_ID, "left")
