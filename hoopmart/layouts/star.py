"""The star schema: one fact per stat line, and dimensions for teams, players, games, dates and positions.

Tables use the source's natural keys, so loads need no sequence or surrogate key lookup.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hoopmart.functions.dates import calendar_columns
from hoopmart.functions.league import POSITION_GROUPS
from hoopmart.functions.text import literal, is_in
from hoopmart.layouts.view import StarView
from hoopmart.operators.frames import with_columns
from hoopmart.operators.merge import SOURCE_ORDER
from hoopmart.record import PERCENTAGE_COLUMNS, TEAM_ID
from hoopmart.storage.staging import Staging
from hoopmart.storage.store import Snapshot
from hoopmart.tables import (
    DIM_DATE,
    DIM_GAME,
    DIM_PLAYER,
    DIM_POSITION,
    DIM_TEAM,
    FACTS,
    AUDIT_TIMESTAMP_FIELDS,
    Table,
)

TABLES = (FACTS, DIM_TEAM, DIM_PLAYER, DIM_GAME, DIM_DATE, DIM_POSITION)


def upserts(
    records: DataFrame, stored: Snapshot, loaded_at: datetime, staging: Staging
) -> dict[Table, DataFrame]:
    """Build the upserts for each table, backfilling the date and position dimensions if they do not exist."""
    game_dates = records.selectExpr("game_date")
    if not stored.has(DIM_DATE):
        game_dates = game_dates.union(stored.read(DIM_GAME).selectExpr("game_date"))
    updates = {
        FACTS: fact_rows(records, loaded_at),
        DIM_TEAM: build_team_rows(records),
        DIM_PLAYER: player_rows(records),
        DIM_GAME: build_game_rows(records),
        DIM_DATE: build_date_rows(game_dates),
    }
    return (
        updates
        if stored.has(DIM_POSITION)
        else {**updates, DIM_POSITION: build_position_seed_rows(stored.spark)}
    )


def view(stored: Snapshot) -> StarView:
    return StarView(stored.read, lambda games: view(stored.near(games)))


def fact_rows(records: DataFrame, loaded_at: datetime) -> DataFrame:
    return with_columns(
        conform_to_fact_schema(records),
        **dict.fromkeys(AUDIT_TIMESTAMP_FIELDS, literal(loaded_at)),
    )


def conform_to_fact_schema(lines: DataFrame) -> DataFrame:
    """Round measures to the fact table's types, and map a missing position to '' and an unrecognised one to null."""
    position = "coalesce(position_code, '')"
    return with_columns(
        lines,
        position_code=f"IF({is_in(position, POSITION_GROUPS)}, {position}, NULL)",
        plus_minus_points="try_cast(round(plus_minus_points) AS int)",
        **{
            name: f"try_cast({name} AS {FACTS.columns[name]})"
            for name in PERCENTAGE_COLUMNS
        },
    )


def build_team_rows(records: DataFrame) -> DataFrame:
    return records.selectExpr(*DIM_TEAM.columns, SOURCE_ORDER)


def player_rows(records: DataFrame) -> DataFrame:
    return records.selectExpr("*", "coalesce(position_code, '') AS primary_position")


def build_game_rows(records: DataFrame) -> DataFrame:
    """Add the home and away team ids. Each record sets at most one; the ``DIM_GAME`` merge rule combines them."""
    team_id_exprs = (
        f"IF(home_away = '{side}', {TEAM_ID}, NULL) AS {side}_team_id"
        for side in ("home", "away")
    )
    return records.selectExpr("*", *team_id_exprs)


def build_date_rows(games: DataFrame) -> DataFrame:
    """Build one date dimension row per distinct non-null game date."""
    game_dates = (
        games.filter("game_date IS NOT NULL").selectExpr("game_date").distinct()
    )
    return game_dates.selectExpr(*calendar_columns("game_date"))


def build_position_seed_rows(spark: SparkSession) -> DataFrame:
    values = ", ".join(
        f"({literal(code)}, {literal(group)})"
        for code, group in POSITION_GROUPS.items()
    )
    return spark.sql(
        f"SELECT inline(array({values})) AS ({', '.join(DIM_POSITION.columns)})"
    )
