"""Checks for key uniqueness, referential integrity and seed data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from hoopmart.functions.text import literal
from hoopmart.layouts import graph
from hoopmart.layouts.star import build_position_seed_rows
from hoopmart.layouts.view import StarView
from hoopmart.operators.frames import aggregate, union_all
from hoopmart.record import GAME_ID, STAT_LINE_KEY, PERSON_ID, TEAM_ID
from hoopmart.storage.store import Snapshot, TableStore
from hoopmart.tables import DIM_POSITION, Table


class MissingSeedError(RuntimeError):
    """Raised when a seed code is missing from the position dimension."""


def duplicate_keys(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return each source's duplicate stat-line keys, with the number of ``copies`` and distinct ``versions``."""
    value_columns = ("points", "assists", "rebounds_total")
    stat_lines = union_all(
        df.selectExpr(f"{literal(name)} AS source", *STAT_LINE_KEY, *value_columns)
        for name, df in sources.items()
    ).dropna(subset=list(STAT_LINE_KEY))
    versions = aggregate(
        stat_lines, ["source", *STAT_LINE_KEY, *value_columns], "count(*) AS copies"
    )
    key_counts = aggregate(
        versions,
        ["source", *STAT_LINE_KEY],
        "sum(copies) AS copies",
        "count(*) AS versions",
    )
    return key_counts.filter("copies > 1")


def key_health(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the total, null-key and duplicate-key rows in each table."""
    return union_all(_key_health(table, df) for table, df in table_dfs.items())


def orphans(star: StarView) -> DataFrame:
    """Return each non-null foreign key value that has no dimension row, with the number of rows referencing it."""
    positions = build_position_seed_rows(star.facts.sparkSession)
    foreign_keys = {
        "fact_game": (star.facts, GAME_ID, star.games, GAME_ID),
        "fact_team": (star.facts, TEAM_ID, star.teams, TEAM_ID),
        "fact_player": (star.facts, PERSON_ID, star.players, PERSON_ID),
        "fact_position": (star.facts, "position_code", positions, "position_code"),
        "game_home_team": (star.games, "home_team_id", star.teams, TEAM_ID),
        "game_away_team": (star.games, "away_team_id", star.teams, TEAM_ID),
    }
    return union_all(
        _find_orphan_keys(name, *foreign_key)
        for name, foreign_key in foreign_keys.items()
    )


def find_dangling_edges(snapshot: Snapshot) -> DataFrame:
    """Return each edge endpoint id that has no matching node. This is the graph equivalent of ``orphans``."""
    return union_all(
        _find_orphan_keys(
            f"{edge.name} to {node.name}",
            snapshot.read(edge),
            node.key[0],
            snapshot.read(node),
            node.key[0],
        )
        for edge in graph.EDGES
        for node in graph.NODES
        if node.key[0] in edge.key
    )


def seed_positions(store: TableStore) -> DataFrame:
    """Upsert the seed positions, verify that they were written, and return the position dimension."""
    positions = store.upsert(DIM_POSITION, build_position_seed_rows(store.spark))
    verify_seeds(positions)
    return positions


def find_missing_seeds(positions: DataFrame) -> DataFrame:
    return build_position_seed_rows(positions.sparkSession).join(
        positions, "position_code", "left_anti"
    )


def verify_seeds(positions: DataFrame) -> None:
    """Raise ``MissingSeedError`` if any seed code is missing from the position dimension."""
    missing_seed = find_missing_seeds(positions).first()
    if missing_seed:
        raise MissingSeedError(
            f"the position dimension lacks the code {missing_seed.position_code!r}"
        )


def position_usage(star: StarView, positions: DataFrame) -> DataFrame:
    """Return fact and player counts for every position code found in the dimension, facts or players."""
    occurrences = union_all(
        [
            positions.selectExpr(
                "position_code", "position_group", "'dimension' AS place"
            ),
            star.facts.selectExpr("position_code", "'fact' AS place"),
            star.players.selectExpr(
                "primary_position AS position_code", "'player' AS place"
            ),
        ]
    )
    return aggregate(
        occurrences.filter("position_code IS NOT NULL"),
        ["position_code"],
        "max(position_group) AS position_group",
        "bool_or(place = 'dimension') AS seeded",
        "count_if(place = 'fact') AS fact_rows",
        "count_if(place = 'player') AS players",
    )


def _key_health(table: Table, df: DataFrame) -> DataFrame:
    has_null_key = " OR ".join(f"{column} IS NULL" for column in table.key)
    return aggregate(
        df, table.key, "count(*) AS copies", f"{has_null_key} AS is_keyless"
    ).selectExpr(
        f"{literal(table.name)} AS table_name",
        "coalesce(sum(copies), 0) AS row_count",
        "coalesce(sum(IF(is_keyless, copies, 0)), 0) AS keyless_rows",
        "coalesce(sum(IF(is_keyless, 0, copies - 1)), 0) AS surplus_rows",
    )


def _find_orphan_keys(
    check_name: str,
    df: DataFrame,
    foreign_key: str,
    dimension: DataFrame,
    primary_key: str,
) -> DataFrame:
    """Count rows per orphaned key. Uses a left join because Spark would push an anti join below the aggregation."""
    key_counts = aggregate(
        df.filter(f"{foreign_key} IS NOT NULL"),
        [f"{foreign_key} AS value"],
        "count(*) AS row_count",
    )
    dimension_keys = dimension.selectExpr(f"{primary_key} AS value", "true AS is_known")
    orphan_keys = key_counts.join(dimension_keys, "value", "left").filter(
        "is_known IS NULL"
    )
    return orphan_keys.selectExpr(
        f"{literal(check_name)} AS check_name",
        "string(value) AS missing_value",
        "row_count",
    )
