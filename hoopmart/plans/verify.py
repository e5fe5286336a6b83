"""Warehouse-wide integrity checks equivalent to database constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopmart.layouts import graph, star
from hoopmart.operators.frames import aggregate, union_all
from hoopmart.quality import keys
from hoopmart.reports.summaries import PLAYER_SEASON_SUMMARY, TEAM_GAME_SUMMARY
from hoopmart.storage.staging import stage
from hoopmart.tables import DIM_POSITION
from hoopmart.warehouse import GRAPH, LAYOUTS, STAR, Warehouse


def verify_warehouse(warehouse: Warehouse) -> DataFrame:
    """Check unique keys, foreign keys, edge endpoints and position seeds; return a violation count per failed check."""
    snapshots = {name: warehouse.store(name).snapshot() for name in LAYOUTS}
    table_dfs = {
        table: snapshots[name].read(table)
        for name, layout in LAYOUTS.items()
        for table in layout.TABLES
    }
    table_dfs |= {
        table: warehouse.summaries.read(table)
        for table in (TEAM_GAME_SUMMARY, PLAYER_SEASON_SUMMARY)
    }
    key_violation_exprs = (
        "concat(table_name, ' key') AS check_name",
        "keyless_rows + surplus_rows AS row_count",
    )
    violations = [
        keys.key_health(table_dfs).selectExpr(*key_violation_exprs),
        keys.orphans(star.view(snapshots[STAR])),
        keys.find_dangling_edges(snapshots[GRAPH]),
    ]
    for layout, position_table in ((STAR, DIM_POSITION), (GRAPH, graph.POSITION)):
        if snapshots[layout].has(position_table):
            missing_seeds = keys.find_missing_seeds(table_dfs[position_table])
            violations.append(
                missing_seeds.selectExpr(
                    f"'{position_table.name} seeds' AS check_name", "1L AS row_count"
                )
            )
    return stage(
        aggregate(
            union_all(violations).filter("row_count > 0"),
            ["check_name"],
            "sum(row_count) AS row_count",
        )
    )
