"""Keep the summary tables in sync with the star schema and the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopmart.functions.text import first_matching_label
from hoopmart.layouts import star
from hoopmart.layouts.view import StarView
from hoopmart.operators.frames import aggregate, union_all
from hoopmart.plans.bucketing import BucketedStar
from hoopmart.record import GAME_ID
from hoopmart.reports import summaries
from hoopmart.reports.measures import build_average_exprs
from hoopmart.reports.summaries import (
    PLAYER_SEASON_KEY,
    PLAYER_SEASON_SUMMARY,
    TEAM_GAME_SUMMARY,
)
from hoopmart.storage.staging import Staging, stage
from hoopmart.storage.store import TableStore
from hoopmart.tables import DIM_GAME
from hoopmart.warehouse import STAR, Warehouse

_SOURCE_VERSION_KEY = "star_version"
_SUM_COLUMNS = (
    "games_played",
    *(f"total_{stat}" for stat in summaries.PLAYER_SEASON_STATS),
)


def refresh_summaries(warehouse: Warehouse) -> None:
    """Rebuild both summary tables from one snapshot of the star schema and replace them atomically.

    If a bucketed copy exists, it is refreshed first and used to join facts and games without a shuffle.
    """
    snapshot = warehouse.store(STAR).snapshot()
    bucketed = BucketedStar(warehouse)
    view = star.view(snapshot)
    if bucketed.exists():
        bucketed.refresh(source=snapshot)
        view = bucketed.view()
    with warehouse.summaries.change() as txn:
        txn.replace(TEAM_GAME_SUMMARY, summaries.team_game_totals(view))
        txn.replace(PLAYER_SEASON_SUMMARY, summaries.player_season_totals(view))
        txn.note(_SOURCE_VERSION_KEY, snapshot.version.number)


def summary_counts(warehouse: Warehouse) -> DataFrame:
    """Return each summary table's row count and total points. Both cover the same facts, so the points must match."""
    snapshot = warehouse.summaries.snapshot()
    return union_all(
        snapshot.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            "coalesce(sum(total_points), 0) AS total_points",
        )
        for table in (TEAM_GAME_SUMMARY, PLAYER_SEASON_SUMMARY)
    )


def refresh_incrementally(warehouse: Warehouse) -> DataFrame:
    """Update both summaries from the games loaded since the last refresh and return the player-season changes."""
    store = warehouse.store(STAR)
    with Staging(warehouse.spark) as staging, warehouse.summaries.change() as txn:
        old_snapshot = store.snapshot(txn.before.note(_SOURCE_VERSION_KEY, 0))
        new_snapshot = store.snapshot()
        changed_games = staging.stage(
            new_snapshot.loaded_since(old_snapshot, DIM_GAME).selectExpr(GAME_ID)
        )
        before = star.view(old_snapshot).of_games(changed_games)
        after = star.view(new_snapshot).of_games(changed_games)

        deltas = staging.stage(player_season_deltas(before, after))
        affected_partitions = txn.before.partitions_of(PLAYER_SEASON_SUMMARY, deltas)
        changes = stage(
            player_season_changes(
                txn.before.read(PLAYER_SEASON_SUMMARY, affected_partitions), deltas
            )
        )
        upserts = changes.filter("change <> 'deleted'")
        txn.replace_matching(
            PLAYER_SEASON_SUMMARY, changes.select(*PLAYER_SEASON_KEY), upserts
        )
        txn.replace_matching(
            TEAM_GAME_SUMMARY, changed_games, summaries.team_game_totals(after)
        )
        txn.note(_SOURCE_VERSION_KEY, new_snapshot.version.number)
    return changes


def player_season_deltas(before: StarView, after: StarView) -> DataFrame:
    """Compute the non-zero deltas in player-season totals between two versions of the same games.

    Totals are additive, so subtracting these games' old values and adding their new ones leaves other games unaffected.
    """
    new_totals, old_totals = (
        summaries.player_season_totals(view) for view in (after, before)
    )
    signed_totals = [
        new_totals,
        old_totals.selectExpr(
            *PLAYER_SEASON_KEY, *(f"-{name} AS {name}" for name in _SUM_COLUMNS)
        ),
    ]
    deltas = aggregate(
        union_all(signed_totals),
        PLAYER_SEASON_KEY,
        *(f"sum({name}) AS {name}_delta" for name in _SUM_COLUMNS),
    )
    return deltas.filter(" OR ".join(f"{name}_delta <> 0" for name in _SUM_COLUMNS))


def player_season_changes(summary: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply the deltas and return the ``inserted``, ``updated`` and ``deleted`` summary rows with their new values."""
    change_conditions = {
        "inserted": "games_played IS NULL",
        "deleted": "games_played + games_played_delta = 0",
    }
    changes = (
        deltas.join(summary, list(PLAYER_SEASON_KEY), "left")
        .selectExpr(
            *PLAYER_SEASON_KEY,
            f"{first_matching_label(change_conditions, default='updated')} AS change",
            *(f"coalesce({name}, 0) + {name}_delta AS {name}" for name in _SUM_COLUMNS),
        )
        .selectExpr("*", *build_average_exprs(summaries.AVERAGE_TYPE))
    )
    value_columns = (
        name for name in PLAYER_SEASON_SUMMARY.columns if name not in PLAYER_SEASON_KEY
    )
    return changes.selectExpr(
        *PLAYER_SEASON_KEY,
        "change",
        *(f"IF(change = 'deleted', NULL, {name}) AS {name}" for name in value_columns),
    )


def merge_document_summaries(documents: DataFrame, store: TableStore) -> None:
    """Upsert both document summaries into the store. Stale rows are not deleted."""
    with store.change() as txn:
        txn.upsert(
            summaries.DOCUMENT_TEAM_GAME_SUMMARY,
            summaries.compute_document_team_game_totals(documents),
        )
        txn.upsert(
            summaries.DOCUMENT_PLAYER_SEASON_SUMMARY,
            summaries.compute_document_player_season_totals(documents),
        )
