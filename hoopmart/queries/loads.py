"""Queries that batch load the storage layouts and their dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopmart.functions.text import literal
from hoopmart.ingest import box_scores
from hoopmart.layouts import documents, graph, star
from hoopmart.operators.frames import union_all
from hoopmart.operators.merge import SOURCE_ORDER, source_order
from hoopmart.plans import batch
from hoopmart.plans.backfill import backfill_seasons
from hoopmart.plans.changes import changes_between
from hoopmart.quality import keys
from hoopmart.queries.outcomes import DOCUMENT_VALUES, FACT_VALUES, with_action
from hoopmart.queries.sandbox import STORED_STAR, Sandbox
from hoopmart.reports import teams
from hoopmart.reports.summaries import PLAYER_SEASON_SUMMARY
from hoopmart.sources.dataset import Dataset
from hoopmart.storage.staging import Staging
from hoopmart.tables import (
    DIM_DATE,
    DIM_GAME,
    DIM_PLAYER,
    DIM_TEAM,
    DOCUMENTS,
    FACTS,
    AUDIT_TIMESTAMP_FIELDS,
    Table,
)
from hoopmart.warehouse import ALL_LAYOUTS, DOCUMENT, GRAPH, STAR


def load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, games, teams and players in the raw files without loading them."""
    return batch.dry_run(Dataset(spark, data_dir).lines())


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw files into the existing star schema and return each fact with its merge action."""
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse(*STORED_STAR)
    batch.load(data.raw(), warehouse, STAR)
    return with_action(warehouse.store(STAR), FACTS).selectExpr(
        *FACT_VALUES, "action", *AUDIT_TIMESTAMP_FIELDS
    )


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw files into the existing collection and return each flattened document with its merge action."""
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse(DOCUMENTS)
    batch.load(data.raw(), warehouse, DOCUMENT)
    return documents.flatten_documents(
        with_action(warehouse.store(DOCUMENT), DOCUMENTS)
    ).selectExpr(*DOCUMENT_VALUES, "action")


def load_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw files into the property graph and return its edges."""
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse()
    batch.load(data.raw(), warehouse, GRAPH)
    return graph.edges(warehouse.store(GRAPH).snapshot())


def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert player, team, game, date and position nodes from the raw files and return their latest properties."""
    data = Sandbox(spark, data_dir)
    store = data.store()
    with data.raw().parsed() as parsed, store.change() as transaction:
        for table, rows in graph.build_node_upserts(parsed.records).items():
            transaction.upsert(table, rows)
    return graph.nodes(store.snapshot())


def load_all_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw files into all three layouts and return each layout's stored totals."""
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse()
    report = batch.load(data.raw(), warehouse)
    layout_totals = warehouse.holdings()
    return layout_totals.selectExpr(
        "layout", f"{report.records_read}L AS records_read", *layout_totals.columns[1:]
    )


def team_seasons_across_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team-season roster report from each layout.

    The results match unless a game's teams are listed in different seasons.
    """
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse()
    batch.load(data.raw(), warehouse)
    return union_all(
        teams.team_season_rosters(warehouse.view(layout)).selectExpr(
            f"{literal(layout)} AS layout", "*"
        )
        for layout in ALL_LAYOUTS
    )


def recurring_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player-season summary after the scheduled batch loads all layouts and rebuilds the summaries."""
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse(*STORED_STAR, DOCUMENTS)
    batch.recurring_batch(data.raw(), warehouse)
    return warehouse.summaries.read(PLAYER_SEASON_SUMMARY)


def upsert_team_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each team's latest attributes from the raw files into the team dimension."""
    data = Sandbox(spark, data_dir)
    return _upsert_dimension(data, DIM_TEAM, star.build_team_rows(_ordered_rows(data)))


def upsert_player_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each player's latest attributes from the raw files into the player dimension."""
    data = Sandbox(spark, data_dir)
    return _upsert_dimension(data, DIM_PLAYER, star.player_rows(_ordered_rows(data)))


def upsert_game_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert games and their home and away teams from the raw files into the game dimension.

    Nulls do not overwrite existing values.
    """
    data = Sandbox(spark, data_dir)
    return _upsert_dimension(data, DIM_GAME, star.build_game_rows(data.raw().records()))


def dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw files and return the game, player and team rows whose values changed, with the changed columns."""
    data = Sandbox(spark, data_dir)
    dimensions = (DIM_GAME, DIM_PLAYER, DIM_TEAM)
    warehouse = data.warehouse(*dimensions)
    snapshot_before = warehouse.store(STAR).snapshot()
    batch.load(data.raw(), warehouse, STAR)
    return union_all(
        changes_between(
            snapshot_before, warehouse.store(STAR).snapshot(), table
        ).selectExpr(
            f"'{table.name}' AS table_name",
            f"string({table.key[0]}) AS row_id",
            "change",
            "changed_columns",
        )
        for table in dimensions
    )


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension with calendar attributes for each stored game date."""
    data = Sandbox(spark, data_dir)
    return data.store().upsert(DIM_DATE, star.build_date_rows(data.star().games))


def position_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact and player counts for the seeded position codes and any other codes in use."""
    data = Sandbox(spark, data_dir)
    return keys.position_usage(data.star(), keys.seed_positions(data.store()))


def backfill_game_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing seasons on stored games and return each assigned season with its source (listing or date)."""
    data = Sandbox(spark, data_dir)
    return backfill_seasons(data.season_files(), data.warehouse(DIM_GAME))


def _ordered_rows(data: Dataset) -> DataFrame:
    return box_scores.clean_lines(data.lines()).selectExpr(
        "*", source_order(*box_scores.ROW_ORDER)
    )


def _upsert_dimension(data: Sandbox, table: Table, rows: DataFrame) -> DataFrame:
    store = data.warehouse(table).store(STAR)
    with Staging(data.spark) as staging, store.change() as transaction:
        transaction.upsert(
            table, staging.stage(rows.selectExpr(*table.columns, SOURCE_ORDER))
        )
    return with_action(store, table)
