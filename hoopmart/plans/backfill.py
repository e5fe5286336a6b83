"""Backfill season labels for stored games that were loaded without one."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopmart.functions.dates import season_of_date
from hoopmart.functions.text import first_matching_label, is_blank
from hoopmart.ingest.listings import LISTING_ORDER, listing_rows
from hoopmart.operators.frames import with_columns
from hoopmart.operators.ranking import first_per_key
from hoopmart.record import GAME_ID
from hoopmart.storage.staging import stage
from hoopmart.tables import DIM_GAME
from hoopmart.warehouse import STAR, Warehouse


def backfill_seasons(season_files_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fill missing season labels from each game's first listing, falling back to its date.

    Returns the label and its source for each game that was unlabelled.
    """
    listings_df = listing_rows(season_files_df).withColumnRenamed("game_id", GAME_ID)
    first_listings_df = first_per_key(
        listings_df, [GAME_ID], LISTING_ORDER, ["season_label AS listed_label"]
    )
    source_conditions = {
        "listing": "listed_label IS NOT NULL",
        "date": "game_date IS NOT NULL",
    }
    with warehouse.store(STAR).change() as txn:
        unlabelled_df = txn.before.read(DIM_GAME).filter(is_blank("season_label"))
        backfilled_df = stage(
            with_columns(
                unlabelled_df.join(first_listings_df, GAME_ID, "left"),
                season_label=f"coalesce(listed_label, {season_of_date('game_date')})",
                label_source=first_matching_label(source_conditions, default="none"),
            )
        )
        txn.upsert(DIM_GAME, backfilled_df.filter("season_label IS NOT NULL"))
    return backfilled_df.selectExpr(GAME_ID, "season_label", "label_source")
